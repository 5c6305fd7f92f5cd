"""Toxicity classification using weak supervision.

Lexicons and patterns act as labeling functions that vote on every training text. A generative label
model estimates their accuracies and correlations, and a linear classifier is trained on its
posterior labels. In addition to the predefined lexicons, two are mined from any available manual
labels, which extends coverage to the corpus's other languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.llm.label_model import LabelModel, fit_label_model
from vacanta.llm.learning import SparseMatrix, bounded_sample, fit_logistic, sigmoid
from vacanta.llm.texts import (
    CHUNK_BYTES,
    Columns,
    TokenizedChunk,
    from_utf8_buffers,
    hash_strings,
    map_chunks,
    offsets_to_parent_indices,
    apply_text_udf,
    split_words,
    to_utf8_buffers,
    sanitize_text,
)
from vacanta.operators.ranking import first_per_group
from vacanta.scratch import ScratchSpace

# Abusive English words. A trailing * matches any word with that prefix.
LEXICONS = {
    "insults": (
        "bastard* clown coward creep cretin* disgusting dumb* fool freak idiot* imbecile jerk "
        "loser* moron* pathetic scum* stupid* trash ugly vermin worthless"
    ).split(),
    "profanity": "asshole* bitch* bullshit* crap cunt* damn dickhead* fuck* piss* shit*".split(),
    "violence": "behead* kill lynch* murder* slaughter stab strangle* torture*".split(),
}

# Abusive phrases, as RE2 regular expressions.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an? |nothing but |an? (?:complete|total) )",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|kill yourself|i hate you)\b",
    "threat": r"(?i)\bi(?:'ll| will|'m going to) (?:kill|hurt|beat|destroy|find) you\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}

STEM_LENGTHS = range(4, 9)

# Each lexicon casts two votes: one for any hit, and one when hits reach this count and word share.
_DENSE_HITS, _DENSE_SHARE = 2, 0.004

# Thresholds for mined terms: toxic document frequency, lift over clean texts, and G statistic.
# About one term in 100,000 exceeds the lower G threshold by chance.
_MIN_TOXIC_TEXTS, _MIN_LIFT = 3, 10
_MINED_EVIDENCE = {"mined_sure": 30.0, "mined_likely": 18.0}

_SAMPLE_PARTITIONS = 16
_WORD_FEATURES = 2**18
_CHUNK_BYTES = 4 * CHUNK_BYTES

# Non-alphanumeric ASCII characters are word delimiters.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


class LabelingFunctions(NamedTuple):
    """Named lexicons of lowercase terms, and named regex patterns. Stems have 4 to 8 characters."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [
            *self.lexicons,
            *(f"many_{name}" for name in self.lexicons),
            *self.patterns,
        ]

    def read(self, texts: pa.Array) -> tuple[TokenizedChunk, np.ndarray, np.ndarray]:
        """Return the words, hit counts (text x lexicon) and votes (text x labeling function)."""
        words = _tokenize(texts)
        hits = self._hits(words)
        is_dense = (hits >= _DENSE_HITS) & (
            hits >= _DENSE_SHARE * words.counts[:, None]
        )
        matches = [pc.match_substring_regex(texts, p) for p in self.patterns.values()]
        return (
            words,
            hits,
            np.column_stack([hits > 0, is_dense, *matches]).astype(np.int8),
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, SparseMatrix]:
        """Return the votes and a feature matrix of hashed words, hit statistics and votes."""
        words, hits, votes = self.read(texts)
        shape = len(texts), _WORD_FEATURES
        buckets = (hash_strings(words.vocabulary) % _WORD_FEATURES).astype(np.int64)
        rows, columns = _distinct_pairs(
            offsets_to_parent_indices(words.bounds), buckets[words.codes], shape[1]
        )
        hit_percent = np.minimum(100 * hits / np.maximum(words.counts, 1)[:, None], 2)
        summary = np.column_stack(
            [np.ones(len(texts)), np.log1p(hits), hit_percent, votes]
        )
        summary_rows, summary_columns = np.nonzero(summary)
        return votes, SparseMatrix(
            np.concatenate([rows, summary_rows]),
            np.concatenate([columns, shape[1] + summary_columns]),
            np.concatenate(
                [
                    np.bincount(rows)[rows] ** -0.5,
                    summary[summary_rows, summary_columns],
                ]
            ),
            (shape[0], self.width),
        )

    @property
    def width(self) -> int:
        return _WORD_FEATURES + 1 + 2 * len(self.lexicons) + len(self.names)

    def _hits(self, words: TokenizedChunk) -> np.ndarray:
        lexicon_terms = sorted(
            {term for terms in self.lexicons.values() for term in terms}
        )
        word_ids, terms = _extract_terms(words.vocabulary)
        term_ids = (
            pc.index_in(terms, pa.array(lexicon_terms, terms.type))
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = word_ids[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        positions = np.flatnonzero(np.isin(words.codes, word_ids, kind="table"))
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        hits = np.zeros((len(words.counts), len(self.lexicons)))
        for column, lexicon in enumerate(self.lexicons.values()):
            is_hit = np.isin(
                words.codes[positions],
                word_ids[np.isin(lexicon_terms, lexicon)[term_ids]],
            )
            hits[:, column] = np.bincount(rows[is_hit], minlength=len(hits))
        return hits


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, fitted label model and classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null is scored as an empty text."""

        def score_texts(texts: pa.Array) -> Columns:
            return {"score": sigmoid(self.voters.features(texts)[1] @ self.weights)}

        return apply_text_udf(score_texts, "score double", text_col, _CHUNK_BYTES)[
            "score"
        ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    labeling_fns: LabelingFunctions = LabelingFunctions(LEXICONS, PATTERNS),
    sample_size: int = 8000,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and manual ``labels`` (doc_id, toxic), which may be empty.

    The label model is fitted on vote counts from all texts. The mined lexicons and the classifier
    are each fitted on at most ``sample_size`` rows. Labels that are null, conflict or match no
    document are ignored. If there are no documents, every text gets the same low score.
    """
    texts = docs.select("doc_id", sanitize_text())
    with ScratchSpace() as scratch:
        gold_labels = scratch.table(_get_unanimous_labels(labels), "labels")
        mined_lexicons = _mine_lexicons(texts, gold_labels, sample_size, scratch)
        labeling_fns = LabelingFunctions(
            {**labeling_fns.lexicons, **mined_lexicons}, labeling_fns.patterns
        )
        label_model = _fit_label_model(texts, gold_labels, labeling_fns)
        weights = _fit_classifier(
            texts, gold_labels, labeling_fns, label_model, sample_size
        )
    return ToxicityModel(labeling_fns, label_model, weights)


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    return (
        labels.filter(F.isnotnull("doc_id") & toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(toxic).alias("toxic"), F.max(toxic).alias("highest"))
        .filter(F.col("toxic") == F.col("highest"))
        .drop("highest")
    )


def _tokenize(texts: pa.Array) -> TokenizedChunk:
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    normalized = from_utf8_buffers(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets
    )
    return split_words(normalized.view(pa.large_string()))


def _extract_terms(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (vocabulary indices, terms) for every word and each of its stems."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_ids = [np.arange(len(vocabulary))]
    terms = [vocabulary]
    wildcard, separator = (pa.scalar(text, vocabulary.type) for text in ("*", ""))
    for length in STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length))
        stems = pc.utf8_slice_codeunits(vocabulary.take(word_ids[-1]), 0, length)
        terms.append(pc.binary_join_element_wise(stems, wildcard, separator))
    return np.concatenate(word_ids), pa.concat_arrays(terms)


def _distinct_pairs(rows: np.ndarray, columns: np.ndarray, num_columns: int) -> tuple:
    keys = np.sort(rows * num_columns + columns)
    return np.divmod(keys[np.diff(keys, prepend=-1) != 0], max(num_columns, 1))


def _mine_lexicons(
    texts: DataFrame, gold_labels: DataFrame, sample_size: int, scratch: ScratchSpace
) -> dict[str, list[str]]:
    """Find words and stems that are significantly overrepresented in toxic texts, by a G-test."""
    sampled_labels = F.broadcast(bounded_sample(gold_labels, "toxic", sample_size))
    minhashes = apply_text_udf(_compute_minhashes, "lowest long, highest long")
    sample = texts.join(sampled_labels, "doc_id").withColumn("extremes", minhashes)
    # Drop near-duplicates, or every rare word in a heavily duplicated text would look toxic.
    for key in ("extremes.lowest", "extremes.highest", "doc_id"):
        sample = first_per_group(sample, [key], ["doc_id", "text"])
    schema = "term string, clean long, toxic long, toxic_texts long"
    chunk_counts = map_chunks(
        sample.select("text", "toxic"), _count_terms, schema, _CHUNK_BYTES
    )
    counts = scratch.table(
        chunk_counts.groupBy("term").sum().toDF(*chunk_counts.columns), "terms"
    )

    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return dict.fromkeys(_MINED_EVIDENCE, [])
    clean, toxic = F.col("clean"), F.col("toxic")
    pooled_rate = (clean + toxic) / (total_clean + total_toxic)
    g_statistic = sum(
        2 * observed * F.zeroifnull(F.log(observed / (pooled_rate * total)))
        for observed, total in ((clean, total_clean), (toxic, total_toxic))
    )
    terms = (
        counts.filter(F.col("toxic_texts") >= _MIN_TOXIC_TEXTS)
        .filter(toxic / total_toxic >= _MIN_LIFT * (clean + 0.5) / total_clean)
        .select("term", g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= min(_MINED_EVIDENCE.values()))
        .collect()
    )
    return {
        name: sorted(row.term for row in terms if row.evidence >= threshold)
        for name, threshold in _MINED_EVIDENCE.items()
    }


def _compute_minhashes(texts: pa.Array) -> Columns:
    """Compute two MinHash values per text. Near-duplicates are likely to share at least one."""
    words = _tokenize(texts)
    starts, hashes = words.windows(5)
    hashes_by_text = np.split(
        hashes.view(np.int64), np.searchsorted(starts, words.bounds[1:-1])
    )
    return {
        "lowest": [values.min() if len(values) else 0 for values in hashes_by_text],
        "highest": [values.max() if len(values) else 0 for values in hashes_by_text],
    }


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    """Count term occurrences in clean and toxic texts, counting each word once per text."""
    words = _tokenize(chunk["text"])
    word_ids, terms = _extract_terms(words.vocabulary)
    encoded = terms.dictionary_encode()
    order = np.argsort(word_ids, kind="stable")
    offsets = np.searchsorted(word_ids[order], np.arange(len(words.vocabulary) + 1))
    terms_by_word = pa.LargeListArray.from_arrays(offsets, encoded.indices.take(order))

    rows, codes = _distinct_pairs(
        offsets_to_parent_indices(words.bounds), words.codes, len(words.vocabulary)
    )
    term_lists = terms_by_word.take(codes)
    rows = np.repeat(rows, term_lists.value_lengths())
    term_ids = term_lists.flatten().to_numpy()
    is_toxic = chunk["toxic"].to_numpy()[rows] == 1
    num_terms = len(encoded.dictionary)
    _, deduped_ids = _distinct_pairs(rows[is_toxic], term_ids[is_toxic], num_terms)
    occurrences = {
        "clean": term_ids[~is_toxic],
        "toxic": term_ids[is_toxic],
        "toxic_texts": deduped_ids,
    }
    counts = {
        name: np.bincount(ids, minlength=num_terms) for name, ids in occurrences.items()
    }
    return {"term": encoded.dictionary, **counts}


def _fit_label_model(
    texts: DataFrame, gold_labels: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    """Fit the label model on counts of distinct vote vectors (at most 3^lexicons * 2^patterns)."""

    def compute_votes(chunk: pa.RecordBatch) -> Columns:
        *_, votes = labeling_fns.read(chunk["text"])
        return {"doc_id": chunk["doc_id"], "votes": [row.tobytes() for row in votes]}

    doc_votes = map_chunks(
        texts, compute_votes, "doc_id long, votes binary", _CHUNK_BYTES
    )
    vote_counts = (
        doc_votes.join(gold_labels, "doc_id", "left")
        .groupBy("votes", "toxic")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes = np.frombuffer(b"".join(vote_counts["votes"].to_pylist()), np.int8)
    labels = vote_counts["toxic"].cast(pa.float64()).to_numpy()
    counts = vote_counts["count"].to_numpy()
    return fit_label_model(votes.reshape(-1, len(labeling_fns.names)), counts, labels)


def _fit_classifier(
    texts: DataFrame,
    gold_labels: DataFrame,
    labeling_fns: LabelingFunctions,
    label_model: LabelModel,
    sample_size: int,
) -> np.ndarray:
    def featurize(chunk: pa.RecordBatch) -> Columns:
        votes, matrix = labeling_fns.features(chunk["text"])
        order = np.argsort(matrix.rows, kind="stable")
        offsets = np.searchsorted(matrix.rows[order], np.arange(len(chunk) + 1))
        return {
            "key": chunk["key"],
            "target": pc.coalesce(
                chunk["toxic"].cast(pa.float64()), label_model.posterior(votes)
            ),
            "columns": pa.LargeListArray.from_arrays(offsets, matrix.columns[order]),
            "values": pa.LargeListArray.from_arrays(offsets, matrix.values[order]),
        }

    # Stratify by text hash so that a heavily duplicated text can fill at most its own bucket.
    bucketed = texts.withColumn(
        "part", F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_PARTITIONS))
    )
    sample = bounded_sample(bucketed, "part", sample_size)
    labelled = sample.join(gold_labels, "doc_id", "left").withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    schema = "key long, target double, columns array<int>, values array<float>"
    examples = map_chunks(labelled, featurize, schema).toArrow().sort_by("key")
    if not len(examples):
        return -np.eye(1, labeling_fns.width, _WORD_FEATURES)[0]
    rows = pc.list_parent_indices(examples["columns"].combine_chunks()).to_numpy()
    columns = pc.list_flatten(examples["columns"]).to_numpy().astype(np.int64)
    values = pc.list_flatten(examples["values"]).to_numpy()
    matrix = SparseMatrix(rows, columns, values, (len(examples), labeling_fns.width))
    return fit_logistic(matrix, examples["target"].to_numpy(), penalty=0.5)
