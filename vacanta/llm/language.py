"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code has a logistic classifier over the hashed
byte n-grams of the full text. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) picks the
codeword with the lowest loss, weighting each bit by its reliability for that language. This
corrects individual bit errors, and a text that falls between two codewords is flagged as ambiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.llm.learning import bounded_sample, fit_logistic
from vacanta.llm.texts import (
    Columns,
    pack_row_struct,
    map_chunks,
    map_partitions,
    apply_text_udf,
    sanitize_text,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Non-letter ASCII characters carry no language signal, so treat them as word separators.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` and ``reliability`` have shape (languages, bits); ``weights`` is (features, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, text_col: str = "text", min_margin: float = 0.1) -> Column:
        """Return a struct column of ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``.

        A text is ambiguous if its top two scores differ by less than ``min_margin``. A text that
        is null or has no letters is labelled "und" and ambiguous, with score 0. The same applies
        to every text if the model has no languages.
        """
        schema = "lang_pred string, score double, ambiguous boolean"
        return apply_text_udf(
            lambda texts: self._identify(texts, min_margin), schema, text_col
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert logits of shape (texts, bits) to per-language probabilities."""
        losses = sum(
            np.logaddexp(0, -sign * logits)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        # Codewords differ in about half their bits, so twice the loss difference gives log odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _identify(self, texts: pa.Array, min_margin: float) -> Columns:
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            probs[:, 1:] = self.decode(_ngram_features(texts) @ self.weights)
        probs[~_has_letter(texts)] = 0
        top_two = np.sort(probs, axis=1)[:, -2:]
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            ),
            "score": top_two[:, -1],
            "ambiguous": (top_two[:, -1] - top_two[:, 0] < min_margin)
            | (top_two[:, -1] == 0),
        }


def train_language_model(docs: DataFrame, sample_size: int = 2000) -> LanguageModel:
    """Train on at most ``sample_size`` rows of ``docs`` (doc_id, text, lang), balanced by language.

    Rows with no language or no letters are ignored. Each sampled text is used both in full and as
    an excerpt of a few words, to improve accuracy on short texts. The model is fitted in a single
    task, and only its parameters are collected to the driver.
    """
    labelled = docs.select(
        "doc_id", sanitize_text(), F.col("lang").cast("string")
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    sample = bounded_sample(labelled, "lang", sample_size).withColumn(
        "key", F.xxhash64("text")
    )
    example_schema = "lang string, key long, is_excerpt boolean, features binary"
    examples = map_chunks(sample, _build_training_examples, example_schema).repartition(
        1
    )
    model_schema = (
        "languages array<string>, weights array<double>, reliability array<double>"
    )
    model_rows = map_partitions(examples, _fit_bit_classifiers, model_schema).collect()
    languages, weights, reliability = model_rows[0] if model_rows else ([], [], [])
    code = codewords(len(languages))
    weight_matrix = np.reshape(weights, (2**_FEATURE_BITS, code.shape[1]))
    return LanguageModel(
        tuple(languages), code, weight_matrix, np.reshape(reliability, code.shape)
    )


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose predicted language is unambiguous."""
    return (
        pack_row_struct(docs)
        .filter(~model.predict("row.text")["ambiguous"])
        .select("row.*")
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix of shape (languages, bits).

    Any two codewords differ in about half their bits. For up to five languages the code is
    exhaustive, covering every binary split; beyond that it is a Hadamard code.
    """
    languages = np.arange(num_languages)[:, None]
    if num_languages <= 5:
        bits = np.arange(1, 2**num_languages // 2) >> languages & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 2 ** (num_languages - 1).bit_length()) & languages
            )
            & 1
        )
    return 1 - 2 * bits.astype(np.int64)


def _build_training_examples(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    excerpts = []
    for text, key in zip(texts, chunk["key"].to_pylist()):
        words = text.split()
        excerpts.append(" ".join(words[len(words) // 2 :][: 1 + key % 8]))
    features = _ngram_features(pa.array(texts + excerpts)).astype(np.float16)
    return {
        "lang": pa.concat_arrays([chunk["lang"]] * 2),
        "key": pa.concat_arrays([chunk["key"]] * 2),
        "is_excerpt": np.repeat([False, True], len(texts)),
        "features": [row.tobytes() for row in features],
    }


def _fit_bit_classifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Fit one classifier per bit and yield them as a single row, or nothing for empty input."""
    if not (batch_list := list(batches)):
        return
    examples = pa.Table.from_batches(batch_list)
    order = pc.sort_indices(
        examples, [(name, "ascending") for name in examples.column_names[:3]]
    )
    features = np.empty((len(examples), 2**_FEATURE_BITS), np.float32)
    for row, source_idx in enumerate(order.to_pylist()):
        features[row] = np.frombuffer(
            examples["features"][source_idx].as_buffer(), np.float16
        )

    languages, classes = np.unique(
        examples["lang"].take(order).to_numpy(), return_inverse=True
    )
    bits = codewords(len(languages))[classes] > 0
    weights = fit_logistic(features, bits, penalty=0.05)
    is_correct = (features @ weights.astype(np.float32) > 0) == bits
    correct_counts = 1 + np.eye(len(languages))[classes].T @ is_correct
    yield {
        "languages": [list(languages)],
        "weights": [weights.ravel()],
        "reliability": [
            (correct_counts / correct_counts.sum(axis=1, keepdims=True)).ravel()
        ],
    }


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies (unit L2 norm)."""
    features = np.empty((len(texts), 2**_FEATURE_BITS), np.float32)
    masks = np.array(
        [256**length - 1 for length in range(1, _MAX_NGRAM_LENGTH + 1)], np.uint32
    )
    for row, text in enumerate(
        pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ):
        letters = b" %s    " % b" ".join(text.translate(_LETTERS_ONLY).split())
        windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,)).copy()
        hashes = (windows & masks[:, None]) * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
        features[row] = np.bincount(hashes.ravel(), minlength=2**_FEATURE_BITS)
    return np.sqrt(features / features.sum(axis=1, keepdims=True))
