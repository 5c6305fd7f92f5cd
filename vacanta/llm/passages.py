"""Remove duplicate passages by hashing paragraphs, lines or clauses.

Each unit is normalised to its lowercase words and hashed to 64 bits. Digests are grouped across
the corpus and the first occurrence of each is kept. Later occurrences are removed from the
original text, and their offsets are reported.

Digests are shuffled once, regardless of corpus size. To limit skew, each block of documents is
deduplicated locally first, so even a passage found in a third of all documents is sent to its
reduce task only once per block.

Sliding word windows detect passages that do not align with unit boundaries. Winnowing (Schleimer,
Wilkerson and Aiken, 2003) assigns identical windows the same anchor, so only windows with a
duplicate anchor need a digest, and no duplicates are missed.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacanta.llm.rows import join_document_decisions, with_document_key
from vacanta.llm.texts import (
    Columns,
    lengths_to_offsets,
    map_chunks,
    map_partitions,
    offsets_to_parent_indices,
    apply_text_udf,
    split_words,
    to_utf8_buffers,
    sanitize_text,
)
from vacanta.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_for_join,
)
from vacanta.scratch import ScratchSpace

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_DIGESTS_SCHEMA = "digest array<long>, start array<int>, end array<int>"
_CLAUSE_DELIMITERS = np.frombuffer(b".,;:!?", np.uint8)

# Flush a block of documents once it reaches this many units, to bound task memory.
_UNITS_PER_BLOCK = 2**18


class PassageUnit(Enum):
    """Granularity at which text is split. Clauses also match passages that start or end mid-line."""

    PARAGRAPH = "at blank lines"
    LINE = "at line ends"
    CLAUSE = "at line ends, and after words that end in . , ; : ! or ?"


def remove_repeated_passages(
    docs: DataFrame,
    unit: PassageUnit = PassageUnit.LINE,
    min_chars: int = 1,
    short_lines: bool = False,
    window: int | None = None,
) -> DataFrame:
    """Remove duplicate units, adding ``removed_spans`` and their total length, ``removed_chars``.

    A unit with fewer than ``min_chars`` non-whitespace characters is hashed together with its
    neighbours, so any previously seen sequence of units of at least that length is removed.
    If ``short_lines`` is set, duplicate lines are removed regardless of length. If ``window`` is
    set, duplicate sequences of at least that many words are removed regardless of unit boundaries.

    Spans are zero-based, end-exclusive (start, end) code point offsets into the original text and
    include a unit's trailing whitespace. Null and blank texts are unchanged. Occurrences are
    ordered by doc_id (nulls first), text hash and offset; among rows with the same id and text, one
    is treated as the first. All rows and other columns are preserved, except that the new columns
    overwrite any with the same name.
    """
    keyed_df = with_document_key(docs)
    unit_hashes = apply_text_udf(
        lambda texts: _hash_passages(texts, unit, min_chars, short_lines, window),
        _DIGESTS_SCHEMA,
        "row.text",
    )
    with ScratchSpace() as scratch:
        window_spans = (
            _find_duplicate_windows(keyed_df, window, scratch) if window else None
        )
        units = scratch.table(
            keyed_df.select("document", unit_hashes.alias("units")).select(
                "document", "units.*"
            ),
            "units",
        )
        duplicate_spans = (
            _find_duplicate_units(units).union(window_spans)
            if window
            else _find_duplicate_units(units)
        )
        spans_by_document = _merge_spans(duplicate_spans).join(
            _find_duplicate_rows(units), "document", "full"
        )
        removals = materialize_for_join(spans_by_document, "removals")

    spans = F.when(F.col("is_first_copy"), F.col("later")).otherwise(F.col("whole"))
    annotated_df = join_document_decisions(keyed_df, removals).select(
        "row", F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias("spans")
    )
    removed_chars = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    result = (
        F.col("row")
        .withField("text", _remove_spans(F.col("row.text"), F.col("spans")))
        .withField("removed_chars", removed_chars.cast("long"))
        .withField("removed_spans", F.col("spans"))
    )
    return annotated_df.select(result.alias("row")).select("row.*")


def _hash_passages(
    texts: pa.Array,
    unit: PassageUnit,
    min_chars: int,
    short_lines: bool,
    window: int | None,
) -> Columns:
    """Hash the shortest passages of at least ``min_chars`` that start or end at each unit.

    Also hash shorter lines if ``short_lines`` is set, and shorter texts of at least ``window`` words.
    """
    words = split_words(pc.utf8_lower(texts))
    starts, ends, unit_bounds, line_bounds = _compute_word_offsets(
        texts, words.bounds, unit
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_char_offsets = lengths_to_offsets(word_lengths)
    unit_char_offsets = word_char_offsets[unit_bounds]

    unit_indices = np.arange(len(unit_bounds))
    forward_stops = np.searchsorted(unit_char_offsets, unit_char_offsets + min_chars)
    backward_starts = (
        np.searchsorted(unit_char_offsets, unit_char_offsets - min_chars, "right") - 1
    )
    forward_mask = forward_stops < len(unit_bounds)
    backward_mask = (backward_starts >= 0) & (
        forward_stops[backward_starts] != unit_indices
    )
    start_words = unit_bounds[
        np.concatenate([unit_indices[forward_mask], backward_starts[backward_mask]])
    ]
    end_words = unit_bounds[
        np.concatenate([forward_stops[forward_mask], unit_indices[backward_mask]])
    ]
    for bounds, min_words in ((line_bounds, int(short_lines)), (words.bounds, window)):
        if min_words:
            short_mask = (np.diff(word_char_offsets[bounds]) < min_chars) & (
                np.diff(bounds) >= min_words
            )
            start_words = np.append(start_words, bounds[:-1][short_mask])
            end_words = np.append(end_words, bounds[1:][short_mask])

    within_text = (
        end_words <= words.bounds[np.searchsorted(words.bounds, start_words, "right")]
    )
    order = np.flatnonzero(within_text)[
        np.argsort(start_words[within_text], kind="stable")
    ]
    start_words = start_words[order]
    end_words = end_words[order]
    list_offsets = np.searchsorted(start_words, words.bounds)
    columns = {
        "digest": words.run_hashes(start_words, end_words).view(np.int64),
        "start": starts[start_words],
        "end": ends[end_words - 1],
    }
    return _to_list_arrays(columns, list_offsets)


def _compute_word_offsets(
    texts: pa.Array, word_bounds: np.ndarray, unit: PassageUnit
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's offset, the next word's offset, and unit and line bounds as word indices."""
    data, byte_offsets = to_utf8_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[byte_offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_byte_indices = np.flatnonzero(in_word & ~continues_word[1:])
    text_starts = np.repeat(byte_offsets[:-1], np.diff(word_bounds))
    text_ends = np.repeat(byte_offsets[1:], np.diff(word_bounds))
    next_starts = np.minimum(np.append(word_starts[1:], len(data)), text_ends)

    line_ends = np.searchsorted(word_starts, np.flatnonzero(data == 0x0A))
    newline_counts = np.bincount(line_ends, minlength=len(word_starts) + 1)
    is_boundary = newline_counts >= (2 if unit is PassageUnit.PARAGRAPH else 1)
    if unit is PassageUnit.CLAUSE:
        is_boundary[1:] |= np.isin(data[last_byte_indices], _CLAUSE_DELIMITERS)
    is_boundary[word_bounds] = True
    unit_bounds = np.flatnonzero(is_boundary)
    line_bounds = np.union1d(line_ends, word_bounds)

    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    base_offsets = char_offsets[text_starts]
    return (
        char_offsets[word_starts] - base_offsets,
        char_offsets[next_starts] - base_offsets,
        unit_bounds,
        line_bounds,
    )


def _find_duplicate_windows(
    keyed_df: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return (document, start, end) spans covered by previously seen windows of ``width`` words."""
    anchor_groups = apply_text_udf(
        lambda texts: _group_windows_by_anchor(texts, width),
        "anchor array<long>, first array<int>, windows array<int>",
        "row.text",
    )
    groups_by_document = scratch.table(
        keyed_df.select("document", anchor_groups.alias("all")).select(
            "document", "all.*"
        ),
        "stretches",
    )
    window_groups = groups_by_document.select(
        "document", F.inline(F.arrays_zip("anchor", "first", "windows"))
    )
    anchor_counts = window_groups.groupBy("anchor").count()
    duplicate_anchors = scratch.table(
        anchor_counts.filter(F.col("count") > 1).select("anchor"), "anchors"
    )
    sorted_groups = F.sort_array(F.collect_set(F.struct("first", "windows")))
    candidates = scratch.table(
        lookup_join(
            window_groups, broadcast_if_small(duplicate_anchors), ["anchor"], "inner"
        )
        .groupBy("document")
        .agg(
            sorted_groups["first"].alias("first"),
            sorted_groups["windows"].alias("windows"),
        ),
        "suspects",
    )
    scratch.free(groups_by_document, duplicate_anchors)

    texts = keyed_df.select("document", sanitize_text("row.text"))
    window_hashes = map_chunks(
        texts.join(broadcast_if_small(candidates), "document"),
        lambda chunk: _hash_windows(chunk, width),
        f"document {dict(keyed_df.dtypes)['document']}, {_DIGESTS_SCHEMA}",
    )
    merged_spans = scratch.table(
        _merge_spans(_find_duplicate_units(window_hashes)), "passages"
    )
    scratch.free(candidates)
    return merged_spans.select("document", F.inline("later"))


def _group_windows_by_anchor(texts: pa.Array, width: int) -> Columns:
    """Group consecutive windows by anchor, giving each group's ``first`` word and ``windows`` count.

    A window's anchor is the minimum hash of its half-width word n-grams. A group ends when that
    n-gram slides out of the window, so identical windows never fall in the same group.
    """
    words = split_words(pc.utf8_lower(texts))
    positions = np.arange(len(words.codes))
    text_indices = offsets_to_parent_indices(words.bounds)
    text_ends = words.bounds[1:][text_indices]
    ngram_size = (width + 1) // 2
    hashes = words.run_hashes(positions, np.minimum(positions + ngram_size, text_ends))
    min_hashes, covered = hashes, 1
    while step := min(covered, width - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    starts = positions[positions + width <= text_ends]
    anchors = min_hashes[starts]
    relative_starts = starts - words.bounds[text_indices[starts]]
    is_group_start = (
        (relative_starts == 0)
        | (anchors != min_hashes[starts - 1])
        | (anchors == hashes[starts - 1])
    )
    list_offsets = np.searchsorted(starts[is_group_start], words.bounds)
    columns = {
        "anchor": anchors[is_group_start].view(np.int64),
        "first": relative_starts[is_group_start],
        "windows": np.diff(np.flatnonzero(is_group_start), append=len(starts)),
    }
    return _to_list_arrays(columns, list_offsets)


def _hash_windows(chunk: pa.RecordBatch, width: int) -> Columns:
    """Return the digest and span of every window in each text's candidate window groups."""
    words = split_words(pc.utf8_lower(chunk["text"]))
    starts, ends, *_ = _compute_word_offsets(
        chunk["text"], words.bounds, PassageUnit.LINE
    )
    group_offsets = lengths_to_offsets(pc.list_value_length(chunk["first"]).to_numpy())
    group_starts = (
        chunk["first"].flatten().to_numpy()
        + words.bounds[offsets_to_parent_indices(group_offsets)]
    )
    window_offsets = lengths_to_offsets(chunk["windows"].flatten().to_numpy())
    start_words = (group_starts - window_offsets[:-1])[
        offsets_to_parent_indices(window_offsets)
    ] + np.arange(window_offsets[-1])
    columns = {
        "digest": words.run_hashes(start_words, start_words + width).view(np.int64),
        "start": starts[start_words],
        "end": ends[start_words + width - 1],
    }
    return {
        "document": chunk["document"],
        **_to_list_arrays(columns, window_offsets[group_offsets]),
    }


def _to_list_arrays(columns: Columns, offsets: np.ndarray) -> Columns:
    return {
        name: pa.LargeListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return (document, start, end) for every unit after the first occurrence of its digest."""
    document_ddl = f"document {dict(units.dtypes)['document']}"
    flagged_df = map_partitions(
        units,
        lambda batches: map(
            _mark_block_duplicates, _iter_blocks(batches, _UNITS_PER_BLOCK)
        ),
        f"{document_ddl}, {_DIGESTS_SCHEMA}, is_later array<boolean>",
    ).select(
        "document",
        "start",
        "end",
        "is_later",
        F.posexplode("digest").alias("at", "digest"),
    )
    fields = [F.get(name, "at").alias(name) for name in ("start", "end", "is_later")]
    # Known duplicates need not be co-located by digest, so partition them by document to avoid skew.
    partition_key = F.when(F.col("is_later"), F.xxhash64("doc_id", "hash")).otherwise(
        F.col("digest")
    )
    sorted_df = (
        flagged_df.select("document.*", "digest", *fields)
        .repartition(partition_key)
        .sortWithinPartitions("digest", "doc_id", "hash", "start")
        .withColumn("place", F.xxhash64("doc_id", "hash", "start"))
    )
    duplicates = map_partitions(
        sorted_df, _select_duplicates, "doc_id long, hash long, start int, end int"
    )
    return duplicates.select(
        F.struct("doc_id", "hash").alias("document"), "start", "end"
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into blocks of about ``block_size`` units, never splitting a document."""
    buffer, remaining = [], block_size
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(
                pc.list_value_length(batch["digest"]).to_numpy() + 1
            )
            num_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - cumulative_sizes[num_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], block_size
    if buffer:
        yield pa.concat_batches(buffer)


def _mark_block_duplicates(block: pa.RecordBatch) -> Columns:
    """Deduplicate a block by document key and set ``is_later`` after each digest's first position."""
    id_ranks, hash_ranks = (
        pc.rank(key, null_placement="at_start", tiebreaker="dense").to_numpy()
        for key in block["document"].flatten()
    )
    block = block.take(np.unique(id_ranks << 32 | hash_ranks, return_index=True)[1])
    list_offsets = lengths_to_offsets(pc.list_value_length(block["digest"]).to_numpy())
    positions = (
        offsets_to_parent_indices(list_offsets) << 32
        | block["start"].flatten().to_numpy()
    )
    digests = block["digest"].flatten().dictionary_encode()
    codes = digests.indices.to_numpy()
    first_positions = np.full(len(digests.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, codes, positions)
    flags = _to_list_arrays(
        {"is_later": positions > first_positions[codes]}, list_offsets
    )
    return {**dict(zip(block.schema.names, block.columns)), **flags}


def _select_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield units that are already flagged or come after their digest's first position.

    The input must be sorted by digest and position.
    """
    prev_digest = prev_position = None
    for batch in filter(len, batches):
        digests = batch["digest"].to_numpy()
        positions = batch["place"].to_numpy()
        same_digest = np.append(digests[0] == prev_digest, digests[1:] == digests[:-1])
        position_changed = np.append(
            positions[0] != prev_position, positions[1:] != positions[:-1]
        )
        prev_digest = digests[-1]
        prev_position = positions[-1]
        yield batch.filter(
            pc.or_(batch["is_later"], pa.array(same_digest & position_changed))
        )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping spans into a sorted array, ``later``."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end = F.greatest("end", prev_max_end)
    is_span_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    is_span_end = F.coalesce(F.lead("start").over(window_spec) > max_end, F.lit(True))
    boundary_cols = {
        "opens": F.when(is_span_start, F.col("start")),
        "closes": F.when(is_span_end, max_end),
    }
    spans = F.arrays_zip(
        *[F.sort_array(F.collect_list(name)) for name in boundary_cols]
    )
    return (
        spans_df.withColumns(boundary_cols)
        .groupBy("document")
        .agg(spans.cast(_SPANS_TYPE).alias("later"))
    )


def _find_duplicate_rows(units: DataFrame) -> DataFrame:
    """Return (document, copies, whole) for rows with the same id and text.

    ``whole`` holds the span to remove from all but one copy.
    """
    full_span = F.struct(F.min(F.array_min("start")), F.max(F.array_max("end")))
    return (
        units.filter(F.size("start") > 0)
        .groupBy("document")
        .agg(
            F.count("*").alias("copies"),
            F.array(full_span).cast(_SPANS_TYPE).alias("whole"),
        )
        .filter(F.col("copies") > 1)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))

    def concat_segments(utf32_bytes: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        return F.array_join(F.zip_with(starts, ends, decode_segment), "")

    # Slice fixed-width UTF-32 to avoid rescanning the string from the start for every segment.
    cleaned_text = F.transform(
        F.array(F.encode(F.make_valid_utf8(text), "UTF-32")), concat_segments
    )[0]
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(text)
