"""Byte- and word-level text utilities for Spark columns and Arrow arrays.

Tasks process each batch in chunks of about 1 MB to bound memory usage. Texts are never split
across chunks: a text that exceeds the chunk size gets a chunk of its own.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1024**2
CHUNK_ROWS = 1024

# Batches can reach 64 MB by default, and several copies of each are held off-heap and in Python.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)
}

Columns = Mapping[str, Any]

# The multipliers of the SplitMix64 generator.
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The base of the rolling hash over words, and its inverse modulo 2^64.
_POLYNOMIAL_HASH_BASES = np.uint64(0x9E3779B97F4A7C15), np.uint64(
    pow(0x9E3779B97F4A7C15, -1, 2**64)
)


def sanitize_text(text_col: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit(""))).alias("text")


def word_count(text_col: Column | str = "text") -> Column:
    return F.regexp_count(sanitize_text(text_col), F.lit(WORD_PATTERN)).cast("long")


def pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(F.struct("*").alias("row"))


def apply_text_udf(
    func: Callable[[pa.Array], Columns],
    schema: str,
    text_col: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column.

    ``func`` receives a chunk of texts and must return one value per text for each schema field.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk_slice])
            for chunk_slice in _iter_chunk_slices(texts, max_bytes)
        )
        batches = [_to_record_batch(columns, arrow_schema) for columns in results]
        _release_memory()
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Marked nondeterministic only to stop the optimizer re-evaluating it in each filter on its result.
    return F.arrow_udf(apply, spark_schema).asNondeterministic()(
        sanitize_text(text_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to any number of output rows. Requires a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, max_bytes)), schema
    )


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks based on the size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk_slice]
            for chunk_slice in _iter_chunk_slices(batch["text"], max_bytes)
        )


def _iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    max_rows = CHUNK_ROWS * max(1, max_bytes // CHUNK_BYTES)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def _release_memory() -> None:
    """Return freed memory to the OS. A reused worker would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data`` and ``offsets``. Inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        keys = (keys ^ (keys >> np.uint64(shift))) * multiplier
    return keys ^ (keys >> np.uint64(31))


class TokenizedChunk(NamedTuple):
    """The dictionary-encoded words of a chunk, with the word offsets that delimit each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` per text, given one value for each word occurrence."""
        return np.bincount(
            offsets_to_parent_indices(self.bounds), word_values, len(self.bounds) - 1
        )

    def run_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of the words in each [start, stop) range."""
        powers, inverses = (
            np.cumprod(np.full(len(self.codes), base))
            for base in _POLYNOMIAL_HASH_BASES
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            hash_strings(self.vocabulary)[self.codes] * powers, out=prefix_sums[1:]
        )
        return mix_hashes((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every sliding window of ``width`` words in each text.

        A shorter text produces a single window of all its words. A text with no words produces none.
        """
        positions = np.arange(len(self.codes))
        stops = positions + np.repeat(np.minimum(self.counts, width), self.counts)
        starts = positions[stops <= np.repeat(self.bounds[1:], self.counts)]
        return starts, self.run_hashes(starts, stops[starts])


def split_words(texts: pa.Array) -> TokenizedChunk:
    """Tokenize each text on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        words = words.filter(~is_empty)
        offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
    encoded = words.dictionary_encode()
    return TokenizedChunk(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing sentence punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, ".,;:!?\"'()«»„“”‘’¿¡…"))


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    key_col: str,
    held: int = 2**21,
) -> DataFrame:
    """Return (``key_col``, count) for the 64-bit keys that ``extract_keys`` finds in each text chunk.

    Each task pre-aggregates counts before the shuffle, flushing once it has buffered ``held`` entries.
    """

    def merge_counts(tables: list[pa.Table]) -> Columns:
        grouped = pa.concat_tables(tables).group_by(key_col, use_threads=False)
        keys, counts = grouped.aggregate([("count", "sum")]).columns
        return {key_col: keys.combine_chunks(), "count": counts.combine_chunks()}

    def count_partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tables = []
        for chunk in chunks(batches, 4 * CHUNK_BYTES):
            keys, counts = np.unique_counts(extract_keys(chunk["text"]))
            tables.append(pa.table({key_col: keys.view(np.int64), "count": counts}))
            if sum(map(len, tables)) >= held:
                yield merge_counts(tables)
                tables = []
        if tables:
            yield merge_counts(tables)

    partial_counts = map_partitions(
        texts.select(sanitize_text()),
        count_partition_keys,
        f"{key_col} long, count long",
    )
    return partial_counts.groupBy(key_col).agg(F.sum("count").alias("count"))
