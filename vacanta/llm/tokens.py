"""Tokenize documents with a ``tokenizers`` file and split them into pieces of token ids."""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vacanta.llm.texts import (
    Columns,
    lengths_to_offsets,
    from_utf8_buffers,
    chunks,
    map_partitions,
    offsets_to_parent_indices,
    to_utf8_buffers,
    sanitize_text,
)

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_WORD_CACHE_BYTES = 8 * 1024**2

# Byte-level vocabularies map these bytes to U+0100 onwards and all other bytes to themselves.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))

# A run of Latin, Greek or Cyrillic letters, which pre-tokenizes as one word in any Unicode version.
_PLAIN_WORD_PATTERN = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, token_ids). When a document is split, its first piece
    holds the remainder and the rest are full. ``token_ids`` holds little-endian unsigned 32-bit
    ids. A null or empty text yields one piece containing only ``end_id``. Every row is treated as
    a document, even if its id is null or duplicated.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = ChunkEncoder(tokenizer_json.value)
        for chunk in chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            row = offsets_to_parent_indices(piece_offsets)
            piece = np.arange(len(row)) - piece_offsets[row]
            end = (doc_lengths[row] - 1) % capacity + 1 + piece * capacity
            length = np.minimum(end, capacity)
            yield {
                "doc_id": chunk["doc_id"].take(row),
                "piece": piece,
                "start": end - length,
                "length": length,
                "token_ids": from_utf8_buffers(
                    ids, ids.itemsize * lengths_to_offsets(length)
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_partitions(texts, tokenize_partition, schema)


class ChunkEncoder:
    """Encoder that returns the same ids as ``Tokenizer.encode`` but caches them per word.

    Word-level caching requires that no token spans a word boundary, as in byte-level BPE. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._splits_at_words = _splits_at_words(config)
        self._reserved = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, offsets = to_utf8_buffers(texts)
        boundaries = np.unique(offsets)
        if self._splits_at_words:
            boundaries = _find_word_boundaries(data, offsets, self._reserved)
        segments = (
            from_utf8_buffers(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        token_ids = self._recalled_or_encoded(segments.dictionary).take(
            segments.indices
        )
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return token_ids.flatten().to_numpy(), token_offsets

    def _recalled_or_encoded(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding and caching any cache misses."""
        # Look up the cache in the segments so that only the chunk's segments need a hash table.
        segment_indices = pc.index_in(self._seen, value_set=segments)
        hit_indices = segment_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        uncached = segments.take(miss_indices)
        encoded = self._of_segments(uncached)
        ids = pa.concat_arrays(
            [*self._ids.filter(segment_indices.is_valid()).chunks, encoded]
        )
        if len(uncached):
            self._seen = pa.chunked_array([*self._seen.chunks, uncached])
            self._ids = pa.chunked_array([*self._ids.chunks, encoded])
        if self._seen.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _forget(self) -> None:
        self._seen = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], _TOKEN_IDS_TYPE)

    def _of_segments(self, segments: pa.Array) -> pa.Array:
        is_plain = (
            np.array(pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN))
            & self._splits_at_words
        )
        other_segments = segments.filter(~is_plain)
        plain_words = segments.filter(is_plain)
        ids = pa.concat_arrays(
            [self._of_texts(other_segments), self._of_words(plain_words)]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words with the tokenizer's model directly; they need no pre-tokenization."""
        data, offsets = to_utf8_buffers(words)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        token_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            for token in tokenize(byte_level_text[start:end]):
                ids.append(token.id)
            token_offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            token_offsets, pa.array(ids, _TOKEN_IDS_TYPE.value_type)
        )


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].isalpha()
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, reserved: bytes
) -> np.ndarray:
    """Return byte offsets that no byte-level token can span, regardless of the surrounding text.

    Within a text, all fall between ASCII characters: before a space adjacent to a visible
    character, on both sides of a newline that precedes one, and after a run of letters unless a
    ``reserved`` character follows.
    """

    def byte_mask(byte_values: Iterable[int]) -> np.ndarray:
        table = np.isin(np.arange(256), list(byte_values)).tobytes()
        return np.frombuffer(text.translate(table), bool)

    text = data.tobytes()
    letters = ascii_letters.encode()
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    before_visible = is_visible[1:] & ~is_boundary[1:-1]
    is_line_break = (data[:-1] == ord("\n")) & before_visible
    is_boundary[:-2] |= is_space[:-1] & before_visible | is_line_break
    is_word_end = (
        byte_mask(letters)[:-1] & byte_mask({*range(0x80)} - {*letters, *reserved})[1:]
    )
    is_boundary[1:-1] |= is_space[1:] & is_visible[:-1] | is_line_break | is_word_end
    return np.flatnonzero(is_boundary)
