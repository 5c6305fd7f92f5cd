"""Test tokenization against the reference tokenizer, and packing against best-fit decreasing."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from itertools import islice, pairwise, product
from multiprocessing import get_context
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import create_corpus_df, make_documents, generate_text
from tests.support import create_df, collect_dicts, collect_tuples
from vacanta.llm import queries
from vacanta.llm.packing import pack, packed_sequences
from vacanta.llm.texts import CHUNK_BYTES, map_partitions
from vacanta.llm.tokens import ChunkEncoder, tokenize_and_split

FRAGMENTS = [
    *" \t\n\r\x85\u00a0\u2003\x1c.,'1²_éя漢🐍",
    "  ",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that offsets and ids are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def working_and_kept_bytes(definition):
    """Return transient and retained Arrow bytes for encoding 40 batches of 10,000 synthetic words."""
    encoder = ChunkEncoder(definition)
    words = map("".join, product(ascii_lowercase, repeat=4))
    for _ in range(40):
        encoder.encode(pa.array([" ".join(islice(words, 10_000))]))
    pool = pa.default_memory_pool()
    return pool.max_memory() - pool.bytes_allocated(), pool.bytes_allocated()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    definition = (tokenizer_dir / request.param).read_text("utf-8")
    return ChunkEncoder(definition), Tokenizer.from_str(definition)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_chunk_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_chunk_encoder_does_not_copy_word_cache(tokenizer_dir):
    definition = (tokenizer_dir / queries.TOKENIZER_FILE).read_text("utf-8")
    # Arrow's peak memory counter cannot be reset, so measure it in a new process.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        transient_bytes, retained_bytes = executor.submit(
            working_and_kept_bytes, definition
        ).result()
    assert transient_bytes < retained_bytes / 2


@pytest.mark.parametrize("packer", [pack, packed_sequences])
def test_splits_texts_in_small_batches_and_preserves_session_config(spark, packer):
    def make_pieces(batches):
        for batch in batches:
            assert batch.nbytes < 5 * CHUNK_BYTES
            yield {
                "doc_id": [0],
                "start": [0],
                "length": [len(batch)],
                "token_ids": [b""],
            }

    texts_df = spark.range(120, numPartitions=1).select(
        F.lpad("id", 100_000, "x").alias("text")
    )
    pieces_df = map_partitions(
        texts_df, make_pieces, "doc_id long, start long, length long, token_ids binary"
    )
    original_conf = spark.conf.getAll
    assert packer(pieces_df, 120).select("sequence_id").distinct().count() == 1
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("shortest", "longest"), [(1, 100), (1, 12), (26, 55)])
def test_pack_uses_no_more_sequences_than_best_fit_decreasing(spark, shortest, longest):
    rng = Random(longest)
    rows = [(i % 900, rng.randint(shortest, longest), "mine") for i in range(1000)]
    packed_df = pack(
        create_df(spark, rows, "rank", "length", "size").repartition(3), 100
    )
    sizes = sequence_sizes(packed_df)
    assert max(sizes) <= 100 and len(sizes) <= count_best_fit_bins(
        [row[1] for row in rows], 100
    )
    assert collect_tuples(packed_df, "rank", "length", "size") == sorted(rows)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(create_df(spark, [(5,), (length,)], "length"), 10)


def test_texts_round_trip_through_packed_sequences(spark, tokenizer_dir):
    rng = Random(1)
    tokenizer_path = str(tokenizer_dir / queries.TOKENIZER_FILE)
    texts = [generate_text(rng, rng.randrange(30), "east") for _ in range(20)]
    pieces_df = tokenize_and_split(
        create_corpus_df(spark, make_documents(texts)),
        tokenizer_path,
        capacity=64,
        end_id=50256,
    )

    pieces_by_doc = defaultdict(dict)
    for sequence in collect_dicts(packed_sequences(pieces_df, 64)):
        token_ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]][piece["start"]] = token_ids[
                piece["offset"] :
            ][: piece["length"]]
    encoded_docs = [
        sum(map(doc_pieces.get, sorted(doc_pieces)), [])
        for _, doc_pieces in sorted(pieces_by_doc.items())
    ]
    assert Tokenizer.from_file(tokenizer_path).decode_batch(encoded_docs) == texts


def test_splits_edge_case_documents_at_expected_boundaries(
    spark, odd_rows, odd_corpus_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    expected = []
    for row in odd_rows:
        encoded = tokenizer.encode(row["text"] or "", add_special_tokens=False)
        token_ids = np.array([*encoded.ids, 2], "<u4")
        boundaries = [0, *sorted(range(len(token_ids), 0, -1024))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    crc32(token_ids[start:end]),
                )
            )

    packed_df = queries.packed_pieces(spark, odd_corpus_dir)
    assert Counter(collect_tuples(packed_df, *packed_df.columns[:5])) == Counter(
        expected
    )
    assert max(sequence_sizes(packed_df)) == 1024
