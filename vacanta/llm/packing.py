"""Pack document pieces into sequences using bulk-synchronous best-fit bin packing.

Pieces are range-sorted by length, and gaps (the free space at the end of each sequence) by size,
giving each a rank among those of equal size. Each iteration scans pieces from longest to shortest
to find the smallest gap that fits each one. Pieces competing for the same gaps are assigned by
rank in a single join. The gaps are then updated, and pieces whose best-fit gap was just modified
are retried in the next iteration.

Both sorted tables have at most ``capacity`` distinct sizes. Partitions therefore only report
counts per size, and the scan matches whole rank ranges regardless of their row count. A gap that
is consumed in an iteration shrinks by at least half, so few iterations are needed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.llm.prefix_sums import with_prefix_sum
from vacanta.llm.texts import SMALL_ARROW_BATCH_SETTINGS
from vacanta.scratch import ScratchSpace, materialize
from vacanta.session import overridden


class _GapGroup(NamedTuple):
    """Gaps of equal ``size`` with consecutive ranks. Gaps created this iteration are unranked."""

    size: int
    first_rank: int | None
    number: int


class _Assignment(NamedTuple):
    """Assignment of the next ``pieces`` of one ``length`` to consecutive gaps, ``per_gap`` each."""

    length: int
    pieces: int
    gap_size: int
    first_gap: int
    per_gap: int
    first_offset: int


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Every row, including duplicates, is
    placed exactly once, and the result does not depend on partitioning. Existing ``sequence_id``
    and ``offset`` columns are overwritten; all others are preserved. Raises ``ValueError`` if a
    length is null or out of range.
    """
    input_df = pieces.drop("sequence_id", "offset")
    with ScratchSpace() as scratch:
        with overridden(pieces.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            rows_df = scratch.table(
                input_df.select(F.struct("*").alias("row"), "length"), "pieces"
            )
        pending = _count_by_size(rows_df, "length", capacity)
        sort_keys = [F.xxhash64(F.to_json("row")), F.to_json("row")]
        ranked_df = scratch.replace(
            rows_df,
            with_prefix_sum(rows_df, "length", sort_keys, F.lit(1), "rank"),
            "pieces",
        )
        placeholder_cols = [
            F.lit(0).cast("long").alias(name) for name in ("sequence_id", "offset")
        ]
        placed_df = ranked_df.select("row", "length", *placeholder_cols).limit(0)
        gaps_df = scratch.table(_get_remaining_gaps(placed_df, capacity), "gaps")
        next_rank, num_sequences = Counter(), 0
        while pending:
            plan = []
            for match in _match_pieces_to_gaps(
                dict(pending), _count_by_size(gaps_df, "size", capacity), capacity
            ):
                plan.append({**match._asdict(), "first_rank": next_rank[match.length]})
                next_rank[match.length] += match.pieces
                pending -= Counter({match.length: match.pieces})
            batch_df = scratch.table(
                _place_pieces(ranked_df, gaps_df, plan, num_sequences), "placed"
            )
            placed_df = placed_df.unionByName(batch_df)
            num_sequences += _count_new_sequences(plan, capacity)
            if pending:
                all_gaps_df = gaps_df.unionByName(
                    _get_remaining_gaps(batch_df, capacity)
                )
                min_gaps_df = all_gaps_df.groupBy("sequence_id").agg(
                    F.min("size").alias("size")
                )
                gaps_df = scratch.replace(
                    gaps_df, min_gaps_df.filter(F.col("size") >= min(pending)), "gaps"
                )
        return materialize(
            placed_df.select("row.*", "sequence_id", "offset"), "packing"
        )


def packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Build training sequences (sequence_id, token_ids, pieces) from ``tokenize_and_split`` output.

    The ``pieces`` column lists the offset, length, doc_id and start of each piece in a sequence.
    Packing uses only the lengths; token ids are joined back afterwards.
    """
    with overridden(pieces.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        row_id = F.monotonically_increasing_id()
        indexed_df = materialize(pieces.withColumn("number", row_id), "tokens")
    placements_df = pack(indexed_df.select("number", "length"), capacity).drop("length")
    piece_struct = F.struct("offset", "length", "doc_id", "start", "token_ids")
    sequences_df = (
        indexed_df.select("number", "length", "doc_id", "start", "token_ids")
        .join(placements_df, "number")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("parts"))
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.transform("parts", lambda part: part.dropFields("token_ids")).alias("pieces"),
    )


def _count_by_size(df: DataFrame, size_col: str, capacity: int) -> Counter:
    valid_size = F.when(F.col(size_col).between(1, capacity), F.col(size_col))
    counts = Counter(dict(df.groupBy(valid_size).count().collect()))
    if None in counts:
        raise ValueError(f"{counts[None]} rows have no {size_col} from 1 to {capacity}")
    return counts


def _match_pieces_to_gaps(
    pieces: Mapping[int, int], gaps: Mapping[int, int], capacity: int
) -> Iterator[_Assignment]:
    """Yield the best-fit assignments for one iteration, given piece and gap counts by size."""
    gaps_by_space = defaultdict(
        list, {size: [_GapGroup(size, 0, count)] for size, count in gaps.items()}
    )
    gaps_by_space[capacity].append(_GapGroup(capacity, 0, sum(pieces.values())))
    for length, num_pending in sorted(pieces.items(), reverse=True):
        while num_pending:
            space = next(
                space for space in range(length, capacity + 1) if gaps_by_space[space]
            )
            size, rank, num_gaps = gaps_by_space[space].pop(0)
            per_gap = space // length
            num_assigned = min(num_pending, num_gaps * per_gap)
            num_pending -= num_assigned
            if rank is not None:
                yield _Assignment(
                    length, num_assigned, size, rank, per_gap, capacity - space
                )

            num_filled, remainder = divmod(num_assigned, per_gap)
            num_used = num_filled + bool(remainder)
            if num_filled:
                gaps_by_space[space % length].append(
                    _GapGroup(space % length, None, num_filled)
                )
            if remainder:
                # The last, partially filled gap stays available to shorter pieces this iteration.
                last_rank = None if rank is None else rank + num_filled
                gaps_by_space[space - remainder * length].insert(
                    0, _GapGroup(size, last_rank, 1)
                )
            if num_used < num_gaps:
                next_rank = None if rank is None else rank + num_used
                gaps_by_space[space].insert(
                    0, _GapGroup(size, next_rank, num_gaps - num_used)
                )


def _place_pieces(
    pieces: DataFrame, gaps_df: DataFrame, plan: list[dict], num_sequences: int
) -> DataFrame:
    """Assign a sequence and offset to each planned piece. A full-size gap starts a new sequence."""
    # Each assignment exhausts a group of pieces or gaps, so the plan has O(capacity) rows.
    plan_df = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan))
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    matched_df = (
        pieces.join(plan_df, "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("pieces")))
        .select(
            "row",
            "length",
            F.col("gap_size").alias("size"),
            (
                F.col("first_gap")
                + F.call_function("div", relative_rank, F.col("per_gap"))
            ).alias("gap"),
            (
                F.col("first_offset")
                + relative_rank % F.col("per_gap") * F.col("length")
            ).alias("offset"),
        )
    )
    ranked_gaps_df = with_prefix_sum(
        gaps_df, "size", [F.xxhash64("sequence_id")], F.lit(1), "gap"
    )
    sequence_id = F.coalesce("sequence_id", F.col("gap") + num_sequences)
    return matched_df.join(ranked_gaps_df, ["size", "gap"], "left").select(
        "row", "length", sequence_id.alias("sequence_id"), "offset"
    )


def _count_new_sequences(plan: list[dict], capacity: int) -> int:
    new_sequence_matches = (
        m for m in plan if m["gap_size"] == capacity and m["first_offset"] == 0
    )
    return sum(
        -(-match["pieces"] // match["per_gap"]) for match in new_sequence_matches
    )


def _get_remaining_gaps(placed_df: DataFrame, capacity: int) -> DataFrame:
    free_space = capacity - F.col("offset") - F.col("length")
    return placed_df.select("sequence_id", free_space.alias("size"))
