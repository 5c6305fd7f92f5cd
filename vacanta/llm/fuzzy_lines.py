"""Remove exact and near-duplicate lines across a corpus, without Python UDFs.

Two lines are near-duplicates if the Jaccard similarity of their character shingles reaches a
threshold. MinHash LSH buckets the candidate pairs, every edge is verified on the shingle sets, and
each connected component keeps its earliest occurrence.

A bucket is never expanded into all its pairs. Its lines are first compared with one pivot, which
connects most of each duplicate cluster. Only the lines left outside the bucket's largest component
are then compared with the others, so no edge that would change a component is missed.

Lines and shingles are identified by 64-bit hashes. Characters are UTF-16 code units.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import or_
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.llm.rows import join_document_decisions, with_document_key
from vacanta.operators.components import find_connected_components
from vacanta.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_for_join,
)
from vacanta.scratch import ScratchSpace
from vacanta.session import overridden

_TRIM_CHARS = " \t\r\f\v"

# The JVM does not JIT-compile methods above this size, so have Spark split them.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# collect_list buffers cannot spill, so keep the input partitions of those tasks small.
_SMALL_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": str(2**16)}
_SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**17),
}

# Parquet would build a dictionary for each high-cardinality hash column and then discard it.
_NO_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}

# Shingles hashed per exploded row; must be a power of two. Each bin that a row hits reads them all.
_STRIDE = 8

# Sentinel for a bin without shingles, greater than any hash. With nulls the JVM would take half a
# minute to JIT-compile each phase of the aggregation, delaying compilation of other hot code.
_EMPTY_BIN = 2**31

# Number of donor bins to try for an empty signature bin before scanning all filled bins.
_DENSIFICATION_DONORS = 8

# Approximate number of buckets per shuffled list, and of lists sorted per task.
_BUCKETS_PER_LIST = 2**16
_LISTS_PER_TASK = 16

# Sample one in this many lines to detect hot buckets, which would make a list too large.
_LINES_PER_PROBE = 256

# Size, in 64-bit words, of the parity sketch of a line's changed shingles.
_PARITY_WORDS = 16

# Up to this bucket size, the choice of pivot has little effect on cost.
_SMALL_BUCKET_LINES = 32

# Large buckets are salted into parts of this many lines to spread the join across tasks.
_LINES_PER_PART = 1024


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate lines.

    A pair of similarity s shares a band with probability 1 - (1 - s^rows)^bands: by default 99.98%
    at the threshold. Lines of a dozen characters reach 99.8%, as two shingles can share a bin.
    """

    shingle: int = 8
    threshold: float = 0.8
    bands: int = 16
    rows: int = 4


def remove_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and list their zero-based numbers in ``removed_lines``.

    Lines are split on "\\n" and trimmed for comparison. Blank lines are always kept, and a null
    text stays null. A line shorter than a shingle matches only its exact duplicates. The earliest
    occurrence is chosen by doc_id (nulls first), then text hash, then line number; among rows with
    the same id and text, exactly one counts as earliest. All rows and other columns are preserved,
    except that an existing ``removed_lines`` column is overwritten.
    """
    rows = with_document_key(docs)
    lines = _explode_lines(rows)
    with ScratchSpace() as scratch, overridden(docs.sparkSession, _NO_DICTIONARY_CONF):
        with overridden(docs.sparkSession, _CODEGEN_CONF | _SMALL_FILES_CONF):
            signatures = scratch.table(
                _compute_band_columns(lines, similarity), "signatures"
            )
        members = _find_shared_buckets(signatures, scratch)
        occurrences = _find_occurrences(lines, signatures, members, scratch)
        scratch.free(signatures)
        texts = (
            occurrences.filter(F.isnotnull("content"))
            .select("line", "content")
            .distinct()
        )
        groups = _cluster_similar_lines(
            members, scratch.table(texts, "lines"), similarity, scratch
        )
        removals = materialize_for_join(
            _find_lines_to_remove(occurrences, groups), "removals"
        )

    removed = F.when(F.col("is_first_copy"), F.col("later")).otherwise(
        F.col("repeated")
    )
    annotated = join_document_decisions(rows, removals).select(
        "row", F.coalesce(removed, F.array().cast("array<int>")).alias("removed")
    )
    text = _drop_lines(F.col("row.text"), F.col("removed"))
    result = (
        F.col("row")
        .withField("text", text)
        .withField("removed_lines", F.col("removed"))
    )
    return annotated.select(result.alias("row")).select("row.*")


def _explode_lines(rows: DataFrame) -> DataFrame:
    """Return (document, number, content, line) per non-blank line; ``line`` is the content hash."""
    exploded = rows.select(
        "document", F.posexplode(F.split("row.text", "\n")).alias("number", "raw")
    )
    raw = F.col("raw")
    # Trimming scans the whole line, so only trim lines that need it.
    is_padded = reduce(
        or_, [raw.startswith(char) | raw.endswith(char) for char in _TRIM_CHARS]
    )
    content = F.when(is_padded, F.btrim(raw, F.lit(_TRIM_CHARS))).otherwise(raw)
    trimmed = exploded.select("document", "number", content.alias("content"))
    return trimmed.filter(F.col("content") != "").withColumn(
        "line", F.xxhash64("content")
    )


def _encode_utf16(content_col: str) -> Column:
    # A fixed-width encoding allows random access, whereas a string is scanned from the start.
    return F.encode(content_col, "UTF-16LE")


def _last_shingle_start(utf16_col: str, shingle_size: int) -> Column:
    return F.greatest(F.length(utf16_col) - 2 * shingle_size + 1, F.lit(1))


def _compute_signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return (line, copies, buckets) for each distinct line, with one bucket hash per band.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once, and the
    signature holds the minimum hash in each of several equal bins. Short lines leave empty bins,
    which are densified from a per-bin sequence of donors (Shrivastava, 2017). If the donors are
    also empty, the bin takes its own MinHash of the filled bins, to avoid correlated band misses.
    """
    bins = range(similarity.bands * similarity.rows)
    bin_bits = bins[-1].bit_length()

    def hash_shingle(offset: int) -> Column:
        start = F.least(F.col("start").bitwiseOR(2 * offset), "last")
        shingle_hash = F.hash(F.substring("units", start, 2 * similarity.shingle))
        return F.shiftleft(F.shiftrightunsigned(shingle_hash, 1).cast("long"), bin_bits)

    # Each hash holds its bin index above the low 31 bits.
    hashes = {f"shingle_{offset}": hash_shingle(offset) for offset in range(_STRIDE)}
    shingles = (
        lines.select("line", _encode_utf16("content").alias("units"))
        .withColumn("last", _last_shingle_start("units", similarity.shingle))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), "last", F.lit(2 * _STRIDE)))
        )
        .withColumns(hashes)
    )

    # A row has far fewer shingles than there are bins, so a bitmask marks the bins to update.
    # The first row of a line sets every bit, so that no bin aggregates to null.
    def build_hit_mask(word: int) -> Column:
        indices = [f"int(shiftright({name}, 31))" for name in hashes]
        bits = [
            "1L" if len(bins) <= 64 else f"bigint({idx} div 64 = {word})"
            for idx in indices
        ]
        mask = " | ".join(f"shiftleft({bit}, {idx})" for bit, idx in zip(bits, indices))
        return F.expr(f"if(start = 1, -1L, {mask})")

    def aggregate_bin_min(bin_idx: int) -> Column:
        # The XOR moves the bin index to the low bits of this bin's hashes. Hashes from other bins
        # end up at or above _EMPTY_BIN.
        rotated = ", ".join(f"{name} ^ {bin_idx << 31 | bin_idx}L" for name in hashes)
        is_hit = f"(hits_{bin_idx // 64} & shiftleft(1L, {bin_idx})) != 0"
        return F.expr(f"min(least({_EMPTY_BIN}, {rotated})) FILTER (WHERE {is_hit})")

    minima = F.array(*map(aggregate_bin_min, bins)).alias("minima")
    binned = (
        shingles.withColumns(
            {f"hits_{idx // 64}": build_hit_mask(idx // 64) for idx in bins[::64]}
        )
        .groupBy("line")
        .agg(F.expr("count(*) FILTER (WHERE start = 1)").alias("copies"), minima)
        .withColumn("filled", F.array_remove("minima", _EMPTY_BIN))
    )

    # Every task reruns codegen for this step, so use a single expression for all bins.
    donors = zip(
        *[Random(bin_idx).choices(bins, k=_DENSIFICATION_DONORS) for bin_idx in bins]
    )
    sources = [
        "own",
        *[f"minima[array({', '.join(map(str, attempt))})[bin]]" for attempt in donors],
    ]
    branches = " ".join(
        f"WHEN {source} < {_EMPTY_BIN} THEN {source}" for source in sources
    )
    unrotated = (
        f"int(shiftright(shiftleft(other, 31) | other, {bin_bits}) & {_EMPTY_BIN - 1})"
    )
    value = f"CASE {branches} ELSE array_min(transform(filled, other -> hash({unrotated}, bin))) END"
    dense = binned.withColumn(
        "signature", F.expr(f"transform(minima, (own, bin) -> {value})")
    )

    minhashes = [F.get("signature", bin_idx) for bin_idx in bins]
    bands = range(similarity.bands)
    buckets = [
        F.xxhash64(F.lit(band), *minhashes[band :: len(bands)]) for band in bands
    ]
    return dense.select("line", "copies", F.array(*buckets).alias("buckets"))


def _compute_band_columns(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return (line, copies) and one column per band, which is faster in Parquet than an array."""
    band_cols = {
        f"band_{band}": F.col("buckets")[band] for band in range(similarity.bands)
    }
    return _compute_signatures(lines, similarity).withColumns(band_cols).drop("buckets")


def _find_shared_buckets(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (bucket, line, copies) for buckets that contain more than one line.

    Hot buckets are found by sampling and all others are checked exactly, so none is missed.
    """
    band_cols = signatures.drop("line", "copies").columns
    entries = signatures.select(
        F.explode(F.array(*band_cols)).alias("bucket"), "line", "copies"
    )
    sample_counts = (
        entries.filter(F.col("line") % _LINES_PER_PROBE == 0).groupBy("bucket").count()
    )
    hot_buckets = scratch.table(
        sample_counts.filter(F.col("count") > 1).select("bucket"), "crowds"
    )
    remaining = entries.join(broadcast_if_small(hot_buckets), "bucket", "left_anti")

    spark = signatures.sparkSession
    min_tasks = ceil(
        signatures.count() * len(band_cols) / (_BUCKETS_PER_LIST * _LISTS_PER_TASK)
    )
    num_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
    with overridden(
        spark, _SMALL_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": str(num_tasks)}
    ):
        duplicate_buckets = _find_duplicate_buckets(
            remaining, num_tasks * _LISTS_PER_TASK
        )
        shared = scratch.table(hot_buckets.union(duplicate_buckets), "buckets")
    return scratch.table(
        entries.join(broadcast_if_small(shared), "bucket", "left_semi"), "members"
    )


def _find_duplicate_buckets(entries: DataFrame, num_lists: int) -> DataFrame:
    """Return the buckets that occur more than once.

    Most buckets are unique, so a grouped count would shuffle one row per entry.
    """
    sorted_lists = entries.groupBy(F.pmod("bucket", F.lit(num_lists))).agg(
        F.sort_array(F.collect_list("bucket")).alias("bucket")
    )
    following = F.slice("bucket", 2, F.size("bucket")).alias("following")
    adjacent_pairs = sorted_lists.select(F.inline(F.arrays_zip("bucket", following)))
    return (
        adjacent_pairs.filter(F.col("bucket") == F.col("following"))
        .select("bucket")
        .distinct()
    )


def _find_occurrences(
    lines: DataFrame, signatures: DataFrame, members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the positions of exact duplicates and LSH candidates, with content for candidates."""
    duplicates = signatures.filter(F.col("copies") > 1).select(
        "line", F.lit(False).alias("is_candidate")
    )
    target_lines = (
        duplicates.union(members.select("line", F.lit(True)))
        .groupBy("line")
        .agg(F.max("is_candidate").alias("is_candidate"))
    )
    matched = lines.join(
        broadcast_if_small(scratch.table(target_lines, "wanted")), "line"
    )
    content = F.when(F.col("is_candidate"), F.col("content")).alias("content")
    return scratch.table(
        matched.select("document", "number", "line", content), "occurrences"
    )


def _cluster_similar_lines(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (line, group) for ``members``, grouped by connected component of verified edges."""
    with_pivots = lookup_join(members, _select_pivots(members), ["bucket"], "inner")
    non_pivots = scratch.table(
        with_pivots.filter(F.col("line") != F.col("pivot")), "others"
    )
    comparisons = scratch.table(
        _compare_with_pivots(non_pivots, texts, similarity), "comparisons"
    )
    edges = comparisons.filter("is_near").select(
        F.col("line").alias("a"), F.col("pivot").alias("b")
    )
    singletons = texts.select("line", F.col("line").alias("group"))
    groups = scratch.table(_merge_groups(singletons, edges), "groups")
    return _merge_groups(
        groups,
        _find_cross_group_links(non_pivots, groups, comparisons, similarity, scratch),
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Return (pivot, lines, bucket) per bucket, deduplicating small buckets with the same lines."""

    def pick_pivot(*tiebreak_cols: str) -> Column:
        # Variants are usually more similar to the most frequent line than to each other.
        return F.max_by("line", F.col("copies") + F.xxhash64(*tiebreak_cols) / 2.0**64)

    # Small buckets break ties the same way, so they share pivots and reuse comparisons. Large
    # buckets benefit more from different pivots.
    is_small = F.count("*") <= _SMALL_BUCKET_LINES
    bucket_stats = members.groupBy("bucket").agg(
        F.when(is_small, pick_pivot("line"))
        .otherwise(pick_pivot("bucket", "line"))
        .alias("pivot"),
        F.when(is_small, F.bit_xor("line")).otherwise(F.col("bucket")).alias("company"),
        F.count("*").alias("lines"),
    )
    identical_buckets = bucket_stats.groupBy("company", "pivot", "lines")
    return identical_buckets.agg(F.min("bucket").alias("bucket")).drop("company")


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    components = find_connected_components(edges).toDF("group", "component")
    return lookup_join(groups, components, ["group"]).select(
        "line", F.coalesce("component", "group").alias("group")
    )


def _compare_with_pivots(
    non_pivots: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compare each line with its pivot and return (line, pivot, is_near, size, changes).

    ``changes`` is the symmetric difference of the two shingle sets.
    """
    pairs = non_pivots.groupBy("line", "pivot").agg(
        (F.max("lines") > 2).alias("has_company")
    )
    for side in ("line", "pivot"):
        pairs = lookup_join(pairs, texts.toDF(side, f"{side}_content"), [side])
    encoded = pairs.withColumns(
        {"a": _encode_utf16("line_content"), "b": _encode_utf16("pivot_content")}
    )
    shingle_sets = encoded.withColumns(
        {
            "a": F.array_distinct(_shingles("a", similarity.shingle)),
            "b": _shingles("b", similarity.shingle),
        }
    )
    diffs = shingle_sets.withColumns(
        {
            "size": F.size("a"),
            "added": F.array_except("a", "b"),
            "lost": F.array_except("b", "a"),
        }
    )
    intersection_size = F.col("size") - F.size("added")
    union_size = F.col("size") + F.size("lost")
    return diffs.select(
        "line",
        "pivot",
        (intersection_size / union_size >= similarity.threshold).alias("is_near"),
        "size",
        F.when(F.col("has_company"), F.concat("added", "lost")).alias("changes"),
    )


def _shingles(utf16_col: str, shingle_size: int) -> Column:
    # Each access to a binary column copies it, so slice shingles from short blocks of the line.
    block_size = 32
    last_start = _last_shingle_start(utf16_col, shingle_size)
    blocks = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(2 * block_size)),
        lambda start: F.substring(utf16_col, start, 2 * (block_size + shingle_size)),
    )
    hashes = F.transform(
        blocks,
        lambda block: F.array(
            *[
                F.xxhash64(F.substring(block, 2 * i + 1, 2 * shingle_size))
                for i in range(block_size)
            ]
        ),
    )
    return F.slice(F.flatten(hashes), 1, F.shiftright(last_start + 1, 1))


def _is_near_duplicate(
    total_size: Column, diff_size: Column, similarity: LineSimilarity
) -> Column:
    """Test the Jaccard threshold given two sets' summed sizes and symmetric difference size."""
    # A join re-evaluates ``diff_size`` for each reference, so reference it only once. The epsilon
    # allows for rounding error.
    return (
        diff_size
        <= total_size * ((1 - similarity.threshold) / (1 + similarity.threshold)) + 1e-6
    )


def _find_cross_group_links(
    non_pivots: DataFrame,
    groups: DataFrame,
    comparisons: DataFrame,
    similarity: LineSimilarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges (a, b) between groups that have near-duplicate lines in the same bucket."""
    grouped = non_pivots.filter(F.col("lines") > 2).join(groups, "line")
    multi_group_buckets = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    comparison_cols = ("group", "size", "changes", "parity")
    candidates = scratch.table(
        lookup_join(grouped, multi_group_buckets, ["bucket"], "inner")
        .join(comparisons, ["line", "pivot"])
        .join(_compute_parity_sketches(comparisons), ["line", "pivot"])
        .select("bucket", "line", "lines", "largest", *comparison_cols),
        "unsettled",
    )
    num_parts = F.ceil(F.col("lines") / _LINES_PER_PART)
    minority_lines = candidates.filter(F.col("group") != F.col("largest")).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), num_parts - 1)).alias("part"),
        *[F.col(name).alias(f"own_{name}") for name in comparison_cols],
    )
    # Two lines differ on a shingle if and only if exactly one of them differs from the pivot on it.
    num_common = F.size(F.array_intersect("own_changes", "changes"))
    diff_size = F.size("own_changes") + F.size("changes") - 2 * num_common
    words = range(_PARITY_WORDS)
    lower_bound = sum(
        F.expr(f"bit_count(own_parity[{word}] ^ parity[{word}])") for word in words
    )
    total_size = F.col("own_size") + F.col("size")
    return (
        minority_lines.join(
            candidates.withColumn("part", F.pmod("line", num_parts)), ["bucket", "part"]
        )
        .filter(
            (F.col("group") == F.col("largest")) | (F.col("group") < F.col("own_group"))
        )
        .filter(
            _is_near_duplicate(total_size, lower_bound, similarity)
            & _is_near_duplicate(total_size, diff_size, similarity)
        )
        .select(F.col("own_group").alias("a"), F.col("group").alias("b"))
        .distinct()
    )


def _compute_parity_sketches(comparisons: DataFrame) -> DataFrame:
    """Return (line, pivot, parity), where each changed shingle flips one bit of the sketch.

    The Hamming distance between two sketches is a lower bound on the number of differing shingles,
    which prunes most pairs cheaply.
    """
    words = [
        F.expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0)")
        for word in range(_PARITY_WORDS)
    ]
    return (
        comparisons.select("line", "pivot", F.explode_outer("changes").alias("change"))
        .withColumn("word", F.shiftrightunsigned("change", 6) % _PARITY_WORDS)
        .withColumn("bit", F.expr("shiftleft(1L, int(change & 63))"))
        .groupBy("line", "pivot")
        .agg(F.array(*words).alias("parity"))
    )


def _find_lines_to_remove(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the line numbers to remove, as (document, copies, later, repeated).

    ``later`` applies to the first copy of a document and ``repeated`` to its duplicate rows.
    """
    positions = occurrences.select("document.*", "number", "line")
    first_occurrences = (
        lookup_join(positions, groups, ["line"])
        .groupBy(F.coalesce("group", "line"))
        .agg(
            F.min(F.struct("doc_id", "hash", F.col("number").alias("kept"))).alias(
                "place"
            )
        )
    )
    # This aggregation sorts its keys, which is faster for numeric columns than for a struct.
    per_document = (
        positions.drop("line")
        .unionByName(first_occurrences.select("place.*"), allowMissingColumns=True)
        .groupBy("doc_id", "hash")
        .agg(
            F.collect_set("number").alias("all"),
            F.collect_list("kept").alias("kept"),
            F.count("number").alias("n"),
        )
        .withColumn("later", F.array_except("all", "kept"))
    )
    copies = (F.col("n") / F.size("all")).cast("long")
    return per_document.filter((F.size("later") > 0) | (copies > 1)).select(
        F.struct("doc_id", "hash").alias("document"),
        copies.alias("copies"),
        F.sort_array("later").alias("later"),
        F.when(copies > 1, F.sort_array("all")).alias("repeated"),
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda idx: lines[idx]), "\n")

    # Binding the array to a lambda argument splits the text once, not once per remaining line.
    filtered_text = F.transform(F.array(F.split(text, "\n")), join_remaining)[0]
    return F.when(F.size(line_numbers) > 0, filtered_text).otherwise(text)
