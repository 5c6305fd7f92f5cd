"""Mix sources to target weights.

Each source's word budget is split into full epochs and a remainder. Its documents are ordered by
hash, and the partial epoch is cut off where the cumulative word count reaches the remainder.
The plan has one row per source, so applying it does not shuffle any text.

A null text has zero words, and a null source is treated as a separate source. Every row counts as
a document, regardless of its id. Rows with the same id, text and source tie in the ordering; if
the cutoff falls on them, the remaining words are split evenly among them, rounded down. Otherwise
a source contributes exactly its rounded target.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.llm.prefix_sums import with_row_index, with_prefix_sum
from vacanta.llm.texts import WORD_PATTERN, pack_row_struct, word_count
from vacanta.operators.joins import lookup_join, materialize_for_join
from vacanta.scratch import ScratchSpace, materialize

Weights = Callable[[DataFrame], DataFrame]


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin from ``cycle`` to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        indexed_df = with_row_index(
            sources_df, [F.asc_nulls_last("source")], "position"
        )
        index = (F.col("position") % len(cycle)).cast("int")
        return indexed_df.withColumn(
            "weight", F.lit(list(map(float, cycle)))[index]
        ).drop("position")

    return assign_weights


def stated_weights(weights: DataFrame) -> Weights:
    """Look up weights in a table with one (source, weight) row per source, defaulting to 0."""
    lookup_df = weights.select("source", F.col("weight").cast("double"))
    return lambda sources_df: lookup_join(sources_df, lookup_df, ["source"]).fillna(
        0.0, "weight"
    )


class Mixture:
    """Sampling plan that mixes ``docs_df`` (doc_id, text, source) according to ``weights``.

    The total budget is ``volume`` times the corpus word count. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. The result
    is deterministic for a given ``seed``, regardless of partitioning. An empty corpus produces
    an empty result.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        weights: Weights,
        volume: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self._rows = pack_row_struct(docs_df).select(
            "row",
            "row.doc_id",
            "row.source",
            word_count("row.text").alias("size"),
            F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("key"),
        )
        self._sizes = materialize(self._rows.drop("row"), "sizes")
        with ScratchSpace() as scratch:
            totals_df = self._sizes.groupBy("source").agg(
                F.sum("size").alias("source_size")
            )
            sources_df = scratch.table(weights(totals_df), "sources")
            targets_df = _with_target_words(sources_df, volume, max_epochs)
            self._cuts = materialize_for_join(
                _with_epoch_cutoff(targets_df, self._sizes), "cuts"
            )

    def shares(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) per document, in words."""
        return lookup_join(self._sizes, self._cuts, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            _words_taken().alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input columns, one row per sampled copy of a document.

        The document at a source's cutoff is truncated after its last sampled word. Documents with
        no sampled words, including empty ones, are dropped.
        """
        sampled_df = lookup_join(self._rows, self._cuts, ["source"]).withColumn(
            "taken", _words_taken()
        )
        epoch_starts = F.when(
            F.col("taken") > 0, F.sequence(F.lit(0), F.col("taken") - 1, "size")
        )
        exploded_df = sampled_df.withColumn("start", F.explode(epoch_starts))
        words_left = F.col("taken") - F.col("start")
        text = F.col("row.text")
        truncated = F.when(
            words_left < F.col("size"), _first_words(text, words_left)
        ).otherwise(text)
        return exploded_df.select(
            F.col("row").withField("text", truncated).alias("row")
        ).select("row.*")


def _with_target_words(
    sources_df: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` word counts, scaling up weights until uncapped sources fill the budget."""
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (volume * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * scale, cap)
            )
        scale = next_scale


def _with_epoch_cutoff(targets_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add the number of full ``epochs``, and the cutoff document's key and sampled word count."""
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets_df = targets_df.withColumns(
        {
            "epochs": F.call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )
    key_totals_df = sizes_df.groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    cumulative_df = with_prefix_sum(
        key_totals_df, "source", ["key"], F.col("words"), "before"
    )
    words_left = F.col("rest") - F.col("before")
    cutoffs_df = (
        lookup_join(cumulative_df, budgets_df, ["source"], "inner")
        .filter((words_left >= 0) & (words_left < F.col("words")))
        .select(
            "source",
            F.col("key").alias("cut_key"),
            F.call_function("div", words_left, F.col("copies")).alias("cut_words"),
        )
    )
    return lookup_join(budgets_df, cutoffs_df, ["source"])


def _words_taken() -> Column:
    partial_epoch_words = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size"))
        .otherwise(0)
    )
    return F.col("epochs") * F.col("size") + partial_epoch_words


def _first_words(text: Column, num_words: Column) -> Column:
    suffix = F.element_at(
        F.split(text, F.lit(WORD_PATTERN), (num_words + 1).cast("int")), -1
    )
    return F.left(text, F.length(text) - F.length(suffix))
