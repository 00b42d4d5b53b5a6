"""Mix sources to target weights, with exact word budgets.

Each source is ordered randomly by hashing its ids, then split into ranges. Prefix sums of the word
counts are computed within each range and across the range totals, so a source that dominates the
corpus is spread over tasks in proportion to its size. A source contributes as many full epochs as
its budget allows, followed by a partial epoch that stops at the exact word where the budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shopfloor.llm.buckets import get_shuffle_partitions
from shopfloor.llm.texts import NON_WHITESPACE_PATTERN, WHITESPACE_PATTERN, word_count
from shopfloor.operators.joins import join_group_totals
from shopfloor.operators.ordered import number_rows
from shopfloor.sources.scratch import materialize

RANGES_PER_PARTITION = 8
MAX_ROWS_PER_RANGE = 1_000_000


class SourceMix:
    """A mix of ``doc_id``, ``source`` and ``text`` rows, with ``volume`` times their word count.

    ``weights`` maps sources to weights, or is a DataFrame of ``source`` and ``weight``. Each source
    is capped at ``max_epochs`` times its word count; any shortfall is redistributed to the others.

    A null source is treated like any other, and a source without a positive weight contributes
    nothing. Null and blank texts have no words and are never selected. Rows of a source with the
    same or a null ``doc_id`` tie in the sort order; if the budget ends there, they split the
    remainder in proportion to size, rounded down. The result depends on ``seed``, but not on the
    input's partitioning or row order.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame | Mapping[str | None, float],
        volume: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ):
        if volume < 0 or max_epochs < 0:
            raise ValueError("volume and max_epochs must not be negative")
        if isinstance(weights, Mapping):
            pairs = [(source, float(weight)) for source, weight in weights.items()]
            weights = documents.sparkSession.createDataFrame(
                pairs, "source string, weight double"
            )
        self._documents = documents
        self._lot = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1)
        self._sizes = materialize(
            documents.select("doc_id", "source", word_count().alias("size"))
        )
        self.budgets = materialize(
            _compute_word_budgets(self._sizes, weights, volume, max_epochs)
        )

    def allotments(self) -> DataFrame:
        """Return the number of words each input row contributes to the mix, across all epochs.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
        ``words_before``, which is the row's word offset in its source's sort order.
        """
        allocated_words = col("epochs") * col("size") + _share(col("size"))
        return self._in_order().select(
            "doc_id",
            "size",
            "source_size",
            "target",
            allocated_words.alias("taken"),
            "source",
            "words_before",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each row, with all its columns, once per epoch that includes it.

        The text that exhausts a source's budget is truncated after the last selected word. Texts
        are joined to only one row per source, so they need no sort or shuffle.
        """
        is_cutoff = (col("rest") - col("words_before")).between(1, col("tied"))
        cutoffs = (
            self._in_order()
            .where(is_cutoff)
            .select("source", "place", "last_words", "tied")
        )
        cutoffs = cutoffs.distinct().withColumnRenamed("place", "end")
        plan = materialize(
            join_group_totals(
                self.budgets.select("source", "epochs"), cutoffs, ["source"]
            )
        )

        rows = self._documents.where(col("text").rlike(NON_WHITESPACE_PATTERN))
        rows = rows.select("source", self._place(), struct("*").alias("row"))
        epochs = col("epochs") + when(col("place") <= col("end"), 1).otherwise(0)
        repeated = join_group_totals(rows, plan, ["source"], "inner").where(epochs > 0)
        repeated = repeated.withColumn("epoch", explode(sequence(lit(0), epochs - 1)))

        should_truncate = (col("epoch") == col("epochs")) & (col("place") == col("end"))
        repeated = repeated.withColumn(
            "words", when(should_truncate, _share(word_count("row.text")))
        )
        words = split(
            "row.text", f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
        )
        prefix = array_join(F.slice(words, 1, col("words").cast("int")), "")
        text = when(col("words").isNull(), col("row.text")).otherwise(prefix)
        row = col("row").withField("text", text)
        selected = repeated.where(~col("words").eqNullSafe(0))
        return selected.select(row.alias("row")).select("row.*")

    def _place(self) -> Column:
        return struct(self._lot.alias("lot"), "doc_id").alias("place")

    def _in_order(self) -> DataFrame:
        """Return word counts, their prefix sums and the partial epoch's allocation per sort key."""
        num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(
            self._sizes.sparkSession
        )
        rows_per_range = min(self._sizes.count() // num_ranges + 1, MAX_ROWS_PER_RANGE)
        # Hashes are uniformly distributed, so equal-width ranges are balanced without sampling.
        range_id = floor(self._lot / 2.0**63 * ceil(col("documents") / rows_per_range))
        rows = join_group_totals(self._sizes, self.budgets, ["source"]).select(
            "*",
            self._place(),
            struct("source", range_id.alias("number")).alias("range"),
        )

        totals = rows.groupBy("range").agg(F.sum("size").alias("total"))
        source_window = Window.partitionBy("range.source").orderBy("range.number")
        offset = F.sum("total").over(source_window) - col("total")
        rows = rows.join(
            materialize(totals.select("range", offset.alias("offset"))), "range"
        )

        range_window = Window.partitionBy("range").orderBy("place")
        tied_words = F.sum("size").over(
            range_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        words_before = col("offset") + F.sum("size").over(range_window) - tied_words
        remaining = greatest(col("rest") - col("words_before"), lit(0))
        rows = rows.withColumns({"tied": tied_words, "words_before": words_before})
        return rows.withColumn("last_words", least(remaining, col("tied")))


def round_robin_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        documents.select("source", isnull("source").alias("last")).distinct()
    )
    index = ((col("rank") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), index)
    return number_rows(sources, ["last", "source"], "rank").select(
        "source", weight.alias("weight")
    )


def _share(size: Column) -> Column:
    """Return a row's proportional share of the partial epoch's allocation for its sort key."""
    return coalesce(floor(try_divide(size * col("last_words"), "tied")), lit(0))


def _compute_word_budgets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's word ``target``, split into full ``epochs`` and a remainder (``rest``)."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = join_group_totals(sources, weights, ["source"])
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))

    max_words = col("source_size") * float(max_epochs)
    target = least(
        max_words, col("weight") * _words_per_weight(sources, max_words, volume)
    )
    budget = least(F.round(target).cast("long"), floor(max_words))
    epoch_size = greatest("source_size", lit(1))
    epochs = call_function("div", budget, epoch_size)
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": budget % epoch_size}
    )


def _words_per_weight(sources: DataFrame, max_words: Column, volume: float) -> float:
    """Find the words per unit weight by water-filling: uncapped sources cover any shortfall."""
    scale = 0.0
    while True:
        is_capped = max_words <= col("weight") * scale
        remaining = F.sum("source_size") * volume - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale
