"""Rejection analysis by employee, machine, product and their combinations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lag, lit, when

from shopfloor.functions import measures as m
from shopfloor.functions.dates import month_start, quarter_index, quarter_start
from shopfloor.operators.ordered import Ordering
from shopfloor.operators.ranking import top_per_group
from shopfloor.reports.resources import unpivot_resources
from shopfloor.schema import Dimension
from shopfloor.sources.scratch import materialize
from shopfloor.star import Star

PATTERN_COLUMNS = ("emp_code", "machine_code", "item_code", "operation_code")


def rejections_by(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate output, rejects and pooled rejection rate by ``keys``, including null keys."""
    totals = records.groupBy(*keys).agg(*m.produced_and_rejected_totals())
    return totals.select("*", m.pooled_rejection_rate())


def rejections_by_member(star: Star, dimension: Dimension) -> DataFrame:
    """Aggregate rejections by dimension key and left-join the dimension's attributes."""
    totals = rejections_by(star.records, dimension.key)
    enriched = totals.join(star[dimension], dimension.key, "left")
    return enriched.select(*dimension.columns, *totals.columns[1:])


def watchlist_rejections(
    records: DataFrame,
    codes: Sequence[str] = m.WATCHED_ITEMS,
    column: str = "item_code",
) -> DataFrame:
    """Aggregate monthly rejections for the codes on the quality watchlist."""
    return rejections_by(records.where(col(column).isin(*codes)), column, month_start())


def rejects_per_source(records: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Sum rejected units per employee and per machine, also grouping by ``group_keys``."""
    return (
        unpivot_resources(records, "source_type")
        .where(col("code").isNotNull())
        .groupBy(*group_keys, "source_type", "code")
        .agg(F.sum("rejected_qty").alias("total_rejected"))
    )


def rank_rejection_sources(
    totals: DataFrame, group_keys: Sequence[str], top_n: int
) -> DataFrame:
    """Rank the output of ``rejects_per_source``, breaking ties by ascending code."""
    partition_keys = [*group_keys, "source_type"]
    ranked = top_per_group(
        totals, partition_keys, [desc("total_rejected"), "code"], top_n
    )
    return ranked.select(*partition_keys, "place", "code", "total_rejected")


def top_sources(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top employees and top machines by rejected units."""
    return rank_rejection_sources(rejects_per_source(records), [], top_n)


def top_sources_by_quarter(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each department's top sources by quarter, flagging repeats from the prior quarter."""
    with_department = records.where(col("department_name").isNotNull())
    totals = rejects_per_source(with_department, quarter_start(), "department_name")
    ranked = rank_rejection_sources(
        totals.where(col("total_rejected") > 0),
        ["quarter_start", "department_name"],
        top_n,
    )
    quarter = quarter_index("quarter_start")
    window = Window.partitionBy("department_name", "source_type", "code").orderBy(
        "quarter_start"
    )
    return ranked.withColumn(
        "listed_before", lag(quarter).over(window).eqNullSafe(quarter - 1)
    )


def pareto(records: DataFrame, vital_percent: int = 80) -> DataFrame:
    """Rank products by rejects and flag as ``vital`` those needed to reach ``vital_percent``."""
    totals = materialize(
        records.where(col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(F.sum("rejected_qty").alias("total_rejected"))
        .where(col("total_rejected") > 0)
    )
    rejected = col("total_rejected")
    by_rejects_desc = Ordering(
        totals.withColumn("negated", -rejected), ["negated", "item_code"]
    )
    ranked = by_rejects_desc.with_running_sums(place=lit(1), so_far=rejected)
    grand_total = totals.select(F.sum(rejected)).scalar()
    return ranked.select(
        "item_code",
        "total_rejected",
        "place",
        m.percent("so_far", grand_total).alias("cumulative_percent"),
        ((col("so_far") - rejected) * 100 < grand_total * vital_percent).alias("vital"),
    )


def find_hot_spots(
    records: DataFrame, min_records: int = 20, min_lift: int = 2
) -> DataFrame:
    """Find all employee, machine, product and operation patterns with a high critical rate.

    A pattern specifies one to four of the codes, with null as a wildcard for the rest. ``lift`` is
    the pattern's share of critical records divided by the plant-wide share.

    Candidates are pruned Apriori-style: a pattern needs a minimum number of critical records and
    cannot have more than any of its sub-patterns. Critical records are rare, so this eliminates
    most patterns before aggregation.
    """
    graded = records.where(m.is_graded()).select(
        *PATTERN_COLUMNS,
        lit(1).alias("records"),
        m.is_critical().cast("int").alias("critical_records"),
    )
    # item_code has the highest cardinality, so pre-aggregate for the patterns that exclude it.
    base_keys = [column for column in PATTERN_COLUMNS if column != "item_code"]
    base_counts = materialize(graded.groupBy(*base_keys).agg(*_pattern_count_aggs()))
    total, critical = (
        count or 0 for count in base_counts.select(*_pattern_count_aggs()).first()
    )
    min_critical = max(
        1, math.ceil(Fraction(min_lift * min_records * critical) / (total or 1))
    )

    without_item = _explode_patterns(base_counts, base_keys).dropna(
        how="all", subset=base_keys
    )
    with_item = _explode_patterns(
        _prune_item_candidates(graded, min_critical), base_keys, fixed=["item_code"]
    )
    pattern_counts = (
        without_item.unionByName(with_item)
        .groupBy(*PATTERN_COLUMNS)
        .agg(*_pattern_count_aggs())
    )

    # Cross-multiply as decimals to avoid rounding errors when lift is exactly at the threshold.
    observed = col("critical_records").cast("decimal(19,0)") * total
    expected = col("records").cast("decimal(19,0)") * critical
    return (
        pattern_counts.where(
            (col("records") >= min_records) & (col("critical_records") > 0)
        )
        .where(observed >= expected * min_lift)
        .withColumn("lift", m.ratio(observed, expected))
    )


def _prune_item_candidates(graded: DataFrame, min_critical: int) -> DataFrame:
    """Drop products with too few critical records; null out codes whose product pair has too few."""
    pair_keys = ["emp_code", "machine_code", "operation_code"]
    critical = graded.where(col("critical_records") > 0).withColumn("alone", lit(""))
    pairs = critical.unpivot(
        "item_code", ["alone", *pair_keys], "partner", "code"
    ).dropna()
    frequent_pairs = materialize(
        pairs.groupBy(pairs.columns).count().where(col("count") >= min_critical)
    )

    def get_frequent_pairs(key: str) -> DataFrame:
        key_pairs = frequent_pairs.where(col("partner") == key)
        return key_pairs.select("item_code", col("code").alias(key), "count")

    pruned = graded.join(get_frequent_pairs("alone"), "item_code", "left_semi")
    for key in pair_keys:
        pruned = pruned.join(get_frequent_pairs(key), ["item_code", key], "left")
        pruned = pruned.withColumn(key, when(col("count") > 0, col(key))).drop("count")
    return pruned


def _explode_patterns(
    df: DataFrame, optional: Sequence[str], fixed: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per subset of ``optional``, skipping subsets with a null."""

    def build_pattern(subset: Sequence[str]) -> Column:
        fields = (
            c if c in (*fixed, *subset) else f"string(NULL) AS {c}"
            for c in PATTERN_COLUMNS
        )
        all_not_null = " AND ".join(
            ["true", *(f"{column} IS NOT NULL" for column in subset)]
        )
        return expr(f"if({all_not_null}, struct({', '.join(fields)}), NULL)")

    subsets = [
        subset
        for size in range(len(optional) + 1)
        for subset in combinations(optional, size)
    ]
    exploded = df.withColumn("pattern", explode(array(*map(build_pattern, subsets))))
    return exploded.dropna(subset="pattern").select(
        "pattern.*", "records", "critical_records"
    )


def _pattern_count_aggs() -> list[Column]:
    return m.sums(records="records", critical_records="critical_records")
