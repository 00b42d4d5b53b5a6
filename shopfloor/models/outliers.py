"""Detect likely data entry errors that pass validation, such as a misplaced digit or missing sign.

A record's values have stable ratios: unit price per item, and allowance and yield per operation.
Baseline ratios are estimated as medians, which are robust to the errors themselves. Smaller peer
groups are shrunk more towards the plant-wide baseline and its wider tolerance, so one-off items
and records without a code are still checked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from shopfloor.functions import measures as m
from shopfloor.operators.joins import union_all
from shopfloor.sources.scratch import materialize

# Fraction of records in each tail that is excluded from a ratio's typical range.
_TAIL_QUANTILE = 0.02
# Tolerance is this multiple of the typical spread on a log scale, and never less than 25%.
_MARGIN = 1.5
_MIN_TOLERANCE = math.log(1.25)
# Cap the tolerance so gross errors are still flagged when frequent errors inflate the spread.
_MAX_TOLERANCE = math.log(100)
# Values with opposite signs are penalized as an additional 10x error.
_SIGN_ERROR = math.log(10)

_ID_COLUMNS = ["record_id", "doc_num", "doc_date"]


def _ratio_definitions() -> dict[str, dict[str, Column]]:
    """Return the ratios to check, keyed by the column that defines their peer group."""
    return {
        "item_code": {"value_per_unit": m.ratio("total_value", "total_qty")},
        "operation_code": {
            "ordered_per_lot": m.ratio("wo_qty", "total_qty"),
            "pressed_per_lot": m.ratio("press_qty", "total_qty"),
            "processed_per_pressed": m.ratio("processed_qty", "press_qty"),
            "counted_per_processed": m.ratio(m.units(), "processed_qty"),
            "made_today_per_processed": m.ratio(
                "today_manufactured_qty", "processed_qty"
            ),
        },
    }


def find_outliers(records: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Return records with an out-of-tolerance ratio, each with its highest-scoring ``relation``.

    ``score`` is that ratio's distance from ``usual_ratio`` divided by the tolerance, so it is
    always above 1. ``relations`` lists every out-of-tolerance ratio. Zero values are treated as
    missing and skipped. Baselines are estimated from ``records`` and the optional ``history``.
    """
    reference_df = records if history is None else records.unionByName(history)
    return (
        union_all(
            _find_ratio_outliers(records, reference_df, *definition)
            for definition in _ratio_definitions().items()
        )
        .groupBy(*_ID_COLUMNS)
        .agg(
            F.max(struct("score", "relation", "ratio", "usual_ratio")).alias("worst"),
            array_join(sort_array(collect_list("relation")), ",").alias("relations"),
        )
        .select(*_ID_COLUMNS, "worst.*", "relations")
    )


def _find_ratio_outliers(
    records: DataFrame,
    reference_df: DataFrame,
    group_col: str,
    ratios: dict[str, Column],
) -> DataFrame:
    def unpivot_ratios(df: DataFrame) -> DataFrame:
        df = df.withColumns(ratios)
        long_df = df.unpivot(
            [*_ID_COLUMNS, group_col], list(ratios), "relation", "ratio"
        )
        return long_df.where(col("ratio") != 0)

    positive_ratios = unpivot_ratios(reference_df).where(col("ratio") > 0)
    group_baselines = materialize(
        _compute_baselines(
            positive_ratios.dropna(subset=group_col), group_col, "relation"
        )
    )
    joined = unpivot_ratios(records).join(
        group_baselines, [group_col, "relation"], "left"
    )
    # Two records are too few to identify an outlier. From three on, the group's own median
    # quickly dominates.
    group_weight = greatest(1 - (2 / col("peers")) ** 3, lit(0))

    # Pool each ratio's spread across groups, since one error would inflate a small group's spread.
    # If the current records vary more than their history, use their spread instead.
    pooled = (
        group_baselines.where(group_weight > 0)
        .groupBy("relation")
        .agg(percentile_approx("reach", 0.5))
    )
    current_spread = percentile_approx(
        F.abs(log("ratio") - col("level")), 1 - 2 * _TAIL_QUANTILE, 1_000
    )
    spreads = (
        joined.where(group_weight > 0)
        .groupBy("relation")
        .agg(current_spread.alias("reach"))
        .union(pooled)
    )
    pooled = spreads.groupBy("relation").agg(F.max("reach").alias("group_reach"))
    plant_baselines = _compute_baselines(positive_ratios, "relation").drop("peers")
    plant_baselines = plant_baselines.withColumnsRenamed(
        {"level": "plant_level", "reach": "plant_reach"}
    )
    plant_baselines = materialize(plant_baselines.join(pooled, "relation", "left"))

    def blend(group_stat: str, plant_stat: str) -> Column:
        return coalesce(group_weight * col(group_stat), lit(0)) + (
            1 - group_weight
        ) * col(plant_stat)

    log_baseline = blend("level", "plant_level")
    tolerance = greatest(
        _MARGIN * blend("group_reach", "plant_reach"), lit(_MIN_TOLERANCE)
    )
    sign_penalty = when(col("ratio") < 0, _SIGN_ERROR).otherwise(0)
    distance = F.abs(log(F.abs("ratio")) - log_baseline) + sign_penalty
    score = distance / least(tolerance, lit(_MAX_TOLERANCE))
    scored = joined.join(plant_baselines, "relation").select(
        *_ID_COLUMNS,
        score.alias("score"),
        "relation",
        "ratio",
        exp(log_baseline).alias("usual_ratio"),
    )
    return scored.where(col("score") > 1)


def _compute_baselines(ratios_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the median (``level``) and spread (``reach``) of the log ratios in each group."""
    quantiles = percentile_approx(
        log("ratio"), [_TAIL_QUANTILE, 0.5, 1 - _TAIL_QUANTILE], 1_000
    )
    low, median, high = (quantiles[index] for index in range(3))
    return ratios_df.groupBy(*group_cols).agg(
        count("*").alias("peers"),
        median.alias("level"),
        greatest(high - median, median - low).alias("reach"),
    )
