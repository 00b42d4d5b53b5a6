"""Datasets for the dashboard's KPI cards, slicers, bar and pie charts and funnel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, inline, lit, struct

from shopfloor.functions import measures as m
from shopfloor.functions.dates import Quarter, quarter_period, quarter_start
from shopfloor.functions.text import is_non_empty
from shopfloor.operators.joins import join_group_totals
from shopfloor.sources.scratch import materialize
from shopfloor.star import Star

COMPARED_COLUMNS = ("department_name", "operation_code", "designer", "delivery_period")

# Production stages in process order, mapped to their quantity columns.
FUNNEL_STAGES = {
    "work_order": "wo_qty",
    "press": "press_qty",
    "processed": "processed_qty",
    "produced": "produced_qty",
}


def _kpi_card_measures() -> dict[str, Column | str]:
    return {
        "records": lit(1),
        "total_manufactured": "today_manufactured_qty",
        "total_processed": "processed_qty",
        "total_rejected": "rejected_qty",
        "total_wastage": m.wastage(),
    }


def quantity_cards(records: DataFrame, wastage: Column | None = None) -> DataFrame:
    """Return one row with the record count and manufactured, processed, rejected and wasted units.

    Pass ``wastage`` to override the default measure if a plant calculates its losses differently.
    """
    measures = (
        _kpi_card_measures()
        if wastage is None
        else _kpi_card_measures() | {"total_wastage": wastage}
    )
    return records.agg(*m.sums(**measures)).fillna({"records": 0})


def slice_star(
    star: Star,
    item_categories: DataFrame | None = None,
    categories: Sequence[str] | None = None,
    quarters: Sequence[Quarter] | None = None,
) -> Star:
    """Filter the fact table by the dashboard's slicers, so that any report can run on the result.

    A slicer set to None applies no filter. Each record counts once, even if its item appears
    multiple times in ``item_categories``.
    """
    records = star.records
    if quarters is not None:
        records = star.records_in([quarter_period(quarter) for quarter in quarters])
    if categories is not None:
        if item_categories is None:
            raise ValueError("slicing by category needs the item_categories table")
        selected_items = item_categories.where(
            col("category").isin(*categories)
        ).select("item_code")
        records = join_group_totals(
            records, selected_items.dropna().distinct(), ["item_code"], "left_semi"
        )
    return star.with_records(records)


def slicer_cube(records: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Aggregate KPIs for every combination of category, quarter and department, with all subtotals.

    An item may have several categories, so summing per-category totals would double count it.
    Totals across all categories are therefore computed before the category join.
    """
    measures = _kpi_card_measures()
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    fixed_keys = ["by_category", "category"]
    cube_keys = ["quarter_start", "department_name"]
    item_totals = records.groupBy("item_code", quarter_start(), "department_name").agg(
        *m.sums(**measures)
    )
    category_lookup = item_categories.where(is_non_empty("category")).distinct()
    categorized = item_totals.join(category_lookup, "item_code", "left").withColumn(
        "by_category", lit(True)
    )
    overall = item_totals.withColumn("by_category", lit(False))

    grouping_sets = [
        fixed_keys + subset for subset in ([], cube_keys[:1], cube_keys[1:], cube_keys)
    ]
    return (
        categorized.unionByName(overall, allowMissingColumns=True)
        .groupBy(*fixed_keys, *cube_keys)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *fixed_keys, *cube_keys)
        .agg(
            (grouping("quarter_start") == 0).alias("by_quarter"),
            (grouping("department_name") == 0).alias("by_department"),
            *sum_exprs,
        )
        .select(
            "by_category",
            "by_quarter",
            "by_department",
            "category",
            *cube_keys,
            *measures,
        )
    )


def production_comparison(
    records: DataFrame, group_columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return output and its share of the plant total, grouped by each of ``group_columns``."""
    totals = materialize(
        records.withColumns(
            {column: col(column).cast("string") for column in group_columns}
        )
        .unpivot("produced_qty", list(group_columns), "compared_by", "group_value")
        .groupBy("compared_by", "group_value")
        .agg(F.sum("produced_qty").alias("total_produced"))
    )
    # Each column's groups sum to the plant total, so the fact table is scanned only once.
    plant_output = totals.selectExpr(
        f"sum(total_produced) div {len(group_columns)}"
    ).scalar()
    return totals.withColumn("share_percent", m.percent("total_produced", plant_output))


def production_funnel(
    records: DataFrame, stages: Mapping[str, str] = FUNNEL_STAGES
) -> DataFrame:
    """Return each stage's total units and their percentage of the first stage's total."""
    totals = records.agg(*m.sums(**stages)).fillna(0)
    first_stage = next(iter(stages))
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("total_units"),
            m.percent(stage, first_stage).alias("percent_of_first"),
        )
        for stage_no, stage in enumerate(stages, start=1)
    ]
    return totals.select(inline(array(*stage_structs)))
