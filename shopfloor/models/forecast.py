"""Forecast each department's daily output as its weekly level times a day-of-week share."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
)

from shopfloor.functions import measures as m

# Weekly exponential decay factors. The level tracks recent weeks, while day-of-week seasonality
# is stable and is best estimated over a longer history.
_LEVEL_DECAY = 0.7
_PATTERN_DECAY = 0.97


def forecast_daily_output(records: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual output for ``days`` days from ``start``, fitted on prior days."""
    end = start + timedelta(days - 1)
    daily = (
        records.where(col("department_name").isNotNull() & (col("doc_date") <= end))
        .groupBy("department_name", datediff("doc_date", lit(start)).alias("offset"))
        .agg(F.sum("produced_qty").alias("produced"))
    )

    offset = col("offset")
    weeks_ago = when(offset < 0, floor((-1 - offset) / 7))
    output = greatest("produced", lit(0))
    # Weeks without records count as 0, so the weights are summed over all weeks since the first.
    total_weight = (1 - F.pow(_LEVEL_DECAY, F.max(weeks_ago) + 1)) / (1 - _LEVEL_DECAY)
    weekly_level = F.sum(output * F.pow(_LEVEL_DECAY, weeks_ago)) / total_weight
    weighted_output = output * F.pow(_PATTERN_DECAY, weeks_ago)
    weekday_shares = [
        m.ratio(
            F.sum(when(pmod(offset, 7) == weekday, weighted_output)),
            F.sum(weighted_output),
        )
        for weekday in range(7)
    ]
    horizon_actuals = collect_list(when(offset >= 0, struct("offset", "produced")))
    models = daily.groupBy("department_name").agg(
        weekly_level.alias("weekly_level"),
        array(*weekday_shares).alias("shares"),
        map_from_entries(horizon_actuals).alias("actuals"),
    )

    forecast = col("weekly_level") * col("shares")[pmod(offset, 7)]
    return (
        models.where(col("weekly_level").isNotNull())
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "department_name",
            date_add(lit(start), offset).alias("forecast_date"),
            coalesce(col("actuals")[offset], lit(0)).alias("actual_produced"),
            coalesce(forecast, lit(0.0)).alias("forecast_produced"),
        )
    )
