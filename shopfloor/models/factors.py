"""Separate machine effects from operator effects on the rejection rate.

Expected rejects are modelled as units x plant rate x machine factor x employee factor. The two
sets of factors are fitted alternately, holding the other set at its latest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopfloor.functions import measures as m
from shopfloor.operators.joins import join_group_totals
from shopfloor.reports.resources import RESOURCE_CODES
from shopfloor.sources.scratch import materialize

# Materialize the factors every N iterations to truncate the query plan.
_CHECKPOINT_INTERVAL = 2


def estimate_rejection_factors(
    records: DataFrame, iterations: int = 10, prior_rejects: int = 100
) -> DataFrame:
    """Estimate a ``factor`` per machine and employee; above 1 means more rejects than expected.

    ``prior_rejects`` is added to both observed and expected rejects, shrinking the factors of
    low-volume codes towards 1. Records are scanned once; iterations use only the totals per
    machine-employee pair.
    """
    if iterations < 1:
        raise ValueError("fitting needs at least one iteration")
    pair_totals = materialize(
        records.where(m.has_valid_units())
        .dropna(subset=list(RESOURCE_CODES.values()))
        .groupBy(
            *(
                col(column).alias(resource)
                for resource, column in RESOURCE_CODES.items()
            )
        )
        .agg(*m.sums(units=m.units(), rejected="rejected_qty"))
    )
    plant_rate = (
        pair_totals.select(m.ratio(F.sum("rejected"), F.sum("units"))).first()[0] or 0.0
    )

    def fit_factors(resource: str, fixed_factors: DataFrame | None) -> DataFrame:
        if fixed_factors is None:
            weighted = pair_totals.withColumn("factor", lit(1.0))
        else:
            join_key = fixed_factors.columns[0]
            weighted = join_group_totals(
                pair_totals,
                fixed_factors.select(join_key, "factor"),
                [join_key],
                "inner",
            )
        expected = F.sum(col("units") * plant_rate * col("factor"))
        return weighted.groupBy(resource).agg(
            *m.sums(total_units="units", total_rejected="rejected"),
            ((prior_rejects + F.sum("rejected")) / (prior_rejects + expected)).alias(
                "factor"
            ),
        )

    employee_factors = None
    for remaining in reversed(range(iterations)):
        machine_factors = fit_factors("machine", employee_factors)
        if remaining % _CHECKPOINT_INTERVAL == 0:
            machine_factors = materialize(machine_factors)
        employee_factors = fit_factors("employee", machine_factors)
    return _to_source_rows(machine_factors).unionByName(
        _to_source_rows(employee_factors)
    )


def _to_source_rows(factors: DataFrame) -> DataFrame:
    resource, *metric_cols = factors.columns
    return factors.select(
        lit(resource).alias("source_type"), col(resource).alias("code"), *metric_cols
    )
