"""Sample records for manual quality audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shopfloor.functions import measures as m

# Inverse sampling rate per stratum: a weight of N samples one record in N.
AUDIT_WEIGHTS = {"critical": 2, "watched": 5, "routine": 100}


def draw_audit_sample(
    records: DataFrame,
    weights: Mapping[str, int] = AUDIT_WEIGHTS,
    watched_items: Sequence[str] = m.WATCHED_ITEMS,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified random sample where each row represents ``weight`` records of its stratum.

    Sampling uses a hash of the record ID, so it is independent of input order and partitioning,
    and new records don't change which existing ones are sampled.
    """
    stratum = (
        when(m.is_critical(), "critical")
        .when(col("item_code").isin(*watched_items), "watched")
        .otherwise("routine")
    )
    weight_map = create_map(*(lit(part) for entry in weights.items() for part in entry))
    uniform_value = shiftrightunsigned(xxhash64(lit(seed), "record_id"), 11) / 2**53
    return (
        records.select("record_id", "doc_num", "item_code", stratum.alias("stratum"))
        .withColumn("weight", weight_map[col("stratum")])
        .where(uniform_value * col("weight") < 1)
    )
