"""Skew-tolerant joins that attach group aggregates to their detail rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 1_000
MAX_SALTS = 10_000
# Caps the broadcast size. Any group outside the largest 1,000 has under 0.1% of the rows.
MAX_SALTED_GROUPS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def requires_shuffle_join(df: DataFrame) -> bool:
    """Return whether the physical plan contains a sort-merge or shuffled hash join."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def join_group_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``totals``, which has one row per group, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed key only when both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning and lose that optimisation.
    Null-safe keys hash differently, which reshuffles the totals and lets AQE split the skewed key.
    """
    aliases = {key: f"_their_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(totals.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    size_col: str,
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups`` (one row per key), salting each key in proportion to ``size_col``.

    AQE detects skew by compressed size, so it can miss a large group of near-identical rows. Rows
    are salted by a hash of ``id_col``, and each row of ``groups`` is replicated once per salt.
    """
    num_salts = least(ceil(col(size_col) / ROWS_PER_SALT), lit(MAX_SALTS))
    skewed = (
        groups.where(num_salts > 1)
        .orderBy(desc(size_col), key)
        .limit(MAX_SALTED_GROUPS)
    )
    salted = df.join(
        broadcast(skewed.select(key, num_salts.alias("_salts"))), key, "left"
    )
    salted = salted.withColumn(
        "_salt", pmod(xxhash64(id_col), coalesce("_salts", lit(1)))
    )
    replicated = groups.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt", "_salts")
