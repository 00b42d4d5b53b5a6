"""Row numbers, running sums and lag over groups too large for one task.

A plain window sends a whole group, or the whole table, through one task. This module instead
range-partitions the rows at sampled boundaries into ranges of similar size. Windows run within each
range, and only one value per range has to cross a boundary.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lag,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

MIN_ROWS_PER_RANGE = 100
# Ranges are hashed to shuffle partitions, so using several per partition balances the load.
RANGES_PER_PARTITION = 4
# Together these cap how much data is collected or broadcast, regardless of table size.
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20

_RANGE_COLUMN = "_range"


class Ordering:
    """A range-partitioned ordering of ``df`` by the ``order`` columns within each ``group``.

    The group and order columns must form a unique key, and ``df`` must be deterministic. Range
    boundaries are embedded as literals, so a task retried after an executor failure assigns every
    row to the same range as before.

    ``carry`` lists extra columns for ``previous`` to return. Passing a known row ``count`` saves a
    scan; it only affects the number of ranges.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        group: str | None = None,
        carry: Sequence[str] = (),
        count: int | None = None,
    ):
        self._group = group
        group_cols = [] if group is None else [group]
        self._key = struct(*group_cols, *order, *carry)
        self._window = Window.partitionBy(*group_cols, _RANGE_COLUMN).orderBy(*order)
        keys = df.select(self._key.alias("key"))
        self._key_type = keys.schema["key"].dataType
        self._cuts = _sample_range_bounds(
            keys, keys.count() if count is None else count
        )
        self.rows = self._with_range(df)

    def previous(self) -> Column:
        """Return a struct of the previous row's group, order and carry columns, or null if none.

        Use this column on ``self.rows``. Each range ends with its boundary row, so the predecessor
        of the next range's first row is known without reading any data.
        """
        bound = self._cut(col(_RANGE_COLUMN) - 1)
        return coalesce(
            lag(self._key).over(self._window), when(self._in_group_of(bound), bound)
        )

    def with_running_sums(self, **amounts: Column) -> DataFrame:
        """Add a column per keyword with the inclusive running sum of its integer expression."""
        df = self.rows.withColumns(amounts)
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        continues_group = self._in_group_of(self._cut(col(_RANGE_COLUMN) - 1))
        running_sums = {}
        for name, offsets in self._carried_over_cuts(df, list(amounts)).items():
            offset = when(
                continues_group, get(_array_literal(offsets, LongType()), _RANGE_COLUMN)
            )
            running_sums[name] = offset.otherwise(0) + F.sum(name).over(running_window)
        return df.withColumns(running_sums).drop(_RANGE_COLUMN)

    def _carried_over_cuts(
        self, df: DataFrame, columns: list[str]
    ) -> dict[str, list[int]]:
        """Return each range's offsets: the running sums of the group at its lower boundary."""
        offsets = {name: [0] for name in columns}
        boundary_groups = [json.loads(bound).get(self._group) for bound in self._cuts]
        tail_sums = self._tail_sums(df, columns) if self._cuts else {}
        for index, group in enumerate(boundary_groups):
            spans_range = index > 0 and boundary_groups[index - 1] == group
            for name, sums in offsets.items():
                sums.append(tail_sums[index][name] + (sums[-1] if spans_range else 0))
        return offsets

    def _tail_sums(self, df: DataFrame, columns: list[str]) -> dict[int, Row]:
        """Sum ``columns`` within each range over the group at its upper boundary."""
        if self._group is not None:
            bounds = df.sparkSession.range(1).select(
                explode(self._all_cuts()).alias("_cut")
            )
            df = df.join(broadcast(bounds), self._in_group_of(col("_cut")), "left_semi")
        in_last_group = self._in_group_of(self._cut(col(_RANGE_COLUMN)))
        sums = [F.sum(when(in_last_group, col(name))).alias(name) for name in columns]
        return {
            row[_RANGE_COLUMN]: row
            for row in df.groupBy(_RANGE_COLUMN).agg(*sums).collect()
        }

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Assign each row a range index by binary search, computing one bit per step."""
        if not self._cuts:
            # The row count is too small to split, so use a single partition as the only range.
            return df.repartition(1).withColumn(_RANGE_COLUMN, spark_partition_id())
        df = df.withColumn(_RANGE_COLUMN, lit(0))
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = _array_literal(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], self._key_type
            )
            above_midpoint = when(
                get(midpoints, _RANGE_COLUMN) < self._key, 1
            ).otherwise(0)
            df = df.withColumn(_RANGE_COLUMN, col(_RANGE_COLUMN) * 2 + above_midpoint)
        return df

    def _all_cuts(self) -> Column:
        return _array_literal(self._cuts, self._key_type)

    def _cut(self, index: Column) -> Column:
        return get(self._all_cuts(), index)

    def _in_group_of(self, bound: Column) -> Column:
        if self._group is None:
            return lit(True)
        return bound[self._group].eqNullSafe(col(self._group))


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    after: Column | int = 0,
    count: int | None = None,
) -> DataFrame:
    """Prepend a gapless row number from ``after + 1``, sorted by the unique ``order`` columns.

    Passing a known row ``count`` saves a scan.
    """
    numbered = Ordering(df, order, count=count).with_running_sums(
        **{output_col: lit(1)}
    )
    return numbered.select((col(output_col) + after).alias(output_col), *df.columns)


def _sample_range_bounds(keys: DataFrame, row_count: int) -> list[str]:
    """Return sampled keys, sorted and JSON-encoded, that split the table into balanced ranges."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        row_count // MIN_ROWS_PER_RANGE,
        num_partitions * RANGES_PER_PARTITION,
        MAX_RANGES,
    )
    if num_ranges < 2:
        return []
    sample = keys.sample(min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=0)
    sorted_keys = sample.select(sort_array(collect_list("key")).alias("keys"))
    step = ceil(size("keys") / num_ranges)
    bounds = F.filter("keys", lambda _, index: (index > 0) & (index % step == 0))
    json_bounds = sorted_keys.select(
        transform(bounds, lambda key: to_json(key))
    ).first()[0]
    return list(dict.fromkeys(json_bounds))


def _array_literal(json_values: Sequence[str | int], element_type: DataType) -> Column:
    """Build an array from a single JSON literal to avoid one JVM call per element."""
    json_array = f"[{','.join(map(str, json_values))}]"
    return from_json(lit(json_array), ArrayType(element_type), {"mode": "FAILFAST"})
