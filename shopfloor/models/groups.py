"""Find work cells and duplicate customer codes using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from shopfloor.functions.text import is_non_empty, normalize_for_matching
from shopfloor.operators.components import assign_components
from shopfloor.operators.joins import join_group_totals
from shopfloor.reports.resources import unpivot_resources
from shopfloor.sources.scratch import materialize


def find_work_cells(records: DataFrame, min_shared_records: int = 3) -> DataFrame:
    """Group employees and machines that regularly work together, directly or transitively.

    Each cell is identified by its smallest member, formatted as ``type:code``.
    """

    def make_node_id(member_type: Column, code_col: str) -> Column:
        return concat(member_type, lit(":"), code_col)

    pair_counts = materialize(records.groupBy("emp_code", "machine_code").count())
    nodes = (
        unpivot_resources(pair_counts.drop("count"), "member_type")
        .dropna()
        .distinct()
        .withColumn("node", make_node_id(col("member_type"), "code"))
    )
    edges = pair_counts.where(col("count") >= min_shared_records).select(
        make_node_id(lit("employee"), "emp_code").alias("one"),
        make_node_id(lit("machine"), "machine_code").alias("other"),
    )
    return assign_components(nodes, edges).select(
        "member_type",
        "code",
        col("leader").alias("cell"),
        col("group_size").alias("cell_size"),
    )


def find_duplicate_customers(customers: DataFrame, staging: DataFrame) -> DataFrame:
    """Group customer codes that match on code or name, ignoring case and punctuation.

    Codes that share a match key are each linked to the smallest of them instead of pairwise, so
    the number of edges is linear rather than quadratic in the group size.
    """
    match_cols = ["cust_code", "cust_name"]
    all_customers = customers.select(match_cols).unionByName(staging.select(match_cols))
    pairs = materialize(all_customers.where(is_non_empty("cust_code")).distinct())
    join_keys = ["of_column", "plain"]
    normalized = (
        pairs.withColumn("one", col("cust_code"))
        .unpivot("one", match_cols, "of_column", "text")
        .select("one", "of_column", normalize_for_matching("text").alias("plain"))
        .where(is_non_empty("plain"))
    )
    min_codes = normalized.groupBy(*join_keys).agg(F.min("one").alias("other"))
    nodes = pairs.select(col("cust_code").alias("node")).distinct()
    return assign_components(
        nodes, join_group_totals(normalized, min_codes, join_keys)
    ).select(
        col("node").alias("cust_code"), col("leader").alias("master_code"), "group_size"
    )
