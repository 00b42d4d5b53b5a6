"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "size row key group node digest content score label shard slot cell block tile place epoch "
    "weight length kept count lot range copies origin change words document first leader"
).split()

LONG_TEXT = " ".join(f"w{n % 50_021}" for n in range(400_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Zwölf  Boxkämpfer jagen 商 🙂\x00 quer\x0büber"),
    (6, LONG_TEXT),
    (7, "x" * 50_000),
    (8, "a repeated row"),
    (8, "a repeated row"),
    (None, "a row without an id"),
]


def make_corpus(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from tuples, spread across several partitions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    table = pa.table(dict(zip(column_names, map(list, zip(*rows)))))
    return spark.createDataFrame(table, schema).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words_of(text):
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
