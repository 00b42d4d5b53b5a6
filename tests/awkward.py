"""Synthetic tables covering edge cases that are rare in real data.

They include a hot key on a third of all rows, nulls and empty strings, case variants, non-BMP
characters, boundary values, negative and sparse IDs, and deliberately corrupted export lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from shopfloor.schema import (
    BOOKINGS,
    CODED_DIMENSIONS,
    CODE_COLUMNS,
    DEPARTMENTS,
    EXPORT_LINES,
    ITEM_CATEGORIES,
    KEYED_RECORDS,
    MAX_LENGTHS,
    QUANTITY_COLUMNS,
    RECORDS,
    STAGING,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

# 'ｚ' sorts before '𝒜' by code point, but after it in UTF-16.
EDGE_CASE_CODES = [None, "", " ", "x1", "X1", "X1 ", "é", "É", "ｚ", "𝒜"]
TYPICAL_CODES = {
    "cust_code": ["C00000001", *(f"C{n}" for n in range(30))],
    "emp_code": [f"E{n}" for n in range(40)],
    "item_code": ["MC026", "MC027", "mc027", *(f"I{n}" for n in range(6))],
    "machine_code": [f"M{n}" for n in range(20)],
    "operation_code": ["OP1", "OP2", "OP3"],
}
NAMES = [
    "",
    "Kim",
    "KIM",
    "K-i m",
    "Lee Ltd",
    "Lee Ltd",
    'A "B", C',
    "商店",
    "...",
    "Zoë",
]
DEPARTMENT_NAMES = [None, "", "Printing", "PRINTING", "Cutting", "Cutting ", "a/b=c%"]
COSTS = [
    None,
    Decimal("0.00"),
    Decimal("10.50"),
    Decimal("-3.25"),
    Decimal("99999999.99"),
]
MONEY_VALUES = [
    Decimal(v) for v in ("0.00", "0.01", "10.00", "-10.01", "250.55", "9999999999.99")
]

# Produced and rejected quantities: grade thresholds, rounding ties, zero or negative sums, int limits.
PRODUCED_REJECTED_PAIRS = [
    *((100 - rejected, rejected) for rejected in (0, 5, 6, 10, 11, 20, 21, 100)),
    *((137, 23), (183, -23), (0, 0), (5, -5), (-5, 5), (-9, 2), (3, -8), (-4, -1)),
    *((INT_MAX, INT_MAX), (INT_MIN, 1)),
]
DAYS = [
    *(date(2024, 2, 10) + timedelta(days) for days in range(0, 66, 2)),
    *(date(2023, 12, 31), date(2024, 7, 1), date(2024, 9, 30), date(2024, 10, 1)),
    *(date(2024, 12, 3), date(2024, 12, 4), date(1500, 3, 1)),
]
VALID_DATES = [
    "2025-01-31",
    "2025-2-3",
    "2025/2/03",
    "20250131",
    "2024-2-29 23:59:59",
    "0999-12-31",
]
INVALID_DATES = [
    *(
        None,
        "",
        " ",
        "2025",
        "2025-02-29",
        "2025-01-31 24:00:00",
        "2025/01/31 10:00:00",
    ),
    *(
        "2025-01-31\n",
        " 2025-01-31",
        "0000-01-01",
        "2025131",
        "２０２５-01-31",
        "31/03/2025",
    ),
]
CORRUPT_FIELDS = [
    *('"', 'a"b', '"a"b', ' "a"'),
    *("1,200", '"1,200"', "12.5", "1.234", "+1", "1e3", "#N/A"),
]
EDGE_CASE_FIELDS = [
    *(
        '""',
        '""""',
        '"007"',
        "-0",
        " 1",
        "9" * 19,
        "2147483648",
        "\\",
        '"\\"',
        "null",
        "#x",
    ),
    *('""","""', '"a\rb"', "a\rb", "\t", "\x00", '" "', "٣", "1" * 15),
]


def generate_edge_case_tables():
    rng = random.Random(7)
    staging_rows = _generate_staging_rows(rng, 2_400)
    return {
        RECORDS: _generate_records(rng, 3_200),
        STAGING: staging_rows,
        EXPORT_LINES: _generate_export_lines(rng, staging_rows[:1_200]),
        **{
            dimension: _generate_members(rng, dimension)
            for dimension in CODED_DIMENSIONS
        },
        DEPARTMENTS: [
            {"department_id": 9, "department_name": "Printing"},
            {"department_id": 10, "department_name": "Unused"},
        ],
        ITEM_CATEGORIES: [
            {
                "item_code": _code(rng, "item_code"),
                "category": rng.choice(
                    [None, "", "Woven Label", "Care Label", "care label"]
                ),
            }
            for _ in range(30)
        ],
        KEYED_RECORDS: _generate_keyed_records(rng, 800),
    }


def _generate_keyed_records(rng, count):
    first, *rest = _generate_records(rng, count)
    return [first | {"total_qty": 2**31 - 1, "total_value": Decimal("-0.01")}, *rest]


def _code(rng, column):
    return rng.choice(EDGE_CASE_CODES if rng.random() < 0.15 else TYPICAL_CODES[column])


def _random_ids(rng, count):
    return rng.sample(range(-(2**40), 2**60), count)


def _random_shared_fields(rng):
    produced, rejected = rng.choice(PRODUCED_REJECTED_PAIRS)
    return {
        "doc_num": rng.choice(["W", "w"]) + str(rng.randrange(60)),
        **{column: _code(rng, column) for column in CODE_COLUMNS},
        "department_name": rng.choice(DEPARTMENT_NAMES),
        "designer": rng.choice([None, *NAMES]),
        "delivery_period": rng.choice([None, "", "Rush"]),
        **{
            column: rng.choice([0, -7, 90, 100, 120, INT_MAX])
            for column in QUANTITY_COLUMNS
        },
        "produced_qty": produced,
        "rejected_qty": rejected,
        "total_value": rng.choice(MONEY_VALUES),
    }


def _generate_skewed_rows(rng, make_row, count):
    """Generate skewed rows: about a third share the same hot keys, and half of those are identical."""
    hot_keys = {
        "doc_num": "W-hot",
        **{column: codes[0] for column, codes in TYPICAL_CODES.items()},
    }
    hot_row = make_row() | hot_keys
    return [
        make_row() | rng.choice([hot_row, hot_keys, {}, {}, {}, {}])
        for _ in range(count)
    ]


def _generate_records(rng, count):
    def make_row():
        return _random_shared_fields(rng) | {
            "doc_date": rng.choice(DAYS),
            "repeat_order": rng.random() < 0.5,
        }

    cutoff_timestamps = [
        datetime(2024, 3, 5, 23, 59, 59, 999_999),
        datetime(2024, 3, 6),
    ]
    return [
        row | {"record_id": record_id, "created_at": rng.choice(cutoff_timestamps)}
        for record_id, row in zip(
            _random_ids(rng, count), _generate_skewed_rows(rng, make_row, count)
        )
    ]


def _generate_staging_rows(rng, count):
    def make_row():
        name_columns = ("cust_name", "emp_name", "item_name", "operation_name")
        row = _random_shared_fields(rng) | {
            column: rng.choice(NAMES) for column in name_columns
        }
        if rng.random() < 0.99:
            row["cust_name"] = f"Firm {row['cust_code']}"
        return row | {
            **{column: row[column] or None for column in CODE_COLUMNS},
            "doc_date": rng.choice(VALID_DATES),
            "buyer": rng.choice([None, "", "Pat"]),
            "per_day_cost": rng.choice(COSTS),
            "repeat_flag": rng.choice([None, 0, 1, 2, -1]),
        }

    rows = _generate_skewed_rows(rng, make_row, count)
    for src_seq, row in zip(_random_ids(rng, count), rows):
        row.update(src_seq=src_seq, batch_id=rng.choice([-1, 2, 3, 10, 11]))
        if row["batch_id"] in (2, 10):
            row.update(rng.sample(_generate_boundary_cases(), rng.randrange(3)))
    return rows


def _generate_boundary_cases():
    """Return (column, value) pairs on both sides of each validation rule's boundary."""
    return [
        *(
            (column, "𝒜" * (limit + excess))
            for column, limit in MAX_LENGTHS.items()
            for excess in (0, 1)
        ),
        *product(QUANTITY_COLUMNS, (INT_MIN, INT_MIN - 1, INT_MAX + 1)),
        *((column, None) for column in BOOKINGS.columns),
        *((column, "") for column in ("doc_num", *CODE_COLUMNS)),
        *(("doc_date", text) for text in INVALID_DATES),
        ("total_value", Decimal("-10000000000.00")),
        ("per_day_cost", Decimal("100000000.00")),
    ]


def _generate_export_lines(rng, staging_rows):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = []
    for index, row in enumerate(staging_rows):
        fields = [format_csv_field(row[column]) for column in BOOKINGS.columns]
        if rng.random() < 0.6:
            fields[rng.randrange(25)] = rng.choice(CORRUPT_FIELDS + EDGE_CASE_FIELDS)
        text = ",".join(fields)
        text = rng.choice([text] * 20 + [None, "", text + ",", text[:40], "," * 24])
        line = {
            "line_id": row["src_seq"],
            "file_name": f"sheet {index % 3}.csv",
            "line_no": index // 3 + 1,
            "line_text": text,
        }
        lines += [line] * rng.choice([1, 1, 1, 3])
    return lines


def _generate_members(rng, dimension):
    def random_attribute(name, code):
        value_pools = {"per_day_cost": COSTS, "buyer": [None, "Pat"]}
        return rng.choice(value_pools.get(name, NAMES + [code] * 20))

    return [
        {dimension.key: code}
        | {name: random_attribute(name, code) for name in dimension.attributes}
        for code in (*TYPICAL_CODES[dimension.key][:-1], "X1", "ｚ", "𝒜", "idle")
    ]
