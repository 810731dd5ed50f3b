"""Sample tables and models for the test suite.

All names and values are synthetic, and many values are deliberately malformed.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from staylens.functions.csv_text import BYTE_ORDER_MARK
from staylens.functions.literals import small_table
from staylens.schema import (
    CATEGORIES,
    INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    SATISFACTION,
    TABLES,
)

NODES_SCHEMA = TABLES["model_nodes"].removeprefix("model_name string, ")
WALK_IN_CUSTOMER_ID = 7

MISSING_VALUES = [None, "", " ", "_"]
EDGE_CASE_NUMBERS = [
    " 12 ",
    "+3",
    "007",
    "5.",
    ".5",
    "-0",
    "\t4\r",
    "2147483647.9",
    "0.0078125",
]
UNPARSEABLE_NUMBERS = [
    "n/a",
    "NaN",
    "1e3",
    "12,400.50",
    ".",
    "2147483648",
    "  ",
    "1.5d",
    "0x10",
]
EDGE_CASE_STRINGS = ["Nan", "NA", "  ", "a,b", 'say "hi"', "back\\slash", "x" * 2000]
EDGE_CASE_STRINGS += ["é", "e\N{COMBINING ACUTE ACCENT}", "ｚ", "😀"]
TYPICAL_VALUES = {
    "surname": ["Arbel"] * 6 + ["Brun", "brun", "Cole", "Dov", "Ebbe", "Falk", "Gry"],
    "geography": ["North"] * 4 + ["South", "South", "East", "north "],
    "gender": ["F", "F", "M", "M", "X"],
    "credit_score": range(300, 850, 7),
    "age": range(18, 80),
    "tenure": range(0, 10),
    "balance": [0, 0, 0, -15.25, 1200.5, 48000.75, 90500.1, 130000],
    "num_of_products": range(0, 5),
    "has_cr_card": [0, 1],
    "is_active_member": [0, 1],
    "estimated_salary": [0, 21000.4, 48000.75, 64000, 99999.99],
}

# No tree splits on has_cr_card.
THRESHOLDS = {
    "surname": [0.5, 2.5, 4.5],
    "credit_score": [450.0, 650.5],
    "geography": [0.5, 1.5],
    "gender": [0.5],
    "age": [30.0, 41.5, 60.0],
    "tenure": [2.0, 5.5],
    "balance": [0.0, 50000.0],
    "num_of_products": [1.5, 2.5],
    "is_active_member": [0.5],
    "estimated_salary": [50000.0],
    "age_tenure_ratio": [0.0, 9.0],
    "balance_salary_ratio": [0.0, 1.0],
}


def generate_random_nodes(
    rng: random.Random, thresholds: dict, n_trees: int, depth: int
) -> list[tuple]:
    """Generate random trees as node rows.

    Split features repeat, siblings often have equal sample counts, and node numbers have gaps.
    """
    nodes = []

    def grow_subtree(
        tree_no: int, node_no: int, remaining_depth: int
    ) -> tuple[int, int]:
        if remaining_depth == 0 or rng.random() < 0.15:
            n_samples = rng.choice([23, 23, 41])
            n_churned = rng.randint(0, n_samples)
            nodes.append(
                (tree_no, node_no, "", 0.0, -1, -1, n_samples - n_churned, n_churned)
            )
        else:
            feature = rng.choice(list(thresholds))
            children = 2 * node_no + 2, 2 * node_no + 1
            class_counts = map(
                sum,
                zip(
                    *[
                        grow_subtree(tree_no, child, remaining_depth - 1)
                        for child in children
                    ]
                ),
            )
            threshold = rng.choice(thresholds[feature])
            nodes.append(
                (tree_no, node_no, feature, threshold, *children, *class_counts)
            )
        return nodes[-1][-2:]

    for tree_no in range(n_trees):
        grow_subtree(tree_no, 0, depth)
    rng.shuffle(nodes)
    return nodes


def _generate_raw_values(rng: random.Random, unreadable: bool) -> list:
    """Generate raw values for the eleven input columns and the label."""
    values = []
    for name in INPUTS:
        edge_cases = (
            EDGE_CASE_STRINGS
            if name in CATEGORIES
            else EDGE_CASE_NUMBERS + UNPARSEABLE_NUMBERS * unreadable
        )
        (pool,) = rng.choices(
            [TYPICAL_VALUES[name], MISSING_VALUES, edge_cases], [0.84, 0.08, 0.08]
        )
        value = rng.choice(pool)
        values.append(None if value is None else str(value))
    return [
        *values,
        rng.choice(["0"] * 8 + ["1"] * 4 + [None, "_", "yes", "1.0", " 1"]),
    ]


def _generate_skewed_feed(rng: random.Random) -> list[tuple]:
    """Generate a scoring feed with key skew and duplicates.

    One customer has about a third of the records, and duplicates of one record make up about a
    third of the rows.
    """
    batch_dates = [
        date(2025, *month_day)
        for month_day in [(1, 6), (2, 3), (3, 31), (4, 7), (5, 5)]
    ]
    records = []
    for record_id in rng.sample(range(-50, 10_000), 300):
        batch_date = rng.choice(batch_dates)
        midnight = datetime(
            batch_date.year, batch_date.month, batch_date.day, tzinfo=UTC
        )
        delay = timedelta(
            days=rng.choice([-9, 0, 0, 1, 2, 80]), microseconds=rng.choice([0, 1])
        )
        as_of = None if rng.random() < 0.08 else midnight - delay
        (customer_id,) = rng.choices(
            [WALK_IN_CUSTOMER_ID, None, rng.randrange(200, 280)], [5, 1, 9]
        )
        *inputs, label = _generate_raw_values(
            rng, unreadable=batch_date == batch_dates[1]
        )
        label = None if batch_date == batch_dates[-1] else label
        records.append(
            (
                record_id,
                batch_date,
                as_of,
                customer_id,
                *inputs,
                label,
                rng.choice("12345_"),
            )
        )
    rows = records + rng.choices(records, k=20) + [records[0]] * 160
    rng.shuffle(rows)
    return rows


def _lines(rng: random.Random) -> list[tuple]:
    default_columns = ["customer_id", *INPUTS, LABEL, SATISFACTION]
    headers = {
        "usual.csv": default_columns,
        "shuffled and marked+1.csv": rng.sample(default_columns, len(default_columns)),
        "no_age.csv": [
            name for name in default_columns if name not in ("age", "tenure")
        ],
        "extra.csv": ["note", *INPUTS, "age", ""],
        "header_only.csv": default_columns,
    }
    rows = []
    for file_name, columns in headers.items():
        header = ",".join(columns)
        file_lines = (
            [BYTE_ORDER_MARK + header] if "marked" in file_name else ["", "  ", header]
        )
        for _ in range(0 if file_name == "header_only.csv" else 25):
            customer_id = rng.choice(
                [str(rng.randrange(1000))] * 5 + ["-4", "x9", "1" * 19, "_"]
            )
            record = dict(
                zip(
                    default_columns,
                    [customer_id, *_generate_raw_values(rng, unreadable=True), "3"],
                )
            )
            fields = [
                (record.get(name, "1e3") or "").replace('"', "") for name in columns
            ]
            fields = [
                f'"{field}"' if "," in field or rng.random() < 0.1 else field
                for field in fields
            ]
            fields = rng.choice([fields] * 6 + [fields[:5], [*fields, "spare"]])
            line = ",".join(fields).replace("\r", "")
            file_lines += rng.choice(
                [[line]] * 6 + [[line, line], [line, ""], [header, line]]
            )
        rows += [(file_name, 3 * i + 5, text) for i, text in enumerate(file_lines)]
    rng.shuffle(rows)
    return rows


def _generate_typed_customers(rng: random.Random) -> list[tuple]:
    surnames = (
        TYPICAL_VALUES["surname"]
        + MISSING_VALUES
        + EDGE_CASE_STRINGS
        + ["tab\there", "two\nlines"]
    )
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice(surnames),
            rng.choice([None, *TYPICAL_VALUES["age"]]),
            rng.choice(TYPICAL_VALUES["gender"] + MISSING_VALUES),
            rng.choice(
                [None, float("nan"), 0.1, *map(float, TYPICAL_VALUES["balance"])]
            ),
            rng.choice([None, True, False, False]),
        )
        for _ in range(80)
    ]
    return rows + [(None, "Arbel", 30, "F", 0.0, False)] * 40


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(11)
    fill_values = {"surname": "Arbel", "geography": "North", "gender": "F"}
    fill_values |= {
        name: round(sum(TYPICAL_VALUES[name]) / len(TYPICAL_VALUES[name]) - 0.01, 2)
        for name in NUMERIC_INPUTS
    }
    forest_sizes = {"live": (7, 4), "candidate": (3, 7)}
    return {
        "churn_source": [
            (customer_id, *_generate_raw_values(rng, False))
            for customer_id in range(1, 241)
        ],
        "scoring_feed": _generate_skewed_feed(rng),
        "scoring_lines": _lines(rng),
        "typed_customers": _generate_typed_customers(rng),
        "model_fills": [
            ("live", *map(fill_values.get, INPUTS)),
            (
                "candidate",
                *map((fill_values | {"gender": "M", "age": 25.0}).get, INPUTS),
            ),
        ],
        "model_codes": [
            (model_name, name, value, float(code), 100 - code)
            for model_name in forest_sizes
            for name in CATEGORIES
            for code, value in enumerate(
                sorted({*TYPICAL_VALUES[name], "é"}, reverse=model_name == "live")
            )
        ],
        "model_nodes": [
            (model_name, *node)
            for model_name, forest_size in forest_sizes.items()
            for node in generate_random_nodes(rng, THRESHOLDS, *forest_size)
        ],
    }


def write_tables(spark, data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            small_table(spark, rows, TABLES[name]).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
