"""Builders for small test tables. All names, texts and malformed lines are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playgauge.sources.tables import SCHEMAS

START = datetime(2018, 1, 1, tzinfo=UTC)

NAMES = [
    "",
    " guest",
    "Guest",
    "caf\xe9",
    "cafe\u0301",
    'o\'hara "q"',
    "\uff5e",
    "\U0001f98a",
    "a\\b",
    "null",
]
TEXTS = [
    "",
    "  ",
    "a\xa0b",
    "a\u200bb",
    "\t\na\x1cb\x85c\u3000",
    "x\u2028y " * 300,
    "ok :\\",
    None,
]
DATES = [
    "",
    "201",
    "2015-02-30",
    "0000-01-01",
    "0001-01-01",
    "2016-2-3",
    "2016-02-29 ",
    "\u0662015-01-01",
    None,
]
HOURS = [None, math.nan, math.inf, -math.inf, -1.0, -7.5, -0.5, 0.0, 0.0, 1.0, 3.0]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, n_files: int = 1, **tables: list[dict]) -> str:
    """Write every table under ``data_dir``. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        for i in range(n_files):
            add_file(data_dir, table_name, tables.get(table_name, [])[i::n_files])
    return str(data_dir)


def review(**overrides) -> dict:
    """Return a review with valid defaults for all nine fields, applying any overrides."""
    defaults = dict(
        username="ann",
        hours=2.0,
        products=5,
        product_id="10",
        page_order=1,
        date="2015-06-01",
    )
    return {
        **defaults,
        "text": "good fun",
        "early_access": False,
        "page": 1,
        **overrides,
    }


def with_review_numbers(reviews: list[dict]) -> list[dict]:
    return [{"review_no": 3 * i + 1, **row} for i, row in enumerate(reviews)]


def linear_models() -> list[dict]:
    def make_model(name, target, intercept, weights, threshold=None):
        scaling = dict(
            fills=[9.5, 80.0, 4.5, 0.2, 30.0],
            centers=[1, 2, 0, 0, 3.0],
            spreads=[50, 100, 9, 1, 60.0],
        )
        return dict(
            scaling,
            model_name=name,
            target=target,
            threshold=threshold,
            intercept=intercept,
            weights=weights,
        )

    return [
        make_model("plain/hours", "hours", 20.0, [3.0, -2.0, 0.0, -4.0, 6.0]),
        make_model("", "log_hours", 3.0, [0.1, -0.3, 0.1, -0.5, 0.4]),
        make_model(
            "high", "high_hours", -0.2, [0.7, -0.6, 0.1, -0.5, 1.1], threshold=3.0
        ),
        make_model(
            "coin", "high_hours", 0.0, [0.0, 0.0, 0.0, 900.0, 0.0], threshold=1e9
        ),
    ]


def make_edge_case_tables(n_reviews: int = 600) -> dict[str, list[dict]]:
    """Generate tables that combine every kind of dirty data with key skew.

    One user, one product and one delivery each account for about a third of the rows.
    """
    rng = random.Random(7)
    users = [f"user{i}" for i in range(60)] + NAMES
    products = [str(i * i + 8) for i in range(40)] + [""]

    def maybe_edge_case(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def random_keys():
        user = "guest" if rng.random() < 0.36 else rng.choice([*users, None, None])
        return dict(
            username=user,
            product_id="77" if rng.random() < 0.36 else rng.choice([*products, None]),
        )

    def random_review():
        page = rng.randint(1, 90)
        is_early_access = rng.random() < 0.3
        return review(
            **random_keys(),
            hours=maybe_edge_case(
                HOURS,
                round(rng.lognormvariate(1 + page / 40 - is_early_access, 0.8), 1),
            ),
            products=maybe_edge_case([None], rng.randint(0, 300)),
            page_order=maybe_edge_case([None], rng.randrange(10)),
            date=maybe_edge_case(
                DATES,
                f"{rng.randint(2012, 2017)}-0{rng.randint(1, 9)}-1{rng.randrange(10)}",
            ),
            text=maybe_edge_case(TEXTS, "word " * rng.randrange(40)),
            early_access=maybe_edge_case([None], is_early_access),
            page=maybe_edge_case([None], page),
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        return rows

    def random_timestamp():
        return START + timedelta(
            hours=12 * rng.randrange(60), seconds=-rng.randrange(2)
        )

    def make_factors(ids, key_column):
        vectors = [[rng.randrange(5) / 4 for _ in range(10)] for _ in ids]
        vectors[1], vectors[2], vectors[3] = (
            [0.0] * 10,
            vectors[0],
            [2 * x for x in vectors[0]],
        )
        return [
            {key_column: entity_id, "factors": vector}
            for entity_id, vector in zip(ids, vectors)
        ]

    reviews = with_duplicates([random_review() for _ in range(n_reviews)])
    reviews = [{"review_no": 2**60 + i * i, **row} for i, row in enumerate(reviews)]
    rng.shuffle(reviews)
    feed = []
    for i in range(n_reviews // 3):
        crawled_at = random_timestamp()
        fields = random_review() | maybe_edge_case(
            [{"username": f"new{i % 7}"}, {"product_id": f"9{i % 3}00"}], {}
        )
        delay = timedelta(hours=maybe_edge_case([30, 280], 0))
        feed.append(
            dict(
                delivery_no=2**40 - 3 * i,
                crawled_at=crawled_at,
                received_at=crawled_at + delay,
                **fields,
            )
        )
    feed[0].update(review(username="user1", product_id="9"))
    requests = [
        dict(request_no=2**35 + i, requested_at=random_timestamp(), **random_keys())
        for i in range(n_reviews // 4)
    ]
    return {
        "reviews": reviews,
        "review_lines": _make_dump(
            [_inject_type_errors(random_review(), rng) for _ in range(n_reviews)], rng
        ),
        "review_json": _make_json_dump(
            [_inject_type_errors(random_review(), rng) for _ in range(n_reviews // 3)]
        ),
        "review_feed": with_duplicates(feed + [feed[0]] * (n_reviews // 6)),
        "score_requests": with_duplicates(requests),
        "saved_user_factors": make_factors(
            ["guest", "idle", *users[1:40], *NAMES], "username"
        ),
        "saved_product_factors": make_factors(
            ["77", "5", *products[1:32], ""], "product_id"
        ),
        "saved_models": linear_models(),
    }


def _inject_type_errors(record: dict, rng: random.Random) -> dict:
    mutations = [
        {"hours": " 7.5 "},
        {"hours": "1,200.5"},
        {"hours": 12},
        {"hours": True},
        {"products": 2**31},
        {"products": "12"},
        {"page": 2.0},
        {"product_id": 77},
        {"username": 1.5},
        {"early_access": 1},
        {"early_access": "yes"},
        {"line_no": -1, "record": {"hours": 9.0, "tags": [1, None, "x"]}},
    ]
    if rng.random() < 0.25:
        record |= rng.choice(mutations)
    if rng.random() < 0.1:
        del record[rng.choice(list(record))]
    return record


def _make_dump(records: list[dict], rng: random.Random) -> list[dict]:
    """Build raw lines for four files: the first has most lines, the second is clean, the last has no valid records."""
    lines = [repr(record) for record in records]
    malformed = [
        "",
        " \t",
        lines[0][:40],
        lines[0] + lines[1],
        "[1, 2]",
        "<p>busy</p>",
        "{'hours': float('3')}",
    ]
    clean = [
        f"  {line} " for line in lines[-40:] if "nan" not in line and "inf" not in line
    ]
    files = {
        "a.gz": lines[:-100] + lines[:9] + malformed,
        "b c%.gz": clean,
        "007": lines[-100:-40],
        "z.gz": malformed,
    }
    rng.shuffle(files["a.gz"])
    rows = [
        dict(file_name=name, line=line)
        for name, content in files.items()
        for line in content
    ]
    rows = [{"line_no": 2**33 + 5 * i, **row} for i, row in enumerate(rows)]
    rng.shuffle(rows)
    return rows


def _make_json_dump(records: list[dict]) -> list[dict]:
    valid = '{"hours": 2.5, "page": 3}'
    edge_cases = [
        "",
        " ",
        "null",
        '"busy"',
        f"[{valid}]",
        valid[:-1],
        valid * 2,
        f"{valid},{valid}",
        f"{valid}] x",
    ]
    edge_cases += [
        "{}",
        f" {valid}\t",
        "{'hours': 1.0}",
        '{"Hours": 1}',
        '{"hours": 1, "hours": 4e0}',
        '{"hours": 1,}',
    ]
    edge_cases += [
        '{"hours": 1e999}',
        '{"hours": 2, "page": 1e2, "text": [1], "date": {"hours": 1}, "early_access": 2}',
    ]
    return [
        dict(line_no=7 * i, line=line)
        for i, line in enumerate([*map(json.dumps, records), *edge_cases])
    ]
