"""Edge-case tests for column expressions and the line parser. All text values and malformed lines are synthetic."""

import math
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from playgauge.functions.buckets import power_of_ten_band, power_of_two_band
from playgauge.functions.fields import prefix_year, valid_year, word_count
from playgauge.functions.metrics import regression_metrics
from playgauge.sources.literals import (
    parse_any_record,
    parse_flat_record,
    parse_record,
    typed_fields,
)
from playgauge.sources.tables import REVIEW_FIELDS
from tests import brute_force as plain
from tests import made_up


def evaluate(spark, values, column):
    return (
        spark.createDataFrame(pa.table({"x": values}))
        .select(column)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_word_count_matches_python_split(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "a".join(["", *characters[start : start + 64], ""])
        for start in range(0, len(characters), 64)
    ]
    texts += [
        f"{space}a{space}{space}b" for space in characters if space.isspace()
    ] + made_up.TEXTS
    texts += ["a\xe9" * 200_000, "\u6f22 " * 200_000]
    assert evaluate(spark, texts, word_count("x")) == [
        None if text is None else len(text.split()) for text in texts
    ]


def test_year_extraction(spark):
    dates = [
        *made_up.DATES,
        "2016-02-29",
        "1900-02-29",
        "2015-01-01\n",
        "2015-01-01T00",
        "9999-12-31",
        "1582-10-10",
    ]
    assert evaluate(spark, dates, valid_year("x")) == [
        plain.parse_year({"date": date}) for date in dates
    ]
    prefixes = ["2015-02-30", "0000-00-00", "20160", "201", " 2015", "-201", None]
    assert evaluate(spark, prefixes, prefix_year("x")) == [
        2015,
        0,
        2016,
        None,
        None,
        None,
        None,
    ]


def test_bucket_boundaries_are_exact(spark):
    assert evaluate(spark, [1, 3, 4, 2**53 - 1, 2**53], power_of_two_band("x")) == [
        1,
        2,
        4,
        2**52,
        2**53,
    ]
    assert evaluate(spark, [1, 999, 1000, 10**15 - 1], power_of_ten_band("x")) == [
        1,
        100,
        1000,
        10**14,
    ]


def test_over_and_under_counts_exclude_exact_null_and_nan_predictions(spark):
    predictions_df = spark.createDataFrame(
        pa.table({"p": [1.0, 2.0, 3.0, 4.0, None, math.nan]})
    )
    metric_exprs = regression_metrics(col("p"), lit(2.0))
    assert predictions_df.agg(*metric_exprs).first()[1:] == (2, 1)
    assert predictions_df.where("false").agg(*metric_exprs).first() == (None, 0, 0)


LITERAL_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.text(), LITERAL_VALUES), st.sampled_from([repr, ascii]))
def test_record_round_trips_through_python_literal(record, serialize):
    assert repr(parse_record(f" {serialize(record)}\t")) == repr(record)


STRING_PIECES = [
    *"a1\xe9\0\f'\"\\",
    ", ",
    r"\\",
    r"\n",
    r"\x4",
    r"\ud83e",
    r"\udd8a",
    r"\U0011",
]
STRINGS = st.builds(
    lambda prefix, quote, pieces: prefix + quote + "".join(pieces) + quote,
    st.sampled_from(["", "u", "r"]),
    st.sampled_from("'\""),
    st.lists(st.sampled_from(STRING_PIECES), max_size=4),
)
VALUES = STRINGS | st.sampled_from(
    ["True", "None", "-0", "-0.0", "007", "1.", "2.50", "1e3", "9" * 30, "٣"]
)


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
@settings(database=None, deadline=None, max_examples=1_000)
@given(
    st.lists(st.tuples(st.sampled_from("ab"), VALUES), max_size=3),
    st.sampled_from(["}", "}", ", }", "}}", ""]),
)
def test_flat_record_fast_path_matches_general_parser(items, suffix):
    def try_parse(parser):
        try:
            return repr(
                parser(
                    "{"
                    + ", ".join(f"u'{key}': {value}" for key, value in items)
                    + suffix
                )
            )
        except ValueError:
            return "rejected"

    assert try_parse(parse_flat_record) in ("None", try_parse(parse_any_record))


@pytest.mark.parametrize(
    ("line", "record"),
    [
        (
            r"""{u'a': u'v\xe9r', "b": "it's", 'a ': +1e3,}""",
            {"a": "v\xe9r", "b": "it's", "a ": 1000.0},
        ),
        ("{'hours': 1, 'hours': 2}", {"hours": 2}),
        (r"{'text': u'\ud83e\udd8a \ud83e'}", {"text": "\U0001f98a \ud83e"}),
        ("{'text': 'None, True # }'}", {"text": "None, True # }"}),
    ],
)
def test_parse_record_accepts_supported_literals(line, record):
    assert parse_record(line) == record


@pytest.mark.parametrize(
    "line",
    [
        "",
        "{'a': 1",
        "{'a': 1}{'a': 2}",
        "{'a': 1}, {'a': 2}",
        "{'a': 1} # more",
        "{'a': nan}",
        "{'a': 007}",
        '{"a": true}',
        "{'a': -True}",
        "{'a': 1 + 2}",
        "{'a': (1, 2)}",
        "{'a': b'x'}",
        "{'a': f'{1}'}",
        r"{'a': '\x1'}",
        "{1: 2}",
        "{**{}}",
        "{'a', 'b'}",
        "{'a': '\0'}",
        pytest.param("{'a': " + "[" * 5000 + "]" * 5000 + "}", id="deep"),
    ],
)
def test_parse_record_rejects_malformed_lines(line):
    with pytest.raises(ValueError):
        parse_record(line)


def test_parse_record_does_not_execute_code(tmp_path):
    with pytest.raises(ValueError):
        parse_record(f"{{'hours': open({str(tmp_path / 'proof')!r}, 'w')}}")
    assert not (tmp_path / "proof").exists()


@pytest.mark.parametrize(
    ("value", "hours"),
    [(" 7.5 ", 7.5), ("-.5e1", -5.0), ("3.", 3.0), (12, 12.0)]
    + [
        (invalid, None)
        for invalid in (
            "1,200.5",
            "3 hrs",
            "1_0",
            "nan",
            "1e999",
            "\u0663",
            "",
            True,
            10**400,
            math.inf,
            [1],
        )
    ],
    ids=lambda value: ascii(value)[:12],
)
def test_hours_accepts_only_finite_numbers_and_numeric_strings(value, hours):
    assert dict(zip(REVIEW_FIELDS, typed_fields({"hours": value})))["hours"] == hours
