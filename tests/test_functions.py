"""Tests comparing the Spark expression builders with pure Python reference results."""

import json
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from billwright.errors import ConfigurationError
from billwright.functions import dates, money, text
from billwright.functions.dates import DateWindow
from tests.building import at, make_df, values

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, expression, schema, rows):
    indexed_rows = [
        (i, *row) if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return [
        v
        for _, v in values(
            make_df(spark, f"i INT, {schema}", indexed_rows), "i", expression
        )
    ]


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        at("2025-03-01"),
        at("2025-02-28T23:59:59.999999"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, dates.utc_month("t"), "t TIMESTAMP", timestamps) == [
        "2025-03",
        "2025-02",
        "1969-12",
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, dates.utc_hour("t"), "t TIMESTAMP", timestamps) == hours
    assert (
        evaluate(spark, dates.format_utc_timestamp("t"), "t TIMESTAMP", timestamps)[1]
        == "2025-02-28 23:59:59"
    )


def test_date_window_bounds_are_inclusive(spark):
    window = DateWindow.ending(
        datetime(2025, 7, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    )
    assert window == DateWindow(date(2025, 5, 31), date(2025, 6, 30))
    timestamps = map(
        at, ["2025-05-30T23:59:59", "2025-05-31", "2025-06-30T23:59:59", "2025-07-01"]
    )
    in_window = evaluate(spark, window.has_instant("t"), "t TIMESTAMP", timestamps)
    assert in_window == [False, True, True, False]


def test_last_months_crosses_year_boundary():
    window = DateWindow.last_months(3, at("2024-02-10"))
    assert window == DateWindow(date(2023, 12, 1), date(2024, 2, 29))


def test_rejects_naive_datetime_and_inverted_window():
    with pytest.raises(ConfigurationError):
        dates.timestamp_literal(datetime(2025, 1, 1))
    with pytest.raises(ConfigurationError):
        DateWindow(date(2025, 1, 2), date(2025, 1, 1))


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-3, 10**15)), min_size=30
    )
)
@example(
    [(1, 16), (-1, 16), (5004, 10000), (5005, 10000), (500499999999, 10**12), (1, 0)]
)
def test_rounded_percent_avoids_double_rounding(spark, pairs):
    def compute_percent_tenths(numerator, divisor):
        magnitude = floor(Fraction(abs(numerator) * 1000, divisor) + Fraction(1, 2))
        return magnitude if numerator >= 0 else -magnitude

    scaled_expr = f"BIGINT({money.rounded_percent('n', 'd', 1)} * 10)"
    expected = [compute_percent_tenths(n, d) if d > 0 else None for n, d in pairs]
    assert evaluate(spark, scaled_expr, "n BIGINT, d BIGINT", pairs) == expected


@few_examples
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
@example([2**63 - 1] * 5)
def test_wide_sums_do_not_overflow(spark, numbers):
    df = make_df(spark, "n BIGINT", [(number,) for number in numbers])
    assert values(df, money.wide_sum("n")) == [str(sum(numbers))]


def test_parse_id_accepts_only_ascii_digits_in_bigint_range(spark):
    valid_ids = {
        "42": 42,
        "0042": 42,
        "0" * 30 + "7": 7,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_ids = [
        "",
        " 42",
        "42\n",
        "+42",
        "-42",
        "42.0",
        "4e1",
        "٤٢",
        "9223372036854775808",
        None,
    ]
    parsed = evaluate(spark, text.parse_id("s"), "s STRING", [*valid_ids, *invalid_ids])
    assert parsed == [*valid_ids.values(), *[None] * len(invalid_ids)]


def test_strip_and_terms_handle_unicode(spark):
    assert evaluate(spark, text.strip("s"), "s STRING", ["\u3000\n a b\xa0\x85"]) == [
        "a b"
    ]
    assert evaluate(spark, text.terms("s"), "s STRING", ["Été_5G, ² straße"]) == [
        ["été", "5g", "straße"]
    ]


def test_strict_json_accepts_only_a_single_complete_value(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "{'a': 1}",
        "",
        None,
    ]
    valid = ['{"a": 1}', ' {"a": [1]}\n', "[]"]
    accepted = evaluate(
        spark,
        f"{text.parse_json_strict('s')} IS NOT NULL",
        "s STRING",
        malformed + valid,
    )
    assert accepted == [False] * len(malformed) + [True] * len(valid)


@few_examples
@given(st.lists(st.text(), min_size=40))
@example(
    [
        "",
        'a"b\\c/',
        "".join(map(chr, range(300))),
        "請求 📱",
        "$1 \\u0041",
        "\ufeff\uffff",
    ]
)
def test_json_string_escaping_matches_json_dumps(spark, strings):
    escaped = evaluate(spark, text.ascii_json_string("s"), "s STRING", strings)
    assert escaped == [json.dumps(value) for value in strings]
