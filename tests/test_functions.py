import math
import random
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from loanlens.functions.csv_fields import format_plain_decimal, split_fields, unescape
from loanlens.functions.money import (
    amount_of,
    exact_sum,
    share_sort_key,
    share,
    sum_money,
    total_from_parts,
    round_total,
)
from loanlens.functions.periods import date_from_id, utc_day
from loanlens.functions.ratios import ratio_sort_key, percent, ratio_of_ratios
from tests.building import values

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def round_half_up(fraction, places):
    return math.copysign(
        math.floor(abs(fraction) * 10**places + Fraction(1, 2)) / 10**places, fraction
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**10), 10**10), st.integers(-(10**18), 10**18)),
        min_size=20,
    )
)
@example(
    [(201, 20_000), (23, 160), (-23, 160), (23, -160), (1, 0), (10**14 - 1, 2 * 10**18)]
)
def test_percent_rounds_half_away_from_zero(spark, pairs):
    result_df = spark.createDataFrame(pairs, "part long, whole long").select(
        percent("part", "whole")
    )
    assert values(result_df) == [
        (round_half_up(Fraction(100 * a, b), 2) if b else None,) for a, b in pairs
    ]


def test_exact_sum_does_not_overflow_beyond_64_bits(spark):
    numbers = [2**63 - 1] * 5 + [-(2**63), -3, None]
    total = (
        spark.createDataFrame([(number,) for number in numbers], "n long")
        .agg(exact_sum("n"))
        .first()[0]
    )
    assert total == sum(filter(None, numbers))


def test_round_total_does_not_overflow_beyond_64_bits(spark):
    total = total_from_parts(lit("160500000000000000049"), lit(0.0))
    assert values(
        spark.range(1).select(round_total(total), round_total(total, 0.6))
    ) == [(1.605e18, 9.63e17)]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([100.004] * 10, 1000.04),
        ([100.004] * 1000, 100_004),
        ([1e17, 32.0], 100_000_000_000_000_032.0),
        ([1e30, 0.01, -1e30], 0.01),
        ([1.7e308, 5.0], 1.7e308),
        ([3.9e16] * 1000, 3.9e19),
        ([1e-30, 1e-30, None], 2e-30),
    ],
)
def test_sum_money_preserves_precision_for_finite_amounts(spark, amounts, expected):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    assert values(df.agg(amount_of(sum_money("amount")))) == [(expected,)]


def test_sum_money_is_exact_and_returns_zero_when_no_rows_match(spark):
    df = spark.range(1000).select(lit(0.1).alias("amount"))
    assert values(df.agg(sum_money("amount"), sum_money("amount", lit(False)))) == [
        ((10_000, 0), (0, 0))
    ]


def test_share_sort_key_orders_typical_and_extreme_totals(spark):
    pairs = [
        (1.0, 0.0),
        (1.0, 1e30),
        (1.0, 3.0),
        (1e30, 2e30),
        (2.0, 3.0),
        (3e16, 0.01),
        (1e30, 1.0),
    ]
    grouped = spark.createDataFrame(pairs, "a double, b double").groupBy("a", "b")
    shares_df = grouped.agg(
        share(sum_money("a"), sum_money("b")).alias("pct"),
        share_sort_key(sum_money("a"), sum_money("b")).alias("key"),
    )
    assert values(shares_df.orderBy("key"), "pct") == [
        (None,),
        (0,),
        (33.33,),
        (50,),
        (66.67,),
        (3e20,),
        (1e32,),
    ]


def test_ratio_sort_key_distinguishes_ratios_beyond_double_precision(spark):
    pairs = [
        (1, 3),
        (10**9, 3 * 10**9),
        (4 * 10**8, 4 * 10**8 + 1),
        (4 * 10**8 + 1, 4 * 10**8 + 2),
    ]
    assert pairs[2][0] / pairs[2][1] == pairs[3][0] / pairs[3][1]
    keys = values(
        spark.createDataFrame(pairs, "a long, b long").select(ratio_sort_key("a", "b"))
    )
    assert keys[0] == keys[1] < keys[2] < keys[3]


def test_ratio_of_ratios_handles_large_totals_and_zero_divisors(spark):
    operands = [
        (201, 400, 1, 2),
        (3 * 10**21, 10**22, 10**21, 10**22),
        (1, 0, 1, 1),
        (1, 1, 0, 1),
        (1, 1, 1, 0),
    ]
    df = spark.createDataFrame(
        [tuple(map(str, row)) for row in operands],
        "a string, b string, c string, d string",
    )
    assert values(df.select(ratio_of_ratios(("a", "b"), ("c", "d"), 2))) == [
        (1.01,),
        (3.0,),
        *[(None,)] * 3,
    ]


@pytest.mark.parametrize("size", [10**6, 10**17, 10**30])
def test_ratio_of_ratios_rounds_exactly_across_magnitudes(spark, size):
    rng, operands = random.Random(0), []
    for _ in range(70):
        x, y = rng.randrange(size, 2 * size), rng.randrange(size, 2 * size)
        operands += [
            (sign * (1235 * x + offset), 3000 * x, y, 3 * y)
            for offset in (-1, 0, 1)
            for sign in (1, -1)
        ]
    df = spark.createDataFrame(
        [tuple(map(str, row)) for row in operands],
        "a string, b string, c string, d string",
    )
    expected = [
        (sign * value,) for value in (1.23, 1.24, 1.24) for sign in (1, -1)
    ] * 70
    assert values(df.select(ratio_of_ratios(("a", "b"), ("c", "d"), 2))) == expected


def test_date_from_id_accepts_only_valid_dates_in_calendar_range(spark):
    dates_df = spark.range(20211200, 20250200).select(
        date_from_id(col("id").cast("int")).alias("day")
    )
    assert values(dates_df.dropna().orderBy("day")) == [
        (date(2022, 1, 1) + timedelta(days),) for days in range(1096)
    ]


def test_utc_day_returns_date_in_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2024, 2, 29, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    dates_df = spark.range(1).select(
        *(utc_day(lit(timestamp)) for timestamp in timestamps)
    )
    assert values(dates_df) == [tuple(timestamp.date() for timestamp in timestamps)]


def reference_split_csv_line(line):
    """Split a CSV line into fields with a character-level state machine; return None for malformed quoting."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [""]
    for _ in range(8):
        lines = ["", *(line + character for line in lines for character in 'a",')]
    result_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).select(transform(split_fields("line"), unescape))
    assert values(result_df) == [(reference_split_csv_line(line),) for line in lines]


def test_split_fields_handles_very_long_quoted_lines(spark):
    line = ",".join(['"' + 'x""' * 50_000 + '"'] + ['""'] * 50_000)
    fields = (
        spark.createDataFrame([(line,)], "line string")
        .select(split_fields("line"))
        .first()[0]
    )
    assert fields == ['x""' * 50_000] + [""] * 50_000


@few_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
@example([0.0, 0.01, 1e7, 184_920_000.25, -1e22, 5e-324, 1.7976931348623157e308])
def test_format_plain_decimal_round_trips(spark, numbers):
    formatted = [
        text
        for (text,) in values(
            spark.createDataFrame(numbers, "double").select(
                format_plain_decimal("value")
            )
        )
    ]
    assert [float(text) for text in formatted] == numbers
    assert set("".join(formatted)) <= set("-.0123456789")
