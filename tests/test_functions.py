from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import INF, NAN, create_df
from wickmill.functions import market_time, money, numeric, parsing


def apply(spark, function, data_type, values):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(function(col("x"))).toArrow()[0].to_pylist()


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_exact_and_scaled_rounding_differ_on_inexact_midpoint(spark):
    assert apply(spark, money.round_exact, "double", [2.675, 0.125, 0.375]) == [
        2.67,
        0.12,
        0.38,
    ]
    assert apply(spark, money.round_scaled, "double", [2.675, 0.125]) == [2.68, 0.12]


@pytest.mark.parametrize("places", [2, 6])
def test_exact_rounding_matches_python_near_midpoints(spark, places):
    midpoints = (np.arange(-20_000, 20_000) + 0.5) / 10**places
    values = np.hstack(
        [midpoints, np.nextafter(midpoints, INF), np.nextafter(midpoints, -INF)]
    ).tolist()
    rounded = apply(spark, lambda x: money.round_exact(x, places), "double", values)
    assert rounded == [round(value, places) for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=50))
def test_exact_rounding_matches_python_on_any_amount(spark, values):
    assert apply(spark, money.round_exact, "double", values) == [
        round(v, 2) for v in values
    ]


def test_sum_money_is_exact(spark):
    amounts_df = create_df(spark, "x double", [(0.1,)] * 1000 + [(None,)])
    assert amounts_df.agg(money.sum_money(col("x"))).first()[0] == 100.0
    assert (
        amounts_df.where("x IS NULL").agg(money.sum_money(col("x"))).first()[0] == 0.0
    )


def test_missing_values_become_null(spark):
    values = [1.0, NAN, -INF, None]
    assert apply(spark, numeric.finite_or_null, "double", values) == [
        1.0,
        None,
        None,
        None,
    ]
    assert apply(spark, numeric.nan_to_null, "double", values) == [
        1.0,
        None,
        -INF,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_market_time_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        utc_datetime(2025, 7, 2, 3, 59),
        utc_datetime(2025, 7, 2, 4),
        utc_datetime(2025, 1, 2, 4, 59),
        None,
    ]
    expected_days = [date(2025, 7, 1), date(2025, 7, 2), date(2025, 1, 1), None]
    assert (
        apply(spark, market_time.trading_day, "timestamp", timestamps) == expected_days
    )
    dst_boundary_dates = [date(2025, 3, 9), date(2025, 3, 10)]
    expected_midnights = [utc_datetime(2025, 3, 9, 5), utc_datetime(2025, 3, 10, 4)]
    assert (
        apply(spark, market_time.market_midnight, "date", dst_boundary_dates)
        == expected_midnights
    )
    expected_strings = ["2025-03-09 00:00:00-05:00", "2025-03-10 00:00:00-04:00"]
    assert (
        apply(spark, market_time.market_midnight_text, "date", dst_boundary_dates)
        == expected_strings
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "double",
            {"-2e3": -2000.0, ".5": 0.5, "inf": INF},
            ["1d", "1..2", "n/a", "NaN"],
        ),
        ("int", {"7": 7, "-7.0": -7}, ["7.5", "3000000000", ""]),
        ("bigint", {"3000000000": 3_000_000_000}, ["1e3x"]),
        ("boolean", {"True": True, "False": False}, ["yes", "1"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-30", "2025", "2025-01-01\n"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            ["2025-03-09"],
        ),
        (
            "timestamp",
            {
                "2025-01-02T03:04:05.123456789Z": utc_datetime(
                    2025, 1, 2, 3, 4, 5, 123456
                )
            },
            ["2025-01-02T03:04:05.1"],
        ),
    ],
)
def test_parsing_is_strict(spark, data_type, good, bad):
    parsed = apply(
        spark, lambda x: parsing.parse(x, data_type), "string", [*good, *bad]
    )
    assert parsed == [*good.values(), *[None] * len(bad)]


def test_json_must_be_exactly_one_value(spark):
    valid = ["{}", " [1,\n2] ", "null", '"text"', '{"a": 1, "a": 2}']
    # Synthetic inputs, deliberately malformed.
    invalid = ["", "[1", "{} {}", "[1] x", "1,2", "1]", '1,"x"]', "{'a': 1}", "<html>"]
    results = apply(spark, parsing.is_json, "string", valid + invalid)
    assert results == [True] * len(valid) + [False] * len(invalid)
