"""Test exact rounding, timestamp parsing and flight deduplication keys."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import utc_timestamp, make_flight, create_df, collect_tuples
from windsock.functions import times
from windsock.functions.flights import dedup_key, event_date
from windsock.functions.means import ExactMean, exact_mean, percentage


def round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def decimal_mean(values) -> float:
    return round_half_up(sum(Decimal(repr(value)) for value in values) / len(values))


def create_grouped_df(spark, groups):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    return create_df(spark, {"g": "int", "x": "double"}, rows)


def compute_spark_means(spark, groups) -> list:
    means_df = (
        create_grouped_df(spark, groups).groupBy("g").agg(exact_mean("x").alias("mean"))
    )
    return [mean for _, mean in sorted(collect_tuples(means_df))]


def test_mean_rounds_half_away_from_zero(spark):
    cases = [
        ([1.0, 1.01], 1.01),
        ([-1.0, -1.01], -1.01),
        ([1.005, None], 1.01),
        ([1.0049, 1.0051], 1.01),
        ([-1.0049999], -1.0),
        ([1.0049999999999997], 1.0),
        ([0.004, -0.004], 0.0),
        ([None], None),
        ([1e300, 1e300], 1e300),
        ([2_000_000.0, 1.0], 1_000_000.5),
        ([1_000_000.97, 3.2], 500_002.09),
        ([1e300, -1e300, 3.2], 1.07),
    ]
    assert compute_spark_means(spark, [values for values, _ in cases]) == [
        mean for _, mean in cases
    ]


def test_mean_is_exact_on_ties_with_many_decimals(spark):
    rng = random.Random(1)
    groups = []
    for _ in range(2000):
        places = rng.randrange(3, 12)
        unscaled_values = rng.sample(range(-(10**places), 10**places), 3)
        values = [Decimal(unscaled).scaleb(2 - places) for unscaled in unscaled_values]
        tie = Decimal(rng.randrange(-500, 500) * 10 + 5).scaleb(-3)
        epsilon = Decimal(rng.choice([-1, 0, 1])).scaleb(-places)
        groups.append(
            [float(value) for value in (*values, 4 * tie - sum(values) + epsilon)]
        )
    assert compute_spark_means(spark, groups) == [
        decimal_mean(values) for values in groups
    ]


def test_mean_is_accurate_across_magnitudes(spark):
    rng = random.Random(2)

    def generate_value(digits: int) -> float:
        return round(rng.uniform(-1, 1) * 10**digits, rng.choice([2, 2, 3, 12]))

    groups = [
        [generate_value(rng.randrange(5, 25)), generate_value(2)] for _ in range(3000)
    ]
    groups += [[large, small, -large] for large, small in groups[:500]] + [
        [9.9e23] * 5000
    ]
    with localcontext(Context(prec=60)):
        expected_means = [decimal_mean(values) for values in groups]
    for actual, expected in zip(
        compute_spark_means(spark, groups), expected_means, strict=True
    ):
        fits_double_precision = abs(expected) < 2**53 / 100
        assert actual == (
            expected if fits_double_precision else pytest.approx(expected, rel=1e-12)
        )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.decimals(-500, 500, places=6), min_size=1), min_size=20, max_size=40
    )
)
def test_partial_aggregates_merge_to_exact_mean(spark, groups):
    groups = [[float(value) for value in values] for values in groups]
    mean = ExactMean("x")
    grouped_by_sign = (
        create_grouped_df(spark, groups)
        .selectExpr("*", "x > 0 AS half")
        .groupBy("g", "half")
    )
    merged_df = grouped_by_sign.agg(*mean.partial()).groupBy("g").agg(*mean.combined())
    assert dict(collect_tuples(merged_df, "g", mean.result())) == dict(
        enumerate(map(decimal_mean, groups))
    )


def test_percentage_rounds_half_up(spark):
    counts = [
        (part, total) for total in (1, 3, 32, 160, 4000) for part in range(total + 1)
    ]
    df = create_df(spark, {"part": "bigint", "whole": "bigint"}, [*counts, (0, 0)])
    expected = [(round_half_up(Decimal(100 * part) / total),) for part, total in counts]
    assert collect_tuples(df, percentage("part", "whole")) == [*expected, (None,)]


def test_parse_iso_timestamp(spark):
    cases = {
        "2026-03-08 02:30Z": utc_timestamp("03-08 02:30"),
        "2026-03-08T02:30": utc_timestamp("03-08 02:30"),
        "2026-03-08T02:30:15": utc_timestamp("03-08 02:30:15"),
        "2026-03-08T08:00+05:30": utc_timestamp("03-08 02:30"),
        "2026-03-07T23:59:59.999999-00:30": utc_timestamp("03-08 00:29:59.999999"),
    }
    invalid_inputs = [
        "",
        "TBD",
        "2026",
        "2026-03-08",
        "2026-02-30T10:00",
        "2026-03-08T24:00",
        "2026-03-08T10:00:60",
        "2026-03-08T10:00:00.1234567",
        "2026-03-08T10:00+0530",
        "2026-03-08T10:00Z\n",
        " 2026-03-08T10:00",
        "0000-01-01T00:00",
        None,
    ]
    df = create_df(
        spark, {"text": "string"}, [(text,) for text in (*cases, *invalid_inputs)]
    )
    parsed = dict(collect_tuples(df, "text", times.parse_iso_timestamp("text")))
    assert parsed == cases | dict.fromkeys(invalid_inputs)


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc)
    df = create_df(
        spark, {"t": "timestamp"}, [(utc_timestamp("03-08 02:30"),), (before_epoch,)]
    )
    date_col = times.utc_date("t")
    date_parts = (
        date_col,
        times.hour_of_day("t"),
        times.day_of_week(date_col),
        times.is_weekend(date_col),
    )
    assert collect_tuples(
        df, *date_parts, times.format_iso_timestamp(times.utc_hour("t"))
    ) == [
        (date(2026, 3, 8), 2, 0, True, "2026-03-08T02:00:00.000000+00:00"),
        (date(1969, 12, 31), 23, 3, False, "1969-12-31T23:00:00.000000+00:00"),
    ]


def test_dedup_key_and_event_date(spark):
    flights = [
        make_flight(1, "03-09 10:30", "03-10 00:30"),
        make_flight(2, None, "03-10 00:30:00.120000", airline=None, origin_iata=""),
        make_flight(3, None, None),
    ]
    assert collect_tuples(
        create_df(spark, "flight_raw", flights), dedup_key(), event_date()
    ) == [
        ("2026-03-09 10:30:00+00|Quill|AAAA|BBBB", date(2026, 3, 9)),
        ("2026-03-10 00:30:00.12+00|||BBBB", date(2026, 3, 10)),
        (None, date(2026, 3, 8)),
    ]
