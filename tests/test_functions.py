"""Tests for column functions against hand-computed results."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from panelcast.functions import arrays, dates, forecasts, keys, metrics
from tests.samples import LARGE_ID, NAN

SCORED_SCHEMA = "y double, yhat double, is_holiday boolean"


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_wmae_weights_holiday_rows_by_five(table):
    df = table(SCORED_SCHEMA, [(10, 12, False), (20, 26, True)])
    assert values(df, metrics.wmae()) == [32 / 6]


def test_missing_prediction_nulls_wmae_but_not_matched_wmae(table):
    df = table(SCORED_SCHEMA, [(10, 12, False), (20, None, True)])
    assert df.agg(metrics.wmae(), metrics.matched_wmae()).first() == (None, 2)
    assert values(table(SCORED_SCHEMA, []), metrics.wmae()) == [None]


def test_round_for_ranking_ignores_summation_order_differences(table):
    scores = table(
        "score double", [(0.1 + 0.2 + 0.3,), (0.3 + 0.2 + 0.1,), (0.6000001,), (None,)]
    )
    assert values(scores, metrics.round_for_ranking("score")) == [
        0.6,
        0.6,
        0.6000001,
        None,
    ]


def test_clipping_preserves_nulls_and_negative_cap_overrides_lower_bound(table):
    df = table(
        "yhat double, cap double",
        [(-3, 20), (5, 20), (50, 20), (None, 20), (NAN, 20), (5, -2), (50, None)],
    )
    assert values(df, forecasts.clipped(forecasts.nan_to_null("yhat"), "cap")) == [
        0,
        5,
        20,
        None,
        None,
        -2,
        50,
    ]


def test_blend_normalises_weights_and_ignores_zero_weight_members(table):
    df = table("a double, b double, c double", [(10, 20, None), (None, 20, 30)])
    assert values(df, forecasts.blended({"a": 1, "b": 3, "c": 0})) == [17.5, None]


def test_blend_of_identical_members_preserves_exact_value(table):
    members = [(step / 10,) * 3 for step in range(100)]
    blend = forecasts.blended({"a": 1, "b": 1, "c": 1})
    assert values(table("a double, b double, c double", members), blend) == [
        row[0] for row in members
    ]


@pytest.mark.parametrize(
    "weights",
    [{}, {"a": 0}, {"a": 1, "b": -1}, {"a": 0.1, "b": 0.2, "c": -0.3}, {"a": NAN}],
)
def test_blend_weights_that_sum_to_zero_are_rejected(spark, weights):
    with pytest.raises(ValueError, match="sum to 0"):
        forecasts.blended(weights)


def test_calendar_columns_use_calendar_year_and_encode_iso_week_53_as_week_1(table):
    days = table("week_date date", [(date(2010, 1, 1),), (date(2010, 1, 8),)])
    week_53, week_1 = days.withColumns(dates.calendar_columns()).collect()
    assert (week_53.cal_year, week_53.iso_week, week_1.iso_week) == (2010, 53, 1)
    assert (week_53.week_sin, week_53.week_cos) == pytest.approx(
        (week_1.week_sin, week_1.week_cos)
    )


def test_flags_black_friday_and_pre_christmas_weeks(table):
    days = [date(2011, 11, day) for day in (22, 23, 29, 30)] + [
        date(2011, 12, 23),
        date(2011, 12, 30),
    ]
    flagged_df = table("week_date date", [(day,) for day in days]).withColumns(
        dates.retail_week_columns()
    )
    assert values(flagged_df, "is_black_friday") == [0, 1, 1, 0, 0, 0]
    assert values(flagged_df, "pre_christmas") == [0, 0, 0, 0, 1, 0]


def test_utc_date_ignores_session_time_zone(table, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2012, 11, 1, 23, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    df = table("at timestamp", [(ts,) for ts in timestamps])
    assert values(df, dates.utc_date("at")) == [ts.date() for ts in timestamps]


def test_row_id_concatenates_keys_and_store_is_parsed_from_series_id(table):
    df = table(
        "store bigint, dept bigint, week_date date", [(LARGE_ID, 2, date(2012, 11, 2))]
    )
    assert df.select(
        keys.row_id(), keys.store_from_series_id(keys.series_id())
    ).first() == ("5000000000_2_2012-11-02", LARGE_ID)


def test_type_code_requires_exact_store_type_match(table):
    types = table(
        "store_type string",
        [(name,) for name in ("A", "B", "C", "D", "a", "A ", "", None)],
    )
    assert values(types, keys.type_code()) == [0, 1, 2, None, None, None, None, None]


def test_array_statistics(table):
    df = table("v array<double>", [([1, 2, 3, 10],), ([0.1] * 7,)]).withColumn(
        "mean", arrays.array_mean("v")
    )
    assert values(df, "mean") == pytest.approx([4, 0.1])
    assert values(df, arrays.sorted_median("v")) == [2.5, 0.1]
    assert values(df, arrays.population_stddev_or_one("v", col("mean"))) == [
        pytest.approx(12.5**0.5),
        1,
    ]
