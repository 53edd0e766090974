"""Tests for tree model feature engineering and preprocessing."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit

from panelcast.operators import preparation
from panelcast.operators.enrich import attach_agreeing_covariates, attach_covariates
from panelcast.operators.history import count_observations_per_store_week
from panelcast.operators.preparation import fit_preprocessor, build_preprocessing_stages
from panelcast.operators.tabular import build_training_features
from panelcast.plans import features
from panelcast.plans.exploration import explore_sales_report
from panelcast.plans.maintenance import refresh_tabular_features, upsert_history
from panelcast.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.samples import make_feature_row, friday, make_series_rows


def test_holiday_flag_mismatch_nulls_covariates_only_in_strict_join(table):
    sales = table("sales_history", [(1, 1, friday(0), 5, True)])
    covariates = table(
        "store_features", [make_feature_row(1, friday(0), False, cpi=200)]
    )
    assert attach_agreeing_covariates(sales, covariates).select(
        "is_holiday", "cpi"
    ).collect() == [(True, None)]
    assert attach_covariates(sales, covariates).select(
        "is_holiday", "cpi"
    ).collect() == [(True, 200)]


def make_irregular_dates(seed: int) -> list[date]:
    """Return most Fridays in a six-year span, some other days of the week, and a few outlier dates."""
    rng = random.Random(seed)
    days = [
        friday(week, day_offset) for week in range(-150, 150) for day_offset in range(7)
    ]
    sampled_days = [
        day for day in days if rng.random() < (0.8 if day.weekday() == 4 else 0.1)
    ]
    return [
        *sampled_days,
        date(1600, 1, 7),
        date(1969, 12, 31),
        date(1970, 1, 1 + seed % 2),
        date(9999, 12, 31),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_covariates_join_on_exact_store_and_date(configure, table, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    temperatures = {
        (store, day): day.toordinal() + store / 10
        for store in (1, 2)
        for day in make_irregular_dates(store)
    }
    feature_rows = [
        make_feature_row(store, day, False, temperature=value)
        for (store, day), value in temperatures.items()
    ]
    sales_keys = [
        (store, day) for store in (1, 2, 3) for day in make_irregular_dates(4)
    ]
    sales = table(
        "sales_history", [(store, 1, day, 1.0, False) for store, day in sales_keys]
    )
    df = build_training_features(
        sales, table("stores", []), table("store_features", feature_rows * 2)
    )
    actual = sorted(df.select("store", "week_date", "temperature").collect())
    assert actual == [(*key, temperatures.get(key)) for key in sorted(sales_keys)]


def test_store_week_counts_distinct_departments_with_non_null_sales(table):
    sales_keys = [
        (store, dept, day)
        for store in (1, 2)
        for dept in range(3)
        for day in make_irregular_dates(store + dept)
    ]
    rows = [(*key, 1.0, False) for key in sales_keys] * 2 + [
        (1, 9, friday(0), None, False)
    ]
    counts = count_observations_per_store_week(table("sales_history", rows)).collect()
    assert {(store, day): n for store, day, n in counts} == Counter(
        (store, day) for store, _, day in sales_keys
    )


def test_delta_is_zero_for_first_row_and_when_either_value_is_null(table):
    cpi_rows = [
        make_feature_row(1, friday(week), cpi=cpi)
        for week, cpi in enumerate([100, 103, None, 110, 111])
    ]
    sales = table("sales_history", make_series_rows(1, 1, 0, range(5)))
    df = build_training_features(
        sales, table("stores", []), table("store_features", cpi_rows)
    )
    assert [row.cpi_delta for row in sorted(df.collect())] == [0, 3, 0, 0, 1]


@pytest.fixture
def five_stores(table):
    stores = table(
        "stores", [(1, "B", 1), (2, "A", 2), (3, "A", 3), (4, None, 10), (5, "Z", None)]
    )
    sales = table(
        "sales_history", [(store, 1, friday(0), 1, False) for store in range(1, 6)]
    )
    return build_training_features(sales, stores, table("store_features", []))


def test_preprocessor_applies_training_statistics_to_unseen_rows(five_stores, output):
    Pipeline(stages=build_preprocessing_stages()).save(f"{output}/unfitted")
    Pipeline.load(f"{output}/unfitted").fit(five_stores.filter("store < 5")).save(
        f"{output}/fitted"
    )
    model = PipelineModel.load(f"{output}/fitted")
    numeric_stats = model.stages[0].getStatistics()
    assert (
        numeric_stats
        == fit_preprocessor(five_stores.filter("store < 5")).stages[0].getStatistics()
    )
    assert model.stages[1].getCategories() == ["A", "B", "missing"]
    size_idx, size_stats = next(
        (i, stats)
        for i, stats in enumerate(numeric_stats)
        if stats.feature == "store_size"
    )
    assert (
        size_stats.fill_value,
        size_stats.mean_value,
        size_stats.scale_value,
    ) == pytest.approx((2.5, 4, 12.5**0.5))
    (unseen_features,) = (
        model.transform(five_stores.filter("store = 5"))
        .select("feature_values")
        .first()
    )
    assert unseen_features[size_idx] == pytest.approx(-1.5 / 12.5**0.5)
    assert unseen_features[16:] == [0, 0, 0]


def test_saved_pipeline_reproduces_feature_matrix(spark, awkward, output, workspace):
    matrix = features.feature_matrix(spark, awkward, output=output).drop(
        "sample_weight"
    )
    model = PipelineModel.load(
        (workspace.model_versions("preparation").latest() / "pipeline").path
    )
    assert_same_rows(
        model.transform(features.tabular_features(spark, awkward)).select(
            matrix.columns
        ),
        matrix,
        0,
    )


def test_too_many_store_types_raises_instead_of_truncating(five_stores, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_CATEGORIES", 3)
    with pytest.raises(ValueError, match="too many"):
        fit_preprocessor(five_stores)


def test_training_and_validation_features_are_written_to_separate_partitions(
    spark, awkward, output, workspace
):
    df = features.tabular_features(spark, awkward, cutoff=friday(3), output=output)
    table_path = workspace.table_versions("tabular_features").latest().path
    assert_same_rows(
        spark.read.parquet(f"{table_path}/split=train"),
        df.filter(col("week_date") < friday(3)),
    )
    assert_same_rows(
        spark.read.parquet(f"{table_path}/split=valid"),
        df.filter(col("week_date") >= friday(3)),
    )


def test_report_previews_first_merged_observations(spark, awkward, output, workspace):
    explore_sales_report(spark, awkward, output=output)
    merged = features.merge_sources(spark, awkward).dropna(subset="weekly_sales")
    expected = merged.orderBy("store", "dept", "week_date").limit(5)
    assert_same_rows(workspace.read("merged_preview").select(merged.columns), expected)


def test_upsert_history_is_idempotent(spark, awkward, output):
    first, second = (upsert_history(spark, awkward, output=output) for _ in range(2))
    assert_same_rows(second, first.withColumn("outcome", lit("unchanged")))


def test_incremental_refresh_matches_full_rebuild_regardless_of_batching(
    spark, awkward, output, workspace
):
    tables = Tables(spark, awkward)
    source = {
        "sales_history": tables.sales,
        "stores": tables.stores,
        "store_features": tables.features,
    }
    for batch_id in (0, 1):
        batch = {
            "sales_updates": tables.updates.filter(col("update_id") % 2 == batch_id)
        }
        refresh_tabular_features(spark, source | batch, output=output)
    rebuilt = build_training_features(
        upsert_history(spark, awkward), tables.stores, tables.features
    )
    assert_same_rows(workspace.read("current_features"), rebuilt, tolerance=0)
    assert refresh_tabular_features(spark, awkward, output=output).isEmpty()
