"""Tests for physical plan properties that keep the jobs fast on large and skewed data."""

import re
import shutil

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from panelcast.operators.enrich import (
    attach_agreeing_covariates,
    attach_covariates,
    join_stores,
)
from panelcast.operators.history import get_observations_for_series
from panelcast.operators.panel import build_covariate_panel
from panelcast.operators.quality import find_sales_violations
from panelcast.operators.tabular import build_training_features
from panelcast.plans import (
    evaluation,
    exploration,
    features,
    panels,
    per_series,
    windows,
)
from panelcast.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.samples import make_feature_row, friday

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_store_week(spark):
    """Return rows with the same store and week, derived from `id` to prevent constant folding."""
    zero = (col("id") < 0).cast("int")
    constant_columns = {
        "store": zero.cast("bigint"),
        "week_date": date_add(lit(friday(0)), zero),
        "is_holiday": zero == 1,
    }
    return spark.range(20_000, numPartitions=8).withColumns(
        {**constant_columns, "dept": col("id")}
    )


@pytest.mark.parametrize(
    "job",
    [
        panels.series_arrays,
        panels.series_gaps,
        panels.observed_validation,
        windows.padded_windows,
        windows.normalize_windows,
        windows.patch_windows,
        per_series.seasonal_difference_forecast,
        per_series.linear_trend_forecast,
    ],
)
def test_per_series_jobs_use_one_shuffle_and_no_python_udfs(spark, chain, job):
    plan = get_executed_plan(job(spark, chain))
    assert re.findall(r"Exchange (\w+)\(store#\w+, dept#\w+, \d+\)", plan) == [
        "hashpartitioning"
    ]
    assert plan.count("Exchange") == 1
    assert "partial_collect_set" in plan
    assert "Python" not in plan


def count_sales_shuffles(df):
    """Return the maximum number of Exchange nodes above any file scan that reads `weekly_sales`."""
    lines = [
        (len(line) - len(line.lstrip(" :+-")), line)
        for line in get_executed_plan(df).splitlines()
    ]
    max_shuffles, ancestors = 0, []
    for depth, line in lines:
        ancestors = [*(entry for entry in ancestors if entry[0] < depth), (depth, line)]
        if "FileScan" in line and "weekly_sales" in line:
            max_shuffles = max(
                max_shuffles, sum("Exchange" in ancestor for _, ancestor in ancestors)
            )
    return max_shuffles


def test_features_and_panels_shuffle_sales_twice(spark, configure, chain):
    configure(LARGE_TABLE_CONF)
    tables = Tables(spark, chain)
    assert (
        count_sales_shuffles(
            build_training_features(tables.sales, tables.stores, tables.features)
        )
        == 2
    )
    assert (
        count_sales_shuffles(build_covariate_panel(tables.sales, tables.features, {}))
        == 2
    )


def test_covariates_below_broadcast_threshold_add_no_sales_scan_or_shuffle(
    spark, configure, chain
):
    tables = Tables(spark, chain)
    features_df = build_training_features(tables.sales, tables.stores, tables.features)
    assert (
        get_executed_plan(features_df).count("FileScan"),
        count_sales_shuffles(features_df),
    ) == (3, 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_executed_plan(
        build_training_features(tables.sales, tables.stores, tables.features)
    )


def test_feature_build_distributes_skewed_store_across_partitions(
    configure, table, one_store_week
):
    configure(LARGE_TABLE_CONF)
    sales_df = one_store_week.withColumn("weekly_sales", lit(1.0))
    feature_rows = [make_feature_row(0, friday(0), temperature=9)]
    features_df = build_training_features(
        sales_df, table("stores", [(0, "A", 1)]), table("store_features", feature_rows)
    )
    assert features_df.filter("store_type = 'A' AND temperature = 9").count() == 20_000
    assert get_largest_partition_share(features_df) < 0.25


@pytest.mark.parametrize("job", [features.request_features, panels.series_stats])
def test_date_only_jobs_shuffle_history_as_bitmaps(spark, chain, job):
    plan = get_executed_plan(job(spark, chain))
    assert "partial_bit_or" in plan and "collect_" not in plan


def test_leaderboard_scans_and_shuffles_each_table_once(spark, configure, chain):
    configure(LARGE_TABLE_CONF)
    plan = get_executed_plan(evaluation.forecast_leaderboard(spark, chain))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning(store")) == (
        2,
        1,
    )


def test_sales_violations_skip_rescan_when_all_duplicates_are_exact(spark, chain):
    tables = Tables(spark, chain)
    violations_df = find_sales_violations(tables.sales, tables.stores, tables.features)
    assert not violations_df.filter("check_name = 'repeated_key'").isEmpty()
    assert not re.search("FileScan|Exchange", get_executed_plan(violations_df))


def test_cutoff_filter_is_pushed_down_to_scan(spark, configure, chain):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(week_date,2012-01-01)" in get_executed_plan(
        evaluation.series_wmae(spark, chain)
    )


def test_report_lookups_use_no_joins(spark, chain):
    assert "Join" not in get_executed_plan(
        exploration.explore_sales_report(spark, chain)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, chain):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(evaluation.worst_series(spark, chain)),
    )


def test_tables_above_threshold_are_not_broadcast(spark, configure, chain):
    assert "Broadcast" in get_executed_plan(features.request_features(spark, chain))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_executed_plan(features.request_features(spark, chain))


def test_sales_are_deduplicated_before_semi_join_with_many_series(
    spark, configure, chain
):
    configure(LARGE_TABLE_CONF)
    tables = Tables(spark, chain)
    plan = get_executed_plan(get_observations_for_series(tables.sales, tables.updates))
    assert plan.index("LeftSemi") < plan.index("partial_collect_set")


def test_store_join_distributes_skewed_store_across_partitions(
    configure, table, one_store_week
):
    configure(LARGE_TABLE_CONF)
    joined_df = join_stores(one_store_week, table("stores", [(0, "A", 1)]))
    assert joined_df.filter("store_type = 'A'").count() == 20_000
    assert get_largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("attach", [attach_covariates, attach_agreeing_covariates])
def test_aqe_splits_skewed_partitions_in_covariate_join(
    configure, table, one_store_week, attach
):
    configure(LARGE_TABLE_CONF)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    joined_df = attach(
        one_store_week,
        table("store_features", [make_feature_row(0, friday(0), cpi=1)] * 2),
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_report_avoids_sort_when_stores_exceed_broadcast_threshold(
    spark, configure, awkward
):
    expected = exploration.explore_sales_report(spark, awkward).toArrow()
    configure(LARGE_TABLE_CONF)
    report_df = exploration.explore_sales_report(spark, awkward)
    assert "Sort [" not in get_executed_plan(report_df)
    assert_same_rows(report_df, expected)
