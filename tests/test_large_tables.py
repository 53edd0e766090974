"""Tests that large tables are processed in bounded partitions and give the same results as small tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, spark_partition_id, when

from panelcast.columns import SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.operators import preparation
from panelcast.operators.copies import with_duplicate_counts
from panelcast.operators.history import dept_block, observations
from panelcast.operators.joins import estimate_size_bytes
from panelcast.operators.panel import build_covariate_panel
from panelcast.plans import deliveries, exploration, ingest, maintenance, panels
from panelcast.session import cached
from panelcast.sources.buckets import estimate_bucket_count
from panelcast.sources.keyed_table import read_current_rows
from panelcast.sources.tables import Tables
from panelcast.statements import load_statement
from panelcast.streaming import corrections
from tests.comparison import assert_same_rows, run_sql
from tests.samples import friday


@pytest.fixture
def small_tasks(spark, configure, awkward):
    """Lower the target task size so that the sample sales data is treated as a large table."""
    n_bytes = estimate_size_bytes(Tables(spark, awkward).sales)
    configure(
        {
            "spark.panelcast.taskBytes": str(
                n_bytes // (spark.sparkContext.defaultParallelism + 4)
            )
        }
    )


@pytest.fixture(scope="module")
def many_sales(spark, tmp_path_factory):
    """Return Parquet-backed sales for 100 stores over 40 weeks, with each row appearing twice."""
    path = str(tmp_path_factory.mktemp("many") / "sales")
    week_expr = "date_add(DATE '2011-01-07', int(id % 40) * 7) AS week_date"
    columns = (
        "id div 80 AS store",
        "1L AS dept",
        week_expr,
        "double(id % 40) AS weekly_sales",
        "id % 10 = 0 AS is_holiday",
    )
    df = spark.range(8000, numPartitions=1).selectExpr(*columns)
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.parquet(path)


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def get_pre_shuffle_plan(df):
    """Return the part of the physical plan that runs in the same stage as the first file scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("FileScan")[0].rpartition("Exchange")[-1]


def assert_matches_sql(spark, source_dir, job):
    assert_same_rows(
        job(spark, source_dir), run_sql(source_dir, load_statement(job.__name__))
    )


def test_large_panel_is_expanded_in_small_partitions(
    spark, awkward, many_sales, small_tasks
):
    sizes = get_partition_sizes(
        build_covariate_panel(many_sales, Tables(spark, awkward).features, {})
    )
    assert sum(sizes) == 4000 and max(sizes) < 1000
    assert_matches_sql(spark, awkward, panels.long_panel)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_large_feature_table_is_written_with_existing_partitioning(
    spark, configure, awkward, small_tasks, output, workspace, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    changes = maintenance.refresh_tabular_features(spark, awkward, output=output)
    assert_same_rows(
        changes, run_sql(awkward, load_statement("refresh_tabular_features"))
    )
    snapshot = spark.read.parquet(
        workspace.table_versions("current_features").latest().path
    )
    assert (
        len(snapshot.inputFiles()) == snapshot.select("key_bucket").distinct().count()
    )
    blocks = snapshot.select("store", dept_block(), "key_bucket").distinct()
    assert blocks.count() == blocks.drop("key_bucket").distinct().count()

    keyed_table = workspace.keyed_table(
        "current_features", SERIES_WEEK_KEYS, SERIES_KEYS
    )
    keys = changes.select(SERIES_WEEK_KEYS).union(
        snapshot.filter("iso_week = 10").select(SERIES_WEEK_KEYS)
    )
    assert_same_rows(
        keyed_table.read_keys(keys),
        keyed_table.read().join(keys, SERIES_WEEK_KEYS, "left_semi"),
        tolerance=0,
    )


def test_large_table_scan_filters_out_most_non_matching_rows(
    workspace, many_sales, small_tasks
):
    workspace.keyed_table("sales", SERIES_WEEK_KEYS, SERIES_KEYS).replace(
        many_sales.distinct()
    )
    keys = many_sales.filter("weekly_sales = 7").select(SERIES_WEEK_KEYS)
    df = read_current_rows(workspace.table_versions("sales").latest(), keys=keys)
    assert df.filter("weekly_sales = 7").count() == 100
    assert df.count() < 110


def test_large_table_deduplication_skips_map_side_aggregation(
    spark, awkward, many_sales, small_tasks
):
    deduplicated = observations(many_sales)
    assert "Aggregate" not in get_pre_shuffle_plan(deduplicated)
    assert max(get_partition_sizes(deduplicated)) < 1000
    assert_same_rows(deduplicated, many_sales.distinct(), tolerance=0)
    assert_matches_sql(spark, awkward, exploration.holiday_lift_by_dept)


def test_large_table_deduplication_handles_null_keys(many_sales, small_tasks):
    sales = many_sales.withColumns(
        {name: when(col("store") != 3, col(name)) for name in SERIES_KEYS}
    )
    assert_same_rows(observations(sales), sales.distinct(), tolerance=0)


def test_sales_report_skips_map_side_aggregation_for_large_input(
    spark, awkward, small_tasks
):
    report = exploration.explore_sales_report(spark, awkward)
    assert "Aggregate" not in get_pre_shuffle_plan(report)
    assert_same_rows(report, run_sql(awkward, load_statement("explore_sales_report")))


def test_covariate_join_audit_skips_map_side_aggregation_for_large_input(
    spark, awkward, small_tasks
):
    assert "Aggregate" not in get_pre_shuffle_plan(
        exploration.covariate_join_audit(spark, awkward)
    )
    assert_matches_sql(spark, awkward, exploration.covariate_join_audit)


def test_validation_counts_all_duplicates_in_large_input(
    spark, awkward, many_sales, small_tasks
):
    counts_df = with_duplicate_counts(many_sales, SERIES_WEEK_KEYS)
    assert counts_df.agg(count("*"), F.sum("n_copies")).first() == (4000, 8000)
    assert max(get_partition_sizes(counts_df)) < 1000
    assert_matches_sql(spark, awkward, ingest.validate_sources)


def test_small_result_of_large_join_uses_few_buckets(spark):
    ids = spark.range(10_000_000)
    with cached(ids.join(ids, "id").groupBy(col("id") % 3).count()) as totals:
        assert estimate_bucket_count(totals) <= int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


def test_large_bucket_is_sorted_and_written_by_multiple_tasks(
    spark, configure, awkward, workspace, many_sales, small_tasks
):
    configure({"spark.sql.shuffle.partitions": "1"})
    history = maintenance.current_history(workspace, many_sales)
    sizes = [
        size for _, size in history.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 1000
    assert history.read_for(many_sales.filter("store < 10")).count() == 400
    assert_matches_sql(spark, awkward, maintenance.upsert_history)


def test_streaming_upsert_handles_large_history(spark, configure, awkward, small_tasks):
    configure({"spark.sql.shuffle.partitions": "1"})
    history = corrections.stream_history_upsert(spark, awkward)
    assert sum("key_bucket=0" in path for path in history.inputFiles()) > 1
    assert_same_rows(history, run_sql(awkward, load_statement("stream_history_upsert")))


def test_streaming_forecast_refresh_handles_large_history(
    spark, configure, awkward, small_tasks, output, workspace
):
    configure({"spark.sql.shuffle.partitions": "1"})
    forecasts = corrections.stream_forecast_refresh(spark, awkward, output=output)
    assert (
        sum(
            "key_bucket=0" in path
            for path in workspace.read("current_history").inputFiles()
        )
        > 1
    )
    assert_same_rows(
        forecasts, run_sql(awkward, load_statement("stream_forecast_refresh"))
    )


def test_duplicate_forecasts_are_counted_with_bitmaps(spark, table):
    days = [
        *map(friday, range(130)),
        friday(0),
        friday(129),
        friday(0) + timedelta(days=1),
        None,
        None,
    ]
    forecasts = table(
        "outside_forecasts",
        [(store, 1, day, "alpha", 1.0) for store in (1, None) for day in days],
    )
    audit = deliveries.submission_audit(spark, {"outside_forecasts": forecasts})
    assert "partial_bit_or" in get_pre_shuffle_plan(audit)
    assert audit.collect() == [("alpha", 270, 0, 0, 6)]


def test_scaler_skips_caching_for_simple_file_scans(monkeypatch, many_sales):
    original_distributions = preparation.distributions
    cache_flags = []

    def distributions_spy(df, *args):
        cache_flags.append(df.storageLevel.useMemory)
        return original_distributions(df, *args)

    monkeypatch.setattr(preparation, "distributions", distributions_spy)
    scaler = preparation.MedianScaler(inputCols=["weekly_sales"], outputCol="scaled")
    for df in (
        many_sales.filter("store < 50").select("weekly_sales"),
        many_sales.distinct(),
    ):
        assert scaler.fit(df).getStatistics()[0].fill_value == 19.5
    assert cache_flags == [False, True]
