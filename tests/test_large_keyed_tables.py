"""Tests that joins of a large keyed table with change sets and lookup keys are partitioned based on table size."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from panelcast.columns import SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.operators.joins import estimate_size_bytes


@pytest.fixture
def history(spark, configure, workspace):
    """Create a 400-store, 40-week table with a change set, in a session that defaults to single-partition joins."""
    week_expr = "date_add(DATE '2011-01-07', int(id % 40) * 7) AS week_date"
    df = spark.range(16_000).selectExpr(
        "id div 40 AS store", "1L AS dept", week_expr, "double(id) AS weekly_sales"
    )
    keyed_table = workspace.keyed_table("history", SERIES_WEEK_KEYS, SERIES_KEYS)
    keyed_table.replace(df)
    task_bytes = estimate_size_bytes(keyed_table.read()) // (
        spark.sparkContext.defaultParallelism + 8
    )
    keyed_table.upsert(
        df.where("weekly_sales % 100 = 0").withColumn("weekly_sales", lit(-1.0))
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    configure({"spark.panelcast.taskBytes": str(task_bytes)})
    return keyed_table


def assert_joined_in_small_tasks(df, n_rows, n_changed):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("Join")[0]
    actual = df.withColumn("task", spark_partition_id()).toPandas()
    assert (len(actual), sum(actual.weekly_sales < 0)) == (n_rows, n_changed)
    assert actual.task.value_counts().max() < n_rows / 4


def test_changes_too_large_to_broadcast_are_merged_in_small_partitions(history):
    assert_joined_in_small_tasks(history.read(), 16_000, 160)


def test_large_series_lookup_is_joined_in_small_partitions(spark, monkeypatch, history):
    monkeypatch.setattr("panelcast.sources.keyed_table.MAX_LOOKUPS", 5)
    lookup_keys = spark.range(400).selectExpr("id div 2 AS store", "id % 2 AS dept")
    assert_joined_in_small_tasks(history.read_for(lookup_keys), 8000, 80)
