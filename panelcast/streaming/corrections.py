"""Streaming jobs that consume the feed of late-arriving rows and corrections."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from panelcast.columns import SERIES_KEYS
from panelcast.defaults import CUTOFF
from panelcast.functions.dates import is_before, utc_date
from panelcast.models.linear import LinearWindowModel
from panelcast.operators.scaling import SalesScale
from panelcast.operators.updates import get_superseding_updates
from panelcast.plans.linear import MODEL_NAME
from panelcast.plans.maintenance import current_history
from panelcast.session import run_concurrently
from panelcast.sources.registry import get_latest_model
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace
from panelcast.streaming.runner import (
    DEFAULT_TRIGGER,
    StreamRunner,
    TriggerConfig,
    deduplicate_stream,
)


def stream_history_upsert(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Upsert the update feed into ``current_history``.

    Each row records the update that last wrote it, so stale and duplicate messages are rejected against the table
    and the stream stays stateless. A micro-batch reads only the buckets of the series it updates.
    """
    tables = Tables(spark, source)
    workspace = Workspace(spark, output)
    history = current_history(workspace, tables.sales)

    def upsert_batch(updates_df: DataFrame) -> None:
        history.upsert(
            get_superseding_updates(history.read_for(updates_df), updates_df)
        )

    runner = StreamRunner("stream_history_upsert", tables, workspace, pace)
    runner.run(runner.rows("sales_updates"), upsert_batch)
    return history.read()


def stream_forecast_refresh(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    model_name: str = MODEL_NAME,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Recompute the forecast in ``current_forecasts`` for each series that receives an update.

    The model and its scale are pinned on the first run, so all stored forecasts come from the same model.
    """
    tables = Tables(spark, source)
    workspace = Workspace(spark, output)
    history, model = run_concurrently(
        spark,
        partial(current_history, workspace, tables.sales),
        partial(_load_serving_model, tables, workspace, model_name, cutoff),
    )
    forecasts = workspace.keyed_table("current_forecasts", SERIES_KEYS)
    forecasts.create(_compute_latest_forecasts(history.read(), model).schema)

    def refresh_forecasts(updates_df: DataFrame) -> None:
        history.upsert(
            get_superseding_updates(history.read_for(updates_df), updates_df)
        )
        forecasts.upsert(_compute_latest_forecasts(history.read_for(updates_df), model))

    runner = StreamRunner("stream_forecast_refresh", tables, workspace, pace)
    runner.run(runner.rows("sales_updates"), refresh_forecasts)
    return forecasts.read()


def stream_late_arrivals(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Maintain ``late_arrivals``: update counts and the maximum delay per store and day received.

    A high number of updates to training weeks indicates that the models should be retrained.
    """
    runner = StreamRunner(
        "stream_late_arrivals", Tables(spark, source), Workspace(spark, output), pace
    )
    updates_df = deduplicate_stream(
        runner.rows("sales_updates").drop("dept", "is_holiday"), ["update_id"]
    )
    key = ["store", "received_day"]
    counts_df = (
        updates_df.withColumn("received_day", utc_date("received_at"))
        .groupBy(key)
        .agg(
            count("*").alias("n_updates"),
            count_if(isnull("weekly_sales")).alias("n_withdrawn"),
            count_if(is_before(cutoff)).alias("n_training"),
            F.max(datediff("received_day", "week_date")).alias("max_delay_days"),
        )
    )
    late_arrivals = runner.workspace.keyed_table("late_arrivals", key)
    late_arrivals.create(counts_df.schema)
    runner.run(counts_df, late_arrivals.upsert, mode="update")
    return late_arrivals.read()


def _load_serving_model(
    tables: Tables, workspace: Workspace, name: str, cutoff: date
) -> LinearWindowModel:
    serving_versions = workspace.model_versions(f"serving_{name}")
    if serving_versions.latest_number() is None:
        scale = SalesScale.fit(tables.sales, cutoff)
        with serving_versions.add() as version:
            LinearWindowModel.from_registry(
                get_latest_model(tables.registry, name), scale
            ).save(version)
    return LinearWindowModel.load(serving_versions.latest())


def _compute_latest_forecasts(
    history_df: DataFrame, model: LinearWindowModel
) -> DataFrame:
    """Return one forecast per series, even if all its sales were retracted. ``history_df`` must be unique by key."""
    observation = when(isnotnull("weekly_sales"), struct("week_date", "weekly_sales"))
    series_df = history_df.groupBy(SERIES_KEYS).agg(
        sort_array(collect_list(observation)).alias("weeks")
    )
    return series_df.select(
        *SERIES_KEYS,
        array_max("weeks.week_date").alias("last_date"),
        model.forecast(col("weeks.weekly_sales")).alias("yhats"),
    )
