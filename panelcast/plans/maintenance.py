"""Jobs that incrementally update stored tables with late-arriving rows and corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.columns import DELTAS, SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.operators.history import (
    DEPT_BLOCK,
    get_observations_for_series,
    filter_by_series,
)
from panelcast.operators.tabular import build_training_features
from panelcast.operators.updates import (
    VALUE_COLUMNS,
    diff_by_key,
    rows_near_updates,
    get_superseding_updates,
    to_tracked_history,
)
from panelcast.session import run_concurrently
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.sizing import estimate_partition_count
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace


def current_history(workspace: Workspace, sales: DataFrame) -> KeyedTable:
    """Return the workspace's ``current_history`` table, initialising it from the deduplicated sales if missing."""
    history = workspace.keyed_table(
        "current_history", SERIES_WEEK_KEYS, bucket_by=SERIES_KEYS
    )
    if not history.exists():
        history.replace(to_tracked_history(sales))
    return history


def upsert_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest update per key into the stored history and return every row with its ``outcome`` for this run.

    Only changed rows are written. A retracted value is kept as a row with null sales.
    """
    tables = Tables(spark, source)
    workspace = Workspace(spark, output)
    history = current_history(workspace, tables.sales)
    previous_history = history.read()
    new_updates = get_superseding_updates(previous_history, tables.updates)
    history.upsert(new_updates)

    replaced = previous_history.join(new_updates, SERIES_WEEK_KEYS, "left_semi")
    outcomes = diff_by_key(
        replaced,
        new_updates.select(*SERIES_WEEK_KEYS, *VALUE_COLUMNS),
        SERIES_WEEK_KEYS,
    )
    merged = history.read().join(
        outcomes.select(*SERIES_WEEK_KEYS, "outcome"), SERIES_WEEK_KEYS, "left"
    )
    return merged.select(
        *SERIES_WEEK_KEYS, *VALUE_COLUMNS, "update_id", "outcome"
    ).fillna({"outcome": "unchanged"})


def refresh_tabular_features(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the tree features in ``current_features`` and return the changed rows.

    An update can affect its own row and the deltas of the series' next observation, so only those rows are recomputed
    and compared with the stored features. The latest update per key is kept in ``feature_updates``, so later runs
    only need the new updates.
    """
    tables = Tables(spark, source)
    workspace = Workspace(spark, output)
    feature_table = workspace.keyed_table(
        "current_features", SERIES_WEEK_KEYS, bucket_by=SERIES_KEYS
    )

    def build_features_if_missing() -> None:
        if feature_table.exists():
            return
        features = build_training_features(tables.sales, tables.stores, tables.features)
        if n_partitions := estimate_partition_count(tables.sales):
            # Feature rows are several times wider than sales rows, so write them from the tasks that explode them.
            feature_table.replace_partitioned(
                features, n_partitions, ["bigint(store)", DEPT_BLOCK]
            )
        else:
            feature_table.replace(features)

    _, rebuild_rows = run_concurrently(
        spark, build_features_if_missing, partial(_rows_to_rebuild, tables, workspace)
    )
    affected = rebuild_rows.filter("affected")
    old = feature_table.read_keys(affected)
    new = build_training_features(rebuild_rows, tables.stores, tables.features).join(
        affected, SERIES_WEEK_KEYS, "left_semi"
    )
    changes = workspace.write(
        "feature_changes", diff_by_key(old, new, SERIES_WEEK_KEYS)
    )
    feature_table.apply(changes.withColumn("deleted", col("outcome") == "deleted"))
    return changes.select(*SERIES_WEEK_KEYS, "outcome", *VALUE_COLUMNS, *DELTAS)


def _rows_to_rebuild(tables: Tables, workspace: Workspace) -> DataFrame:
    applied = workspace.keyed_table("feature_updates", SERIES_WEEK_KEYS)
    applied.create(tables.updates.schema)
    applied.upsert(get_superseding_updates(applied.read(), tables.updates))
    rebuild_rows = rows_near_updates(
        get_observations_for_series(tables.sales, tables.updates),
        filter_by_series(applied.read(), tables.updates),
    )
    return workspace.write("rows_near_updates", rebuild_rows)
