"""Feature engineering for the tree models. Training and scoring share the same feature definitions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lag, last, lit, struct, when

from panelcast.columns import (
    COVARIATES,
    DRIFTING_COVARIATES,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    TREE_FEATURES,
)
from panelcast.functions.dates import retail_week_columns
from panelcast.operators.enrich import (
    attach_agreeing_covariates,
    join_stores,
    lookup_covariates,
    join_store_records,
)
from panelcast.operators.history import get_observed_weeks_since

FEATURE_ROW_COLUMNS = [
    *SERIES_WEEK_KEYS,
    *(name for name in TREE_FEATURES if name not in SERIES_KEYS),
]


def build_training_features(
    sales: DataFrame, stores: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the features and ``weekly_sales`` for every observation.

    Covariate deltas are relative to the series' previous observation, regardless of its age. Split by date only
    after this step, because the first validation row depends on the last training row.
    """
    weeks = {"now": col("week"), "before": get("weeks", col("place") - 1)}
    enriched_df = join_store_records(sales, features, stores).withColumns(
        {period: lookup_covariates(week["week_date"]) for period, week in weeks.items()}
    )

    def match_covariate(period: str, name: str) -> Column:
        return when(
            col(period)["is_holiday"] == weeks[period]["is_holiday"], col(period)[name]
        )

    df = enriched_df.withColumns(
        {name: match_covariate("now", name) for name in COVARIATES}
    )
    return _with_flags(_with_deltas(df, partial(match_covariate, "before"))).select(
        *FEATURE_ROW_COLUMNS, "weekly_sales"
    )


def build_batch_request_features(
    requests: DataFrame, sales: DataFrame, stores: DataFrame, features: DataFrame
) -> DataFrame:
    """Build features for a batch of requests, unique by series and week, treated as a continuation of the history.

    Deltas are relative to the previous row, observed or requested, so they depend on the other weeks in the batch.
    """
    timeline_df = _build_timeline(requests, sales, features)
    deltas_df = _with_deltas(
        timeline_df, lambda name: lag(name).over(_timeline_window())
    )
    return _select_request_features(deltas_df, requests, stores)


def build_single_request_features(
    requests: DataFrame, sales: DataFrame, stores: DataFrame, features: DataFrame
) -> DataFrame:
    """Build features for each request independently, with deltas from the latest observation in or before its week."""
    running_window = _timeline_window().rowsBetween(Window.unboundedPreceding, 0)
    observed = when(~col("is_request"), struct(*DRIFTING_COVARIATES))
    df = _build_timeline(requests, sales, features).withColumn(
        "latest", last(observed, True).over(running_window)
    )
    return _select_request_features(
        _with_deltas(df, lambda name: col("latest")[name]), requests, stores
    )


def _build_timeline(
    requests: DataFrame, sales: DataFrame, features: DataFrame
) -> DataFrame:
    """Union the requests with the observations that can directly precede them, usually only a few per series."""
    earliest_df = requests.groupBy(SERIES_KEYS).agg(
        F.min("week_date").alias("earliest")
    )
    history_df = get_observed_weeks_since(sales, earliest_df).withColumn(
        "is_request", lit(False)
    )
    # A union allocates tasks by input size. Without its own shuffle stage, the history would be weighted by its size
    # before pruning, leaving only one or two tasks for all the requests.
    rebalanced_df = history_df.hint("rebalance")
    combined_df = requests.withColumn("is_request", lit(True)).unionByName(
        rebalanced_df, allowMissingColumns=True
    )
    return attach_agreeing_covariates(combined_df, features)


def _timeline_window() -> WindowSpec:
    return Window.partitionBy(SERIES_KEYS).orderBy("week_date", "is_request")


def _with_deltas(df: DataFrame, get_previous: Callable[[str], Column]) -> DataFrame:
    return df.withColumns(
        {
            f"{name}_delta": coalesce(col(name) - get_previous(name), lit(0.0))
            for name in DRIFTING_COVARIATES
        }
    )


def _with_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {**retail_week_columns(), "is_holiday": col("is_holiday").cast("int")}
    )


def _select_request_features(
    timeline_df: DataFrame, requests: DataFrame, stores: DataFrame
) -> DataFrame:
    extra_cols = [name for name in requests.columns if name not in FEATURE_ROW_COLUMNS]
    return _with_flags(join_stores(timeline_df.filter("is_request"), stores)).select(
        *extra_cols, *FEATURE_ROW_COLUMNS
    )
