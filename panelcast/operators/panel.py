"""The weekly panel: every Friday from a series' first to its last observed Friday, with missing weeks zero-filled.

Gaps are filled before the train/validation split, so a gap spanning the cutoff adds zeros to the training set. The
panel has three representations, in order of increasing cost: a summary per series, an array per series, and a row
per week.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_sub,
    datediff,
    explode,
    first,
    flatten,
    format_string,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    md5,
    posexplode_outer,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelcast.columns import COVARIATES, PAST_COVARIATES, SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.functions.dates import is_before, is_friday, weeks_after, weeks_between
from panelcast.functions.keys import series_id, type_code
from panelcast.operators.enrich import (
    join_stores,
    lookup_covariates,
    impute_covariates,
    join_store_records,
)
from panelcast.operators.history import (
    series_window,
    collect_observation_arrays,
    observations_by_series,
    build_week_bitmaps,
)


def summarise_series(sales: DataFrame, cutoff: date) -> DataFrame:
    """Compute panel statistics for each series from its observations, without materialising the panel.

    ``n_weeks`` counts all panel rows and ``n_recorded`` counts the observed ones, which end on ``final_date``.
    ``n_train``, ``n_filled``, ``last_date`` and ``max_y`` describe the training set. ``n_valid`` counts the
    observations on or after the cutoff, on any day of the week.
    """
    bitmaps_df = build_week_bitmaps(
        sales,
        F.min("week_date").alias("first_date"),
        F.max("week_date").alias("final_date"),
        F.max(when(is_before(cutoff), col("weekly_sales"))).alias("max_recorded"),
        training=is_before(cutoff),
    )

    def when_friday(value: Column) -> Column:
        return when(is_friday("origin"), value)

    observed_stats_df = bitmaps_df.groupBy(SERIES_KEYS).agg(
        F.min(when_friday(col("first_date"))).alias("first_date"),
        F.max(when_friday(col("final_date"))).alias("final_date"),
        F.sum(when_friday(bit_count("observed")).otherwise(0)).alias("n_recorded"),
        F.sum(when_friday(bit_count("training")).otherwise(0)).alias(
            "n_recorded_train"
        ),
        F.max(when_friday(col("max_recorded"))).alias("max_recorded"),
        F.sum(bit_count("observed") - bit_count("training")).alias("n_valid"),
    )
    n_train = _panel_length(cutoff).cast("bigint")
    n_filled = n_train - col("n_recorded_train")
    panel_stats = {
        "n_weeks": _panel_length(None).cast("bigint"),
        "n_train": n_train,
        "n_filled": n_filled,
        "last_date": when(n_train > 0, weeks_after("first_date", n_train - 1)),
        "max_y": greatest("max_recorded", when(n_filled > 0, 0.0)),
    }
    return observed_stats_df.withColumns(panel_stats).drop(
        "n_recorded_train", "max_recorded"
    )


def filter_eligible_series(summary_df: DataFrame, min_weeks: int) -> DataFrame:
    """Keep series with enough training weeks for a per-series model and at least one validation observation."""
    return summary_df.filter((col("n_train") >= min_weeks) & (col("n_valid") > 0))


def sample_series_by_hash(
    series_df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample series deterministically by seed and series ID, independent of row order and partitioning."""
    sample_hash = md5(concat(lit(f"{seed}_"), series_id()))
    return (
        series_df.select(SERIES_KEYS)
        .orderBy(sample_hash, series_id())
        .limit(sample_size)
    )


def build_panel_arrays(
    sales: DataFrame, cutoff: date | None = None, min_weeks: int = 1
) -> DataFrame:
    """Return one row per series with at least ``min_weeks`` panel rows before the cutoff (in total if no cutoff).

    ``history`` holds those ``n_weeks`` values, from ``first_date`` to ``last_date``. With a cutoff, ``actuals``
    holds the Friday observations on or after it.
    """
    series_df = collect_observation_arrays(
        sales.filter(is_friday("week_date"))
    ).withColumns(
        {"first_date": _date_at(0), "final_date": _date_at(size("weeks") - 1)}
    )
    columns = {
        "last_date": weeks_after("first_date", col("n_weeks") - 1),
        "history": F.slice(_zero_filled_sales(), 1, col("n_weeks")),
    }
    if cutoff is not None:
        columns["actuals"] = F.filter(
            "weeks", lambda week: ~is_before(cutoff, week["week_date"])
        )
    return (
        series_df.withColumn("n_weeks", _panel_length(cutoff))
        .filter(col("n_weeks") >= min_weeks)
        .withColumn("run_starts", _run_start_indices())
        .withColumns(columns)
        .select(*SERIES_KEYS, "first_date", "n_weeks", *columns)
    )


def explode_panel_arrays(arrays_df: DataFrame) -> DataFrame:
    """Explode ``build_panel_arrays`` output into weekly rows with a zero-based ``week_no``, ``week_date`` and ``y``."""
    weekly_df = arrays_df.select(
        "*", posexplode_outer("history").alias("week_no", "y")
    ).drop("history", "actuals")
    return weekly_df.withColumn("week_date", weeks_after("first_date", col("week_no")))


def forward_backward_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Forward-fill nulls within each series, then backward-fill any leading nulls."""
    running_window = series_window(df).rowsBetween(Window.unboundedPreceding, 0)
    full_window = series_window(df).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            c: coalesce(
                last(c, True).over(running_window), first(c, True).over(full_window)
            )
            for c in columns
        }
    )


def fill_gaps(fridays_df: DataFrame) -> DataFrame:
    """Add a non-holiday, zero-sales row for each missing Friday within a series, forward-filling the other columns.

    Each observation is exploded into the weeks up to the next one, which avoids a calendar join.
    """
    next_date = lead("week_date").over(series_window(fridays_df))
    n_missing = coalesce(_missing_weeks(col("week_date"), col("following")), lit(0))
    is_observed = col("weeks_on") == 0
    return (
        fridays_df.withColumn("following", next_date)
        .withColumn("weeks_on", explode(sequence(lit(0), n_missing)))
        .withColumns(
            {
                "week_date": weeks_after("week_date", col("weeks_on")),
                "y": when(is_observed, col("weekly_sales")).otherwise(0.0),
                "is_holiday": is_observed & col("is_holiday"),
                "is_observed": is_observed,
            }
        )
        .drop("following", "weeks_on", "weekly_sales")
    )


def build_covariate_panel(
    sales: DataFrame, features: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Build the panel with one row per series and week, filling past covariates across nulls and gaps."""
    fridays_df = join_store_records(sales.filter(is_friday("week_date")), features)
    enriched_df = fridays_df.withColumn("found", lookup_covariates(col("week_date")))
    covariates = [col("found")[name].alias(name) for name in COVARIATES]
    weekly_df = enriched_df.select(
        *SERIES_WEEK_KEYS, "dept_block", "weekly_sales", "is_holiday", *covariates
    )
    filled_df = forward_backward_fill(
        impute_covariates(weekly_df, medians), ["temperature", "fuel_price"]
    )
    return fill_gaps(filled_df).select(
        *SERIES_WEEK_KEYS,
        "dept_block",
        "y",
        "is_holiday",
        *PAST_COVARIATES,
        "is_observed",
    )


def build_covariate_arrays(
    panel_df: DataFrame, stores: DataFrame, cutoff: date
) -> DataFrame:
    """Like ``build_panel_arrays``, but add store attributes and one array per past covariate in ``covariates``."""
    covariates = [col(name).cast("double").alias(name) for name in PAST_COVARIATES]
    training_struct = when(is_before(cutoff), struct("week_date", "y", *covariates))
    actual_struct = when(
        ~is_before(cutoff) & col("is_observed"),
        struct("week_date", col("y").alias("weekly_sales"), "is_holiday"),
    )
    series_df = panel_df.groupBy(*SERIES_KEYS, "dept_block").agg(
        sort_array(collect_list(training_struct)).alias("weeks"),
        sort_array(collect_list(actual_struct)).alias("actuals"),
        F.min("week_date").alias("first_date"),
        count_if(is_before(cutoff)).cast("int").alias("n_weeks"),
    )
    arrays_df = series_df.filter(col("n_weeks") > 0).withColumns(
        {
            "last_date": weeks_after("first_date", col("n_weeks") - 1),
            "history": col("weeks.y"),
            "covariates": array(*[col("weeks")[name] for name in PAST_COVARIATES]),
        }
    )
    return (
        join_stores(arrays_df.drop("weeks"), stores)
        .drop("dept_block")
        .withColumn("type_code", type_code())
    )


def find_excluded_rows(sales: DataFrame) -> DataFrame:
    """Return the sales rows excluded from the panel, each with its ``reason``."""
    reason = when(col("weekly_sales").isNull(), "null_sales").when(
        ~is_friday("week_date"), "not_friday"
    )
    return sales.withColumn("reason", reason).filter(col("reason").isNotNull())


def find_gaps(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return one row for each run of consecutive missing Fridays within a series."""
    fridays_df = observations_by_series(sales.filter(is_friday("week_date")))
    return (
        fridays_df.withColumn(
            "previous", lag("week_date").over(series_window(fridays_df))
        )
        .filter(datediff("week_date", "previous") > 7)
        .select(
            *SERIES_KEYS,
            weeks_after("previous", 1).alias("gap_start"),
            weeks_after("week_date", -1).alias("gap_end"),
            (weeks_between("previous", "week_date") - 1).alias("n_weeks"),
            (is_before(cutoff, col("previous")) & ~is_before(cutoff)).alias(
                "crosses_cutoff"
            ),
        )
    )


def _date_at(index: Column | int) -> Column:
    return get("weeks", index)["week_date"]


def _run_start_indices() -> Column:
    """Return the indices in a series' ``weeks`` array where each run of consecutive weeks starts."""
    indices = sequence(lit(0), size("weeks") - 1)
    return F.filter(
        indices, lambda i: (i == 0) | (datediff(_date_at(i), _date_at(i - 1)) != 7)
    )


def _zero_filled_sales() -> Column:
    """Build a series' sales array, padding each run of consecutive weeks with zeros up to the next run."""

    def pad_run(start: Column, run_index: Column) -> Column:
        end = coalesce(get("run_starts", run_index + 1), size("weeks"))
        n_missing = coalesce(_missing_weeks(_date_at(end - 1), _date_at(end)), lit(0))
        run_sales = F.slice("weeks", start + 1, end - start)["weekly_sales"]
        return concat(run_sales, array_repeat(lit(0.0), n_missing))

    return flatten(transform("run_starts", pad_run))


def _panel_length(cutoff: date | None) -> Column:
    """Count the Fridays from ``first_date`` to ``final_date``, limited to those before the cutoff if given."""
    end_date = col("final_date")
    if cutoff is not None:
        end_date = least(end_date, date_sub(lit(str(cutoff)), 1))
    return greatest(weeks_between("first_date", end_date) + 1, lit(0))


def _missing_weeks(start: Column, end: Column) -> Column:
    """Count the Fridays between two consecutive observations. Conflicting rows for the same week fail the job."""
    error_message = format_string(
        "Series %s has conflicting sales rows on %s.", series_id(), end.cast("string")
    )
    return when(start == end, raise_error(error_message)).otherwise(
        weeks_between(start, end) - 1
    )
