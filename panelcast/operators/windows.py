"""Sliding training windows: consecutive input weeks followed by target weeks, always within one series.

The windows are on the order of a hundred times larger than the panel. They are sliced from each series' array after
the last shuffle, so they are never sent over the network.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    explode,
    get,
    least,
    lit,
    nullifzero,
    sequence,
    sort_array,
    transform,
)

from panelcast.columns import PAST_COVARIATES, SERIES_KEYS
from panelcast.functions.arrays import (
    array_mean,
    left_pad,
    patch_starts,
    population_stddev_or_one,
    standardize,
    sorted_median,
)
from panelcast.functions.dates import weeks_after


def build_full_windows(arrays: DataFrame, input_weeks: int, horizon: int) -> DataFrame:
    """Build every window that fits entirely within a series' history; ``origin`` is the date of its last input."""
    return _explode_origins(arrays, input_weeks, horizon).withColumn(
        "inputs", F.slice("history", col("n_seen") - input_weeks + 1, input_weeks)
    )


def build_masked_windows(
    arrays: DataFrame, input_weeks: int, horizon: int
) -> DataFrame:
    """Build every window with at least one week of history, left-padded with zeros; ``input_mask`` is 0 for padding."""
    n_unpadded = least("n_seen", lit(input_weeks))
    unpadded = F.slice("history", col("n_seen") - n_unpadded + 1, n_unpadded)
    return _explode_origins(arrays, 1, horizon).withColumns(
        {
            "inputs": left_pad(unpadded, input_weeks, lit(0.0)),
            "input_mask": left_pad(
                array_repeat(lit(1), n_unpadded), input_weeks, lit(0)
            ),
        }
    )


def build_covariate_windows(
    arrays: DataFrame, input_weeks: int, horizon: int
) -> DataFrame:
    """Build full windows with ``covariates`` sliced to the input weeks, excluding anything after the origin."""
    start = col("n_seen") - input_weeks + 1
    past_covariates = [
        F.slice(get("covariates", i), start, input_weeks)
        for i in range(len(PAST_COVARIATES))
    ]
    return build_full_windows(arrays, input_weeks, horizon).withColumn(
        "covariates", array(*past_covariates)
    )


def decompose_inputs(windows: DataFrame) -> DataFrame:
    """Decompose the inputs into their mean (``trend``) and the residuals (``seasonal``)."""
    return windows.withColumn("trend", array_mean("inputs")).withColumn(
        "seasonal", transform("inputs", lambda value: value - col("trend"))
    )


def with_robust_scale(windows: DataFrame) -> DataFrame:
    """Add the inputs' median as ``center`` and their median absolute deviation (1 if it is zero) as ``spread``."""
    abs_deviations = sort_array(
        transform("ordered", lambda value: F.abs(value - col("center")))
    )
    return (
        windows.withColumn("ordered", sort_array("inputs"))
        .withColumn("center", sorted_median("ordered"))
        .withColumn("ordered", abs_deviations)
        .withColumn("spread", coalesce(nullifzero(sorted_median("ordered")), lit(1.0)))
        .drop("ordered")
    )


def with_standard_scale(windows: DataFrame) -> DataFrame:
    """Add the inputs' mean as ``center`` and their standard deviation (1 for constant inputs) as ``spread``."""
    with_center = windows.withColumn("center", array_mean("inputs"))
    return with_center.withColumn(
        "spread", population_stddev_or_one("inputs", col("center"))
    )


def sort_by_scale(windows: DataFrame) -> DataFrame:
    """Sort windows within each partition so that they compress well once normalised and written.

    Medians rarely change from week to week, and a series' windows with equal ``center`` and ``spread`` share most of
    their normalised values, so they are placed together. Windows with a unique scale are grouped separately, because
    fast codecs stop searching for matches after a run of incompressible data. Partitions must be small enough to sort.
    """
    scale_keys = [*SERIES_KEYS, "center", "spread"]
    flagged = windows.withColumn(
        "shares_scale", count("*").over(Window.partitionBy(scale_keys)) > 1
    )
    return flagged.sortWithinPartitions(
        "shares_scale", *scale_keys, desc("origin")
    ).drop("shares_scale")


def normalise_windows(windows: DataFrame) -> DataFrame:
    """Normalise inputs and targets using each window's ``center`` and ``spread``."""
    return windows.withColumns(
        {
            name: standardize(name, col("center"), col("spread"))
            for name in ("inputs", "targets")
        }
    )


def with_patches(
    windows: DataFrame, input_weeks: int, length: int, stride: int
) -> DataFrame:
    """Split the inputs into overlapping ``patches``, right-padding with the last input to add one final patch."""
    padded = concat("inputs", array_repeat(element_at("inputs", -1), stride))
    patches = [
        F.slice("extended", start + 1, length)
        for start in patch_starts(input_weeks, length, stride)
    ]
    return (
        windows.withColumn("extended", padded)
        .withColumn("patches", array(*patches))
        .drop("extended")
    )


def _explode_origins(arrays: DataFrame, min_inputs: int, horizon: int) -> DataFrame:
    """Return one row per forecast origin with a full horizon after it; ``n_seen`` counts weeks through the origin."""
    return (
        arrays.filter(col("n_weeks") >= min_inputs + horizon)
        .withColumn(
            "n_seen", explode(sequence(lit(min_inputs), col("n_weeks") - horizon))
        )
        .withColumns(
            {
                "origin": weeks_after("first_date", col("n_seen") - 1),
                "targets": F.slice("history", col("n_seen") + 1, horizon),
            }
        )
    )
