"""Data quality checks for input rows that would break gap filling, lookups or type codes.

A violations DataFrame has the input columns plus ``check_name``, the failed check, and ``n_bad``, the number of
occurrences of that row that fail it.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.columns import ECONOMIC_INDICES, SERIES_WEEK_KEYS, STORE_WEEK_KEYS
from panelcast.functions.dates import is_friday
from panelcast.functions.keys import type_code
from panelcast.operators.copies import with_duplicate_counts, deduplicate_by_key
from panelcast.operators.history import dept_block
from panelcast.operators.joins import (
    salted_join,
    join_store_weeks,
    salt_column,
    used_salts_bitmap,
    join_dimension,
)
from panelcast.session import checkpoint_dataframe

KEY_CHECKS = ["repeated_key", "not_friday", "unknown_store"]
CHECKS = {
    "sales_history": [*KEY_CHECKS, "no_features", "null_sales", "negative_sales"],
    "forecast_requests": [*KEY_CHECKS, "no_features"],
    "store_features": KEY_CHECKS,
    "stores": ["bad_type"],
}


def find_sales_violations(
    sales: DataFrame, stores: DataFrame, features: DataFrame
) -> DataFrame:
    value_checks = {
        "null_sales": isnull("weekly_sales"),
        "negative_sales": col("weekly_sales") < 0,
    }
    return _faults(
        with_duplicate_counts(sales, SERIES_WEEK_KEYS),
        SERIES_WEEK_KEYS,
        _row_hash(sales),
        stores,
        features,
        value_checks,
    )


def find_request_violations(
    requests: DataFrame, stores: DataFrame, features: DataFrame
) -> DataFrame:
    # Requests with the same key have different IDs, so only map-side partial aggregation can combine them.
    return _faults(
        requests.withColumn("n_copies", lit(1)),
        SERIES_WEEK_KEYS,
        col("request_id"),
        stores,
        features,
        {},
    )


def find_feature_violations(features: DataFrame, stores: DataFrame) -> DataFrame:
    return _faults(
        with_duplicate_counts(features, STORE_WEEK_KEYS),
        STORE_WEEK_KEYS,
        _row_hash(features),
        stores,
        None,
        {},
    )


def find_store_violations(stores: DataFrame) -> DataFrame:
    violation_cols = {"check_name": lit("bad_type"), "n_bad": lit(1).cast("bigint")}
    return stores.filter(type_code().isNull()).withColumns(violation_cols)


def count_violations(
    table_name: str, df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Return a table's total and failing row counts for each check, including checks with no violations."""
    checks = CHECKS[table_name]
    totals = [
        zeroifnull(F.sum(when(col("check_name") == check, col("n_bad"))))
        for check in checks
    ]
    return (
        violations_df.agg(map_from_arrays(lit(checks), array(*totals)).alias("totals"))
        .select(
            lit(table_name).alias("table_name"),
            explode_outer("totals").alias("check_name", "n_bad"),
        )
        .select(
            "table_name",
            "check_name",
            df.agg(F.count("*")).scalar().alias("n_rows"),
            "n_bad",
        )
    )


def compute_covariate_coverage(
    sales: DataFrame, stores: DataFrame, features: DataFrame
) -> DataFrame:
    """Count each store's observations with matching covariates, and its unmatched observations by reason.

    Observations are pre-aggregated by store and week, so stores with many departments do not skew the join.
    """
    has_nulls = reduce(
        or_, map(isnull, ["temperature", "fuel_price", *ECONOMIC_INDICES])
    )
    flags_df = features.select(
        *STORE_WEEK_KEYS,
        col("is_holiday").alias("their_flag"),
        has_nulls.alias("incomplete"),
    )
    is_matched = col("is_holiday") == col("their_flag")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    observations_df = sales.filter(isnotnull("weekly_sales")).select(
        *SERIES_WEEK_KEYS, "is_holiday", dept_block()
    )
    counts_df = (
        deduplicate_by_key(
            observations_df,
            [*SERIES_WEEK_KEYS, "dept_block"],
            dealt_by=["store", "dept_block"],
        )
        .groupBy(*STORE_WEEK_KEYS, "is_holiday")
        .count()
        .join(flags_df.dropDuplicates(STORE_WEEK_KEYS), STORE_WEEK_KEYS, "left")
        .groupBy("store")
        .agg(
            F.sum("count").alias("n_rows"),
            count_where(is_matched).alias("n_matched"),
            count_where(~is_matched).alias("n_flag_differs"),
            count_where(isnull("their_flag")).alias("n_no_features"),
            count_where(is_matched & col("incomplete")).alias("n_incomplete"),
        )
    )
    return counts_df.join(_known_stores(stores), "store", "left").select(
        "store", isnotnull("listed").alias("known_store"), *counts_df.columns[1:]
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns to identify exact duplicates. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return xxhash64(*df.columns, *map(isnull, df.columns))


def _known_stores(stores: DataFrame) -> DataFrame:
    return stores.select("store", lit(True).alias("listed"))


def _faults(
    df: DataFrame,
    key_cols: list[str],
    row_order: Column,
    stores: DataFrame,
    features: DataFrame | None,
    value_checks: Mapping[str, Column],
) -> DataFrame:
    """Run the checks once per key and return the violations.

    A key's first row has the lowest ``row_order``, and rows with equal ``row_order`` are exact duplicates. If a key's
    rows are all identical, their values are preserved by the single aggregation. The table is rescanned only if some
    key has conflicting rows, to retrieve them. Each row of ``df`` represents ``n_copies`` input rows.
    """
    columns = df.drop("n_copies").columns
    row_count = zeroifnull(F.sum("n_copies")).alias("copies")
    keys_df = df.groupBy(key_cols).agg(
        *[F.max(name).alias(name) for name in columns if name not in key_cols],
        row_count,
        F.min(row_order).alias("first_row"),
        (F.min(row_order) != F.max(row_order)).alias("rows_differ"),
        used_salts_bitmap(salt_column(row_order)),
    )
    # Hashes do not compress, so zero these columns for keys without conflicts to reduce the joins' shuffle size.
    keys_df = keys_df.withColumns(
        {c: col(c) * col("rows_differ").cast("int") for c in ("first_row", "lanes")}
    )
    keys_df = join_dimension(
        keys_df, _known_stores(stores), ["store"], spread_by=key_cols
    )
    key_checks = {
        "not_friday": ~is_friday("week_date"),
        "unknown_store": isnull("listed"),
    }
    if features is not None:
        keys_df = join_store_weeks(
            keys_df,
            features.select(STORE_WEEK_KEYS)
            .distinct()
            .withColumn("covered", lit(True)),
        )
        key_checks["no_features"] = isnull("covered")
    checks = {**key_checks, **value_checks}
    flagged_df = checkpoint_dataframe(
        keys_df.filter(reduce(or_, checks.values(), col("copies") > 1))
    )

    rows_df = (
        flagged_df.filter("NOT rows_differ")
        .withColumn("seniority", col("first_row"))
        .drop("lanes")
    )
    if not (conflicts_df := flagged_df.filter("rows_differ")).isEmpty():
        # Aggregating the row hash excludes it from constraint inference, whose cost doubles with each hashed column.
        distinct_df = df.groupBy(columns).agg(
            row_count, F.min(row_order).alias("seniority")
        )
        lookup_df = conflicts_df.drop(*set(distinct_df.columns).difference(key_cols))
        rows_df = rows_df.unionByName(
            salted_join(
                distinct_df, lookup_df, key_cols, salt_column("seniority"), "inner"
            )
        )

    n_bad = {
        name: when(is_violation, col("copies")) for name, is_violation in checks.items()
    }
    n_bad["repeated_key"] = col("copies") - (col("seniority") == col("first_row")).cast(
        "int"
    )
    check_results = create_map(
        *[expr for name, count in n_bad.items() for expr in (lit(name), count)]
    )
    return rows_df.select(
        *columns, explode(check_results).alias("check_name", "n_bad")
    ).filter(col("n_bad") > 0)
