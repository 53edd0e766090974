"""String IDs and category codes. Joins and shuffles use the typed keys; string IDs are for output only."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    substring_index,
)

# Valid store types. Each is encoded as its index in this list.
STORE_TYPES = ["A", "B", "C"]
MISSING_TYPE = "missing"


def series_id() -> Column:
    """Build the string ID of a series, e.g. ``7_12``."""
    return concat(col("store").cast("string"), lit("_"), col("dept").cast("string"))


def store_from_series_id(unique_id: Column | str) -> Column:
    """Extract the store number from a series ID."""
    return substring_index(unique_id, "_", 1).cast("bigint")


def row_id() -> Column:
    """Build the string ID of a series and week, e.g. ``7_12_2012-11-02``."""
    return concat(series_id(), lit("_"), col("week_date").cast("string"))


def type_code() -> Column:
    """Encode ``store_type`` as an integer, or null if it does not exactly match a valid type."""
    return (
        nullif(array_position(lit(STORE_TYPES), col("store_type")), lit(0)) - 1
    ).cast("int")


def store_type_category() -> Column:
    """Return ``store_type`` with nulls mapped to their own category."""
    return coalesce("store_type", lit(MISSING_TYPE))
