"""Strict parsing of the CSV files submitted by stores.

Spark's CSV reader is too permissive for ingestion: it parses ``"3,66"`` as a number, accepts non-ASCII digits and
cannot report line numbers for malformed records. Here each line is validated against its file's schema before casting.
"""

import re
from codecs import BOM_UTF8
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    endswith,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    split,
    substring,
    url_decode,
    when,
)

from panelcast.columns import COVARIATES
from panelcast.operators.ordering import with_cumulative_offset
from panelcast.sources.folders import Folder

NULL_TOKENS = ["", "NA"]
QUOTED_TEXT_PATTERN = '"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class FieldType:
    """A Spark data type and the regex that raw values must match. A ``None`` pattern accepts any text."""

    spark_type: str
    pattern: str | None
    nullable: bool = False

    def regex(self) -> str:
        if self.pattern is None:
            return f'(?:{QUOTED_TEXT_PATTERN}|(?!")[^,]*+)'
        value_pattern = "|".join(
            [self.pattern, *NULL_TOKENS] if self.nullable else [self.pattern]
        )
        return f'(?:{value_pattern}|"(?:{value_pattern})")'


ID = FieldType("bigint", "[0-9]{1,18}")
COUNT = replace(ID, nullable=True)
DATE = FieldType("date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
BOOLEAN = FieldType("boolean", "(?i:true|false)")
DECIMAL = FieldType("double", r"-?[0-9]++(?:\.[0-9]++)?", nullable=True)
TEXT = FieldType("string", None, nullable=True)


@dataclass(frozen=True)
class FileKind:
    """An input file specification: its name, target table and fields in column order."""

    name: str
    table: str
    fields: dict[str, FieldType]


SALES = FileKind(
    "train",
    "sales_history",
    {
        "store": ID,
        "dept": ID,
        "week_date": DATE,
        "weekly_sales": DECIMAL,
        "is_holiday": BOOLEAN,
    },
)
REQUESTS = FileKind(
    "test",
    "forecast_requests",
    {"store": ID, "dept": ID, "week_date": DATE, "is_holiday": BOOLEAN},
)
STORES = FileKind(
    "stores", "stores", {"store": ID, "store_type": TEXT, "store_size": COUNT}
)
FEATURES = FileKind(
    "features",
    "store_features",
    {
        "store": ID,
        "week_date": DATE,
        **dict.fromkeys(COVARIATES, DECIMAL),
        "is_holiday": BOOLEAN,
    },
)
FILE_KINDS = [SALES, REQUESTS, STORES, FEATURES]
EXACT_NAMES_GLOB = "{" + ",".join(kind.name for kind in FILE_KINDS) + "}.csv"


def read_lines(
    spark: SparkSession, folder: str, pattern: str = EXACT_NAMES_GLOB
) -> DataFrame:
    """Recursively read lines from files matching the glob pattern. The file name prefix determines ``file_kind``.

    Lines are numbered within each file split and then offset by the line counts of preceding splits, which avoids
    sorting a large file in a single task. ``line_id`` is ordered by file name and line number.
    """
    read = partial(
        spark.read.load, str(folder), recursiveFileLookup=True, pathGlobFilter=pattern
    )
    metadata_columns = [
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        regexp_extract("_metadata.file_name", "^[a-z]*", 0).alias("file_kind"),
    ]
    # The text reader returns no rows for a file containing only a byte order mark (BOM).
    bom_only_df = read("binaryFile").filter(
        (col("length") == len(BOM_UTF8)) & (col("content") == lit(BOM_UTF8))
    )
    # Split on LF and strip any trailing CR; by default, the reader also treats a lone CR as a line separator.
    line = when(
        endswith("value", lit("\r")), left("value", length("value") - 1)
    ).otherwise(col("value"))
    lines_df = read("text", lineSep="\n").select(
        *metadata_columns, line.alias("line_text")
    )
    lines_df = lines_df.union(bom_only_df.select(*metadata_columns, lit("")))
    split_keys = ["file_name", "split_start"]
    offsets_df = with_cumulative_offset(
        lines_df.groupBy(split_keys).count(), split_keys, "count", "lines_before"
    ).withColumn(
        "lines_before_file", F.min("lines_before").over(Window.partitionBy("file_name"))
    )
    split_line_no = row_number().over(
        Window.partitionBy(split_keys).orderBy("read_order")
    )
    return (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .join(offsets_df, split_keys)
        .withColumn("line_id", col("lines_before") + split_line_no)
        .withColumn("line_no", col("line_id") - col("lines_before_file"))
        .select("line_id", "file_name", "file_kind", "line_no", "line_text")
    )


def relative_folder_column(spark: SparkSession, folder: str) -> Column:
    """Return a column with each line's source directory relative to ``folder``, or ``.`` for ``folder`` itself."""
    depth = len(re.split("/+", Folder(spark, folder).uri))
    parts = split("file_name", "/+")
    relative_path = array_join(F.slice(parts, depth + 1, size(parts) - depth - 1), "/")
    # File names are URIs, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    return when(relative_path == "", ".").otherwise(
        url_decode(F.replace(relative_path, lit("+"), lit("%2B")))
    )


def is_header_or_blank() -> Column:
    """Return a predicate matching headers and blank lines, which are skipped rather than rejected."""
    return (col("line_no") == 1) | (coalesce("line_text", lit("")) == "")


def parse_lines(lines_df: DataFrame, kind: FileKind) -> DataFrame:
    """Parse a file kind's data lines into typed fields and an ``accepted`` flag. Rejected lines get all-null fields."""
    line_pattern = (
        r"\A" + ",".join(field.regex() for field in kind.fields.values()) + r"\z"
    )
    tokens = regexp_extract_all(
        concat("line_text", lit(",")), lit(f"({QUOTED_TEXT_PATTERN}|[^,]*+),")
    )
    typed_df = (
        lines_df.filter((col("file_kind") == kind.name) & ~is_header_or_blank())
        .withColumn("tokens", when(col("line_text").rlike(line_pattern), tokens))
        .withColumns(
            {
                name: _cast_token(get("tokens", i), field)
                for i, (name, field) in enumerate(kind.fields.items())
            }
        )
    )
    # Invalid dates such as 30 February match the regex but cast to null, so also check non-nullable fields.
    is_valid = col("tokens").isNotNull()
    for name, field in kind.fields.items():
        if not field.nullable:
            is_valid &= col(name).isNotNull()
    return typed_df.withColumn("accepted", is_valid).select(
        *lines_df.columns,
        "accepted",
        *[when(col("accepted"), col(name)).alias(name) for name in kind.fields],
    )


def select_accepted_rows(parsed: DataFrame, kind: FileKind) -> DataFrame:
    """Return accepted rows in the target table's schema. Forecast requests use ``line_id`` as ``request_id``."""
    id_columns = [col("line_id").alias("request_id")] if kind is REQUESTS else []
    return parsed.filter("accepted").select(*id_columns, *kind.fields)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~col("accepted")).select(
        "line_id", "file_name", "file_kind", "line_no", "line_text"
    )


def _cast_token(token: Column, field: FieldType) -> Column:
    unquoted = F.replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
    text = when(token.startswith('"'), unquoted).otherwise(token)
    return when(~text.isin(NULL_TOKENS), text).try_cast(field.spark_type)
