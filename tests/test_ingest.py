"""Tests for the side outputs written by ingestion jobs."""

import pytest
from pyspark.sql import functions as F

from panelcast.plans import ingest
from panelcast.plans.features import merge_sources
from panelcast.sources.csv_files import FILE_KINDS, read_lines
from panelcast.sources.schemas import SchemaError, validate_schema
from panelcast.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.samples import make_feature_row, friday

INPUTS = ["sales_history", "stores", "store_features", "forecast_requests"]


def test_ingested_csv_folder_is_readable_by_downstream_jobs(
    spark, tmp_path, output, workspace
):
    # Synthetic test files; line 3 of the first file is intentionally malformed.
    files = {
        "north/train.csv": "Store,Dept,Date,Weekly_Sales,IsHoliday\r\n1,2,2012-02-03,5.5,FALSE\r\n1,2,soon,1,FALSE\r\n",
        "south/train_2012.csv": "Store,Dept,Date,Weekly_Sales,IsHoliday\n\n2,2,2012-02-03,NA,FALSE",
        "stores.csv": 'Store,Type,Size\n1,"A, ""new""",100\n',
        "features.csv": "header\n1,2012-02-03,40,3.5,NA,NA,NA,NA,NA,200,8,FALSE\n",
        "test.csv": "Store,Dept,Date,IsHoliday\n1,2,2012-11-09,FALSE\n1,2,2012-11-02,FALSE\n",
    }
    for name, text in files.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(text.encode())
    for _ in range(2):
        lines = ingest.load_csv_folder(
            spark, str(tmp_path / "drop"), pattern="*.csv", output=output
        )

    assert dict(lines.groupBy("outcome").count().collect()) == {
        "accepted": 6,
        "rejected": 1,
        "skipped": 6,
    }
    report = workspace.read("file_report")
    assert report.agg(*map(F.sum, report.columns[2:])).first() == (6, 1, 6, 6)
    (rejected,) = workspace.read("quarantine").collect()
    assert rejected.file_name.endswith("north/train.csv")
    assert (rejected.line_no, rejected.line_text) == (3, "1,2,soon,1,FALSE")
    for kind in FILE_KINDS:
        validate_schema(kind.table, workspace.read(kind.table).schema)
    assert [
        row.week_date.day
        for row in sorted(workspace.read("forecast_requests").collect())
    ] == [9, 2]
    merged = merge_sources(spark, output).select(
        "store", "weekly_sales", "store_type", "cpi"
    )
    assert sorted(merged.collect()) == [
        (1, 5.5, 'A, "new"', 200),
        (2, None, None, None),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in ("train.csv", "test.csv"):
        (tmp_path / name).write_text("\n".join(map(str, range(1, 501))))
    lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [line.line_id for line in lines] == list(range(1, 1001))
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_read_lines_matches_exact_file_names_and_counts_bom_only_line(spark, tmp_path):
    for name, text in {
        "train.csv": "\ufeff",
        "test.csv": "",
        "stores.csv": "\n\n",
        "train_old.csv": "x",
    }.items():
        (tmp_path / name).write_text(text, "utf-8")
    lines = read_lines(spark, str(tmp_path)).select("file_kind", "line_no")
    assert sorted(lines.collect()) == [("stores", 1), ("stores", 2), ("train", 1)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (ingest.load_sales_csv, "sales_history"),
        (ingest.load_features_csv, "store_features"),
    ],
)
def test_every_data_line_is_parsed_or_quarantined_with_raw_text(
    spark, awkward, output, workspace, job, name
):
    lines = job(spark, awkward, output=output)
    assert_same_rows(
        workspace.read(name), lines.filter("accepted").drop("line_id", "accepted")
    )
    rejected = (
        Tables(spark, awkward)
        .read("csv_lines")
        .join(lines.filter("NOT accepted"), "line_id", "left_semi")
    )
    assert_same_rows(workspace.read(f"{name}_quarantine"), rejected)


def test_validation_writes_failing_rows_even_with_conflicting_duplicates(
    spark, table, output, workspace
):
    day = friday(0)
    rows = {
        "sales_history": [
            (1, 1, day, 5, False),
            (1, 1, day, 5, False),
            (1, 1, day, -6, False),
            (1, 2, day, 1, False),
        ],
        "stores": [(1, "A", 1)],
        "store_features": [
            make_feature_row(1, day, True),
            make_feature_row(1, day, cpi=5),
            make_feature_row(1, day, markdown1=5),
        ],
        "forecast_requests": [
            (8, 1, 1, day, False),
            (3, 1, 1, day, True),
            (5, 2, 1, friday(0, 1), False),
        ],
    }
    report = ingest.validate_sources(
        spark, {name: table(name, rows[name]) for name in rows}, output=output
    )
    assert report.count() == 14
    assert sorted(
        report.filter("n_bad > 0 AND table_name <> 'forecast_requests'").collect()
    ) == [
        ("sales_history", "negative_sales", 4, 1),
        ("sales_history", "repeated_key", 4, 2),
        ("store_features", "repeated_key", 3, 2),
    ]
    violations = (
        workspace.read("forecast_requests_faults")
        .select("request_id", "check_name")
        .collect()
    )
    assert sorted(violations) == [
        (5, "no_features"),
        (5, "not_friday"),
        (5, "unknown_store"),
        (8, "repeated_key"),
    ]


def test_validation_raises_on_stored_table_schema_mismatch(
    spark, table, awkward, tmp_path
):
    table(
        "store string, store_type string, store_size bigint", [("1", "A", 1)]
    ).write.parquet(str(tmp_path / "stores"))
    source = {name: f"{awkward}/{name}.parquet" for name in INPUTS} | {
        "stores": tmp_path / "stores"
    }
    with pytest.raises(
        SchemaError, match="stores: store should be bigint but is string"
    ):
        ingest.validate_sources(spark, source)
