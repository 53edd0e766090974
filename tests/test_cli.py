from dataclasses import replace
from datetime import date

import pytest

from panelcast import cli
from panelcast.catalog import discover_jobs
from panelcast.plans.panels import series_stats
from tests.comparison import assert_same_rows


def parse_options(*args):
    parsed = vars(cli.build_parser().parse_args(args))
    return {
        name: value
        for name, value in parsed.items()
        if name not in ("job", "source", "result")
    }


def test_runs_job_with_options_and_writes_result(spark, monkeypatch, awkward, output):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(["series_stats", awkward, "--cutoff", "2011-06-01", "--result", output])
    assert_same_rows(
        spark.read.parquet(output),
        series_stats(spark, awkward, cutoff=date(2011, 6, 1)),
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
