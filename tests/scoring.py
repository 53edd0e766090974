"""Reference error metrics and baselines computed in pandas to verify those reported by the jobs."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelcast.columns import SERIES_WEEK_KEYS
from panelcast.defaults import CUTOFF
from panelcast.sources.tables import Tables
from panelcast.sources.workspace import Workspace
from panelcast.statements import load_statement
from tests.comparison import run_sql


def to_pandas(df: DataFrame) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(pdf.columns[:3]), ignore_index=True)


def wmae(pdf: pd.DataFrame, yhat: pd.Series | float) -> float:
    return np.average((pdf.y - yhat).abs(), weights=np.where(pdf.is_holiday, 5, 1))


def load_observed_rows(data_dir: str) -> pd.DataFrame:
    pdf = (
        run_sql(data_dir, load_statement("observations"))
        .to_pandas()
        .rename(columns={"weekly_sales": "y"})
    )
    return pdf.sort_values(SERIES_WEEK_KEYS, ignore_index=True)


def load_panel_validation_rows(data_dir: str, min_weeks: int = 1) -> pd.DataFrame:
    """Load Friday validation observations and mean training sales for series with at least `min_weeks` of history."""
    sql = f"""
        SELECT store, dept, week_date, y, is_holiday, list_avg(history) AS mean_y
        FROM ({load_statement("observed_validation")}) JOIN ({load_statement("series_arrays")}) USING (store, dept)
        WHERE isodow(week_date) = 5 AND len(history) >= {min_weeks} ORDER BY ALL"""
    return run_sql(data_dir, sql).to_pandas()


def assert_same_keys(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    columns = [*SERIES_WEEK_KEYS, "y", "is_holiday"]
    pd.testing.assert_frame_equal(
        actual[columns], expected[columns].reset_index(drop=True)
    )


def perturb_validation_sales(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    sales = col("weekly_sales")
    perturbed_df = tables.sales.withColumn(
        "weekly_sales", when(col("week_date") < CUTOFF, sales).otherwise(3 - sales)
    )
    return {
        "sales_history": perturbed_df,
        "stores": tables.stores,
        "store_features": tables.features,
    }


def load_recorded_runs(workspace: Workspace) -> dict[str, dict]:
    """Return the settings and metrics of each run in a workspace, keyed by run name."""
    return {
        run.run_name: run.settings | run.metrics
        for run in workspace.runs().orderBy("logged_at").collect()
    }
