"""Tests for the boosted tree jobs with default settings. All but one use a single boosting stage."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelcast.boosting.settings import BoostedTrees
from panelcast.models.trees import TreeModel
from panelcast.operators.tabular import build_training_features
from panelcast.sources.tables import Tables
from tests.samples import make_series_rows
from tests.scoring import (
    assert_same_keys,
    load_observed_rows,
    to_pandas,
    wmae,
)

SMALL_MODEL = BoostedTrees(2, 0.1, max_depth=3, row_fraction=0.8)
N_TREES = 25


@pytest.fixture
def run(spark, learnable, output):
    return lambda job: job(spark, learnable, tree_limit=N_TREES, output=output)


def split(data_dir, cutoff):
    """Return the training rows, validation rows and baseline WMAE from predicting the training median."""
    observed = load_observed_rows(data_dir)
    training = observed[observed.week_date < cutoff]
    validation = observed[observed.week_date >= cutoff]
    return training, validation, wmae(validation, training.y.median())


def assert_backtest(result, data_dir, cutoff):
    _, validation, baseline_wmae = split(data_dir, cutoff)
    assert_same_keys(result, validation)
    assert result.wmae.unique() == pytest.approx([wmae(result, result.yhat)])
    assert result.wmae[0] < 0.8 * baseline_wmae


def assert_search(result, data_dir, cutoff):
    training, validation, baseline_wmae = split(data_dir, cutoff)
    assert (set(result.n_train), set(result.n_valid), set(result.n_trees)) == (
        {len(training)},
        {len(validation)},
        {N_TREES},
    )
    assert result.baseline_wmae.unique() == pytest.approx([baseline_wmae])
    assert result.index[result.is_best].tolist() == [result.wmae.idxmin()]
    assert result.wmae.min() < 0.8 * baseline_wmae


def assert_submission(spark, result, data_dir, workspace):
    requests = to_pandas(Tables(spark, data_dir).requests)
    observed = load_observed_rows(data_dir)
    assert result.request_id.tolist() == requests.request_id.tolist()
    assert (result.groupby("row_id").weekly_sales.nunique() == 1).all()
    part_files = sorted(
        Path(workspace.table_versions("submission").latest().path).glob("*.csv")
    )
    assert pd.concat(map(pd.read_csv, part_files)).Id.tolist() == result.row_id.tolist()
    shifted = observed.assign(week_date=observed.week_date + timedelta(weeks=52))
    prior_year_sales = requests.merge(
        shifted, on=["store", "dept", "week_date"], how="left"
    ).y
    assert (result.weekly_sales - prior_year_sales).abs().mean() < 0.8 * (
        observed.y.median() - prior_year_sales
    ).abs().mean()


def test_model_starts_from_mean_and_scales_each_tree_by_learning_rate(table):
    # The mean is 55. Both trees split on store, with residuals of 50 initially and 47.5 after the first tree.
    sales = [
        make_series_rows(store, dept, -1, [100 * store + 10 * dept])[0]
        for store in (0, 1)
        for dept in (0, 1)
    ]
    features_df = build_training_features(
        table("sales_history", sales), table("stores", []), table("store_features", [])
    )
    model = TreeModel.fit(
        features_df, BoostedTrees(2, 0.05, max_depth=1, column_fraction=1)
    )
    assert sorted(
        row.yhat for row in model.predict(features_df).collect()
    ) == pytest.approx([50.125] * 2 + [59.875] * 2)
