"""Tests for covariate windows when the stores table is too large to broadcast."""

from panelcast.plans.windows import covariate_windows
from tests.comparison import assert_same_rows
from tests.samples import make_feature_row, friday, make_series_rows
from tests.test_plan_shapes import LARGE_TABLE_CONF, count_sales_shuffles


def test_store_join_does_not_reshuffle_series_with_covariates(
    spark, configure, table, awkward
):
    series_keys = [(1, 1), (1, 700), (1, None), (2, 1), (3, 1), (None, 1)]
    source = {
        "sales_history": table(
            "sales_history",
            [
                row
                for key in series_keys
                for row in make_series_rows(*key, -96, range(96))
            ],
        ),
        "stores": table(
            "stores", [(1, "A", 10), (2, "B", 20), (2, "C", 30), (4, "A", 40)]
        ),
        "store_features": table(
            "store_features", [make_feature_row(1, friday(-90), temperature=9)]
        ),
    }
    expected = covariate_windows(spark, source).toArrow()
    configure(LARGE_TABLE_CONF)
    assert count_sales_shuffles(covariate_windows(spark, awkward)) == 2
    assert len(expected) == 14
    assert_same_rows(covariate_windows(spark, source), expected, tolerance=0)
