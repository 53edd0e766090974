"""Default hyperparameters for the training jobs, and candidates for hyperparameter search."""

from dataclasses import replace

from panelcast.boosting.settings import BoostedTrees
from panelcast.models.networks import CovariateNetwork, PatchNetwork, ResidualNetwork
from panelcast.models.sarima import Sarima
from panelcast.models.trend_season import TrendSeason

# Boosted trees. The positional arguments are the maximum number of trees and the learning rate.
DEPTHWISE_CANDIDATES = (
    BoostedTrees(250, 0.05, max_depth=7, row_fraction=0.8, column_fraction=0.8),
    BoostedTrees(500, 0.03, max_depth=8, row_fraction=0.8, column_fraction=0.8),
    BoostedTrees(400, 0.05, max_depth=6, row_fraction=0.9, column_fraction=0.7),
    BoostedTrees(600, 0.02, max_depth=10, row_fraction=0.7, column_fraction=0.8),
    BoostedTrees(300, 0.05, max_depth=12, row_fraction=0.8, column_fraction=0.9),
)
LEAFWISE_CANDIDATES = (
    BoostedTrees(
        1000,
        0.03,
        max_leaves=255,
        min_rows_per_leaf=20,
        row_fraction=0.8,
        column_fraction=0.9,
    ),
    BoostedTrees(
        2000,
        0.02,
        max_leaves=511,
        min_rows_per_leaf=5,
        row_fraction=1.0,
        column_fraction=0.9,
    ),
    BoostedTrees(
        800,
        0.05,
        max_leaves=127,
        min_rows_per_leaf=20,
        row_fraction=0.8,
        column_fraction=0.8,
    ),
    BoostedTrees(
        1500,
        0.03,
        max_depth=12,
        max_leaves=255,
        min_rows_per_leaf=10,
        row_fraction=0.9,
        column_fraction=0.7,
    ),
)
DEPTHWISE_TREES = DEPTHWISE_CANDIDATES[4]
BLEND_LEAFWISE_TREES = LEAFWISE_CANDIDATES[1]
LEAFWISE_TREES = replace(BLEND_LEAFWISE_TREES, max_trees=12_000)
# Extra trees added to a saved blend's leaf-wise model to adapt it to other sales data.
EXTENSION_TREES = replace(BLEND_LEAFWISE_TREES, max_trees=200, patience=None)
# Weight of the depth-wise model in the final blend.
DEPTHWISE_BLEND_WEIGHT = 0.45

RESIDUAL_NETWORK = ResidualNetwork()
PATCH_NETWORK = PatchNetwork()
COVARIATE_NETWORK = CovariateNetwork()

# Each network candidate lists only its overrides of the architecture's base settings.
RESIDUAL_CANDIDATES = (
    {"input_weeks": 52},
    {
        "input_weeks": 52,
        "max_steps": 500,
        "stacks": ("generic", "trend", "season"),
        "blocks_per_stack": 1,
    },
    {"input_weeks": 104},
)
PATCH_CANDIDATES = (
    {"input_weeks": 104, "patch_weeks": 8, "stride": 4, "width": 128, "max_steps": 800},
    {"input_weeks": 52, "patch_weeks": 16, "stride": 8, "width": 64, "max_steps": 500},
)

SARIMA = Sarima()
TREND_SEASON = TrendSeason()
