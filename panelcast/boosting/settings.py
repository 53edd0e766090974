"""Hyperparameters for gradient-boosted trees."""

import math
from dataclasses import dataclass, replace

from panelcast.defaults import SEED

# Node n has children 2n and 2n + 1. This depth limit keeps node IDs within 32 bits.
MAX_DEPTH = 30
MAX_BINS = 1 << 16


@dataclass(frozen=True)
class BoostedTrees:
    """Settings for squared-error boosting from the mean label, with trees limited by depth, leaf count or both.

    Each tree samples its own ``row_fraction`` of rows and ``column_fraction`` of features. Training stops before
    ``max_trees`` only after ``patience`` trees without improvement in the validation error, or in the training error
    if there is no validation set.

    A feature with at most ``max_bins`` distinct values can be split at any of them; otherwise, the candidates are that
    many exact quantiles. ID features use ``max_id_bins`` instead, above which adjacent IDs share a bin.

    Trees in a stage share a trunk: the top splits that partition the rows into at least ``min_regions`` regions. A
    value of 1 disables the trunk, so each tree chooses all its own splits at the cost of one Spark job per level.
    """

    max_trees: int
    learning_rate: float
    max_depth: int = MAX_DEPTH
    max_leaves: int | None = None
    min_rows_per_leaf: int = 1
    row_fraction: float = 1.0
    column_fraction: float = 0.9
    patience: int | None = 200
    max_bins: int = 255
    max_id_bins: int = 8192
    min_regions: int = 6
    seed: int = SEED

    def __post_init__(self) -> None:
        range_checks = {
            "max_trees": self.max_trees >= 1,
            "learning_rate": 0 < self.learning_rate <= 1,
            "max_depth": 1 <= self.max_depth <= MAX_DEPTH,
            "max_leaves": self.max_leaves is None or self.max_leaves >= 2,
            "min_rows_per_leaf": self.min_rows_per_leaf >= 1,
            "row_fraction": 0 < self.row_fraction <= 1,
            "column_fraction": 0 < self.column_fraction <= 1,
            "patience": self.patience is None or self.patience >= 1,
            "max_bins": 2 <= self.max_bins <= MAX_BINS,
            "max_id_bins": 2 <= self.max_id_bins <= MAX_BINS,
            "min_regions": self.min_regions >= 1,
        }
        if violations := [
            f"{name}={getattr(self, name)}"
            for name, is_valid in range_checks.items()
            if not is_valid
        ]:
            raise ValueError(f"Out of range: {', '.join(violations)}.")

    @property
    def leaf_budget(self) -> int:
        return min(self.max_leaves or 2**self.max_depth, 2**self.max_depth)

    @property
    def region_share(self) -> float:
        """Maximum fraction of rows per region. Small trees use fewer regions to keep most splits out of the trunk."""
        return 1 / min(self.min_regions, math.isqrt(self.leaf_budget // 2))

    def up_to(self, n_trees: int | None) -> "BoostedTrees":
        return (
            self
            if n_trees is None
            else replace(self, max_trees=min(self.max_trees, n_trees))
        )
