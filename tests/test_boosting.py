"""Tests for the booster, including a comparison with reference best-first boosting using exhaustive split search."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from panelcast.boosting import levels, stages
from panelcast.boosting.bins import Bins
from panelcast.boosting.estimator import BoostedTreeModel, BoostedTreeRegressor
from panelcast.boosting.forest import LEAF, Forest
from panelcast.boosting.scoring import BroadcastForest
from panelcast.boosting.settings import BoostedTrees
from panelcast.boosting.stages import Stage
from panelcast.sources.folders import Folder

TRAINING_SCHEMA = "row_no int, features array<double>, label double, weight int"


def make_training_data(
    n_rows: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate features with 2 to 40 distinct values, a noisy label based on three of them, and weights of 1 or 5."""
    rng = np.random.default_rng(seed)
    x = rng.integers([12, 40, 2, 25, 9], size=(n_rows, 5)) * 0.1
    y = (
        300 * np.sin(7 * x[:, 0])
        + 20 * x[:, 1] ** 2
        + 900 * x[:, 2] * x[:, 1]
        + rng.normal(0, 30, n_rows)
    )
    return x, y, rng.choice([1, 5], n_rows)


@pytest.fixture(scope="module")
def frame(table):
    return lambda x, y, weights: table(
        TRAINING_SCHEMA, list(zip(range(len(y)), x.tolist(), y, weights))
    ).repartition(3)


@pytest.fixture
def grown(monkeypatch) -> list[int]:
    """Record the index of every tree grown during a test."""
    indices, grow = [], Stage.grow
    monkeypatch.setattr(
        Stage,
        "grow",
        lambda stage, rows, trees: (grow(stage, rows, trees), indices.extend(trees))[0],
    )
    return indices


def compute_reference_leaves(
    x: np.ndarray, residuals: np.ndarray, weights: np.ndarray, settings: BoostedTrees
) -> list[np.ndarray]:
    def sse(rows: np.ndarray) -> float:
        return (
            weights[rows]
            @ (residuals[rows] - np.average(residuals[rows], weights=weights[rows]))
            ** 2
        )

    def iter_splits(depth: int, rows: np.ndarray):
        for values in x[rows].T if depth < settings.max_depth else ():
            for left, right in (
                (rows[values <= value], rows[values > value])
                for value in np.unique(values)
            ):
                if min(len(left), len(right)) >= settings.min_rows_per_leaf:
                    yield sse(rows) - sse(left) - sse(right), [
                        (depth + 1, left),
                        (depth + 1, right),
                    ]

    leaves = [(0, np.arange(len(x)))]
    while len(leaves) < settings.leaf_budget:
        candidates = [
            (gain, idx, children)
            for idx, leaf in enumerate(leaves)
            for gain, children in iter_splits(*leaf)
        ]
        if not candidates:
            break
        _, idx, leaves[idx : idx + 1] = max(
            candidates, key=lambda candidate: candidate[0]
        )
    return [rows for _, rows in leaves]


def assert_leaves_are_shrunk_means(
    model: BoostedTreeModel, x: np.ndarray, y: np.ndarray
) -> None:
    settings = model.getSettings()
    forest = model.forest
    residuals = y - model.getBaseValue()
    leaf_id_forest = replace(
        forest,
        values=np.where(forest.features == LEAF, forest.node_numbers(), forest.values),
    )
    for leaf_ids, tree_predictions in zip(
        leaf_id_forest.leaf_values(x), forest.leaf_values(x), strict=True
    ):
        _, leaf_indices, leaf_sizes = np.unique(
            leaf_ids, return_inverse=True, return_counts=True
        )
        assert leaf_sizes.min() >= settings.min_rows_per_leaf
        means = np.bincount(leaf_indices, residuals) / leaf_sizes
        assert tree_predictions == pytest.approx(
            settings.learning_rate * means[leaf_indices], abs=1e-7
        )
        residuals -= tree_predictions


@pytest.mark.parametrize(
    ("limits", "weighting"),
    [
        ({"max_depth": 3}, {}),
        ({"max_leaves": 9, "min_rows_per_leaf": 7}, {"weightCol": "weight"}),
    ],
)
def test_single_region_model_matches_reference_boosting(
    frame, monkeypatch, limits, weighting
):
    monkeypatch.setattr(levels, "MAX_CELLS_PER_PASS", 300)
    x, y, weights = make_training_data(300)
    weights = weights if weighting else np.ones_like(weights)
    settings = BoostedTrees(3, 0.3, column_fraction=1, min_regions=1, **limits)
    expected = np.full(len(y), np.average(y, weights=weights))
    for _ in range(3):
        for rows in compute_reference_leaves(x, y - expected, weights, settings):
            expected[rows] += 0.3 * np.average(
                (y - expected)[rows], weights=weights[rows]
            )
    rows = frame(x, y, weights)
    predictions = (
        BoostedTreeRegressor(settings, **weighting)
        .fit(rows)
        .transform(rows)
        .orderBy("row_no")
        .collect()
    )
    assert [row.prediction for row in predictions] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("row_fraction", [1, 0.7])
def test_task_local_and_level_wise_training_match_regardless_of_partitioning(
    frame, row_fraction
):
    df = frame(*make_training_data(1500))
    settings = BoostedTrees(
        3, 0.2, max_leaves=20, row_fraction=row_fraction, column_fraction=0.8
    )
    local_forest = BoostedTreeRegressor(settings, weightCol="weight").fit(df).forest
    level_wise = BoostedTreeRegressor(
        settings, weightCol="weight", maxRegionRows=1
    ).fit(df.repartition(5, "label"))
    assert level_wise.forest == local_forest
    assert all(
        len(set(local_forest[tree : tree + 1].features) - {LEAF}) <= 4
        for tree in range(3)
    )


@pytest.mark.parametrize("n_leaves", [31, 127])
def test_trees_reach_max_leaves_and_leaf_values_are_shrunk_means(frame, n_leaves):
    settings, (x, y, weights) = BoostedTrees(
        30, 0.05, max_leaves=n_leaves, min_rows_per_leaf=5
    ), make_training_data(4000)
    model = BoostedTreeRegressor(settings).fit(frame(x, y, weights))
    assert model.forest.n_leaves.tolist() == [n_leaves] * 30
    assert model.getBaseValue() == pytest.approx(y.mean())
    assert_leaves_are_shrunk_means(model, x, y)


def test_unused_leaf_budget_is_reallocated_to_other_regions(frame):
    x, y, weights = make_training_data(3000)
    y[x[:, 0] < 0.55] = -5000
    regressor = BoostedTreeRegressor(
        BoostedTrees(6, 0.1, max_leaves=60, min_rows_per_leaf=5, column_fraction=1)
    )
    model = regressor.fit(frame(x, y, weights))
    assert model.forest.n_leaves.tolist() == [60] * 6
    assert_leaves_are_shrunk_means(model, x, y)


def test_next_stage_reuses_task_residuals_even_when_a_region_is_regrown(
    frame, monkeypatch
):
    monkeypatch.delattr(BroadcastForest, "add_to")
    monkeypatch.delattr(BroadcastForest, "subtract_from")
    monkeypatch.setattr(stages, "FIRST_STAGE_TREES", 2)
    x, y, weights = make_training_data(3000)
    y[x[:, 0] < 0.55] = -5000
    regressor = BoostedTreeRegressor(
        BoostedTrees(6, 0.1, max_leaves=60, min_rows_per_leaf=5, column_fraction=1)
    )
    assert_leaves_are_shrunk_means(regressor.fit(frame(x, y, weights)), x, y)


def test_rows_per_task_are_bounded_on_skewed_data(frame, monkeypatch):
    class SizeCheckedRegion(stages.Region):
        def __init__(self, rows, cells):
            assert len(rows) <= 3000 / 6
            super().__init__(rows, cells)

    monkeypatch.setattr(stages, "Region", SizeCheckedRegion)
    monkeypatch.delattr(Stage, "_crowns_by_levels")
    x, y, weights = make_training_data(3000)
    x[:1000, 0] = 0.5
    assert (
        len(
            BoostedTreeRegressor(BoostedTrees(2, 0.1, max_leaves=100))
            .fit(frame(x, y, weights))
            .forest
        )
        == 2
    )


def test_large_input_adds_regions_without_level_wise_fallback(frame, monkeypatch):
    class SizeCheckedRegion(stages.Region):
        def __init__(self, rows, cells):
            assert len(rows) <= 250
            super().__init__(rows, cells)

    monkeypatch.setattr(stages, "Region", SizeCheckedRegion)
    monkeypatch.delattr(Stage, "_crowns_by_levels")
    x, y, weights = make_training_data(3000)
    model = BoostedTreeRegressor(
        BoostedTrees(3, 0.1, max_depth=12), maxRegionRows=250
    ).fit(frame(x, y, weights))
    assert (
        len(model.forest) == 3
        and model.forest.node_numbers().max().item().bit_length() == 13
    )
    assert_leaves_are_shrunk_means(model, x, y)


def test_interrupted_fit_resumes_to_same_model_without_regrowing_trees(
    spark, frame, grown, output, monkeypatch
):
    df = frame(*make_training_data(1000))
    settings = BoostedTrees(60, 0.1, max_depth=4, row_fraction=0.8)
    regressor = BoostedTreeRegressor(settings, stateDir=output)
    original_save = Forest.save

    def save_and_crash(forest, folder, n_earlier):
        original_save(forest, folder, n_earlier)
        # Simulate the partially written file that a crash during the next save would leave behind.
        folder.write_bytes("_draft-0", b"PAR1")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Forest, "save", save_and_crash)
        regressor.fit(df)
    resumed = regressor.fit(df.repartition(2))
    assert regressor.fit(df).forest == resumed.forest
    assert grown == list(range(60))
    assert BoostedTreeRegressor(settings).fit(df).forest == resumed.forest
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("working-*"))


def test_checkpoint_is_not_reused_when_data_or_settings_change(frame, grown, output):
    settings = BoostedTrees(2, 0.1, max_depth=4)
    for run_settings, seed in (
        (settings, 0),
        (settings, 1),
        (replace(settings, learning_rate=0.2), 1),
    ):
        BoostedTreeRegressor(run_settings, stateDir=output).fit(
            frame(*make_training_data(200, seed))
        )
    assert grown == [0, 1] * 3


def test_early_stopping_respects_patience_and_best_iteration_matches_refit(
    frame, grown
):
    settings, (x, y, weights) = BoostedTrees(
        12_000, 0.5, max_leaves=40, patience=10
    ), make_training_data(1200)
    df = frame(x, y, weights).withColumn("held_out", col("row_no") >= 800)
    model = BoostedTreeRegressor(
        settings, weightCol="weight", validationIndicatorCol="held_out"
    ).fit(df)
    curve = model.getValidationCurve()
    staged_predictions = model.getBaseValue() + np.cumsum(
        list(model.forest.leaf_values(x[800:])), axis=0
    )
    assert curve == pytest.approx(
        np.average(np.abs(y[800:] - staged_predictions), axis=1, weights=weights[800:])
    )
    best_iteration = int(np.argmin(curve)) + 1
    assert len(curve) == best_iteration + 10
    assert grown == list(range(len(grown))) and len(grown) < len(curve) + 10
    refit = BoostedTreeRegressor(
        settings.up_to(best_iteration), weightCol="weight"
    ).fit(df.filter("NOT held_out"))
    assert refit.forest == model.first(best_iteration).forest


def test_early_stopping_does_not_count_equal_error_as_improvement(frame):
    x, y, weights = make_training_data(50)
    df = frame(x, np.full(50, 7.0), weights).withColumn("held_out", col("row_no") >= 40)
    for validation_params in {}, {"validationIndicatorCol": "held_out"}:
        model = BoostedTreeRegressor(
            BoostedTrees(500, 0.1, max_depth=4, patience=2), **validation_params
        ).fit(df)
        assert (model.getBaseValue(), model.forest.values.tolist()) == (7, [0, 0, 0])


def test_binning_uses_one_bin_per_id_and_quantiles_for_continuous_features(table):
    df = table(
        "features array<double>",
        [([2.0**40 + n, n, max(n, 74), 1],) for n in range(100)],
    )
    bin_edges = Bins.fit(
        df, "features", BoostedTrees(1, 0.1, max_bins=4), id_features=[0]
    ).edges
    assert [edges.tolist() for edges in bin_edges] == [
        [2**40 + n for n in range(99)],
        [24, 49, 74],
        [74],
        [],
    ]


def test_model_and_estimator_save_load_round_trip(spark, frame, output):
    df = frame(*make_training_data(300))
    regressor = BoostedTreeRegressor(
        BoostedTrees(4, 0.1, max_depth=4), offsetCol="weight"
    )
    regressor.save(f"{output}/regressor")
    model = BoostedTreeRegressor.load(f"{output}/regressor").fit(df)
    model.save(f"{output}/model")
    reloaded = BoostedTreeModel.load(f"{output}/model")
    assert (reloaded.getSettings(), reloaded.forest) == (
        regressor.getSettings(),
        model.forest,
    )
    assert sorted(reloaded.transform(df).collect()) == sorted(
        model.transform(df).collect()
    )
    assert reloaded.first(0).transform(df).filter("prediction <> weight").isEmpty()


def make_right_deep_trees(n_trees: int, depth: int) -> tuple[np.ndarray, ...]:
    """Return shuffled node arrays for right-deep trees, where tree t predicts k * t for feature value k."""
    nodes = [
        (tree, 2 ** (depth + 1) - 1, LEAF, depth * tree) for tree in range(n_trees)
    ]
    for tree, level in np.ndindex(n_trees, depth):
        nodes += [
            (tree, 2 ** (level + 1) - 1, 0, level),
            (tree, 2 ** (level + 2) - 2, LEAF, level * tree),
        ]
    tree_ids, node_ids, features, values = np.random.default_rng(0).permutation(nodes).T
    return tree_ids, node_ids, features, values.astype(float)


def test_forest_preserves_node_ids_up_to_max_depth(spark, output):
    tree_ids, node_ids, features, values = make_right_deep_trees(3, 30)
    forest = Forest.from_nodes(tree_ids, node_ids, features, values)
    assert forest.node_numbers().tolist() == sorted(node_ids[tree_ids == 0]) * 3
    assert forest.predict(np.arange(31)[:, None]).tolist() == [
        3 * value for value in range(31)
    ]
    forest[:1].save(Folder(spark, output))
    forest[1:].save(Folder(spark, output), n_earlier=1)
    assert Forest.load(Folder(spark, output)) == forest
    with pytest.raises(ValueError, match="one of its children"):
        Forest.from_nodes(
            *(
                column[node_ids != 6]
                for column in (tree_ids, node_ids, features, values)
            )
        )


def test_forest_exceeding_broadcast_limit_is_applied_in_chunks(table):
    df = table("x array<double>, total double", [([1.0], 0), ([3.0], 0)])
    forest = Forest.from_nodes(*make_right_deep_trees(5, 3))
    assert len(forest.parts(14)) == 3
    broadcast_forest = BroadcastForest(df.sparkSession, forest, max_nodes=14)
    assert sorted(
        row.total for row in broadcast_forest.add_to(df, "total", "x").collect()
    ) == [10, 30]
    assert broadcast_forest.error_curve(df, "x", col("total"), lit(1)) == [
        0,
        2,
        6,
        12,
        20,
    ]


def test_out_of_range_settings_are_rejected():
    with pytest.raises(ValueError, match="max_depth=31, row_fraction=0"):
        BoostedTrees(10, 0.1, max_depth=31, row_fraction=0)
