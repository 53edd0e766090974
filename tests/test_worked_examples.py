"""Small test cases with hand-computed results, covering ties, nulls, duplicates and empty inputs."""

import hashlib
import math
from datetime import UTC, datetime

import pytest

from panelcast.plans import (
    deliveries,
    evaluation,
    exploration,
    features,
    ingest,
    panels,
    per_series,
    windows,
)
from panelcast.sources.schemas import SCHEMAS
from tests.samples import NAN, make_feature_row, friday, make_series_rows


@pytest.fixture
def run(spark, table):
    """Run a job on the given rows, with all other tables empty, and return the selected columns as sorted tuples."""

    def run_job(job, *columns: str, **rows_by_table: list[tuple]) -> list[tuple]:
        df = job(
            spark, {name: table(name, rows_by_table.get(name, [])) for name in SCHEMAS}
        )
        return sorted(map(tuple, df.select(*columns or ["*"]).collect()))

    return run_job


def make_sales_row(
    store: int,
    dept: int,
    week: int,
    weekly_sales: float | None,
    is_holiday: bool = False,
    days_later: int = 0,
) -> tuple:
    return store, dept, friday(week, days_later), weekly_sales, is_holiday


@pytest.mark.parametrize(
    "job",
    [
        exploration.holiday_lift_by_dept,
        exploration.covariate_join_audit,
        panels.enrich_panel,
        panels.training_median_fill,
        panels.eligible_series,
        panels.sample_series,
        panels.series_gaps,
        features.request_features,
        windows.padded_windows,
        windows.decompose_windows,
        windows.patch_windows,
        windows.covariate_windows,
        deliveries.date_forecast_paths,
        evaluation.error_by_segment,
        evaluation.worst_series,
        evaluation.best_forecaster_per_series,
        evaluation.best_trials,
        evaluation.forecast_leaderboard,
        per_series.seasonal_naive_backtest,
    ],
)
def test_empty_input_returns_no_rows(run, job):
    assert run(job) == []


def test_holiday_lift_requires_both_means_and_positive_regular_mean(run):
    sales = [
        make_sales_row(1, 1, 0, 10),
        make_sales_row(1, 1, 0, 10),
        make_sales_row(2, 1, 0, 30),
        make_sales_row(1, 1, 1, 50, True),
        make_sales_row(1, 1, 2, None),
    ]
    sales += [
        make_sales_row(1, 2, 0, -5),
        make_sales_row(1, 2, 1, 7, True),
        make_sales_row(1, 3, 0, 4),
        make_sales_row(1, 4, 0, None),
    ]
    assert run(exploration.holiday_lift_by_dept, sales_history=sales) == [
        (1, 1, 2, 50, 20, 2.5),
        (2, 1, 1, 7, -5, None),
        (3, 0, 1, None, 4, None),
    ]


def test_join_audit_accounts_for_every_observation(run):
    sales = [
        *(make_sales_row(1, 1, week, 1) for week in (0, 0, 1, 2, 3)),
        make_sales_row(1, 1, 4, None),
        make_sales_row(2, 1, 0, 1),
    ]
    complete_row = make_feature_row(
        1, friday(0), False, temperature=1, fuel_price=1, cpi=1, unemployment=1
    )
    feature_rows = [
        complete_row,
        complete_row,
        make_feature_row(1, friday(1), False, cpi=1),
        make_feature_row(1, friday(2), True),
    ]
    audit = run(
        exploration.covariate_join_audit,
        sales_history=sales,
        store_features=feature_rows,
        stores=[(1, None, None)],
    )
    assert audit == [(1, True, 4, 2, 1, 1, 1), (2, False, 1, 0, 0, 1, 0)]


def test_enrich_panel_imputes_markdowns_with_zero_and_economic_indices_with_median(run):
    sales = [
        make_sales_row(1, 1, 0, 5, True),
        make_sales_row(1, 1, 1, 6),
        make_sales_row(1, 1, 12, 7),
    ]
    feature_rows = [
        make_feature_row(1, friday(0), False, cpi=100, markdown1=3, markdown5=-3),
        make_feature_row(1, friday(1), False, cpi=110, markdown2=1, temperature=40),
    ]
    columns = "weekly_sales is_holiday temperature cpi unemployment markdown1 has_markdown week_sin".split()
    assert run(
        panels.enrich_panel, *columns, sales_history=sales, store_features=feature_rows
    ) == [
        (5, 1, None, 100, None, 3, 0, pytest.approx(math.sin(math.pi / 26))),
        (6, 0, 40, 110, None, 0, 1, pytest.approx(math.sin(math.pi / 13))),
        (7, 0, None, 105, None, 0, 0, pytest.approx(1)),
    ]


def test_training_median_counts_each_week_once_per_department_and_ignores_validation(
    run,
):
    sales = [
        make_sales_row(1, 1, -2, 1),
        make_sales_row(1, 2, -2, 1),
        make_sales_row(1, 3, -1, 1),
        make_sales_row(1, 4, 0, 1),
        make_sales_row(1, 5, 1, 1),
    ]
    feature_rows = [
        make_feature_row(1, friday(week), cpi=cpi)
        for week, cpi in ((-2, 10), (-1, 20), (0, 999))
    ]
    imputed = run(
        panels.training_median_fill,
        "dept",
        "cpi",
        "cpi_missing",
        sales_history=sales,
        store_features=feature_rows,
    )
    assert imputed == [
        (1, 10, False),
        (2, 10, False),
        (3, 20, False),
        (4, 999, False),
        (5, 10, True),
    ]


def test_eligibility_thresholds_are_60_and_90_weeks(run):
    sales = [
        make_sales_row(1, n_weeks, week, 1)
        for n_weeks in (59, 60, 89, 90)
        for week in (-n_weeks, 0)
    ]
    sales += [
        make_sales_row(2, 1, -70, 1),
        make_sales_row(2, 1, -1, 1),
        make_sales_row(2, 1, 0, None),
        make_sales_row(1, 60, 1, 1, days_later=1),
    ]
    assert run(panels.eligible_series, sales_history=sales) == [
        (1, 60, 60, 2, False),
        (1, 89, 89, 1, False),
        (1, 90, 90, 1, True),
    ]


def test_sample_selects_30_full_series_with_smallest_hashes(run):
    sales = [
        make_sales_row(1, dept, week, 1) for dept in range(35) for week in (-60, 0)
    ] + [make_sales_row(2, 1, 0, 1)]
    sorted_ids = sorted(
        (f"1_{dept}" for dept in range(35)),
        key=lambda unique_id: hashlib.md5(f"42_{unique_id}".encode()).hexdigest(),
    )
    assert run(panels.sample_series, "unique_id", sales_history=sales) == sorted(
        [(unique_id,) for unique_id in sorted_ids[:30]] * 61
    )


def test_series_gaps_finds_missing_weeks_between_observed_fridays(run):
    sales = [
        make_sales_row(1, 1, week, weekly_sales)
        for week, weekly_sales in ((-5, 1), (-4, None), (-3, 0), (0, 1))
    ]
    sales += [make_sales_row(1, 1, -2, 1, days_later=1)]
    assert run(panels.series_gaps, sales_history=sales * 2) == [
        (1, 1, friday(-4), friday(-4), 1, False),
        (1, 1, friday(-2), friday(-1), 2, True),
    ]


def test_request_deltas_use_previous_sales_or_request_row(run):
    sales = [make_sales_row(1, 1, week, 1) for week in (-200, 0, 2)] + [
        make_sales_row(1, 1, 3, None),
        make_sales_row(1, 1, 3, 1, True, days_later=2),
    ]
    feature_rows = [
        make_feature_row(1, friday(week), False, cpi=2**week)
        for week in (0, 1, 2, 3, 4, 5, 6)
    ]
    feature_rows += [
        make_feature_row(1, friday(3, 2), True, cpi=10),
        make_feature_row(1, friday(-200), False, cpi=-7),
    ]
    sales += [make_sales_row(1, 2, -200, 1)]
    request_specs = [
        (1, 1, False),
        (1, 2, False),
        (1, 4, False),
        (1, 5, True),
        (1, 5, False),
        (1, 6, False),
        (2, 0, False),
    ]
    request_specs += [(3, 1, False)]
    requests = [
        (request_id, 1, dept, friday(week), is_holiday)
        for request_id, (dept, week, is_holiday) in enumerate(request_specs)
    ]
    tables = {
        "sales_history": sales,
        "store_features": feature_rows,
        "forecast_requests": requests,
    }
    deltas = run(features.request_features, "request_id", "cpi_delta", **tables)
    assert deltas == [(0, 1), (1, 0), (2, 6), (3, 0), (5, 0), (6, 8), (7, 0)]


def test_padded_window_requires_one_input_and_all_targets(run):
    sales = make_series_rows(1, 1, -45, [7, None, *range(43)]) + make_series_rows(
        1, 2, -43, range(50)
    )
    assert run(
        windows.padded_windows,
        "origin",
        "inputs",
        "input_mask",
        "targets",
        sales_history=sales,
    ) == [
        (friday(-45), [0] * 51 + [7], [0] * 51 + [1], [0, *range(42)]),
        (friday(-44), [0] * 50 + [7, 0], [0] * 50 + [1, 1], [*range(43)]),
    ]


def test_window_decomposes_into_mean_and_residuals(run):
    sales = make_series_rows(1, 1, -95, [1, 5] * 26 + [100] * 43) + make_series_rows(
        1, 2, -94, [1] * 94
    )
    assert run(windows.decompose_windows, sales_history=sales) == [
        (1, 1, friday(-44), 3, [-2, 2] * 26)
    ]


def test_patches_overlap_and_are_padded_with_last_input(run):
    sales = make_series_rows(1, 1, -147, [1, 5] * 52 + [9] * 43) + make_series_rows(
        1, 2, -147, [4] * 104 + [6] * 43
    )
    assert run(
        windows.patch_windows,
        "center",
        "spread",
        "patches",
        "targets",
        sales_history=sales,
    ) == [
        (3, 2, [[-1, 1] * 4] * 25 + [[-1, 1, -1, 1, 1, 1, 1, 1]], [3] * 43),
        (4, 1, [[0] * 8] * 26, [2] * 43),
    ]


def test_covariates_are_forward_and_back_filled_up_to_origin(run):
    feature_rows = [
        make_feature_row(1, friday(week), temperature=value)
        for week, value in ((-90, 10), (-45, 20), (-43, 30))
    ]
    tables = {
        "sales_history": make_series_rows(1, 1, -95, range(95)),
        "store_features": feature_rows,
        "stores": [(1, "b", 9)],
    }
    assert run(
        windows.covariate_windows,
        "covariates",
        "type_code",
        "store_size",
        "targets",
        **tables,
    ) == [
        (
            [[10] * 50 + [20] * 2, *[[None] * 52] * 3, *[[0] * 52] * 6],
            None,
            9,
            [*range(52, 95)],
        )
    ]


def test_missing_forecast_path_steps_keep_their_dates(run):
    paths = [
        (1, 1, 1, friday(0), [-1.0, None, NAN]),
        (2, 1, 1, friday(0, 1), [4.0]),
        (3, 1, 1, friday(0), None),
    ]
    assert run(
        deliveries.date_forecast_paths,
        "path_id",
        "step",
        "week_date",
        "yhat",
        forecast_paths=paths,
    ) == [
        (1, 1, friday(1), -1),
        (1, 2, friday(2), None),
        (1, 3, friday(3), None),
        (2, 1, friday(1, 1), 4),
    ]


SCORING_TABLES = {
    "sales_history": [
        *[make_sales_row(1, 1, 0, 10)] * 2,
        make_sales_row(1, 1, 13, 10, True),
        make_sales_row(2, 1, 0, -4),
        make_sales_row(3, 1, -1, 1),
    ],
    "outside_forecasts": [
        (store, 1, friday(week), forecaster, yhat)
        for store, week, forecaster, yhat in [
            *[
                (1, 0, "a", 14),
                (1, 0, "a", 14),
                (1, 13, "a", 8),
                (2, 0, "a", -9),
                (3, -1, "a", 0),
            ],
            *[(1, 0, "b", 6), (1, 13, "b", NAN), (2, 0, "b", 0)],
        ]
    ],
    "stores": [(1, "A ", 1)],
}


def test_error_by_segment_weights_holidays_and_clips_negative_forecasts(run):
    assert [
        row[1:]
        for row in run(evaluation.error_by_segment, **SCORING_TABLES)
        if row[0] == "a"
    ] == [
        ("holiday", "holiday", 1, 2, -2),
        ("holiday", "regular", 2, 4, 4),
        ("store_type", "A ", 2, pytest.approx(14 / 6), -1),
        ("store_type", "missing", 1, 4, 4),
        ("weeks_ahead", "1", 2, 4, 4),
        ("weeks_ahead", "14", 1, 2, -2),
    ]


def test_worst_series_breaks_ties_by_store(run):
    assert run(evaluation.worst_series, **SCORING_TABLES) == [
        ("a", 1, 1, 1, 2, 14, pytest.approx(14 / 18)),
        ("a", 2, 2, 1, 1, 4, pytest.approx(4 / 18)),
        ("b", 1, 1, 1, 1, 4, 0.5),
        ("b", 2, 2, 1, 1, 4, 0.5),
    ]


def test_best_forecaster_breaks_ties_by_name(run):
    best_forecasters = run(evaluation.best_forecaster_per_series, **SCORING_TABLES)
    assert best_forecasters == [(1, 1, "a", 1, 4, 1, 2), (2, 1, "a", 1, 4, 0, None)]


def test_leaderboard_ranks_on_shared_rows_only(run):
    assert run(evaluation.forecast_leaderboard, **SCORING_TABLES) == [
        ("a", 3, 0, pytest.approx(18 / 7), 2, 4, 1),
        ("b", 2, 1, 4, 2, 4, 2),
    ]


def test_best_trial_is_earliest_run_with_lowest_score(run):
    trials = [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
        (2, 1, 1, 5.0),
        (3, 1, 1, 5.0),
        (4, 1, 1, NAN),
        (5, 2, 1, None),
    ]
    runs = [
        (
            run_id,
            experiment,
            f"run {run_id}",
            datetime(2012, 1, day, tzinfo=UTC),
            [],
            score,
            None,
        )
        for run_id, experiment, day, score in trials
    ]
    best_trials = run(evaluation.best_trials, trial_runs=runs)
    assert best_trials == [
        (1, 4, 3, 2, "run 2", [], 5),
        (2, 1, 0, None, None, None, None),
    ]


def test_long_panel_gap_filling_is_optional(spark, table):
    sales_df = table("sales_history", make_series_rows(1, 1, -3, [1, None, 3]))
    tables = {"sales_history": sales_df, "store_features": table("store_features", [])}
    assert [
        panels.long_panel(spark, tables, fill_gaps=fill_gaps).count()
        for fill_gaps in (True, False)
    ] == [3, 2]


def test_every_csv_line_is_accepted_rejected_or_skipped(run):
    raw_lines = [
        "Store,Type,Size",
        "1,NA,",
        '2,"A",7',
        "",
        None,
        "3,A",
        "Store,Type,Size",
        '2,"A",7',
    ]
    lines = [
        (line_number, "s.csv", "stores", line_number, text)
        for line_number, text in enumerate(raw_lines, start=1)
    ]
    assert run(ingest.load_csv_sources, csv_lines=lines) == [
        ("s.csv", "stores", 3, 2, 3, 2)
    ]


def test_store_size_is_imputed_and_scaled_using_training_rows_only(run):
    # After median imputation, the training store sizes are 1, 3, 3 and 9, with mean 4 and standard deviation 3.
    stores = [(1, "B", 1), (2, "A", 3), (3, "A", None), (4, None, 9), (5, "Z", 100)]
    tables = {
        "stores": stores,
        "sales_history": [
            make_sales_row(store, 1, -(store < 5), 1, store == 5)
            for store in range(1, 6)
        ],
    }
    statistics = {
        name: values
        for name, *values in run(features.preprocessor_statistics, **tables)
    }
    assert statistics["store_size"] == pytest.approx([1, 3, 4, 3])
    assert (statistics["dept"], statistics["temperature"]) == (
        [0, 1, 1, 1],
        [4, 0, 0, 1],
    )
    matrix = run(
        features.feature_matrix, "store", "feature_values", "sample_weight", **tables
    )
    assert [values[11] for _, values, _ in matrix] == pytest.approx(
        [-1, -1 / 3, -1 / 3, 5 / 3, 32]
    )
    assert [values[16:] for _, values, _ in matrix] == [
        [0, 1, 0],
        [1, 0, 0],
        [1, 0, 0],
        [0, 0, 1],
        [0, 0, 0],
    ]
    assert [weight for _, _, weight in matrix] == [1, 1, 1, 1, 5]


def test_sales_and_contexts_are_scaled_by_training_median_and_iqr(run):
    # The training values 1, 2, 3 and 10 have median 2.5 and quartiles 1.75 and 4.75.
    sales = make_series_rows(1, 1, -4, [1, 2, 3, 10, 32.5]) + [
        make_sales_row(1, 1, -4, 1),
        make_sales_row(2, 1, 0, 5.5),
        make_sales_row(3, 1, -1, None),
    ]
    *_, center, spread, scaled, restored = zip(
        *run(panels.robust_scale_target, sales_history=sales)
    )
    assert (set(center), set(spread)) == ({2.5}, {3})
    assert scaled == pytest.approx([-1 / 2, -1 / 6, 1 / 6, 2.5, 10, 1])
    assert restored == pytest.approx([1, 2, 3, 10, 32.5, 5.5])
    known_series, cold_start_series = run(windows.context_tail, sales_history=sales)
    assert known_series == (
        1,
        1,
        4,
        pytest.approx([-1 / 2] * 49 + [-1 / 6, 1 / 6, 2.5]),
    )
    assert cold_start_series == (2, 1, 0, [0] * 52)


def test_static_features_include_store_attributes_and_lookup_status(run):
    sales = [make_sales_row(store, 7, 0, 1) for store in (1, 2, 3)] + [
        make_sales_row(1, 8, 0, None),
        make_sales_row(1, 9, 0, 1, days_later=1),
    ]
    assert run(
        panels.series_static_features,
        sales_history=sales,
        stores=[(1, "C", 10), (2, "c", 20)],
    ) == [
        ("1_7", 1, 7, 2, 10, "ok"),
        ("2_7", 2, 7, None, 20, "bad_type"),
        ("3_7", 3, 7, None, None, "unknown_store"),
    ]


def test_clip_forecasts_applies_floor_then_cap_even_if_cap_is_negative(run):
    # The gap in department 3 counts as sales of 0, and department 4 has no training weeks.
    sales = [
        make_sales_row(1, 1, -1, 5),
        make_sales_row(1, 2, -1, -3),
        make_sales_row(1, 3, -3, -3),
        make_sales_row(1, 3, -1, -4),
        make_sales_row(1, 4, 0, 1),
    ]
    predictions = [(1, -1), (1, 7), (1, 11), (1, NAN), (2, 1), (3, 1), (4, 99)]
    forecasts = [
        (1, dept, friday(week), "alpha", yhat)
        for week, (dept, yhat) in enumerate(predictions)
    ] * 2
    rows = run(
        deliveries.clip_forecasts, sales_history=sales, outside_forecasts=forecasts
    )
    assert [row[4:] for row in rows] == [
        (10, 0),
        (10, 7),
        (10, 10),
        (10, None),
        (-6, -6),
        (0, 0),
        (None, 99),
    ]


def test_blend_clips_negative_forecasts_and_requires_all_members(run):
    yhats_by_dept = {1: [100, 200, -50], 2: [100, 200, NAN], 3: [100]}
    forecasters = ["alpha", "beta", "gamma"]
    forecasts = [
        (1, dept, friday(0), *member)
        for dept, yhats in yhats_by_dept.items()
        for member in zip(forecasters, yhats)
    ] * 2
    rows = run(
        deliveries.blend_forecasts,
        "dept",
        "pair_blend",
        "even_blend",
        outside_forecasts=forecasts,
    )
    assert rows == [
        pytest.approx(row) for row in [(1, 155, 100), (2, 155, None), (3, None, None)]
    ]


def test_blend_weight_search_breaks_ties_by_smallest_weight(run):
    # The blend is 100 times the weight, so weights from 0.25 to 0.5 all forecast between the two actuals and tie.
    sales = [
        make_sales_row(1, 1, 0, 25),
        make_sales_row(1, 2, 0, 50),
        make_sales_row(1, 3, 0, 1000),
    ]
    forecasts = [
        (1, dept, friday(0), forecaster, yhat)
        for dept in (1, 2)
        for forecaster, yhat in (("alpha", 100), ("beta", -9))
    ]
    rows = run(
        evaluation.blend_weight_search, sales_history=sales, outside_forecasts=forecasts
    )
    expected_errors = [
        (abs(5 * step - 25) + abs(5 * step - 50)) / 2 for step in range(21)
    ]
    assert [row[3] for row in rows] == pytest.approx(expected_errors)
    assert [row[:3] for row in rows if row[4]] == [(5, 0.25, 2)]
