"""Builders for test input tables. All data is synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.columns import NUMERIC_FEATURES
from panelcast.defaults import HORIZON
from panelcast.sources.schemas import SCHEMAS

FIRST_VALIDATION_FRIDAY = date(2012, 1, 6)
FIRST_SYNTHETIC_DEPT = 20
LARGE_ID = 5_000_000_000
NAN = float("nan")


def friday(week: int, days_later: int = 0) -> date:
    """Return the week's Friday plus `days_later` days. Validation starts at week 0; negative weeks are for training."""
    return FIRST_VALIDATION_FRIDAY + timedelta(weeks=week, days=days_later)


def is_holiday(day: date) -> bool:
    return day.isocalendar().week in (6, 36, 47, 52)


def make_series_rows(
    store: int, dept: int, first_week: int, sales: Iterable[float | None]
) -> list[tuple]:
    dated_sales = (
        (friday(week), amount) for week, amount in enumerate(sales, start=first_week)
    )
    return [
        (store, dept, day, None if amount is None else float(amount), is_holiday(day))
        for day, amount in dated_sales
    ]


def make_feature_row(
    store: int, day: date, holiday_flag: bool | None = None, **features: float | None
) -> tuple:
    feature_names = StructType.fromDDL(SCHEMAS["store_features"]).names[2:-1]
    return (
        store,
        day,
        *map(features.get, feature_names),
        is_holiday(day) if holiday_flag is None else holiday_flag,
    )


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_synthetic_sales(
    n_series: int = 20, first_week: int = -157, period: float = 52
) -> list[tuple]:
    """Generate series with a known level, trend and yearly seasonality, plus uniform noise in [-10, 10]."""
    rng, rows = random.Random(1), []
    for series_id in range(n_series):
        seasonality = [
            200 * math.sin(math.tau * (week + series_id) / period)
            for week in range(HORIZON - first_week)
        ]
        sales = [
            1000 + 100 * series_id + 2 * week + seasonal + rng.uniform(-10, 10)
            for week, seasonal in enumerate(seasonality)
        ]
        rows += make_series_rows(1 + series_id % 3, series_id, first_week, sales)
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small, shuffled versions of all ten input tables, consisting mostly of edge cases."""
    rng = random.Random(7)
    sales = _make_edge_case_sales(rng)
    tables = {
        "sales_history": _add_duplicates(sales, rng) + [sales[3]] * 400,
        "stores": [
            (1, "A", 150_000),
            (2, "b", None),
            (3, None, 90_000),
            (4, "Ａ", 70_000),
            (5, "D", 40_000),
            (10, "", 60_000),
            (11, "C ", 30_000),
            (LARGE_ID, "C", 80_000),
        ],
        "store_features": _add_duplicates(_make_edge_case_features(rng), rng),
        "forecast_requests": _make_edge_case_requests(rng),
        "sales_updates": _add_duplicates(_make_edge_case_updates(sales, rng), rng),
        "csv_lines": _make_edge_case_lines(),
        "outside_forecasts": _add_duplicates(
            _make_edge_case_forecasts(sales, rng), rng
        ),
        "forecast_paths": [
            (7, 1, 1, friday(42), [1.0, None, NAN, -4.0, 5.0]),
            (9, 1, 1, friday(40), [float(step) for step in range(20)]),
            (1, 1, 2, friday(42), []),
            (2, 1, 2, friday(42), None),
            (3, 1, 2, friday(45), [6.0, 7.0]),
            (LARGE_ID, LARGE_ID, 1, friday(42, 2), [8.0, 9.0]),
        ],
        "trial_runs": _add_duplicates(_make_edge_case_runs(), rng),
        "model_registry": make_registry_rows(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_synthetic_tables() -> dict[str, list[tuple]]:
    """Extend the edge case tables with larger, learnable sales series and their forecast requests."""
    tables = make_edge_case_tables()
    synthetic_sales = [
        (store, FIRST_SYNTHETIC_DEPT + dept, day, 10 * sales, holiday_flag)
        for store, dept, day, sales, holiday_flag in make_synthetic_sales()
    ]
    series_keys = sorted({row[:2] for row in synthetic_sales})
    requests = [
        (*key, friday(week), is_holiday(friday(week)))
        for key in series_keys
        for week in range(HORIZON, 52)
    ]
    tables["sales_history"] += synthetic_sales
    tables["forecast_requests"] += [
        (request_id, *row) for request_id, row in enumerate(requests, start=LARGE_ID)
    ]
    return tables


def make_registry_rows(rng: random.Random) -> list[tuple]:
    """Generate two random models of each type, with versions whose numeric and lexicographic orders differ."""

    def make_layer(layer: str, n_units: int, n_inputs: int) -> list[tuple]:
        return [
            (
                layer,
                unit_no,
                rng.gauss(0, 0.1),
                [rng.gauss(0, 0.05) for _ in range(n_inputs)],
            )
            for unit_no in rng.sample(range(1, n_units + 1), n_units)
        ]

    def make_tree(member: str, tree_no: int, node_no: int = 1) -> list[tuple]:
        if node_no > 15 or (node_no > 1 and rng.random() < 0.2):
            return [(member, tree_no, node_no, None, None, rng.gauss(0, 300))]
        thresholds = {
            "store": 2.0,
            "dept": 1.0,
            "temperature": 50.0,
            "cpi_delta": 0.0,
            "fuel_price_delta": 0.1,
            "markdown2": 1.0,
            "store_size": 80_000.0,
            "iso_week": 47.0,
            "is_holiday": 0.5,
            "store_type=A": 0.5,
            "store_type=missing": 0.5,
        }
        split_node = (
            member,
            tree_no,
            node_no,
            *rng.choice(list(thresholds.items())),
            None,
        )
        return [
            *make_tree(member, tree_no, 2 * node_no),
            split_node,
            *make_tree(member, tree_no, 2 * node_no + 1),
        ]

    models = []
    for version in (10, 9):
        fill_values = [(name, rng.uniform(0, 60)) for name in NUMERIC_FEATURES]
        members = [("depth", 0.45, 200.0), ("leaf", 0.55, 100.0)]
        nodes = [
            node
            for member, _, _ in members
            for tree_no in range(5)
            for node in make_tree(member, tree_no)
        ]
        models += [
            ("tree_ensemble", version, fill_values, members, nodes, []),
            (
                "linear_window",
                version,
                [],
                [],
                [],
                make_layer("trend", 43, 52) + make_layer("seasonal", 43, 52),
            ),
            (
                "dense_network",
                version,
                [],
                [],
                [],
                make_layer("output", 43, 32) + make_layer("hidden", 32, 512),
            ),
        ]
    return [(model_id, *model) for model_id, model in enumerate(models)]


def _add_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5)


def _make_edge_case_sales(rng: random.Random) -> list[tuple]:
    def sample_sales(count: int) -> list[float | None]:
        return [
            None if rng.random() < 0.03 else round(rng.gauss(1000, 600), 2)
            for _ in range(count)
        ]

    daily_dates = [friday(-2, days) for days in range(110)]
    cases = {
        "whole": make_series_rows(1, 1, -157, sample_sales(200)),
        "constant": make_series_rows(1, 2, -150, [0.1] * 160),
        "all zero": make_series_rows(1, 10, -100, [0] * 120),
        "all negative": make_series_rows(
            2, 1, -95, [-5 - week % 3 for week in range(130)]
        ),
        "negative with a gap": make_series_rows(2, 2, -95, [-7] * 40)
        + make_series_rows(2, 2, -50, [-8] * 55),
        "paused across the cutoff": make_series_rows(3, 1, -100, sample_sales(80))
        + make_series_rows(3, 1, 9, sample_sales(9)),
        "ended early": make_series_rows(4, 1, -157, sample_sales(100)),
        "one row": make_series_rows(4, 2, -1, [12]),
        "started in validation": make_series_rows(5, 1, 20, sample_sales(10)),
        "just too short": make_series_rows(10, 1, -59, range(65)),
        "just long enough": make_series_rows(10, 2, -60, range(65)),
        "only nulls": make_series_rows(10, 3, -3, [None] * 6),
        "never on a Friday": [
            (10, 4, friday(week, 2), 3.0, False) for week in (-3, -1, 4)
        ],
        "daily": [(10, 5, day, float(day.day), is_holiday(day)) for day in daily_dates],
        "unknown store": make_series_rows(-6, -1, -70, sample_sales(80)),
        "longer than any context": make_series_rows(
            LARGE_ID, 1, -530, sample_sales(540)
        ),
    }
    return [row for rows in cases.values() for row in rows]


def _make_edge_case_features(rng: random.Random) -> list[tuple]:
    rows = []
    for store in (1, 2, 3, 5, 10, 77, LARGE_ID):
        for day in [friday(week) for week in range(-157, 52) if rng.random() < 0.9] + [
            friday(-1, 2)
        ]:
            features = [rng.uniform(0, 100), rng.uniform(2, 4)]
            features += [
                rng.choice([None, None, 5.0, -5.0, 0.1, 900.5]) for _ in range(5)
            ]
            features += [
                None if store == 3 else rng.uniform(120, 230),
                round(rng.uniform(3, 11), 1),
            ]
            features_with_nulls = [
                None if rng.random() < 0.15 else value for value in features
            ]
            rows.append(
                (
                    store,
                    day,
                    *features_with_nulls,
                    is_holiday(day) != (rng.random() < 0.1),
                )
            )
    return rows


def _make_edge_case_requests(rng: random.Random) -> list[tuple]:
    days = [
        friday(week) for week in (-200, -5, 0, 42, 43, 44, 45, 46, 47, 50, 51, 90)
    ] + [friday(43, 2)]
    series_keys = [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 99),
        (-6, -1),
        (88, 1),
        (LARGE_ID, 1),
    ]
    requests = [
        (*key, day, is_holiday(day))
        for key in series_keys
        for day in days
        if rng.random() < 0.9
    ]
    requests += [
        (*row[:3], rng.random() < 0.5)
        for row in rng.sample(requests, 25) + [requests[5]] * 150
    ]
    return [
        (request_id, *row)
        for request_id, row in zip(
            rng.sample(range(LARGE_ID), len(requests)), requests, strict=True
        )
    ]


def _make_edge_case_updates(sales: list[tuple], rng: random.Random) -> list[tuple]:
    keys = [row[:3] for row in rng.sample(sales, 12)] + [
        (1, 1, friday(60)),
        (3, 1, friday(2, 1)),
        (9, 9, friday(1)),
    ]
    updates = [
        (*key, rng.choice([None, -3.0, 77.5, 9000.0]), rng.random() < 0.3)
        for key in keys * 3
    ]
    updates += [
        sales[20],
        (4, 2, friday(-1), None, False),
        (8, 8, friday(0), None, False),
    ]
    timestamps = [datetime(2012, 11, day, 23, 30, tzinfo=UTC) for day in (1, 2)]
    update_ids = rng.sample(range(LARGE_ID), len(updates))
    return [
        (update_id, *row, rng.choice(timestamps))
        for update_id, row in zip(update_ids, updates, strict=True)
    ]


def _make_edge_case_forecasts(sales: list[tuple], rng: random.Random) -> list[tuple]:
    keys = [row[:3] for row in sales if row[2] >= friday(-2)] + [(55, 1, friday(3))]
    return [
        (
            *key,
            forecaster,
            (
                -1.0
                if key[0] == 2
                else rng.choice([None, NAN, *[rng.gauss(900, 700)] * 18])
            ),
        )
        for key in keys
        for forecaster in ("alpha", "beta", "gamma", "Alpha")
        if rng.random() < 0.9
    ]


def _make_edge_case_runs() -> list[tuple]:
    early, late = (datetime(2012, 5, day, tzinfo=UTC) for day in (1, 2))
    tied_runs = [(1, late, 3.0), (1, early, 3.0), (1, early, 3.0), (1, early, NAN)]
    runs = [*tied_runs, (2, early, None), (2, late, NAN), (3, late, -1.0)]
    return [
        (
            run_id,
            experiment,
            None if run_id == 1 else f"run {run_id}",
            started_at,
            [("depth", str(run_id))],
            score,
            None,
        )
        for run_id, (experiment, started_at, score) in enumerate(runs)
    ]


def _make_edge_case_lines() -> list[tuple]:
    # Synthetic CSV lines; the malformed ones are intentional.
    files = {
        "train": [
            "Store,Dept,Date,Weekly_Sales,IsHoliday",
            "1,2,2012-02-03,10.50,TRUE",
            "1,2,2012-02-03,10.50,TRUE",
            '"007","2","2012-02-29","-3","fAlSe"',
            '123456789012345678,2,2012-02-04,"NA",true',
            "1,2,2012-02-03,,false",
            "1234567890123456789,2,2012-02-03,1,true",
            "1,2,2011-02-29,1,true",
            "1,2,2012-2-3,1,true",
            "1,2,0000-01-01,1,true",
            "1,2,2012-02-03,1.,true",
            "1,2,2012-02-03,1e3,true",
            "1,2,2012-02-03,+1,true",
            "1,2,2012-02-03,NaN,true",
            '1,2,2012-02-03,"3,5",true',
            '1,2,2012-02-03,"3,true',
            "1, 2,2012-02-03,1,true",
            "1,2,2012-02-03,1,true\n",
            "1,2,2012-02-03,1,falſe",
            "1,2,2012-02-03,1,true,",
            "1,2,2012-02-03,1",
            "NA,2,2012-02-03,1,true",
            "1,２,2012-02-03,1,true",
            "1;2;2012-02-03;1;true",
            "Store,Dept,Date,Weekly_Sales,IsHoliday",
            " ",
            "",
            None,
        ],
        "test": ["1,2,2012-11-02,FALSE", "1,2,2012-11-09,FALSE", "1,2,2012-11-09,NA"],
        "stores": [
            "Store,Type,Size",
            "1,A,100",
            '2,"big, ""new""",NA',
            '3,"",',
            "4,A,-1",
            '5,"' + "junk " * 8000 + '",1',
            '6,"' + '""x' * 13000 + ",1",
        ],
        "features": [
            "header",
            "1,2012-02-03,-4.5,3.1,NA,,1,2,3,200.25,8,FALSE",
            "1,2012-02-03,NA,NA,NA,NA,NA,NA,NA,NA,NA,true",
            "1,2012-02-03,1,1,1,1,1,1,1,1,FALSE",
            "1,2012-13-03,1,1,1,1,1,1,1,1,1,FALSE",
        ],
        "notes": ["header", "1,2,2012-11-09,FALSE", ""],
    }
    lines = [
        (f"{kind}.csv", kind, line_no, text)
        for kind in files
        for line_no, text in enumerate(files[kind], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
