"""Tests for pretrained model inference and prediction export."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelcast.models.pretrained import PretrainedModel
from panelcast.plans import deliveries
from tests.samples import make_series_rows
from tests.scoring import load_recorded_runs, to_pandas, wmae


def make_onnx_identity_model() -> bytes:
    """Build an ONNX model that returns its float input, serialized in the protobuf wire format."""

    def encode_field(field_number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_float_tensor(name: bytes) -> bytes:
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    node = (
        encode_field(1, b"context")
        + encode_field(2, b"steps")
        + encode_field(4, b"Identity")
    )
    signature = encode_field(11, encode_float_tensor(b"context")) + encode_field(
        12, encode_float_tensor(b"steps")
    )
    graph = encode_field(1, node) + encode_field(2, b"repeat") + signature
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


@pytest.fixture
def two_series(table):
    sales = make_series_rows(
        1, 1, -4, [99, 10, -20, 40, 1, 1, 1, 1]
    ) + make_series_rows(1, 2, -2, [4, 8, 1, 1, 1])
    return {"sales_history": table("sales_history", sales)}


@pytest.mark.parametrize("job", [deliveries.match_requests])
def test_submission_has_one_row_per_request_in_request_order(
    spark, configure, awkward, output, workspace, job
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = to_pandas(job(spark, awkward, output=output))
    part_files = sorted(
        Path(workspace.table_versions("submission").latest().path).glob("*.csv")
    )
    submission = pd.concat(
        pd.read_csv(path, float_precision="round_trip") for path in part_files
    )
    assert list(submission.columns) == ["Id", "Weekly_Sales"]
    assert (
        submission.to_numpy().tolist()
        == result[["row_id", "weekly_sales"]].to_numpy().tolist()
    )
    assert load_recorded_runs(workspace)["submission_audit"] == {
        "n_rows": len(result),
        "n_missing": 0,
        "n_negative": 0,
    }


def test_model_is_loaded_once_per_worker_not_per_task(spark):
    n_loads = spark.sparkContext.accumulator(0)

    def load_model():
        n_loads.add(1)
        return lambda contexts, mask: np.full((len(contexts), 1), os.getpid())

    model = PretrainedModel("worker", load_model, context_weeks=2)
    series = spark.range(100, numPartitions=100).selectExpr("array(0d) AS history")
    worker_pids = [
        row.yhats[0] for _ in range(2) for row in model.forecast(series).collect()
    ]
    assert n_loads.value == len(set(worker_pids)) < len(worker_pids) / 2
