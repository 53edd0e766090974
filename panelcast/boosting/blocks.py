"""Columnar block format for storing and shuffling training rows.

Boosting scans the data hundreds of times, and for narrow rows the cost of serialising to Python far exceeds the
computation itself. A block amortises that overhead by packing several rows into one binary value per column.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.boosting.bins import to_feature_matrix

# Spark reads thousands of blocks per batch, so larger blocks would use much more memory for little gain.
ROWS_PER_BLOCK = 64
ROWS_PER_BATCH = 16_384
BLOCK_SCHEMA = (
    "bins binary, residual binary, weight binary, ticket binary, squared_error double"
)
_NUMERIC_DTYPES = {"residual": np.float64, "weight": np.float64, "ticket": np.int64}
BLOCK_COLUMNS = ["bins", *_NUMERIC_DTYPES, "squared_error"]


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Pack a DataFrame with encoded ``bins``, ``residual``, ``weight`` and ``ticket`` (sampling key) into blocks."""
    return rows.mapInArrow(
        lambda batches: map(packed, filter(len, batches)), BLOCK_SCHEMA
    )


def packed(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a non-empty record batch into blocks."""
    bounds = np.append(np.arange(0, len(rows), ROWS_PER_BLOCK), len(rows))

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = pa.array(bounds * values[0].nbytes, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
        )

    residuals, weights, sampling_keys = (
        rows[name].to_numpy() for name in _NUMERIC_DTYPES
    )
    columns = map(
        pack_column,
        (to_feature_matrix(rows["bins"]), residuals, weights, sampling_keys),
    )
    return pa.record_batch(
        [*columns, np.add.reduceat(weights * residuals * residuals, bounds[:-1])],
        BLOCK_COLUMNS,
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], n_rows: int = ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Unpack blocks into zero-copy record batches of at most ``n_rows`` rows."""
    for blocks in filter(len, batches):
        arrays = {
            name: np.frombuffer(_binary_data_buffer(blocks[name]), dtype)
            for name, dtype in _NUMERIC_DTYPES.items()
        }
        if row_count := len(arrays["ticket"]):
            data = _binary_data_buffer(blocks["bins"])
            bins = pa.Array.from_buffers(
                pa.binary(data.size // row_count), row_count, [None, data]
            )
            yield from slice_batch(pa.record_batch({"bins": bins, **arrays}), n_rows)


def slice_batch(
    rows: pa.RecordBatch, n_rows: int = ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    return (rows.slice(start, n_rows) for start in range(0, len(rows), n_rows))


def with_residuals(rows: pa.RecordBatch, residuals: np.ndarray) -> pa.RecordBatch:
    return rows.set_column(
        rows.schema.get_field_index("residual"), "residual", pa.array(residuals)
    )


def _binary_data_buffer(column: pa.Array) -> pa.Buffer:
    """Return the contiguous slice of the data buffer that holds a binary column's values."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(column.type) else np.int32
    )
    return data[bounds.item(column.offset) : bounds.item(column.offset + len(column))]
