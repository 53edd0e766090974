"""Convert array columns between Arrow and NumPy inside a task, one batch of series at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Maps a matrix with one row of inputs per series to a matrix with one row of forecast steps per series.
Predictor = Callable[[np.ndarray], np.ndarray]


def flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    """Flatten an Arrow list array into a 1-D NumPy array; null elements become NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return flatten_to_numpy(list_array).reshape(len(list_array), -1)


def to_padded_matrix(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow list array as a matrix right-padded with zeros, along with the original row lengths."""
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_to_numpy(list_array)
    return matrix, lengths


def to_list_array(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert a matrix to an Arrow list array, with nulls in the rows where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64).ravel(), mask=mask
    )


def predict_in_batches(
    load_predictor: Callable[[], Predictor], inputs: Column
) -> Column:
    """Apply a model, loaded once per task, to a column of equal-length input arrays."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = load_predictor()
        return (
            to_list_array(predictor(to_matrix(batch)))
            for batch in batches
            if len(batch)
        )

    return make_arrow_udf(predict, "array<double>")(inputs)


def make_arrow_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that Spark evaluates only once per row.

    The function is deterministic, but marking it nondeterministic stops the optimizer from duplicating the call in
    every filter that references the result.
    """
    return arrow_udf(function, return_type).asNondeterministic()
