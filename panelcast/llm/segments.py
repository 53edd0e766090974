"""Process documents within their partitions in segments of a few megabytes, for operators that need no shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.arrays import slice_by_size
from panelcast.llm.shards import ROW_BYTES

SEGMENT_BYTES = 8 << 20


def iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int = SEGMENT_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows with a binary ``text`` column into tables of about ``segment_bytes``. Texts are never split."""
    buffered = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        *full_slices, last_slice = slice_by_size(
            pc.binary_length(table["text"]).to_numpy() + ROW_BYTES, segment_bytes
        )
        yield from (table[row_slice] for row_slice in full_slices)
        buffered = table[last_slice]
    if buffered:
        yield buffered


def repartition_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition a corpus with less than one segment per core, since its few files would leave most cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if n_bytes < n_cores * SEGMENT_BYTES else df
