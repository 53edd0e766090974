"""Tests for packing training rows into blocks and unpacking them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, unhex

from panelcast.boosting.blocks import pack_blocks, unpack_blocks


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_rows_pack_into_few_blocks_and_round_trip(spark, configure, large_types):
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    df = spark.range(0, 2000, numPartitions=3).filter("id < 1001")
    df = df.select(
        unhex(lpad(F.hex("id"), 8, "0")).alias("bins"),
        (col("id") / 2).alias("residual"),
        lit(5.0).alias("weight"),
        col("id").alias("ticket"),
    )
    blocks = pack_blocks(df).toArrow()
    assert len(blocks) < 20
    assert (
        sum(blocks["squared_error"].to_pylist())
        == 5 * np.square(np.arange(1001) / 2).sum()
    )
    unpacked = pa.Table.from_batches(
        unpack_blocks(blocks.to_batches(max_chunksize=4), n_rows=100)
    )
    assert unpacked.to_pylist() == df.toArrow().to_pylist()
