"""Tests that overlapping uses of equivalent DataFrames share one cache until the last one exits."""

from contextlib import ExitStack

from pyspark import StorageLevel
from panelcast.operators.panel import build_panel_arrays
from panelcast.session import cached


def test_cache_is_released_when_last_overlapping_context_exits(spark):
    with ExitStack() as outer_stack:
        with cached(spark.range(17)):
            df = outer_stack.enter_context(cached(spark.range(17)))
        assert df.storageLevel.useMemory
    assert df.storageLevel == StorageLevel.NONE
