from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest

from panelcast.llm.storage import (
    SHUFFLE_CLEANUP,
    Scratch,
    _shuffle_cleanup_enabled,
    materialize,
)


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(1), "before")
    with Scratch(spark) as outer_scope:
        with Scratch(spark):
            step_df = materialize(spark.range(3), "step")
            result_df = outer_scope.store(step_df, "result")
        later_df = materialize(result_df, "later")
        assert not get_input_dir(step_df).exists()
        assert later_df.count() == 3
    after_df = materialize(before_df, "after")
    assert [
        get_input_dir(df).exists() for df in (before_df, result_df, later_df, after_df)
    ] == [True, False, False, True]


def test_scratch_scope_deletes_tables_on_exception(spark):
    with pytest.raises(InterruptedError), Scratch(spark):
        step_df = materialize(spark.range(3), "step")
        raise InterruptedError
    assert not get_input_dir(step_df).parent.exists()


def test_overlapping_writes_restore_session_config(spark):
    first_write = ExitStack()
    second_write = ExitStack()
    for stack in (first_write, second_write):
        stack.enter_context(_shuffle_cleanup_enabled(spark))
    first_write.close()
    assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    second_write.close()
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None


def test_explicitly_disabled_shuffle_cleanup_is_not_overridden(spark, configure):
    configure({SHUFFLE_CLEANUP: "false"})
    with _shuffle_cleanup_enabled(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == "false"
