from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, DOCS_SCHEMA


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def cluttered(table) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with extra columns whose names collide with the operators' internal columns."""

    def make_dataframe(rows: Sequence[tuple], schema: str = DOCS_SCHEMA) -> DataFrame:
        return table(schema, rows).withColumns(
            {name: lit("theirs") for name in CONFLICTING_COLUMNS}
        )

    return make_dataframe


@pytest.fixture
def given(chain: str) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a table in the small test dataset as tuples."""

    def read_columns(name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{chain}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_columns
