import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from panelcast.session import create_small_dataframe
from panelcast.sources.schemas import SCHEMAS
from panelcast.sources.workspace import Workspace
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def chain() -> str:
    """Return the path to the dataset for a small retail chain."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset consisting mostly of edge cases and return its path."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic dataset with learnable series alongside the edge cases and return its path."""
    return samples.write_tables(
        tmp_path_factory.mktemp("planted"), samples.make_synthetic_tables()
    )


@pytest.fixture(params=["chain", "planted"])
def learnable(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the datasets that contain a learnable signal."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from rows and either an input table name or a DDL schema."""
    return lambda schema, rows: create_small_dataframe(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def workspace(spark: SparkSession, output: str) -> Workspace:
    return Workspace(spark, output)
