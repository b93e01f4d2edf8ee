import os
import uuid

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from claimlake.session import build_session
from claimlake.sources.lake import LAYERS, Lake, Schemas
from tests import odd_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override session config for one test and restore it afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stored_steps(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet in a test. Their plans show work missing from the result's plan."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Generated tables small enough that some states have no claims in a given year."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Generated tables with about a thousand patients."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Generated tables with enough patients to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets that every query must handle."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """An empty lake with unique schema names. Its path deliberately contains a space to test path handling."""
    suffix = uuid.uuid4().hex[:8]
    return Lake(
        spark,
        str(tmp_path / "claims lake"),
        Schemas(*(f"{layer}_{suffix}" for layer in LAYERS)),
    )
