import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from orderscope import Marketplace
from orderscope.sources.snapshots import Store
from tests.rough_data import generate_dirty_tables
from tests.support import CapturedWrite, get_physical_plan, write_sources


@pytest.fixture(scope="session")
def spark():
    """Create a session without the library's config, in a time zone with daylight saving time."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic marketplace dataset with 3,000 orders."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a realistic marketplace dataset with 300 orders."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("rough"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def market_of(spark, tmp_path_factory):
    """Return a factory that builds a `Marketplace` from rows keyed by table name."""

    def build_marketplace(**tables) -> Marketplace:
        return Marketplace.from_folder(
            spark, write_sources(tmp_path_factory.mktemp("raw"), tables)
        )

    return build_marketplace


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def writes(monkeypatch) -> list[CapturedWrite]:
    """Capture the path, physical plan and input files of every subsequent Parquet write."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        captured_writes.append(
            CapturedWrite(path, get_physical_plan(writer._df), writer._df.inputFiles())
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes
