import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tillhouse.session import build_session
from tillhouse.sinks.processed_zone import ProcessedZone
from tillhouse.sources.raw_zone import RawZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with task retries and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def raw_root(tmp_path: Path) -> str:
    return str(tmp_path / "raw zone")


@pytest.fixture
def raw(spark: SparkSession, raw_root: str) -> RawZone:
    return RawZone.under(spark, raw_root)


@pytest.fixture
def processed(spark: SparkSession, tmp_path: Path) -> ProcessedZone:
    return ProcessedZone(spark, str(tmp_path / "processed zone"))
