import pytest
from pyspark.sql import SparkSession

from newsdrift.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_test_data_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # The test tables are too small to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="module", params=["given", "odd"])
def data_dir(request, odd_data) -> str:
    return odd_data if request.param == "odd" else get_test_data_dir("sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "joined"])
def either_dictionary_plan(request, monkeypatch) -> None:
    """Run a test twice: with the default plan, and with every dictionary treated as too large to broadcast."""
    if request.param == "joined":
        monkeypatch.setattr("newsdrift.limits.MAX_DICTIONARY_ENTRIES", 0)
