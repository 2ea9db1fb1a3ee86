import pytest

from fareloom.jobs.lake import Lake
from fareloom.operators.holidays import builtin_lookups
from fareloom.session import build_session
from fareloom.sources.inputs import Inputs
from tests.awkward_data import write_edge_case_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.fareloom.buckets": "3",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small(spark):
    return Inputs(spark, get_data_folder("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    return Inputs(spark, get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(spark, data_dir)
    return Inputs(spark, data_dir)


@pytest.fixture(scope="session")
def lookups(spark):
    return builtin_lookups(spark, range(2011, 2026))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test, restoring the original values on teardown."""
    original_conf = {}

    def override_conf(overrides: dict):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
