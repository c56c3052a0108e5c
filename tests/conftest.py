"""Spark session and input table fixtures. ``TEST_DATA_DIR`` is the directory containing ``sf0.001`` and ``sf0.01``."""

import os
from functools import partial

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.awkward_tables import write_tables
from tillhouse.session import build_session
from tillhouse.sources.catalog import Database
from tillhouse.sources.tables import literal_rows

# The tests run thousands of tiny queries whose code is never hot enough to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=6,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def database(spark):
    return Database.fresh(spark, "test")


@pytest.fixture
def set_options(spark):
    """Yield a function that overrides Spark SQL settings, and restore the original values after the test."""
    original_conf = {}

    def override_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, small_tables):
    return write_tables(tmp_path_factory.mktemp("awkward"), small_tables)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, small_tables):
    return write_tables(
        tmp_path_factory.mktemp("empty"), small_tables, keep=lambda record: False
    )
