"""Shared fixtures: a local SparkSession and the input archives for job tests."""

import os

import pytest
from pyspark.sql import SparkSession

from skyledger.sources.lake import Lake
from tests.awkward_archive import write_archive

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Every job runs on several archives, so a larger codegen cache lets it reuse generated code.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # A half-hour UTC offset with daylight saving time exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), rows_per_table=700)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), rows_per_table=0)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def any_tables(request):
    return request.getfixturevalue(f"{request.param}_tables")
