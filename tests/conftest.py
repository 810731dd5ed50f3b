"""Shared test fixtures: the Spark session and the sample data folders."""

import os
from functools import partial

import pytest
from pyspark.ml.regression import RandomForestRegressor

from staylens.functions.literals import small_table
from staylens.operators import training
from staylens.session import build_session
from tests.samples import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """A data folder with a few hundred customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A data folder with enough customers to evaluate a trained model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A data folder of generated edge cases: nulls, duplicates, ties and skewed keys."""
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A data folder with models and no customers."""
    tables = {
        name: rows if "model" in name else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(spark, tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def table(spark):
    """Return a function that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(setting):
    """Disable AQE partition coalescing so that small tables are processed like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def binned_training(monkeypatch):
    """Force small tables through the binned forest training used for large tables."""
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
