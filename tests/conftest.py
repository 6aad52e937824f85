from __future__ import annotations

import os
from pathlib import Path

import pytest

from bonebed.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir} -XX:+UseParallelGC -XX:MetaspaceSize=512m",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(name: str, value) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    for setting in samples.LARGE_DATA_SETTINGS.items():
        configure(*setting)


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, small_data) -> str:
    """The small dataset, extended with handwritten edge-case rows."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("odd"),
        on_top_of=small_data,
        **samples.edge_case_tables(),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_folder(tmp_path_factory):
    """Return a factory that writes a data directory from lists of rows. Omitted tables are empty."""
    return lambda **tables: samples.write_data_folder(
        tmp_path_factory.mktemp("data"), **tables
    )
