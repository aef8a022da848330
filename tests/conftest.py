from __future__ import annotations

import os

import pytest

from holdfast.limits import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING
from holdfast.operators.cleaning import clean_transactions
from holdfast.session import build_session
from tests import awkward
from tests.builders import SAMPLE_EXPORT_CSV, create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_source_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the source tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_source_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_source_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower the per-task row limit and disable broadcast joins so small inputs use the large-scale query plans."""
    configure(
        {
            TASK_ROWS_SETTING: 5,
            BROADCAST_ROWS_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def shop_export(spark):
    header, *rows = (line.split(",") for line in SAMPLE_EXPORT_CSV.splitlines())
    return create_df(spark, ", ".join(f"`{name}` string" for name in header), *rows)


@pytest.fixture(scope="session")
def shop(shop_export):
    """Return eight cleaned transactions for three customers, few enough to verify every metric by hand."""
    return clean_transactions(shop_export)
