from __future__ import annotations

import os

import pytest

from tallytrace.operators.ordering import BLOCK_ROWS_SETTING
from tallytrace.operators.partitioning import SORT_TASK_BYTES_SETTING
from tallytrace.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # DST starts in this time zone on the day of the first election round, which must not affect any result.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("tallytrace-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(name: str, value: object) -> None:
        overridden_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def tiny_blocks(configure):
    """Lower the block size so that small groups are split like large ones in production."""
    configure(BLOCK_ROWS_SETTING, 7)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the sort task size so that small tables are treated as large ones."""
    configure(SORT_TASK_BYTES_SETTING, 10_000)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
