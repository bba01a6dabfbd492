import os
from pathlib import Path

import pytest

from anteroom.session import build_session, settings
from tests.hostile_site import AdversarialSiteGenerator
from tests.support import SMALL_ROW_LIMITS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_folder(spark, tmp_path_factory) -> Path:
    return AdversarialSiteGenerator(seed=1).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the hot-key row limits so that small test inputs exercise the skew-handling code paths."""
    with settings(spark, SMALL_ROW_LIMITS_CONF):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_path(request):
    """Run a test once on the default code path and once on the skew-handling path."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_limits")
