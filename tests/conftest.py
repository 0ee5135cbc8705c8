import os
from pathlib import Path

import pytest

from shelfrank import build_session
from tests.helpers import TINY_LIMITS, override_limits


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shelfrank-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Allow enough stage retries for the test that repeatedly loses shuffle output.
            "spark.stage.maxConsecutiveAttempts": "40",
            # `measured_work` looks up finished stages, and Spark evicts skipped stages first.
            "spark.ui.retainedStages": "100000",
            # A time zone with a half-hour offset and a DST transition in March; no result may depend on it.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["small", "large"])
def either_plan(request, spark):
    """Run a test twice: with default limits, and with limits low enough to force the large-data plans."""
    with override_limits(spark, TINY_LIMITS if request.param == "large" else {}):
        yield request.param
