import os

import pytest

from rollcall.session import get_session


@pytest.fixture(scope="session")
def spark():
    # Retry each failed task once, as a cluster would, so tests can inject a failure into the first attempt.
    session = get_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Fail on codegen compilation errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the generated tables, at a scale factor that includes every type of dirty data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
