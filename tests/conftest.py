import os
from pathlib import Path

import pytest

from basketcover import limits
from basketcover.runtime import (
    CHECKPOINT_SETTING,
    SHUFFLE_SETTING,
    build_session,
    session_settings,
)

pytest.register_assert_rewrite("tests.support")

# Low limits so that a few hundred rows exercise the code paths for very large groups.
SMALL_TASK_SETTINGS = {
    limits.BATCH_ROWS.setting: 40,
    limits.TASK_ROWS.setting: 30,
    limits.MATRIX_ROWS.setting: 50,
    limits.SEARCH_ROWS.setting: 50,
    limits.SHARE_BYTES.setting: 960,
    limits.PAIRING_ROWS.setting: 6,
}
SIZING_PROFILES = {
    "roomy": {},
    "tight": SMALL_TASK_SETTINGS,
    "unbroadcast": {
        **SMALL_TASK_SETTINGS,
        limits.BROADCAST_ROWS.setting: 1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # On tiny tables, whole-stage codegen takes longer than query execution.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a time zone with DST to catch unintended shifts of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        SHUFFLE_SETTING: "3",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=SIZING_PROFILES)
def any_sizing(request, spark):
    """Run a test with default limits, small tasks, and small tasks without broadcasts or AQE."""
    with session_settings(spark, SIZING_PROFILES[request.param]):
        yield


@pytest.fixture
def tight_tasks(spark):
    with session_settings(spark, SMALL_TASK_SETTINGS):
        yield
