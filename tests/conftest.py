import os
import time

import pytest

from pricetrail.operators.sizing import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from pricetrail.session import build_session, settings
from tests.awkward import make_edge_case_tables
from tests.installation import PipelineHarness
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the time zone, so run the tests in one with daylight saving.
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    session = build_session("local[4]", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_data_plans(spark):
    """Force large-data query plans on small inputs: split hot keys and disable broadcast joins."""
    overrides = {
        HOT_KEY_ROWS_SETTING: "6",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def site(spark, tmp_path):
    return PipelineHarness(spark, tmp_path)
