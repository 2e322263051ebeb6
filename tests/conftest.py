"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack

import pytest

from baudbook.session import build_session, temporary_settings
from baudbook.storage.scratch import CHECKPOINT_DIR
from tests import awkward
from tests.builders import LARGE_DATA_SETTINGS, write_collection


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are tiny, so prefer fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            # Far from UTC, to catch code that derives a day or month in the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Return a function that overrides session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def at_scale(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "at_scale"])
def at_any_scale(request):
    """Run a test twice: with the default thresholds and with `LARGE_DATA_SETTINGS`."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_collection(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_collection(tmp_path_factory.mktemp("empty"))
