"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.awkward_market import write_edge_case_market_data
from tickloom.operators.joins import BROADCAST_BYTES_SETTING
from tickloom.operators.ordered import SLICE_ROWS_SETTING
from tickloom.session import build_session, apply_default_conf

# The suite runs thousands of tiny jobs, so reduce compilation overhead and disable local checksum files.
_FAST_STARTUP_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark():
    """Yield a local session whose time zone has a half-hour offset and DST, to expose time zone dependence."""
    conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        **_FAST_STARTUP_CONF,
    }
    session = build_session("tickloom tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: use slices small enough to split most keys, and disable broadcast joins."""
    conf = {
        SLICE_ROWS_SETTING: "40",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with apply_default_conf(spark, conf):
        yield


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the market datasets, one per scale factor. Skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_market_data(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample dataset and a small edge-case dataset that uses the large-data code paths."""
    if request.param == "sample":
        return f"{request.getfixturevalue('data_root')}/sf0.01"
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
