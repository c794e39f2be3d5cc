import os

import pytest

from stockwright.session import build_session
from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.folders import HadoopPath
from stockwright.sources.inputs import Inputs
from tests.stops import add_note_or_stop, write_batch_or_stop
from tests.tables import awkward_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "add_note", add_note_or_stop)
        patch.setattr(BatchDirectoryStore, "_write", write_batch_or_stop)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Tuned for many small plans, often repeated across tables, and directories that are cheap to list.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session that simulates large tables by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def realistic_folder():
    """Return the path to sample tables with enough SKUs to evaluate models and for every query to return rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def retailer(spark, realistic_folder):
    return Inputs(spark, realistic_folder)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward(spark, awkward_folder):
    return Inputs(spark, awkward_folder)
