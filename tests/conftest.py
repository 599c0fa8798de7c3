"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from marquee.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # The in-memory state store keeps these small streams fast; the
    # library's default (RocksDB) runs in the entry-point tests.
    hdfs_store = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.streaming.stateStore.providerClass": hdfs_store})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
