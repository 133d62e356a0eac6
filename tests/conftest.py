"""Shared fixtures: one local Spark session and the test tables folder.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tickweave.session import prepare


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickweave-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tickweave-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    prepare(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest table set."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small table set with nulls, repeated rows and repeated keys."""
    return data_dir("odd")
