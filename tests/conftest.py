"""Shared fixtures: one local Spark session and the folders of sample tables.

The sample folders come from TEST_DATA_DIR (the folder holding sf0.001, sf0.01 and
sf0.1); there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from samples import data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="visitlens-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("visitlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


SAMPLES = [s for s in ("sf0.01", "odd") if "TEST_DATA_DIR" in os.environ and os.path.isdir(data_dir(s))]


@pytest.fixture(scope="session", params=SAMPLES)
def sample_dir(request) -> str:
    """The regular sample and, when present, the copy with nulls and repeated keys."""
    return data_dir(request.param)
