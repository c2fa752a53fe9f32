"""Session helpers: the shared folder for checkpoints and scratch output.

On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file system);
jobs never fall back to a machine-local temporary folder there. Only a local session
without the setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
#: Settings for wide tables of text columns.
WIDE_ROWS = {
    # The JVM only compiles methods up to this size. Beyond it, Spark splits the code of a step into small ones, if told to.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Of two large sides, the smaller is hashed if its parts are at most this large. Wide rows need no sorting then.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}
#: Settings for whole texts that go through Python: ten times fewer rows at once than by default, so that a batch stays small.
WHOLE_TEXTS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="visitlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def prepare(spark: SparkSession, settings: dict[str, str] = WIDE_ROWS) -> None:
    """Give the session the settings for wide rows, or others; what was set before stays."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def local_session(cores: int = 8, app: str = "visitlens") -> SparkSession:
    """A local session configured like the cluster defaults of the jobs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
