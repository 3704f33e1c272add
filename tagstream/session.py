"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or sink folders put
them under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting points at shared storage, so executors on any host can read what was
written and a lost executor loses nothing.  The library never invents a
machine-local folder: if the setting is missing it raises.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for.  AQE re-plans joins and partition counts
# from runtime sizes (so a broadcast only happens when the measured side is
# small) and splits skewed shuffle partitions; UTC keeps record-time days and
# hours stable whatever the host zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "tagstream",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers of a session this package, once, so that they
    need no installed copy."""
    app = spark.sparkContext.applicationId
    root = Path(__file__).resolve().parent
    if app not in _SHIPPED and root.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{root.name}", "zip", root.parent, root.name)
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(app)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not root:
        # Set at run time with SparkContext.setCheckpointDir.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write intermediate tables or streaming checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
