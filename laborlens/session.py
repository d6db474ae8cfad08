"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate or output tables put them under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage that survives the
loss of an executor.  Only a local session without that setting gets a fresh
local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "laborlens"


def build_session(master: str = "local[*]", app_name: str = "laborlens", **conf: str) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # The JVM never compiles methods above 8000 bytes; Spark then generates smaller ones.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


FALLBACK_KEY = "laborlens.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    When it is unset, a local session gets a fresh local folder, kept in the
    session setting ``laborlens.shared.dir`` and used as the checkpoint
    folder; any other session must be configured with one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(FALLBACK_KEY, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="laborlens-")
        spark.conf.set(FALLBACK_KEY, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"
