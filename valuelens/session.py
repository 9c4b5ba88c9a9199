"""Spark session and shared work folder.

Jobs that cut lineage or keep tables between runs need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; only a
local session may fall back to a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(app: str = "valuelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the library relies on (UTC, AQE, unused checkpoints removed)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the SparkContext.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context).  When
    neither exists and the session is local, a temporary folder is created and set;
    a non-local session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="valuelens-")
            spark.conf.set("valuelens.work.root", root)
        sc.setCheckpointDir(root)
    return root or spark.conf.get("valuelens.work.root", None) or sc.getCheckpointDir()


def work_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable folder for tables derived from ``tables_dir``, under the shared folder."""
    root = checkpoint_root(spark).rstrip("/")
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([root, "valuelens", tag, *parts])
