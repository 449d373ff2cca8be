"""Spark session defaults and shared working folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "deckmart",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that join strategies, partition counts and
    skewed partitions (one commander holds a tenth of all list rows) are
    re-planned from runtime statistics.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def submitted_session(app_name: str = "deckmart") -> SparkSession:
    """The session ``spark-submit`` configured, or a local one when started by hand.

    No submitted setting is replaced; the time zone becomes UTC only where none was given.
    """
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    if not spark.sparkContext.getConf().contains("spark.sql.session.timeZone"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage every executor can
    reach.  Where it is unset, a local session gets a fresh local folder, and
    any other session is refused, as its executors could not share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="deckmart-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def published_dir(spark: SparkSession, purpose: str) -> str:
    """The fixed folder of tables that every run without a target of its own replaces."""
    return f"{checkpoint_root(spark)}/deckmart/published/{purpose}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/deckmart/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
