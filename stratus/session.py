"""Session settings every job relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Epoch seconds, calendar days and months are all defined in UTC, so every
    entry point calls this before building a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    That is ``spark.checkpoint.dir`` or else the folder the session already
    checkpoints to. Only a local session may have neither; it gets a fresh
    scratch folder, which other machines could not read.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current
    if not folder:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="stratus-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not current:
        context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one job's staged output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{os.urandom(6).hex()}")
