"""Session settings the library reads (and never overrides)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    writes to this folder so a lost executor never forces a replay of every
    earlier iteration.  The folder is taken from the session (either
    ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir``
    setting).  A missing setting is an error, since a folder on one machine is
    not visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach) "
        "before running iterative jobs."
    )


def work_folder(spark: SparkSession, kind: str, source: str) -> str:
    """Where a job over the tables in ``source`` keeps what must outlive the session.

    The session setting ``spark.aerostat.workDir`` names the folder for
    tables, reports and stream progress; a later session with the same setting
    goes on from there.  Without it each call gets a fresh folder below the
    checkpoint folder, so old state never meets new data.
    """
    base = spark.conf.get("spark.aerostat.workDir", None)
    if base:
        return f"{base.rstrip('/')}/{kind}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{kind}/{uuid.uuid4().hex}"


def fresh_folder(spark: SparkSession, kind: str, source: str) -> str:
    """A folder of its own for one call's result, so no later call overwrites what is still being read."""
    return f"{work_folder(spark, kind, source)}/{uuid.uuid4().hex}"
