"""Session-level settings: the shared folder for written tables and lineage cuts."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from marketlens import __version__

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; the job stops with an error otherwise, because a
    machine-local folder would not survive the loss of an executor. A local-mode session without the
    setting gets a fresh folder of its own, which is then recorded in the session.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:  # used as it is: the folder a session derives from it is new in every session
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a shared folder before running marketlens jobs")
    folder = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable folder for the tables a job writes over the inputs in ``tables_dir``.

    The same inputs and library version give the same folder, so a stopped job can resume from what
    it wrote, while state left by another version of the table layouts is never picked up.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marketlens/v{__version__}/{tag}/{job}"


def fresh_workspace(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job that must not see earlier runs' files."""
    token = hashlib.sha1(os.urandom(16)).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marketlens/runs/{job}-{token}"
