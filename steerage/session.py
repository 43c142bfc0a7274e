"""Session construction and the shared work folder.

Jobs that write tables, CSVs or models put them under a shared folder that
every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never invented.
Only a local-mode session without that setting gets a fresh scratch folder,
which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in this package: adaptive execution
# (coalesces small shuffles and splits skewed join partitions, which the
# one-ticket hot group needs), UTC timestamps, Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "steerage",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    share_package(session)
    return session


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where it was imported from.

    That is enough for workers that see the same disk; a cluster gets the
    package with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  A local-mode session without one gets a new scratch
    folder; a cluster session without one is an error, because a folder on
    the driver's disk is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        configured = tempfile.mkdtemp(prefix="steerage-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """The path of a folder under the shared work area that all runs of a job use."""
    root = spark.conf.get("steerage.work.dir", None)
    if not root:
        root = _strip_scheme(checkpoint_dir(spark)).rstrip("/") + "/steerage-work"
    return f"{root}/{label}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """The path of a new folder under the shared work area for one job run; the first write makes it."""
    return f"{shared_work_dir(spark, label)}-{uuid.uuid4().hex[:12]}"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
