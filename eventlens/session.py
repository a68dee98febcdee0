"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library expects.  All time arithmetic is done in
# UTC epoch units, so these only matter for display and for the few built-ins
# that read the session time zone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "eventlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` as None so spark-submit decides.  Extra
    settings override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and jobs
    cut lineage and keep streaming state there.  Only when it is unset (local
    runs and tests) is ``fallback`` used, or else a fresh local folder, which a
    cluster's executors could not share and which is refused there; the
    chosen folder is then registered with the Spark context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not fallback and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = fallback or tempfile.mkdtemp(prefix="eventlens-ckpt-")
    os.makedirs(path, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


_SHIPPED_KEY = "eventlens.shippedTo"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers of ``spark``, once per application.

    Operators that run Python inside tasks (ordered scans, delivery, stateful
    processors) need the package on every executor.  Where it is not
    installed there, a zip of the package is added with ``addPyFile``, which
    Spark distributes to the executors itself.
    """
    import shutil

    sc = spark.sparkContext
    if spark.conf.get(_SHIPPED_KEY, None) == sc.applicationId:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="eventlens-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "eventlens"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, sc.applicationId)
