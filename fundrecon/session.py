"""Spark session settings and shared storage locations.

The library never invents machine-local folders on a cluster: lineage cuts and
written tables go under the session's ``spark.checkpoint.dir`` (a shared
folder on a real cluster). Only a local-mode session without that setting gets
a fresh temporary folder, which is the situation of tests and laptops.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (runtime join strategy,
#: partition coalescing and skew-join splitting) and a fixed session time zone,
#: so that date arithmetic does not depend on the machine.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WAREHOUSE_CONF = "fundrecon.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "fundrecon",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A local-mode session without one gets a new temporary
    folder; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fundrecon jobs")
    local = tempfile.mkdtemp(prefix="fundrecon-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def checkpointed(df):
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write (``fundrecon.warehouse.dir``).

    Defaults to a ``warehouse`` folder beside the checkpoints, which is shared
    storage on a cluster.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark).rstrip("/")
    # The context's checkpoint folder carries a per-application sub-folder; keep
    # the warehouse beside it so that it survives the application.
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    path = f"{parent}/warehouse"
    spark.conf.set(WAREHOUSE_CONF, path)
    return path


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Mark ``path``, whose files were not written by one Spark write, as complete in the same way."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
