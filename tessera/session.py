"""Session helpers: a sensible default session and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tessera", master: str | None = None, shuffle_partitions: int | None = None
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    UTC keeps date parsing stable, AQE re-plans joins and coalesces shuffle partitions at run time
    towards the advisory size, and skew-join splitting protects the joins on skewed keys. On a
    large cluster set ``shuffle_partitions`` high (thousands) and let AQE coalesce small stages.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local session with
    no setting gets a fresh folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tessera/{label}/{uuid.uuid4().hex}"


def new_version_dir(path: str) -> str:
    """A folder for the next version of what is kept at ``path``; names sort by the time they were made."""
    return f"{path.rstrip('/')}/version-{time.time_ns():020d}"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version at ``path``, or None if there is none."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def local_file_glob(path: str) -> tuple[str, str | None]:
    """Turn a path to one local file into a glob a file stream can list, plus its base folder.

    File streams list folders; a single exported file is matched by a one-file glob instead.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/[{tail[0]}]{tail[1:]}", head
    return path, None
