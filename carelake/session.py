"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "carelake",
                  checkpoint: str | None = None) -> SparkSession:
    """A session tuned for these jobs: UTC wall clock, adaptive execution, Arrow transfer, no UI."""
    builder = SparkSession.builder
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("CARELAKE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All timestamps in the tables are zone-less UTC instants; pin the session clock to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, a fresh folder under the system temp directory
    becomes the context's checkpoint folder; on a cluster that is an error.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-ckpt-"))
        path = spark.sparkContext.getCheckpointDir()
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's stored outputs, under ``spark.carelake.output.dir`` or the checkpoint folder."""
    base = spark.conf.get("spark.carelake.output.dir", None) or os.path.join(checkpoint_dir(spark), "carelake")
    return base.rstrip("/") + "/" + name


def input_dir(spark: SparkSession, name: str, root: str) -> str:
    """The :func:`work_dir` of a job for one input, so that other inputs keep theirs."""
    return work_dir(spark, f"{name}/{hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def finished(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables under ``folder`` that were written to the end, in order."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().getName() for f in found or [])


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for Arrow/pandas functions), once per context."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="carelake-pkg-")
    archive = os.path.join(folder, "carelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
