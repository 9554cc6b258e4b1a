"""Session helpers: the shared work folder and file-system checks."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the setting ``spark.checkpoint.dir``.

    Jobs write models, published tables and stream checkpoints below it, so it
    must be visible to every executor (HDFS, S3, a shared mount).  The setting
    itself is used, not the folder that Spark makes below it for one session,
    so a later session finds what an earlier one stored.  Only a session on one
    machine may go without; it gets a fresh folder of its own.
    """
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not path and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        path = tempfile.mkdtemp(prefix="nudgescope-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def _file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def data_key(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ()) -> str:
    """A short name for a folder of input tables as it is now, or for some of its tables.

    Other tables or contents give another name.
    """
    folder = data_dir.rstrip("/")
    hpath, fs = _file_system(spark, folder)
    seen = [folder]
    if fs.exists(hpath):
        seen += sorted(f"{f.getPath().getName()} {f.getModificationTime()} {fs.getContentSummary(f.getPath()).getLength()}"
                       for f in fs.listStatus(hpath)
                       if not tables or f.getPath().getName().removesuffix(".parquet") in tables)
    return hashlib.sha1("\n".join(seen).encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, data_dir: str, *parts: str, tables: tuple[str, ...] = ()) -> str:
    """The folder of a job's lasting output over one input folder, or over some of its tables."""
    return "/".join([work_dir(spark), "nudgescope", data_key(spark, data_dir, tables), *parts])


def run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new folder for what one run writes, so that results of earlier runs stay readable."""
    return job_dir(spark, data_dir, *parts, uuid.uuid4().hex)


def stored(spark: SparkSession, folder: str, build: Callable[[str], None], again: bool = False) -> str:
    """The folder with the latest complete output of a job below ``folder``; without one, ``build`` writes it.

    Each build gets a folder of its own and counts only once it has ended, so
    readers of an earlier output are not disturbed.  ``again`` builds in any case.
    """
    latest, fs = _file_system(spark, f"{folder}/_LATEST")
    if again or not fs.exists(latest):
        name = uuid.uuid4().hex
        build(f"{folder}/{name}")
        out = fs.create(latest, True)
        out.writeUTF(name)
        out.close()
    source = fs.open(latest)
    try:
        return f"{folder}/{source.readUTF()}"
    finally:
        source.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty file."""
    hpath, fs = _file_system(spark, path)
    fs.create(hpath, True).close()
