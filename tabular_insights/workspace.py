"""Where jobs store their tables.

Stored tables live under a work folder.  By default that folder is derived
from the session's ``spark.checkpoint.dir`` (the shared folder a cluster names
for checkpoints), or else from the session's warehouse folder, so every
executor can reach it.  Callers may pass an explicit folder instead.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when unset."""
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    return None


def work_path(spark: SparkSession, *parts: str, work_dir: str | None = None) -> str:
    """Path of a stored table under the work folder."""
    base = work_dir
    if base is None:
        shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
        if shared is None:
            raise RuntimeError("no work folder: pass work_dir or set spark.checkpoint.dir")
        base = shared.rstrip("/") + "/tabular_insights"
    return "/".join([base.rstrip("/"), *parts])


def new_version_name() -> str:
    """A fresh, time-ordered folder name for one write."""
    import time
    import uuid
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder under ``table_dir`` and return its path.

    Nothing existing is removed or replaced: a rerun adds a newer version and
    readers take the newest committed one, so the stored table never holds
    doubled rows and an interrupted write never hides a finished one.
    """
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest version folder of a table that finished writing (has ``_SUCCESS``)."""
    for name in sorted((n for n in list_children(spark, table_dir) if n.startswith("v=")), reverse=True):
        path = f"{table_dir.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def store_table(df, table_dir: str, partition_by: list[str] | None = None):
    """Write a new version of a stored table and return a reader of it."""
    spark = df.sparkSession
    path = write_version(df, table_dir, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def cut_lineage(df, name: str, work_dir: str | None = None):
    """Materialise an intermediate result so later stages do not recompute it.

    Uses a reliable checkpoint when the session names a checkpoint folder,
    otherwise writes a Parquet table under the work folder and reads it back.
    Both survive the loss of an executor.
    """
    spark = df.sparkSession
    shared = checkpoint_dir(spark)
    if shared is not None and work_dir is None:
        sc = spark.sparkContext
        if not sc._jsc.sc().getCheckpointDir().isDefined():
            sc.setCheckpointDir(shared)
        return df.checkpoint(eager=True)
    return store_table(df, work_path(spark, "lineage", name, work_dir=work_dir))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder for cutting lineage; the session must name one."""
    shared = checkpoint_dir(spark)
    if shared is None:
        raise RuntimeError("set spark.checkpoint.dir before running iterative jobs")
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared)
    return shared


def local_path(path: str) -> str:
    """Strip a file: scheme for local file-system checks."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


__all__ = [
    "checkpoint_dir",
    "ensure_checkpoint_dir",
    "list_children",
    "local_path",
    "path_exists",
    "work_path",
    "write_text",
]


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of the sources' file listing (path, size, modification time)."""
    import hashlib
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.md5("|".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def staged_table(spark: SparkSession, name: str, source_paths: list[str], build, work_dir: str | None = None):
    """A stage table derived from sources, written once per version of the sources.

    The folder name carries a fingerprint of the source files, so a change in
    the sources gives a new stage while repeated jobs over the same sources
    read the stored result instead of recomputing it.  The ``_SUCCESS``
    marker written by Spark on commit tells a finished stage from a partial one.
    """
    table_dir = work_path(spark, "stages", f"{name}_{source_fingerprint(spark, source_paths)}", work_dir=work_dir)
    done = latest_version(spark, table_dir)
    if done is None:
        return store_table(build(), table_dir)
    return spark.read.parquet(done)
