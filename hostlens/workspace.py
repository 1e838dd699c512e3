"""Where jobs keep their outputs and lineage cuts.

Every job that materialises data (stored count tables, saved PageRank state,
report files) writes below the shared folder the cluster names in
``spark.checkpoint.dir``. Each run gets a fresh, uniquely named folder, so
runs never collide and nothing an earlier run wrote is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_RUNS = "hostlens-runs"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or an already set checkpoint folder).
    Only a local-mode session without one gets a private folder, because a
    machine-local folder is useless to executors on other hosts.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="hostlens-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


@dataclass(frozen=True)
class RunDir:
    """A fresh folder for one run of one job."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])


def new_run(spark: SparkSession, job: str) -> RunDir:
    """Allocate a new, never reused run folder for ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    name = f"{job}-{stamp}-{uuid.uuid4().hex[:12]}"
    return RunDir(f"{shared_dir(spark)}/{_RUNS}/{name}")


def run_at(path: str) -> RunDir:
    """Re-open an existing run folder, e.g. to resume a stopped job."""
    return RunDir(path.rstrip("/"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically: to a hidden temporary name, then rename."""
    hpath, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise IOError(f"could not commit {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by ``write_small_file``."""
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
