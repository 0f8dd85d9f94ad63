"""Versioned Parquet tables with atomic replacement.

A table is a folder of versions. Each write goes to a fresh version folder;
Spark's output committer writes ``_SUCCESS`` only after every task has
committed, and readers pick the newest version that has it. A failed or
half-finished write is therefore never read, the previous version stays
readable, and no reader ever sees a partly written table. Nothing is
overwritten or deleted in place.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "marquee.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir``. Only a local-mode session (a single
    machine, as in tests and development) gets a folder of its own when the
    setting is absent; on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    # A single machine (tests, development): the context's checkpoint folder under a fresh temporary one.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``marquee.warehouse.dir``, else under the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root or os.path.join(checkpoint_root(spark), "warehouse")


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to a new folder and return its number of rows, which the write itself counts."""
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or warehouse_root(spark)
        # Rows written by the latest write of each table, gathered during the write.
        self.last_rows: dict[str, int] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        jvm = self.spark.sparkContext._jvm
        p, fs = fs_path(self.spark, self.table_dir(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName().startswith("v") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
            ):
                out.append(child.getName())
        return sorted(out)

    def children(self) -> list[str]:
        """Names of the folders directly under the root."""
        p, fs = fs_path(self.spark, self.root)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.table_dir(name)}/{v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def current_tag(self, name: str) -> int | None:
        """The tag of the current version (the micro-batch id that wrote it), if any."""
        v = self.versions(name)
        if not v or "-t" not in v[-1]:
            return None
        return int(v[-1].rsplit("-t", 1)[1])

    def append_batch(self, df: DataFrame, name: str, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Add one batch's rows to an append-only table, at most once per batch id.

        Each attempt writes its own folder under ``batch_id=<id>``; readers
        use only the first committed attempt of each batch, so a replay
        after a failure adds nothing.
        """
        if self._first_attempt(name, batch_id) is not None:
            return
        attempt = f"attempt=v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/batch_id={batch_id}/{attempt}")

    def has_batch(self, name: str, batch_id: int) -> bool:
        return self._first_attempt(name, batch_id) is not None

    def has_batches(self, name: str) -> bool:
        p, fs = fs_path(self.spark, self.table_dir(name))
        return fs.exists(p) and any(
            st.getPath().getName().startswith("batch_id=") and self.has_batch(name, int(st.getPath().getName()[9:]))
            for st in fs.listStatus(p)
        )

    def _first_attempt(self, name: str, batch_id: int) -> str | None:
        jvm = self.spark.sparkContext._jvm
        p, fs = fs_path(self.spark, f"{self.table_dir(name)}/batch_id={batch_id}")
        if not fs.exists(p):
            return None
        done = sorted(
            st.getPath().getName()
            for st in fs.listStatus(p)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        )
        return f"{self.table_dir(name)}/batch_id={batch_id}/{done[0]}" if done else None

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """One committed batch of an append-only table."""
        path = self._first_attempt(name, batch_id)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no batch {batch_id} under {self.root}")
        return self.spark.read.parquet(path)

    def read_batches(self, name: str) -> DataFrame:
        """All committed batches of an append-only table (first attempt of each)."""
        p, fs = fs_path(self.spark, self.table_dir(name))
        paths = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("batch_id="):
                first = self._first_attempt(name, int(n.split("=", 1)[1]))
                if first:
                    paths.append(first)
        df = self.spark.read.option("basePath", self.table_dir(name)).parquet(*paths)
        return df.drop("batch_id", "attempt")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, tag: int | None = None) -> str:
        """Write ``df`` as the table's new version and return its path."""
        return self._write(df, name, partition_by, tag)[0]

    def _write(self, df: DataFrame, name: str, partition_by=None, tag=None) -> tuple[str, int]:
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (f"-t{tag}" if tag is not None else "")
        path = f"{self.table_dir(name)}/{version}"
        self.last_rows[name] = write_counted(df, path, partition_by)
        return path, self.last_rows[name]

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version and return the table read back from it."""
        path, _ = self._write(df, name, partition_by)
        return self.spark.read.parquet(path)
