"""Structured Streaming jobs over the bronze table.

* ``stream_dim_customer`` keeps the customer dimension current: each
  micro-batch inserts the customers it sees for the first time.
* ``stream_daily_revenue`` keeps daily revenue, bookings and customers
  current; late rows update their own day, however old.
* ``stream_ingest`` loads landed CSV files into bronze and quarantine as they arrive.

Progress lives in the checkpoint under ``spark.checkpoint.dir``. The
``foreachBatch`` sinks are idempotent per micro-batch id: appended slices are
kept once per batch id, and replaced tables carry the id of the batch that
wrote them, so a batch replayed after a failure does nothing. No watermark
is set, since late rows must never be dropped.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..operators import dimensions as D
from ..plans.storage import TableStore, checkpoint_root
from ..plans.updates import load_lines
from ..plans.warehouse import Warehouse
from ..sources import tables
from ..sources.schema import BRONZE_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def bronze_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bronze table as a stream: existing files first, then new ones."""
    path = tables.table_path(data_dir, tables.BRONZE)
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder, admitting only that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _job_dirs(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    root = state_dir or os.path.join(checkpoint_root(spark), "streams", f"{job}-{uuid.uuid4().hex[:12]}")
    return os.path.join(root, "checkpoint"), os.path.join(root, "tables")


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- customers


def customer_batch_writer(store: TableStore, name: str = "dim_customer"):
    """The foreachBatch function that inserts unseen customers of a micro-batch.

    Only the inserted rows are written, as the batch's own slice of an
    append-only table, so a micro-batch costs in proportion to its size.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(name, batch_id) or batch.isEmpty():
            return  # applied before a restart, or nothing to do
        inserted = D.new_customers_from_batch(batch).select(*D.CUSTOMER_COLUMNS)
        if store.has_batches(name):
            inserted = inserted.join(store.read_batches(name).select("customer_id"), "customer_id", "left_anti")
        store.append_batch(inserted, name, batch_id)

    return apply


def stream_dim_customer(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the customer stream until the bronze table is consumed; return the dimension."""
    checkpoint, tables_dir = _job_dirs(spark, "dim_customer_stream", state_dir)
    store = TableStore(spark, tables_dir)
    src = bronze_stream(spark, data_dir, max_files_per_trigger)
    _run(src.writeStream.foreachBatch(customer_batch_writer(store)), checkpoint)
    return store.read_batches("dim_customer").select(
        "customer_id", "version_number", "is_current", "expiry_date", "change_reason", "customer_city",
        "effective_date", "loyalty_tier", "customer_key",
    )


# ---------------------------------------------------------------- daily revenue

DAILY = "daily_revenue"


class DayLog:
    """Append-only rows partitioned by day, written at most once per micro-batch.

    Layout: ``rows/booking_date=<d>/batch_id=<n>/attempt=<a>/`` plus a commit
    marker ``commits/batch_id=<n>/attempt=<a>/`` written after the rows. A
    reader takes, per batch, only the first committed attempt, so a batch
    replayed after a failure (even one that died half-way through writing)
    adds nothing. Reading the rows of some days lists only those days'
    folders, so a micro-batch costs in proportion to the days it touches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = f"{root}/rows"
        self.commits = f"{root}/commits"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return jvm, p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> dict[int, str]:
        """First committed attempt of each batch id."""
        jvm, p, fs = self._fs(self.commits)
        out: dict[int, str] = {}
        if not fs.exists(p):
            return out
        for b in fs.listStatus(p):
            batch = int(b.getPath().getName().split("=", 1)[1])
            done = sorted(
                a.getPath().getName().split("=", 1)[1]
                for a in fs.listStatus(b.getPath())
                if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if done:
                out[batch] = done[0]
        return out

    def append(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed():
            return
        attempt = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        tagged = df.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
        tagged.write.mode("append").partitionBy("booking_date", "batch_id", "attempt").parquet(self.rows)
        marker = self.spark.createDataFrame([(batch_id, attempt)], "batch_id int, attempt string")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.commits}/batch_id={batch_id}/attempt={attempt}")

    def read_days(self, days: list[dt.date | None]) -> DataFrame | None:
        """Committed rows of the given days (None is the folder of rows without a date)."""
        _, _, fs = self._fs(self.rows)
        jvm = self.spark.sparkContext._jvm
        paths = [f"{self.rows}/booking_date={d.isoformat() if d else '__HIVE_DEFAULT_PARTITION__'}" for d in days]
        paths = [q for q in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(q))]
        keys = [f"{b}/{a}" for b, a in self.committed().items()]
        if not paths or not keys:
            return None
        df = self.spark.read.option("basePath", self.rows).parquet(*paths)
        keep = F.concat_ws("/", F.col("batch_id").cast("string"), F.col("attempt")).isin(keys)
        return df.filter(keep).drop("batch_id", "attempt")


def daily_rows(batch: DataFrame) -> DataFrame:
    """The columns the daily figures need, one row per bronze row with a booking id."""
    return batch.filter(X.present("booking_id")).select(
        "booking_date",
        X.trimmed("booking_id").alias("booking_id"),
        F.when(X.present("user_id"), X.trimmed("user_id")).alias("customer_id"),
        "total_amount",
    )


def daily_figures(rows: DataFrame) -> DataFrame:
    return rows.groupBy("booking_date").agg(
        X.money(F.sum("total_amount")).alias("revenue"),
        F.count_distinct("booking_id").alias("bookings"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("rows"),
    )


def revenue_batch_writer(store: TableStore, log: DayLog):
    """foreachBatch: log the batch's rows by day, then recompute only the days it touches.

    The touched days are brought to the driver as a list of dates: a batch
    touches at most one entry per calendar day, whatever its size.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.current_tag(DAILY) is not None and store.current_tag(DAILY) >= batch_id:
            return
        if batch.isEmpty():
            return
        new_rows = daily_rows(batch)
        # Cluster by day so each day of the batch lands in one file.
        log.append(new_rows.repartition("booking_date"), batch_id)
        if set(log.committed()) == {batch_id}:
            # The log holds only this batch (a first run or backfill): its rows are all there is.
            recomputed = daily_figures(new_rows)
        else:
            days = [r.booking_date for r in new_rows.select("booking_date").distinct().collect()]
            recomputed = daily_figures(log.read_days(days))
        touched = new_rows.select(F.col("booking_date").alias("_day")).distinct()
        if store.exists(DAILY):
            old = store.read(DAILY)
            kept = old.join(touched, old["booking_date"].eqNullSafe(touched["_day"]), "left_anti")
            new_daily = kept.unionByName(recomputed)
        else:
            new_daily = recomputed
        store.write(new_daily, DAILY, tag=batch_id)

    return apply


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the daily revenue stream until the bronze table is consumed; return the daily table."""
    checkpoint, tables_dir = _job_dirs(spark, "stream_daily_revenue", state_dir)
    store = TableStore(spark, tables_dir)
    log = DayLog(spark, f"{tables_dir}/daily_revenue_rows")
    src = bronze_stream(spark, data_dir, max_files_per_trigger)
    _run(src.writeStream.foreachBatch(revenue_batch_writer(store, log)), checkpoint)
    return store.read(DAILY).select("booking_date", "revenue", "bookings", "customers", "rows")


# ---------------------------------------------------------------- ingestion


def file_lines(files: DataFrame) -> DataFrame:
    """The lines of text files read whole: source_file, line_number (from 1), line_text and landed_at."""
    lines = F.split("value", "\r?\n")
    # A line break at the end of the file doesn't begin another line.
    whole = F.when(F.element_at(lines, -1) == "", F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    read = files.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.posexplode(whole).alias("at", "line_text"),
    )
    return read.select("source_file", (F.col("at") + 1).cast("bigint").alias("line_number"), "line_text", "landed_at")


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    load_time: dt.datetime | None = None,
    pattern: str = "*.csv*",
):
    """Load each new CSV file under ``landing_dir`` (subfolders included) into the warehouse.

    Lines are validated as in the batch load: good ones go to bronze, others to
    quarantine with their errors, in one change per micro-batch. The warehouse
    knows the files it has loaded, so a micro-batch that comes again after a
    failure adds nothing. A file is read as one row and must fit into memory.
    The load time is the processing time unless given.
    """
    files = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(landing_dir, wholetext=True)
    )

    def load(lines: DataFrame, _: int) -> None:
        with warehouse.change() as change:
            load_lines(change, lines, load_time or dt.datetime.now())

    return _run(file_lines(files).writeStream.foreachBatch(load), checkpoint, available_now)
