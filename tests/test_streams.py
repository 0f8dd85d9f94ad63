"""Streaming jobs: results equal the batch computation; restarts add nothing."""

import os

from pyspark.sql import functions as F

from marquee.operators import dimensions as D
from marquee.sources import tables
from marquee.streaming import jobs as S


def _split_bronze(spark, src_dir, dst_dir, pieces=3):
    """Copy bronze as several files in load-time order, so the stream sees several batches."""
    bronze = tables.bronze(spark, src_dir)
    folder = os.path.join(dst_dir, "bronze_bookings.parquet")
    ranked = bronze.withColumn("_piece", F.ntile(pieces).over(__import__("pyspark.sql").sql.Window.orderBy("loaded_at")))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)
    return dst_dir


def test_daily_revenue_stream_matches_batch_and_restarts(spark, sf001, scratch_dir):
    data = _split_bronze(spark, sf001, os.path.join(scratch_dir, "data"))
    state = os.path.join(scratch_dir, "state")
    first = S.stream_daily_revenue(spark, data, state_dir=state, max_files_per_trigger=1)
    expected = S.daily_figures(S.daily_rows(tables.bronze(spark, sf001)))
    assert first.count() == expected.count()
    assert first.exceptAll(expected).count() == 0
    again = S.stream_daily_revenue(spark, data, state_dir=state, max_files_per_trigger=1)
    assert again.exceptAll(expected).count() == 0 and again.count() == expected.count()


def test_customer_stream_inserts_each_customer_once(spark, sf001, scratch_dir):
    data = _split_bronze(spark, sf001, os.path.join(scratch_dir, "data"))
    state = os.path.join(scratch_dir, "state")
    dim = S.stream_dim_customer(spark, data, state_dir=state, max_files_per_trigger=1)
    ids = D.customer_rows(tables.bronze(spark, sf001)).select("customer_id").distinct()
    assert dim.count() == ids.count() == dim.select("customer_id").distinct().count()
    assert dim.filter(~F.col("is_current") | (F.col("version_number") != 1)).count() == 0
    assert dim.filter(F.col("change_reason") != "NEW_CUSTOMER").count() == 0
    again = S.stream_dim_customer(spark, data, state_dir=state)
    assert again.count() == dim.count()
