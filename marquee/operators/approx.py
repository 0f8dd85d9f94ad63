"""Approximate distinct counts and quantiles for dashboards.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). A sketch is a
few kilobytes whatever the data size, is built in the partial aggregate on
each executor, and merges with ``hll_union_agg``: daily sketches roll up to
weeks or months without rereading bookings. With ``lg_k = 14`` the relative
standard error is about 0.8%, so a 5% bound holds with a wide margin, and
small counts are kept exactly (the sketch stores coupons, not registers,
until it fills).

Quantiles use ``percentile_approx``, whose answers are actual values whose
rank is within ``1 / accuracy`` of the exact rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X

LG_K = 14
QUANTILE_ACCURACY = 10_000


def daily_unique_sketches(bronze: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per booking date, mergeable sketches of customers and bookings."""
    rows = bronze.filter(X.present("booking_id"))
    return rows.groupBy("booking_date").agg(
        F.hll_sketch_agg(F.when(X.present("user_id"), X.trimmed("user_id")), lg_k).alias("customer_sketch"),
        F.hll_sketch_agg(X.trimmed("booking_id"), lg_k).alias("booking_sketch"),
    )


def approx_daily_unique_customers(bronze: DataFrame, lg_k: int = LG_K) -> DataFrame:
    s = daily_unique_sketches(bronze, lg_k)
    return s.select(
        "booking_date",
        F.hll_sketch_estimate("customer_sketch").alias("approx_customers"),
        F.hll_sketch_estimate("booking_sketch").alias("approx_bookings"),
    )


def weekly_unique_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll daily sketches up to ISO weeks (Monday start) without recounting."""
    week = F.date_trunc("week", F.col("booking_date")).cast("date")
    return daily_sketches.groupBy(week.alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("booking_sketch")).alias("approx_bookings"),
    )


def approx_venue_reach(bronze: DataFrame, lg_k: int = LG_K) -> DataFrame:
    rows = bronze.filter(X.present("venue_id"))
    return rows.groupBy(X.trimmed("venue_id").alias("venue_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(X.present("user_id"), X.trimmed("user_id")), lg_k)).alias(
            "approx_customers"
        ),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(F.col("customer_city").isNotNull(), X.trimmed("customer_city")), lg_k)
        ).alias("approx_cities"),
    )


def booking_value_quantiles(bronze: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = bronze.filter(X.present("booking_id") & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy(X.trend_bucket(X.trimmed("booking_category")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return per.select(
        "bucket",
        "rows",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )
