"""Type-2 history of customer city, and point-in-time lookups against it.

History is derived from a compact state: one row per customer and booking
day holding the city of that day's last row. Versions are runs of equal
city in day order. A customer's state has at most one row per day, so the
per-customer window is bounded by the number of days, however many bookings
a heavy customer makes. Merging a batch only recomputes the customers it
touches and gives the same versions as a rebuild over all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X

OPEN_END = dt.date(9999, 12, 31)
VERSION_COLUMNS = (
    "customer_id", "version_number", "customer_city", "effective_date", "expiry_date", "is_current", "change_reason",
)


def customer_day_states(bronze: DataFrame) -> DataFrame:
    """(customer_id, booking_date) -> city of the day's last row, with that row's order."""
    rows = bronze.filter(X.present("user_id") & X.present("customer_city")).select(
        X.trimmed("user_id").alias("customer_id"),
        "booking_date",
        X.trimmed("customer_city").alias("customer_city"),
        F.struct("loaded_at", X.trimmed("booking_id").alias("booking_id"), X.trimmed("customer_city").alias("city"))
        .alias("row_order"),
    )
    return merge_day_states(rows)


def merge_day_states(states: DataFrame) -> DataFrame:
    """Keep, per customer and day, the city of the latest row (loaded_at, booking_id)."""
    return states.groupBy("customer_id", "booking_date").agg(
        F.max_by("customer_city", "row_order").alias("customer_city"),
        F.max("row_order").alias("row_order"),
    )


def versions_from_states(states: DataFrame) -> DataFrame:
    """Versions as runs of equal city, ordered by day."""
    w = Window.partitionBy("customer_id").orderBy("booking_date")
    changes = states.withColumn("prev_city", F.lag("customer_city").over(w)).filter(
        F.col("prev_city").isNull() | (F.col("prev_city") != F.col("customer_city"))
    )
    v = changes.withColumn("version_number", F.row_number().over(w).cast("int")).withColumn(
        "next_start", F.lead("booking_date").over(w)
    )
    return v.select(
        "customer_id",
        "version_number",
        "customer_city",
        F.col("booking_date").alias("effective_date"),
        F.coalesce(F.col("next_start"), F.lit(OPEN_END)).alias("expiry_date"),
        F.col("next_start").isNull().alias("is_current"),
        F.when(F.col("version_number") == 1, F.lit("INITIAL_LOAD")).otherwise(F.lit("CITY_CHANGE")).alias(
            "change_reason"
        ),
    )


def scd2_merge(states: DataFrame, versions: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of bronze rows into the stored states and versions.

    Only customers present in the batch are recomputed; the others keep their
    stored versions. Returns ``(new_states, new_versions)``.
    """
    batch_states = customer_day_states(batch)
    touched = batch_states.select("customer_id").distinct()
    touched_old = states.join(touched, "customer_id", "left_semi")
    merged_touched = merge_day_states(touched_old.unionByName(batch_states))
    new_states = states.join(touched, "customer_id", "left_anti").unionByName(merged_touched)
    new_versions = (
        versions.join(touched, "customer_id", "left_anti")
        .select(*VERSION_COLUMNS)
        .unionByName(versions_from_states(merged_touched).select(*VERSION_COLUMNS))
    )
    return new_states, new_versions


def version_as_of(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each booking with the customer version in force on its booking date.

    An equi-join on customer id with the validity range as an extra
    condition; a customer has few versions, so the range check is cheap.
    """
    rows = facts.filter(X.present("booking_id") & X.present("customer_id")).select(
        "booking_id", "customer_id", "booking_date"
    )
    v = versions.select(
        F.col("customer_id").alias("v_customer_id"), "version_number", "customer_city", "effective_date",
        "expiry_date",
    )
    cond = (
        (rows["customer_id"] == v["v_customer_id"])
        & (v["effective_date"] <= rows["booking_date"])
        & (rows["booking_date"] < v["expiry_date"])
    )
    return rows.join(v, cond, "left").select(
        "booking_id", "customer_id", "booking_date", "version_number", "customer_city"
    )


def city_moves_by_month(versions: DataFrame) -> DataFrame:
    """Per month, city changes opened and distinct customers who moved.

    A move is a version after the first; it is dated by its effective date.
    """
    moves = versions.filter(F.col("version_number") > 1)
    return moves.groupBy(F.trunc("effective_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("city_changes"),
        F.count_distinct("customer_id").alias("customers_moved"),
    )
