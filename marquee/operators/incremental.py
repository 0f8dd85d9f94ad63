"""The latest version of each booking.

Per booking id the greatest row by load time, file and content stays, which is
a commutative merge: however rows are split into batches, the result is the
same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .facts import fact_bookings

ORDER_COLUMNS = ("loaded_at", "source_file")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per booking id, the row with the greatest (loaded_at, source_file, content).

    ``max`` over a struct compares field by field, so the pick does not
    depend on how rows were split into batches, and ties between identical
    repeats resolve to the same values. Partial aggregation keeps one
    candidate per id per task before the shuffle.
    """
    others = [c for c in rows.columns if c not in ("booking_id", *ORDER_COLUMNS)]
    picked = rows.groupBy("booking_id").agg(F.max(F.struct(*ORDER_COLUMNS, *others)).alias("r"))
    return picked.select("booking_id", *[F.col(f"r.{c}").alias(c) for c in (*ORDER_COLUMNS, *others)])


def current_state_rows(bronze: DataFrame, cal_start: dt.date, cal_end: dt.date) -> DataFrame:
    """Fact rows of bronze rows with their load time, ready to merge."""
    return fact_bookings(bronze, cal_start, cal_end, keep=("loaded_at",))


def upsert_latest(state: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Merge a batch into the latest-version table; only batch ids are touched."""
    touched = batch_rows.select("booking_id").distinct()
    candidates = state.join(touched, "booking_id", "left_semi").unionByName(batch_rows)
    return state.join(touched, "booking_id", "left_anti").unionByName(latest_rows(candidates).select(*state.columns))
