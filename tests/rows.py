"""Builders for small bronze tables made up inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schema import BRONZE_FIELDS, BRONZE_SCHEMA

MONEY = {f.name for f in BRONZE_FIELDS if f.kind == "decimal"}


def _value(name, v):
    if v is None:
        return None
    if name in MONEY and not isinstance(v, Decimal):
        return Decimal(str(v))
    if name in ("booking_date", "cancellation_date", "user_signup_date", "event_date", "review_date") and isinstance(
        v, str
    ):
        return dt.date.fromisoformat(v)
    if name == "loaded_at" and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def bronze_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A bronze DataFrame from partial rows; unnamed columns are NULL."""
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("loaded_at", f"{r.get('booking_date', '2026-01-01')}T00:00:00")
        r.setdefault("source_file", "test.csv")
        data.append(tuple(_value(f.name, r.get(f.name)) for f in BRONZE_FIELDS))
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
