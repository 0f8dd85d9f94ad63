"""Opt-in cleaning of booking category spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X


def standardize_category(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each trimmed category through the alias table (exact, case-sensitive).

    Spellings without an alias keep their trimmed value; NULL stays NULL. The
    alias table is a small catalogue, joined by value; Spark broadcasts it
    when its size is under the broadcast threshold and shuffles otherwise.
    """
    rows = bronze.filter(X.present("booking_id")).select(
        X.trimmed("booking_id").alias("booking_id"),
        F.col("booking_category").alias("raw_booking_category"),
        X.trimmed("booking_category").alias("_cat"),
    )
    a = aliases.select(F.col("raw_value").alias("_cat"), F.col("standard_category").alias("_std"))
    return rows.join(a, "_cat", "left").select(
        "booking_id", "raw_booking_category", F.coalesce(F.col("_std"), F.col("_cat")).alias("standard_category")
    )
