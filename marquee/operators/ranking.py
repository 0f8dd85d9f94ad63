"""Ranks over a whole table without a window that gathers it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stretches of values that are ranked side by side.
RANGES = 200


def with_rank(df: DataFrame, measure: str, name: str, ranges: int = RANGES) -> DataFrame:
    """``df`` with ``name``: 1 plus the number of rows whose ``measure`` is greater (``rank`` in SQL).

    Distinct values are cut into ranges at approximate percentiles. A window
    counts the greater rows within each range, and the totals of the higher
    ranges are added to that. ``measure`` must not be null.
    """
    cuts = df.agg(F.percentile_approx(measure, [i / ranges for i in range(1, ranges)])).first()[0]
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_rows"))
    above_value = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col(measure)) if cuts else F.array()
    values = values.withColumn("_range", F.size(above_value))
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy("_range").agg(F.sum("_rows").alias("_total"))
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(above), F.lit(0)).alias("_offset"))
    greater = Window.partitionBy("_range").orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = values.withColumn("_before", F.coalesce(F.sum("_rows").over(greater), F.lit(0)))
    rank = (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name)
    return df.join(within.join(offsets, "_range").select(measure, rank), measure)
