"""Dealing rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; no table of
ranges or ring of nodes is kept. A key jumps forward from shard to shard by
draws that its hash fixes, and the last jump that stays below the number of
shards is its place. With one shard more, a key either stays or jumps into the
new one, so growing from n to n + 1 shards moves only one row in n + 1.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered side by side.
PARTS = 256
DRAWS = 1 << 31


class Place(NamedTuple):
    """A key's shard, and the one it takes when one more is added."""

    shard: Column
    grown: Column


def jump(key: Column, shards: int) -> Place:
    """Where ``key`` lies among ``shards``; a null key has a fixed place too."""

    def leap(at: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33)
        further = F.floor((at["next"] + 1) * (F.lit(float(DRAWS)) / (draw + 1)))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), further.alias("next"))).otherwise(at)

    # A jump moves on by at least one shard, so there are no more jumps than shards.
    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, leap, lambda at: F.struct(at["shard"].alias("shard"), F.when(at["next"] == shards, shards).otherwise(at["shard"]).alias("grown")))
    return Place(end["shard"].cast("int"), end["grown"].cast("int"))


def deal_to_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` as the column ``row``, with shard, grown_shard and slot (the row's number within its shard, from 0).

    Every row is placed, whatever it holds. Rows with the same key (null
    included) share a shard and get slots of their own. Numbering runs in
    ``PARTS`` parts of each shard, so no task sees a whole shard. An empty
    table stays empty.
    """
    place = jump(F.col(key), shards)
    part = F.pmod(F.xxhash64(F.lit("part"), *[F.col(f"`{c}`") for c in rows.columns]), F.lit(PARTS)).cast("int")
    placed = rows.select(F.struct("*").alias("row"), place.shard.alias("shard"), place.grown.alias("grown_shard"), part.alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*[F.col("row")[c] for c in rows.columns]))
    # One row for each part: at most shards * PARTS.
    numbered = placed.withColumn("number", within).join(F.broadcast(starts), ["shard", "part"])
    return numbered.select("row", "shard", "grown_shard", (F.col("first") + F.col("number") - 1).alias("slot"))
