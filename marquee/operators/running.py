"""Aggregates per key that can be brought up to date from new rows alone.

``Stats`` declares a group's figures once. ``of`` computes them from all rows.
To keep them current instead, two logs are stored that only grow:

* ``totals``: per batch and key, sums, counts and extremes. They merge as they are.
* ``members``: which values a key has been seen with, one row per key and
  value. Exact distinct counts can't be merged, but the values of a batch that
  a key had not been seen with before can be counted, and those counts add up.

So a batch reads its own rows and the members of the values it holds, never the
rows that came before. Where those rows stay stored anyway, their keys and values
serve as the second log (``pairs``), and none is written.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X

#: For each kind of figure: how rows give it, and how parts of it merge.
KINDS = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
    "any": (F.bool_or, F.bool_or),
    "set": (F.collect_set, lambda c: F.array_distinct(F.flatten(F.collect_list(c)))),
}


class Distinct(NamedTuple):
    """A count of the distinct values of a column, over the rows where ``where`` (an SQL condition) holds."""

    column: str
    where: str | None = None


class Stats:
    """Figures per ``key``: ``plain`` ones as name -> (kind, SQL expression), and ``distinct`` counts by name.

    ``apart``: compute plain figures and the distinct counts of each column in
    aggregates of their own. One aggregate for all would copy each row once per
    counted column and carry every plain figure along with each distinct value.
    """

    def __init__(self, key: str, plain: dict[str, tuple[str, str]], distinct: dict[str, Distinct], apart: bool = False):
        self.key, self.plain, self.distinct, self.apart = key, plain, distinct, apart

    def of(self, rows: DataFrame) -> DataFrame:
        """All figures from all rows at once."""
        if self.apart:
            figures = self._plain(rows)
            for column in dict.fromkeys(d.column for d in self.distinct.values()):
                figures = figures.join(self._distinct(rows, column), self.key, "left")
            return figures.select(self.key, *self.plain, *self._filled())
        flags = X.Flags()
        counts = [
            (F.count_distinct(d.column) if d.where is None else flags.count_distinct(d.column, F.expr(d.where), name)).alias(name)
            for name, d in self.distinct.items()
        ]
        return flags.apply(rows).groupBy(self.key).agg(*self._aggregates(), *counts)

    def _aggregates(self) -> list[Column]:
        return [KINDS[kind][0](F.expr(column)).alias(name) for name, (kind, column) in self.plain.items()]

    def _plain(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*self._aggregates())

    def _bits(self, column: str) -> Column:
        """A number with a bit for each count of the column that a row is in."""
        bits = [F.when(F.expr(d.where or "true"), 1 << i).otherwise(0) for i, d in enumerate(self.distinct.values()) if d.column == column]
        return sum(bits[1:], bits[0]).cast("long")

    def _counts(self, columns: Iterable[str]) -> list[Column]:
        """The counts of these columns over rows that hold a distinct value and its ``flags`` each."""
        return [F.count_if(F.col("flags").bitwiseAND(F.lit(1 << i)) != 0).alias(name) for i, (name, d) in enumerate(self.distinct.items()) if d.column in columns]

    def _filled(self) -> list[Column]:
        return [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in self.distinct]

    def _distinct(self, rows: DataFrame, column: str) -> DataFrame:
        """The distinct counts of one column, from one narrow row per key and value."""
        seen = rows.select(self.key, F.col(column).alias("value"), self._bits(column).alias("flags")).where("value is not null and flags != 0")
        return seen.groupBy(self.key, "value").agg(F.bit_or("flags").alias("flags")).groupBy(self.key).agg(*self._counts([column]))

    def pairs(self, rows: DataFrame) -> DataFrame:
        """(key, column, value, flags) of each row and counted column; a flag for each count that the value is in."""
        columns = list(dict.fromkeys(d.column for d in self.distinct.values()))
        values = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value"), self._bits(c).alias("flags")) for i, c in enumerate(columns)])
        return rows.select(self.key, F.inline(values)).where("value is not null and flags != 0")

    def members(self, rows: DataFrame) -> DataFrame:
        """``pairs``, each value once per key."""
        return self.pairs(rows).groupBy(self.key, "column", "value").agg(F.bit_or("flags").alias("flags"))

    def unseen(self, members: DataFrame, known: DataFrame | None) -> DataFrame:
        """``members`` without what ``known``, a log or pairs of earlier rows, has of them already."""
        if known is None:
            return members
        at = [self.key, "column", "value"]
        # The batch is the small side, so the log is read in place and only matching rows travel on.
        before = known.join(members.select(at), at, "left_semi").groupBy(at).agg(F.bit_or("flags").alias("before"))
        left = F.col("flags").bitwiseAND(F.bitwise_not(F.coalesce("before", F.lit(0).cast("long"))))
        return members.join(before, at, "left").select(*at, left.alias("flags")).where("flags != 0")

    def totals(self, rows: DataFrame, unseen: DataFrame) -> DataFrame:
        """What a batch adds to the figures of its keys."""
        added = unseen.groupBy(self.key).agg(*self._counts([d.column for d in self.distinct.values()]))
        return self._plain(rows).join(added, self.key, "left").select(self.key, *self.plain, *self._filled())

    def merged(self, totals: DataFrame) -> DataFrame:
        """The figures of all batches in a log of totals; the same as ``of`` over all their rows."""
        merge = {name: KINDS[kind][1] for name, (kind, _) in self.plain.items()} | dict.fromkeys(self.distinct, F.sum)
        # Sums of sums would get ever wider types.
        return totals.groupBy(self.key).agg(*[f(name).cast(totals.schema[name].dataType).alias(name) for name, f in merge.items()])
