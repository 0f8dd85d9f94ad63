"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates whose
words add up to each source's target, the ones that differ least from the
prior rates (in relative entropy) are exponential tilts, prior * exp(tilt),
with one tilt per source. The tilts solve a convex dual, found by Newton's
method over sums per source. Rates are then rounded to whole copies so that
each source's total stays within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .documents import saved, small

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this, so no source can pass this multiple of its size.
MAX_COPIES = 3
NEWTON_STEPS = 30
TOLERANCE = 1e-9
#: Resolution at which the dividing line between documents is searched.
CELLS = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*cols) -> Column:
    """A number in (0, 1) that is fixed by the columns' values."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)


def targets_by_weight(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): the corpus's words shared among its sources by weight.

    Sources in order of their names, null last, weigh 5, 2, 1 and so on again.
    None gets more than three times its size; what it can't take goes to the
    others by weight. Sources are taken in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("room", MAX_COPIES * F.col("source_size"))
    fills = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = weighed.withColumn("level", left / open_weight)
    # The level of words per weight rises until the first source that doesn't fill up.
    final = F.first(F.when(F.col("room") > F.col("weight") * F.col("level"), F.col("level")), ignorenulls=True).over(everything)
    target = F.least(F.col("room").cast("double"), F.coalesce(F.col("weight") * final, F.col("room").cast("double")))
    return level.select("source", "source_size", target.alias("target"))


def solve_tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``tilt`` to ``targets``: the dual solution for cells (source, prior, words) of equal rate."""
    state = targets.withColumn("tilt", F.lit(0.0))
    cells = cells.checkpoint()
    rate = F.col("prior") * F.exp("tilt")
    capped = F.least(rate, F.lit(float(MAX_COPIES)))
    for _ in range(NEWTON_STEPS):
        sums = (
            cells.withColumnRenamed("source", "of")
            .join(small(state), F.col("of").eqNullSafe(F.col("source")))
            .groupBy("source", "source_size", "target", "tilt")
            .agg(F.sum(F.col("words") * capped).alias("got"), F.sum(F.when(rate < MAX_COPIES, F.col("words") * rate)).alias("slope"))
        )
        gap = F.col("target") - F.col("got")
        # Without a slope every document is at the limit: step back, unless that is the target.
        step = F.when(F.abs(gap) <= TOLERANCE * F.col("target") + TOLERANCE, 0.0).when(F.col("slope") > 0, gap / F.col("slope")).otherwise(F.signum(gap))
        moved = sums.select("source", "source_size", "target", (F.col("tilt") + F.greatest(F.lit(-4.0), F.least(step, F.lit(4.0)))).alias("tilt"), F.abs(step).alias("step"))
        moved = moved.checkpoint()
        state = moved.drop("step")
        if (moved.agg(F.max("step")).first()[0] or 0.0) <= 1e-12:
            break
    return state


def mixing_plan(docs: DataFrame, prior: Column | None = None) -> DataFrame:
    """One row per source: source, source_size, target, tilt, and the line up to which documents get one copy more.

    ``docs`` has doc_id, text and source. ``prior`` gives rates to start from
    (by default 1 for all). Sources may be null; they are a source together.
    """
    rows = saved(docs.select("source", word_count(F.col("text")).alias("size"), uniform("doc_id", "text").alias("u"), (F.lit(1.0) if prior is None else prior).alias("prior")))
    targets = targets_by_weight(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    tilts = solve_tilts(rows.groupBy("source", "prior").agg(F.sum("size").alias("words")), targets)

    rated = with_rates(rows, tilts)
    line_cell = F.floor(F.least(F.col("order"), F.lit(2.0)) * (CELLS // 2)).alias("cell")
    by_cell = rated.groupBy("source", "target", line_cell).agg(F.sum(F.col("size") * F.col("whole")).alias("base"), F.sum(F.when(F.col("order").isNotNull(), F.col("size")).otherwise(0)).alias("words"))
    source = Window.partitionBy("source")
    before = F.coalesce(F.sum("words").over(source.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.col("target") - F.sum("base").over(source)
    # The cell in which the missing words run out; its few documents are then looked at one by one.
    last = by_cell.select("source", "cell", "words", before.alias("before"), wanted.alias("wanted")).where("cell is not null and before < wanted and before + words >= wanted")
    edge = rated.withColumn("cell", line_cell).alias("r").join(
        small(last.select(F.col("source").alias("of"), F.col("cell").alias("in_cell"), (F.col("wanted") - F.col("before")).alias("missing"))),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in_cell")),
    )
    taken_before = F.coalesce(F.sum("size").over(source.orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = edge.withColumn("fits", taken_before + F.col("size") / 2 <= F.col("missing"))
    lines = inside.groupBy("source").agg(F.max(F.when(F.col("fits"), F.col("order"))).alias("line"), (F.first("in_cell") / (CELLS // 2)).alias("floor"))
    lines = lines.select(F.col("source").alias("of"), F.coalesce("line", F.col("floor") - 1e-12).alias("line"))
    # No such cell: either nothing is missing, or every document with a remainder is needed.
    need = by_cell.groupBy("source").agg((F.first("target") - F.sum("base") > 0).alias("short")).withColumnRenamed("source", "whose")
    return (
        tilts.join(lines, F.col("source").eqNullSafe(F.col("of")), "left")
        .join(need, F.col("source").eqNullSafe(F.col("whose")), "left")
        .select("source", "source_size", "target", "tilt", F.coalesce("line", F.when(F.col("short"), F.lit(float("inf"))).otherwise(F.lit(-1.0))).alias("line"))
        .checkpoint()
    )


def with_rates(rows: DataFrame, tilts: DataFrame) -> DataFrame:
    """Adds the plan's columns, the whole copies of each rate, and the order in which remainders are rounded up."""
    plan = tilts.withColumnRenamed("source", "plan_source")
    rate = F.least(F.col("prior") * F.exp("tilt"), F.lit(float(MAX_COPIES)))
    joined = rows.join(small(plan), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    part = F.col("rate") - F.col("whole")
    return joined.withColumn("rate", rate).withColumn("whole", F.floor("rate")).withColumn("order", F.when(part > 0, F.col("u") / part))


def mix_sources(docs: DataFrame, prior: Column | None = None) -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target, rate and copies of each document.

    Null texts have size 0. The same documents always get the same copies.
    An empty table stays empty.
    """
    plan = mixing_plan(docs, prior)
    own = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
        "source",
        word_count(F.col("text")).alias("size"),
        uniform("doc_id", "text").alias("u"),
        (F.lit(1.0) if prior is None else prior).alias("prior"),
    )
    copies = F.col("whole") + F.when(F.col("order") <= F.col("line"), 1).otherwise(0)
    mix = F.struct("size", "source_size", "target", "rate", copies.cast("int").alias("copies")).alias("mix")
    return with_rates(own, plan).select("row.*", mix)
