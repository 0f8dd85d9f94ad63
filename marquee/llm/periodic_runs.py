"""Finding stretches of text that repeat one passage over and over, and cutting them to one copy.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds at least three periods and 24 words. Long texts are cut into tiles,
small ones for short periods and for each octave of longer periods tiles of
twice the size, so that a text of any length is searched side by side in bounded
pieces. Other texts are one tile each and never leave their task.

Within a tile, a run of the octave is sure to cross one of a few boundaries.
From each boundary the Z-function tells how far the text agrees with itself q
words later, forwards and backwards; its values are found by bisecting hashes.
What reaches the edge of a tile is a fragment, and the fragments of a document
and period are joined again where they touch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import spans
from .documents import keyed, saved, with_keys
from .spans import Rolling, blocks

#: Fewest words and periods in a run.
MIN_WORDS, MIN_PERIODS = 24, 3
#: A run agrees with itself, one period later, over at least this many words in a row.
AGREEING = 16
#: Periods below this are searched in the smallest tiles; a tile is eight times as long as its longest period.
SHORT_PERIODS = 512
TILE_PERIODS = 8
#: Texts of more bytes are cut.
LONG_TEXT = 1 << 15

TILE = "doc long, mark int, n_words long, first long, low long, high long, words binary"
FRAGMENT = "doc long, mark int, period long, start long, stop long"


def periods_by_octave(n_words: int):
    """(low, high) ranges of periods that a text of this length can have."""
    low, high = 1, SHORT_PERIODS
    while MIN_PERIODS * low <= n_words:
        yield low, high
        low, high = high, 2 * high


def has_repeats(words: Rolling, first: int, last: int) -> bool:
    """Whether a window of ``AGREEING`` words occurs twice, as it does in any run."""
    at = np.arange(first, last - AGREEING + 1)
    return len(np.unique(words.spans(at, at + AGREEING))) < len(at)


def tiles(batches):
    """The tiles of all texts in which some passage occurs twice; equal words of a text have equal numbers."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            starts, ends, firsts = spans.words(block)
            words = Rolling(spans.BYTE_VALUES[block.data]).spans(starts, ends)
            rolling = Rolling(words)
            for row, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
                if b - a < MIN_WORDS or not has_repeats(rolling, a, b):
                    continue
                numbers = np.unique(words[a:b], return_inverse=True)[1].astype(np.int32)
                for low, high in periods_by_octave(b - a):
                    size = TILE_PERIODS * high
                    at = range(0, b - a, size)
                    same = lambda x: pa.array([x] * len(at), pa.int64())
                    found = batch.slice(block.first + row, 1)
                    who = [pa.concat_arrays([found.column(c)] * len(at)) for c in ("doc", "mark")]
                    parts = pa.array([numbers[i : i + size + high].tobytes() for i in at], pa.binary())
                    yield pa.RecordBatch.from_arrays([*who, same(b - a), pa.array(at, pa.int64()), same(low), same(high), parts], names=["doc", "mark", "n_words", "first", "low", "high", "words"])


def reach(words: Rolling, a: np.ndarray, b: np.ndarray, room: np.ndarray, direction: int) -> np.ndarray:
    """How many words from ``a`` on (or before it) equal those from ``b`` on, up to ``room``."""
    found = np.zeros(len(a), np.int64)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step:
        more = np.flatnonzero(found + step <= room)
        near, far = found[more], found[more] + step
        if direction > 0:
            same = words.spans(a[more] + near, a[more] + far) == words.spans(b[more] + near, b[more] + far)
        else:
            same = words.spans(a[more] - far, a[more] - near) == words.spans(b[more] - far, b[more] - near)
        found[more[same]] += step
        step //= 2
    return found


def agreements(words: np.ndarray, low: int, high: int, size: int, before: bool, after: bool):
    """(period, start, stop): where the first ``size`` words of a tile equal the words one period later.

    All stretches long enough for a run, and any that touch an edge behind
    which the text goes on (``before``, ``after``).
    """
    rolling, n = Rolling(words), len(words)
    size = min(size, n)
    at = np.arange(max(0, n - AGREEING // 2 + 1))
    halves = rolling.spans(at, at + AGREEING // 2)
    places, periods = [], []
    octave = low
    while octave < min(high, n):
        # Any stretch of a run has a boundary inside it, and half of AGREEING on one side of that.
        boundary = np.arange(0, size + 1, max(2 * octave, AGREEING))
        b, q = (x.ravel() for x in np.meshgrid(boundary, np.arange(octave, min(2 * octave, high, n)), indexing="ij"))
        for shift in (0, -(AGREEING // 2)):
            i = b + shift
            inside = np.flatnonzero((i >= 0) & (i + q < len(halves)))
            same = inside[halves[i[inside]] == halves[(i + q)[inside]]]
            places.append(b[same])
            periods.append(q[same])
        octave *= 2
    all_periods = np.arange(low, min(high, n))
    if before:
        same = all_periods[words[all_periods] == words[0]]
        places.append(np.zeros(len(same), np.int64))
        periods.append(same)
    if after:
        inner = all_periods[size - 1 + all_periods < n]
        same = inner[words[size - 1 + inner] == words[size - 1]]
        places.append(np.full(len(same), size - 1))
        periods.append(same)
    b, q = np.concatenate(places), np.concatenate(periods)
    start = b - reach(rolling, b, b + q, np.minimum(b, n - q), -1)
    stop = b + reach(rolling, b, b + q, np.maximum(np.minimum(size, n - q) - b, 0), 1)
    enough = stop - start + q >= np.maximum(MIN_WORDS, MIN_PERIODS * q)
    keep = enough | ((start == 0) & before) | ((stop == size) & after)
    return np.unique(np.stack([q, start, stop], axis=1)[keep & (stop > start)], axis=0).T


def fragments(batches):
    for batch in batches:
        for doc, mark, n_words, first, low, high, words in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
            size = TILE_PERIODS * high
            period, start, stop = agreements(np.frombuffer(words, np.int32).astype(np.uint64), low, high, size, first > 0, first + size < n_words)
            same = lambda x, kind: pa.array(np.full(len(period), x, kind))
            yield pa.RecordBatch.from_arrays([same(doc, np.int64), same(mark, np.int32), pa.array(period), pa.array(first + start), pa.array(first + stop)], names=["doc", "mark", "period", "start", "stop"])


def runs(docs: DataFrame) -> DataFrame:
    """(doc, mark, start, length, period) of all runs, positions in words from 0."""
    cut = keyed(docs).mapInArrow(tiles, TILE).repartition("doc", "mark", "low", "first")
    found = cut.mapInArrow(fragments, FRAGMENT).distinct()
    in_order = Window.partitionBy("doc", "mark", "period").orderBy("start")
    starts = F.coalesce(F.col("start") != F.lag("stop").over(in_order), F.lit(True))
    joined = found.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    whole = joined.groupBy("doc", "mark", "period", "run").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    long = whole.where((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_PERIODS * F.col("period")))
    # The same stretch also has the multiples of its smallest period.
    return long.groupBy("doc", "mark", "start", "length").agg(F.min("period").alias("period"))


def without_repeats(words: list[bytes], found: list[dict]) -> str:
    """The words, joined by spaces, without those that a run has after its first period."""
    if found:
        change = np.zeros(len(words) + 1, np.int64)
        for r in found:
            change[r["start"] + r["period"]] += 1
            change[r["start"] + r["length"]] -= 1
        inside = np.cumsum(change[:-1]) > 0
        words = [w for w, gone in zip(words, inside.tolist(), strict=True) if not gone]
    return b" ".join(words).decode()


def runs_of_text(words: Rolling, numbers: np.ndarray, first: int) -> list[dict]:
    """The runs of one text, in order; ``first`` is the place of its first word in ``words``."""
    n = len(numbers)
    if n < MIN_WORDS or not has_repeats(words, first, first + n):
        return []
    numbers = np.unique(numbers, return_inverse=True)[1].astype(np.uint64)
    periods: dict[tuple[int, int], int] = {}
    for low, high in periods_by_octave(n):
        for period, start, stop in agreements(numbers, low, high, n, False, False).T.tolist():
            # The same stretch also has the multiples of its smallest period.
            periods.setdefault((start, stop + period - start), period)
    return [{"start": start, "length": length, "period": period} for (start, length), period in sorted(periods.items())]


RUNS = "array<struct<start:long,length:long,period:long>>"
LEFT = pa.struct([("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))), ("text", pa.string())])


def collapse_texts(texts: pa.Array) -> pa.Array:
    """The runs of whole texts, and what is left of each."""
    out = []
    for block in blocks(texts):
        starts, ends, firsts = spans.words(block)
        words = Rolling(spans.BYTE_VALUES[block.data]).spans(starts, ends)
        rolling, raw = Rolling(words), block.data.tobytes()
        bounds = zip(block.bounds.tolist(), block.bounds[1:].tolist(), firsts.tolist(), firsts[1:].tolist(), strict=False)
        for begin, end, a, b in bounds:
            found = runs_of_text(rolling, words[a:b], a)
            out.append({"runs": found, "text": without_repeats(raw[begin:end].split(), found)})
    return pa.array(out, LEFT)


def collapse_by_runs(texts: pa.Array, found: pa.Array) -> pa.Array:
    """What is left of texts whose runs are known."""
    rows = zip(texts.cast(pa.large_binary()).to_pylist(), found.to_pylist(), strict=True)
    # Bytes are split at ASCII white space only.
    return pa.array([without_repeats(text.split(), runs or []) for text, runs in rows], pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` as the column ``row``, with ``runs`` (start, length and period, in order) and ``text``, what is left.

    Words are separated by ASCII white space. A word goes if any run has it
    after that run's first period. Null and empty texts have no runs and are
    left empty. Rows that repeat an id are told apart by their texts; an empty
    table stays empty.
    """
    is_long = F.coalesce(F.octet_length("text") > LONG_TEXT, F.lit(False))
    short = docs.where(~is_long).select(F.struct("*").alias("row"), F.arrow_udf(collapse_texts, f"runs {RUNS}, text string").asNondeterministic()(F.coalesce("text", F.lit(""))).alias("left")).select("row", "left.*")

    long = docs.where(is_long)
    found = runs(long).groupBy("doc", "mark").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("found"))
    both = long.select(F.struct("*").alias("row"), *with_keys()).join(saved(found).hint("shuffle_hash"), ["doc", "mark"], "left")
    return short.unionByName(both.select("row", F.coalesce("found", F.array().cast(RUNS)).alias("runs"), F.arrow_udf(collapse_by_runs, "string")("text", "found").alias("text")))
