"""Documents whose sets of word n-grams agree by 80 % or more, exactly.

1. A set that overlaps another by 80 % has at most a fifth of elements that no
   other set holds. Counting elements in a fixed share of each set proves most
   documents to be alone, and they leave first.
2. The others keep their rarest elements (a fifth of the set and one more);
   two similar sets always share one of these. Sets linked in this way form
   candidate groups, and large groups are split into tiles.
3. Within a tile, index lists from elements to sets are sorted by set size and
   only the stretch of possible partners is read. A set that differs little
   from the one before derives its overlaps from that set's, by reading only
   the lists of elements in which the two differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import spans
from .components import components
from .documents import keyed, plain_id, saved
from .spans import LOWER, U64, Rolling, blocks, mix, signed

SHINGLE = 5
#: Percent of the union that two linked sets share.
SIMILAR = 80
#: Share of each set, by smallest hash, that is counted to find documents that are alone.
PROBE = 0.3
#: Sets per block; a tile compares two blocks.
BLOCK = 1_500


def spare(n):
    """How many elements of a set of ``n`` any similar set may lack."""
    return n * (100 - SIMILAR) // 100


def shingle_sets(block: spans.Block) -> list[np.ndarray]:
    """The sorted distinct hashes of each document's shingles; a shorter text is one shingle."""
    starts, ends, firsts = spans.words(block)
    words = Rolling(spans.BYTE_VALUES[LOWER[block.data]]).spans(starts, ends)
    at = np.arange(max(0, len(words) - SHINGLE + 1))
    rolling = Rolling(words)
    hashes = rolling.spans(at, at + SHINGLE)
    sets = []
    for a, b in zip(firsts.tolist(), firsts[1:].tolist(), strict=False):
        if b - a >= SHINGLE:
            sets.append(np.unique(hashes[a : b - SHINGLE + 1]))
        else:
            sets.append(rolling.spans(np.array([a]), np.array([b])) if b > a else np.zeros(0, U64))
    return sets


def all_sets(batches):
    for batch in batches:
        doc = batch.column("doc").to_numpy()
        for block in blocks(batch.column("text")):
            sets = shingle_sets(block)
            yield doc[block.first : block.first + len(sets)], sets


def sizes(batches):
    for doc, sets in all_sets(batches):
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array([len(s) for s in sets], pa.int64())], names=["doc", "n"])


def probes(batches):
    for doc, sets in all_sets(batches):
        parts = [s[: spare(len(s)) + 1 + int((PROBE - 0.2) * len(s))] for s in sets]
        counts = [len(p) for p in parts]
        joined = np.concatenate(parts) if parts else np.zeros(0, U64)
        n = np.repeat([len(s) for s in sets], counts).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(signed(joined)), pa.array(np.repeat(doc, counts)), pa.array(n)], names=["element", "doc", "n"])


def packed_sets(batches):
    for doc, sets in all_sets(batches):
        digest = [int(mix(s).sum(dtype=U64)) ^ len(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array([len(s) for s in sets], pa.int64()), pa.array(signed(np.array(digest, U64))), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["doc", "n", "digest", "elements"],
        )


def elements_of(batches):
    for batch in batches:
        for part in spans.slices([batch], 2_000):
            sets = [np.frombuffer(e, np.int64) for e in part.column("elements").to_pylist()]
            counts = [len(s) for s in sets]
            joined = np.concatenate(sets) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(joined), pa.array(np.repeat(part.column("doc").to_numpy(), counts)), pa.array(np.repeat(part.column("n").to_numpy(), counts))], names=["element", "doc", "n"])


def shared(rows: DataFrame) -> DataFrame:
    """Rows (element, doc, n) of elements that two or more documents have, with their number of documents."""
    return rows.withColumn("df", F.count("*").over(Window.partitionBy("element"))).where("df > 1")


def stretch(places: np.ndarray, heads: np.ndarray, elements: np.ndarray, low: int, high: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the sets from ``low`` up to ``high`` begin in each element's index list, and how many they are.

    ``places`` has element * size + set for all lists, one after the other, so
    a binary search finds both ends without reading what lies before or after.
    """
    if low <= 0 and high >= size:
        return heads[elements], heads[elements + 1] - heads[elements]
    first = np.searchsorted(places, elements * size + low)
    return first, np.searchsorted(places, elements * size + high) - first


def links_of_tile(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect whatever is similar in a tile; sets already connected need no link of their own."""
    n = table.column("n").to_numpy()
    order = np.argsort(n, kind="stable")
    n, doc, side = n[order], table.column("doc").to_numpy()[order], table.column("side").to_numpy()[order]
    blobs = table.column("elements").to_pylist()
    sets = [np.frombuffer(blobs[i], np.int64) for i in order.tolist()]
    owner = np.repeat(np.arange(len(sets)), n)
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(n)])
    # Index lists: for each element its sets, smallest first.
    by_element = np.argsort(ids, kind="stable")
    lists, heads = owner[by_element], np.searchsorted(ids[by_element], np.arange(len(names) + 1))
    places = ids[by_element] * len(sets) + lists
    common = np.diff(heads) > 1
    # Sets with the same rare elements stand together, so each is likely to resemble the one before.
    local = [s[common[s]] for s in (ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))]
    least = [int(mix(s.astype(U64) + U64(1)).min()) if len(s) else 0 for s in local]
    leader = np.arange(len(sets))
    two_sided = len(np.unique(side)) > 1

    def holders(elements: np.ndarray, low: int, high: int) -> np.ndarray:
        return lists[spans.expand(*stretch(places, heads, elements, low, high, len(sets)))]

    links, last, counts, window = [], None, None, None
    for i in sorted(range(len(sets)), key=lambda i: (least[i], i)):
        low = int(np.searchsorted(n, -(-SIMILAR * n[i] // 100)))
        high = int(np.searchsorted(n, n[i] * 100 // SIMILAR, side="right"))
        size = len(sets)
        derived = False
        if last is not None and window[0] <= low and high <= window[1]:
            lost, won = np.setdiff1d(local[last], local[i], assume_unique=True), np.setdiff1d(local[i], local[last], assume_unique=True)
            if len(lost) + len(won) < len(local[i]):
                counts = counts + np.bincount(holders(won, *window), minlength=size) - np.bincount(holders(lost, *window), minlength=size)
                derived = True
        if not derived:
            # Room on both sides, so that the next set can build on these counts.
            window = int(np.searchsorted(n, 0.7 * n[i])), int(np.searchsorted(n, n[i] / 0.7, side="right"))
            counts = np.bincount(holders(local[i], *window), minlength=size)
        last = i
        partners = np.arange(low, high)
        both = counts[low:high]
        partners = partners[(100 * both >= SIMILAR * (n[i] + n[low:high] - both)) & (partners != i)]
        if two_sided:
            partners = partners[side[partners] != side[i]]
        # One link to each group of connected sets is enough.
        _, one = np.unique(leader[partners], return_index=True)
        for j in partners[one].tolist():
            if leader[j] != leader[i]:
                links.append((doc[i], doc[j]))
                leader[leader == leader[j]] = leader[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc, root) of every document that is linked with another: the smallest id of its group.

    Documents are linked when their sets of 5-word shingles (A to Z in lower
    case) share at least 80 % of their union, and grouped by chains of links.
    Empty and null texts are linked with nothing. Rows that share an id are
    one document, linked by any of its texts; a missing id is the smallest.
    """
    texts = keyed(docs)
    probe = shared(texts.mapInArrow(probes, "element long, doc long, n int"))
    counted = F.floor(F.col("n") * (100 - SIMILAR) / 100) + 1 + F.floor(F.col("n") * (PROBE - 0.2))
    # Elements of the probe that nobody else has; more than the spare ones prove a document to be alone.
    maybe = probe.groupBy("doc", "n").agg(F.count("*").alias("held")).where(counted - F.col("held") <= F.floor(F.col("n") * (100 - SIMILAR) / 100) + 1)
    some = texts.join(maybe.select("doc").distinct().hint("shuffle_hash"), "doc", "left_semi")
    sets = saved(some.mapInArrow(packed_sets, "doc long, n long, digest long, elements binary").where("n > 0"))

    # Equal sets are one from here on.
    equal = sets.groupBy("digest", "n").agg(F.min("doc").alias("root"))
    copies = sets.select("doc", "digest", "n").join(equal, ["digest", "n"]).select("doc", "root")
    single = saved(sets.join(equal.withColumnRenamed("root", "doc"), ["digest", "n", "doc"]).dropDuplicates(["digest", "n", "doc"]).select("doc", "n", "elements"))

    held = shared(single.mapInArrow(elements_of, "element long, doc long, n long"))
    by_doc = held.groupBy("doc", "n").agg(F.array_sort(F.collect_list(F.struct("df", "element"))).alias("held"))
    room = F.floor(F.col("n") * (100 - SIMILAR) / 100) + 1 - (F.col("n") - F.size("held"))
    rare = by_doc.where(room > 0).select("doc", F.explode(F.slice("held", 1, room.cast("int"))).alias("e")).select("doc", "e.element")
    near = rare.withColumn("root", F.min("doc").over(Window.partitionBy("element"))).select(F.col("doc").alias("a"), F.col("root").alias("b")).distinct()
    candidates = components(near)

    size = candidates.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = candidates.join(size, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A block meets itself and every other one.
    tile = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("x"), F.greatest(k, "block").alias("y"))))
    tiles = dealt.select(F.col("node").alias("doc"), "root", "block", tile.alias("tile")).select("doc", "root", "tile.x", "tile.y", F.when(F.col("tile.x") == F.col("tile.y"), 0).otherwise((F.col("block") == F.col("tile.x")).cast("int")).alias("side"))
    links = single.join(tiles, "doc").groupBy("root", "x", "y").applyInArrow(links_of_tile, "a long, b long")
    return components(links.unionByName(copies.select(F.col("doc").alias("a"), F.col("root").alias("b")))).select(F.col("node").alias("doc"), "root")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest id of its group (its own if alone)."""
    counts = keyed(docs).mapInArrow(sizes, "doc long, n long")
    found = counts.join(near_duplicate_groups(docs), "doc", "left")
    return found.select(plain_id().alias("doc_id"), F.col("n").alias("n_shingles"), plain_id(F.coalesce("root", "doc")).alias("component_id"))
