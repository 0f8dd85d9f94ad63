"""Finding windows of a fixed length that occur more than once in a corpus, without moving every window.

Neighbouring windows that share their smallest anchor (the n-gram with the
least hash) form a run. Two equal windows have equal anchors at equal places,
so runs with different anchors have nothing in common. Runs are compared in
two steps: runs whose whole context is equal are settled by a hash, and only
the rest, mostly the ends of repeated passages, exchange their content. Where
an anchor is so common that this content would not fit one task, its runs are
cut into pieces that meet by all the tokens which their windows share.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .documents import keyed, saved, small
from .spans import MULTIPLIER, U64, Block, Rolling, blocks, expand, mix, signed

RUN = "anchor long, context long, doc long, mark int, start int, n int, lead int, known int"
#: What a block of documents knows of its own runs: nothing, that others repeat it, or that it repeats another.
NOTHING, REPEATED, REPEATS = 0, 1, 2


class Sequence(NamedTuple):
    """A block's documents as one sequence of hashed tokens, with each document's first token (one bound more)."""

    values: np.ndarray
    bounds: np.ndarray


def runs(sequence: Sequence, window: int, gram: int):
    """(start, n, anchor position, anchor hash, context hash) of all runs of windows."""
    values, bounds = sequence
    rolling, n_grams = Rolling(values), len(values) - gram + 1
    if n_grams < window - gram + 1:
        return None
    at = np.arange(n_grams)
    hashes = rolling.spans(at, at + gram)
    # The position in the low bits: the least value is the leftmost of equal grams.
    bits = U64(max(1, int(n_grams).bit_length()))
    least = ((hashes >> bits) << bits) | at.astype(U64)
    width, done = window - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[: len(least) - step], least[step:])
        done += step
    anchor = (least & ((U64(1) << bits) - U64(1))).astype(np.int64)
    starts = np.arange(len(anchor))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    inside = starts + window <= bounds[owner + 1]
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(first)
    total = np.concatenate([[0], np.cumsum(inside)])
    n = np.diff(np.append(total[first], total[-1]))
    anchor = anchor[first]
    return first, n, anchor, hashes[anchor], rolling.spans(first, first + n + window - 1)


def compare_nearby(anchor: np.ndarray, context: np.ndarray, doc: np.ndarray, mark: np.ndarray, start: np.ndarray, everywhere: bool) -> np.ndarray:
    """What is known of each run (see ``REPEATS``) from the runs of the same block alone."""
    order = np.lexsort((start, doc, context, anchor))
    a, c, d, m, s = (x[order] for x in (anchor, context, doc, mark, start))
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    other = (d != d[head]) | (s != s[head]) | (everywhere & (m != m[head]))
    known = np.full(len(order), NOTHING, np.int32)
    known[head[other]] = REPEATED
    known[other] = REPEATS
    out = np.empty_like(known)
    out[order] = known
    return out


def find_runs(tokens: Callable[[Block], Sequence], window: int, gram: int, everywhere: bool):
    """Runs of all documents. Those that repeat another of their block are settled, so they are dealt at random:
    a passage that very many documents share sends one run per block to the task that compares it."""

    def find(batches):
        for batch in batches:
            doc, mark = (batch.column(c).to_numpy() for c in ("doc", "mark"))
            for block in blocks(batch.column("text")):
                sequence = tokens(block)
                found = runs(sequence, window, gram)
                if found is None:
                    continue
                start, n, anchor, anchor_hash, context = found
                owner = np.searchsorted(sequence.bounds, start, side="right") - 1
                row = block.first + owner
                small = lambda x: pa.array(x.astype(np.int32))
                known = compare_nearby(anchor_hash, context, doc[row], mark[row], start - sequence.bounds[owner], everywhere)
                anchor_hash = np.where(known == REPEATS, mix(context + start.astype(U64) * U64(MULTIPLIER)), anchor_hash)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(anchor_hash)), pa.array(signed(context)), pa.array(doc[row]), pa.array(mark[row]), small(start - sequence.bounds[owner]), small(n), small(anchor - start), small(known)],
                    names=["anchor", "context", "doc", "mark", "start", "n", "lead", "known"],
                )

    return find


def settle(everywhere: bool):
    """Of runs sorted by anchor, context, document and start: those that repeat, and those that still need their content.

    ``covered`` runs repeat as a whole: all that share a context, or all but
    the first. Where an anchor has several contexts, the first run of each
    stays ``open``, as some of its windows may occur in another context.
    """

    def decide(batches):
        # Cut between contexts, so an anchor may be spread over several tables; ``before`` is the last one's.
        held = before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            anchor, context = (table.column(c).to_numpy() for c in ("anchor", "context"))
            last = int(np.flatnonzero((anchor == anchor[-1]) & (context == context[-1]))[0])
            held = table.slice(last)
            if last:
                yield from settled(table.slice(0, last), before, anchor[last])
                before = anchor[last - 1]
        if held is not None and held.num_rows:
            yield from settled(held, before, None)

    def settled(table, before, after):
        anchor, context, doc, mark, start, known = (table.column(c).to_numpy() for c in ("anchor", "context", "doc", "mark", "start", "known"))
        new_anchor, new_context = np.ones(len(anchor), bool), np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_context[1:] = new_anchor[1:] | (context[1:] != context[:-1])
        which = np.cumsum(new_context) - 1
        head = np.flatnonzero(new_context)[which]
        # The same document delivered twice is no repetition.
        other = (doc != doc[head]) | (start != start[head]) | (everywhere & (mark != mark[head]))
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, weights=new_context)[group] > 1
        for neighbour in (before, after):
            if neighbour is not None:
                several |= anchor == neighbour
        repeated = np.bincount(which, weights=other | (known == REPEATED))[which] > 0
        covered = (repeated if everywhere else other) | (known == REPEATS)
        opened = new_context & several
        keep = covered | opened
        out = table.filter(pa.array(keep)).append_column("covered", pa.array(covered[keep])).append_column("open", pa.array(opened[keep]))
        yield from out.to_batches(max_chunksize=50_000)

    return decide


def pieces(values: np.ndarray, anchor: np.ndarray, first: np.ndarray, n: np.ndarray, lead: np.ndarray, window: int, width: int):
    """(run, shift, n, key) of runs cut into pieces of up to ``width`` windows.

    Equal windows have their anchor at the same place. Places are dealt to
    classes of ``width``, and the key is a hash of what all windows of a class
    have in common, so equal windows still meet.
    """
    run, shift = np.repeat(np.arange(len(n)), n), expand(np.zeros(len(n), np.int64), n)
    kind = (lead[run] - shift) // width
    new = shift == 0
    new[1:] |= kind[1:] != kind[:-1]
    at = np.flatnonzero(new)
    run, shift, kind = run[at], shift[at], kind[at]
    core = first[run] + lead[run] - kind * width
    shared = Rolling(values).spans(core, core + window - width + 1)
    key = mix(shared + (anchor[run].view(U64) + kind.astype(U64)) * U64(MULTIPLIER))
    return run, shift, np.diff(np.append(at, len(new))), signed(key)


def repeated_windows(
    docs: DataFrame,
    tokens: Callable[[Block], Sequence],
    contents: Callable[[Block, np.ndarray, np.ndarray], list[bytes]],
    compare: Callable,
    window: int,
    gram: int,
    everywhere: bool,
    limit: int,
    width: int,
) -> DataFrame:
    """(doc, mark, spans): where windows of ``window`` tokens start that occur elsewhere, as (start, n) runs.

    ``everywhere``: all occurrences count; else all but the first by document
    and start. ``contents`` cuts the bytes of token ranges out of a block, and
    ``compare`` turns the open runs of whole anchors, sorted, into repeated runs.
    Anchors with more than ``limit`` tokens of open runs are cut into ``pieces`` of ``width``.
    """
    found = keyed(docs).mapInArrow(find_runs(tokens, window, gram, everywhere), RUN)
    order = ["anchor", "context", "doc", "start"]
    marks = saved(found.repartition("anchor").sortWithinPartitions(*order).mapInArrow(settle(everywhere), f"{RUN}, covered boolean, open boolean"))

    def cut(batches):
        for batch in batches:
            wanted = batch.column("wanted")
            for block in blocks(batch.column("text")):
                values, bounds = tokens(block)
                lists = wanted.slice(block.first, len(block.bounds) - 1)
                items = lists.flatten()
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                anchor, start, n, lead = (items.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("anchor", "start", "n", "lead"))
                large = items.field("large").to_numpy(zero_copy_only=False).astype(bool)
                if large.any():
                    which, rest = np.flatnonzero(large), np.flatnonzero(~large)
                    run, shift, count, key = pieces(values, anchor[which], (bounds[row] + start)[which], n[which], lead[which], window, width)
                    run = which[run]
                    joined = lambda x, y: np.concatenate([x[rest], y])
                    row, anchor, start, n, lead = joined(row, row[run]), joined(anchor, key), joined(start, start[run] + shift), joined(n, count), joined(lead, lead[run] - shift)
                first = bounds[row] + start
                texts = contents(block, first, first + n + window - 1)
                take = pa.array(block.first + row)
                numbers = [pa.array(x.astype(np.int32)) for x in (start, n, lead)]
                yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column("doc").take(take), batch.column("mark").take(take), *numbers, pa.array(texts, pa.binary())], names=["anchor", "doc", "mark", "start", "n", "lead", "content"])

    runs_left = marks.where("open")
    large = saved(runs_left.groupBy("anchor").agg(F.sum(F.col("n") + window - 1).alias("tokens")).where(F.col("tokens") > limit).select("anchor", F.lit(True).alias("large")))
    flagged = runs_left.join(small(large), "anchor", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    wanted = flagged.groupBy("doc", "mark").agg(F.collect_list(F.struct("anchor", "start", "n", "lead", "large")).alias("wanted"))
    opened = keyed(docs).join(wanted.hint("shuffle_hash"), ["doc", "mark"]).select("doc", "mark", "text", "wanted")
    content = opened.mapInArrow(cut, "anchor long, doc long, mark int, start int, n int, lead int, content binary")
    span = "doc long, mark int, start int, n int"
    partly = content.repartition("anchor").sortWithinPartitions("anchor", "doc", "start", "mark").mapInArrow(compare, span)
    whole = marks.where("covered").select("doc", "mark", "start", "n")
    return whole.unionByName(partly).groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def once(batches: list[pa.RecordBatch]) -> pa.Table:
    """Sorted passages without those of a document that was delivered again."""
    table = pa.Table.from_batches(batches)
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for name in ("anchor", "doc", "start", "mark"):
        column = table.column(name).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return table if new.all() else table.filter(pa.array(new))


def unlike(table: pa.Table) -> pa.Table:
    """The first of each content among the passages of the last anchor."""
    anchor = table.column("anchor").to_numpy()
    table = table.slice(int(np.searchsorted(anchor, anchor[-1])))
    seen = table.column("content").combine_chunks().dictionary_encode()
    return table.take(pa.array(np.sort(np.unique(seen.indices.to_numpy(), return_index=True)[1])))


def groups(batches, limit: int):
    """Whole anchors from sorted batches, several at a time, up to about ``limit`` bytes of content.

    An anchor with more is handed out in parts. Each part begins with one
    passage of every content that came before, which stands for all like it.
    """
    held, size, full = [], 0, limit
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        sizes = np.cumsum(pc.binary_length(batch.column("content")).to_numpy())
        at = 0
        for edge in [*(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), len(anchor)]:
            continues = at == 0 and held and held[-1].column("anchor")[-1].as_py() == anchor[0]
            if size >= limit and not continues:
                yield once(held)
                held, size, full = [], 0, limit
            elif size >= full:
                table = once(held)
                rest = unlike(table)
                left = pc.sum(pc.binary_length(rest.column("content"))).as_py()
                if 2 * left <= size:
                    yield table
                    held, size = rest.combine_chunks().to_batches(), left
                # Looked at again when it has doubled.
                full = max(limit, 2 * size)
            held.append(batch.slice(at, edge - at))
            size += int(sizes[edge - 1] - (sizes[at - 1] if at else 0))
            at = edge
    if held:
        yield once(held)


def covered_tokens(spans: list[dict] | None, window: int, n: int) -> np.ndarray:
    """Which of ``n`` tokens lie in a window that starts in one of the spans."""
    change = np.zeros(n + 1, np.int64)
    if spans:
        start = np.fromiter((s["start"] for s in spans), np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + np.fromiter((s["n"] for s in spans), np.int64) + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
