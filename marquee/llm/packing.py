"""Packing documents into training sequences of equal length and similar cost.

A sequence costs time in proportion to its tokens and, for attention, to the
square of each document's share in it. Documents are dealt in descending
order, each to the sequence that is cheapest so far and still has room; one
that doesn't fit there is cut, and its rest goes on to the next cheapest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .documents import NO_ID, plain_id
from .token_ids import encoded

PIECE = "doc long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Sequences that one task can number.
TASK_SEQUENCES = 1 << 33
#: Tokens packed together; each such group leaves less than one sequence of padding.
GROUP_TOKENS = 2_000_000


def deal(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; all sequences together have less than one to spare."""
    pieces, rest, n = [], [], 0
    for doc, length in enumerate(lengths.tolist()):
        whole = length // capacity
        for k in range(whole):
            pieces.append((doc, k * capacity, capacity, n, 0))
            n += 1
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    open_sequences = -(-sum(r[0] for r in rest) // capacity)
    cheapest = [(0.0, n + k, 0) for k in range(open_sequences)]
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            cost, sequence, used = heapq.heappop(cheapest)
            part = min(length, capacity - used)
            pieces.append((doc, start, part, sequence, used))
            if used + part < capacity:
                heapq.heappush(cheapest, (cost + linear * part + quadratic * part * part, sequence, used + part))
            start, length = start + part, length - part
    return pieces


def pack(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048, linear: float = 1.0, quadratic: float = 1 / 4096) -> DataFrame:
    """Encode (doc_id, text) rows and cut them into pieces that fill sequences of ``capacity`` tokens.

    One row per piece: doc_id, start and length within the document's tokens,
    doc_tokens, sequence_id, offset within the sequence, and the ids
    themselves (``ids``, little-endian 32-bit). ``end_id`` closes each
    document; a null text is that id alone. Each task packs its own
    documents, so nothing is shuffled, whatever the size of the corpus.
    """

    def run(batches):
        sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
        held, size = [], 0

        def packed():
            nonlocal sequence
            doc_ids = np.concatenate([h[0] for h in held])
            ids = np.concatenate([h[1] for h in held])
            lengths = np.concatenate([np.diff(h[2]) for h in held])
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            table = np.array(deal(lengths, capacity, linear, quadratic), dtype=np.int64).reshape(-1, 5)
            for at in range(0, len(table), 5_000):
                doc, start, length, number, offset = table[at : at + 5_000].T
                first = bounds[doc] + start
                blobs = [ids[a:b].astype("<u4").tobytes() for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (doc_ids[doc], start, length, lengths[doc], number + sequence, offset)), pa.array(blobs, pa.binary())],
                    names=["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            sequence += int(table[:, 3].max()) + 1

        for batch in batches:
            doc_ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for first, ids, bounds in encoded(batch.column("text"), vocabulary, end_id):
                held.append((doc_ids[first : first + len(bounds) - 1], ids, bounds))
                size += len(ids)
                if size >= GROUP_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    return rows.mapInArrow(run, PIECE).select(plain_id().alias("doc_id"), "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
