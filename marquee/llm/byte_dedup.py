"""Removing every long byte string that occurs more than once, by blockwise suffix sorting.

``repeats`` brings passages that may share a string into one task. There their
suffixes are sorted one bucket at a time, so only one bucket's keys are in
memory. Suffixes that agree in their first bytes are told apart by ranks that
were computed beforehand for a sparse sample: positions whose remainder lies
in a difference cover, from which any suffix reaches a ranked one in a few
steps. Long ties therefore cost one comparison, not one per byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import spans
from .documents import keyed, plain_id
from .repeats import Sequence, covered_tokens, groups, repeated_windows
from .spans import expand, slices

WINDOW = 200
GRAM = 16
#: A perfect difference set: every remainder modulo 31 is the difference of two members.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Steps from each remainder to the next one in the cover.
STEPS = np.array([min((c - r) % PERIOD for c in COVER) for r in range(PERIOD)])
#: Suffixes sorted at a time, and bytes of passages handled together.
BUCKET = 200_000
SHARD_BYTES = 1 << 20
#: Windows in a piece of a run whose anchor is too common for one task.
PIECE = 24


class SuffixSorter:
    """Sorts suffixes of one text to a fixed depth."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = depth
        n = len(text)
        padded = np.concatenate([text, np.zeros(depth + 3 * PERIOD, np.uint8)])
        self.words = np.zeros(n + depth + 2 * PERIOD, np.uint64)  # eight bytes from each position on
        for k in range(8):
            self.words = (self.words << np.uint64(8)) | padded[k : k + len(self.words)]
        at = np.arange(n + PERIOD)
        sample = at[np.isin(at % PERIOD, COVER)]
        self.ranks = np.zeros(n + 10 * PERIOD + depth, np.int64)
        self.ranks[sample] = self.dense([self.words[sample + k] for k in (0, 8, 16, 23)])
        step = PERIOD
        while step < depth:
            # A sampled position plus a multiple of the period is sampled too.
            self.ranks[sample] = self.dense([self.ranks[sample], self.ranks[sample + step]])
            step *= 2

    @staticmethod
    def dense(keys: list[np.ndarray]) -> np.ndarray:
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(new) + 1
        return out

    def buckets(self, positions: np.ndarray):
        """Positions by their first two bytes, in order, about ``BUCKET`` at a time."""
        prefix = (self.words[positions] >> np.uint64(48)).astype(np.uint16)
        order = np.argsort(prefix, kind="stable")
        edges = np.flatnonzero(np.diff(prefix[order], prepend=-1, append=-1).astype(bool))
        at = 0
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - at > BUCKET and a > at:
                yield positions[order[at:a]]
                at = a
        yield positions[order[at:]]

    def repeated(self, positions: np.ndarray) -> np.ndarray:
        """Those positions whose suffix agrees with another's to the full depth.

        Equal suffixes must start at equal remainders modulo the period, which
        the caller ensures by how it lays out the text.
        """
        found = []
        for bucket in self.buckets(positions):
            rest = bucket % PERIOD
            head = [self.words[bucket + k] for k in (0, 8, 16, 23)]
            order = np.lexsort([self.ranks[bucket + STEPS[rest]], rest, *head[::-1]])
            near = np.ones(len(order) - 1, bool)
            for key in (*head, rest):
                near &= key[order[1:]] == key[order[:-1]]
            near = np.flatnonzero(near)
            a, b = bucket[order[near]], bucket[order[near + 1]]
            for k in [*range(PERIOD, self.depth - 8, 8), self.depth - 8]:
                same = self.words[a + k] == self.words[b + k]
                a, b = a[same], b[same]
            found += [a, b]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def compare(batches):
    """Repeated windows among passages that share an anchor, as runs of starts."""
    for table in groups(batches, SHARD_BYTES):
        content = table.column("content").combine_chunks().cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(content.buffers()[1], np.int64)[content.offset : content.offset + len(content) + 1])
        data = np.frombuffer(content.buffers()[2], np.uint8)[np.frombuffer(content.buffers()[1], np.int64)[content.offset] :]
        n, lead = (table.column(c).to_numpy().astype(np.int64) for c in ("n", "lead"))
        # Every anchor stands at a multiple of the period.
        room = -(-(sizes + PERIOD) // PERIOD) * PERIOD + PERIOD
        base = np.cumsum(room) - room + (-lead) % PERIOD
        text = np.zeros(int(room.sum()), np.uint8)
        text[expand(base, sizes)] = data[: int(sizes.sum())]
        again = SuffixSorter(text, WINDOW).repeated(expand(base, n))
        if not len(again):
            continue
        owner = np.searchsorted(base, again, side="right") - 1
        begins = np.ones(len(again), bool)
        begins[1:] = (np.diff(again) > 1) | (np.diff(owner) > 0)
        first = np.flatnonzero(begins)
        length = np.diff(np.append(first, len(again)))
        row = owner[first]
        start = table.column("start").to_numpy()[row] + again[first] - base[row]
        take = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [table.column("doc").combine_chunks().take(take), table.column("mark").combine_chunks().take(take), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))],
            names=["doc", "mark", "start", "n"],
        )


def tokens(block: spans.Block) -> Sequence:
    return Sequence(spans.BYTE_VALUES[block.data], block.bounds)


def contents(block: spans.Block, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = block.data.tobytes()
    return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def dedup_bytes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, kept (the bytes left), n_bytes, n_removed, n_spans and kept_sha256.

    Removed is every byte inside a 200-byte string of the UTF-8 text that also
    starts anywhere else, in this document or another; no copy stays. A null
    text is empty, and a document delivered twice (same id and text) is one.
    """

    def apply(batches):
        for batch in slices(batches):
            out = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                kept, removed, runs = text, 0, 0
                if found:
                    gone = covered_tokens(found, WINDOW, len(text))
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                for name, value in zip(out, (kept, len(text), removed, runs, hashlib.sha256(kept).hexdigest()), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(out["kept"], pa.binary()), *(pa.array(out[k], pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")), pa.array(out["kept_sha256"], pa.string())], names=["doc", *out])

    found = repeated_windows(docs, tokens, contents, compare, WINDOW, GRAM, everywhere=True, limit=8 * SHARD_BYTES, width=PIECE)
    both = keyed(docs).join(found.hint("shuffle_hash"), ["doc", "mark"], "left").select("doc", "text", "spans")
    out = both.mapInArrow(apply, "doc long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return out.select(plain_id().alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")
