"""Removing passages that appeared earlier in the corpus, by suffix automata.

``repeats`` deals passages that may share words to shards of bounded size. For
each shard an automaton of all passages seen so far accepts every stretch of
their words; a passage runs through it word by word, and the length of the
longest match that ends at each word tells which windows came before.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import spans
from .documents import keyed, plain_id
from .repeats import Sequence, covered_tokens, groups, repeated_windows
from .spans import Rolling, slices

WINDOW = 20
GRAM = 3
#: Bytes of hashed words in one shard.
SHARD_BYTES = 1 << 19
#: Windows in a piece of a run whose anchor is too common for one shard; passages of one window that meet are all alike.
PIECE = 1


class SuffixAutomaton:
    """Recognises every stretch of the sequences added to it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.added = 0

    def add(self, sequence: list[int]) -> None:
        """Add a sequence; a mark that no word equals keeps it apart from the one before."""
        self.added += 1
        follow, link, length = self.next, self.link, self.length
        last = 0 if self.added == 1 else self.last
        for symbol in [-self.added, *sequence]:
            state = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and symbol not in follow[p]:
                follow[p][symbol] = state
                p = link[p]
            if p >= 0:
                q = follow[p][symbol]
                if length[p] + 1 == length[q]:
                    link[state] = q
                else:
                    copy = len(follow)
                    follow.append(follow[q].copy())
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and follow[p].get(symbol) == q:
                        follow[p][symbol] = copy
                        p = link[p]
                    link[q] = link[state] = copy
            last = state
        self.last = last

    def matches(self, sequence: list[int]) -> list[int]:
        """For each symbol, the length of the longest known stretch that ends there."""
        state = size = 0
        out = []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
            out.append(size)
        return out


def compare(batches):
    """Windows of each passage that an earlier passage of its shard holds, as runs of starts."""
    for table in groups(batches, SHARD_BYTES):
        doc, mark, start, anchor = (table.column(c).to_pylist() for c in ("doc", "mark", "start", "anchor"))
        content = table.column("content").to_pylist()
        found = {"doc": [], "mark": [], "start": [], "n": []}
        automaton = None
        for i, raw in enumerate(content):
            # Even numbers from 0 up, so that the marks between passages are never words.
            words = (np.frombuffer(raw, np.uint64) >> np.uint64(1)).tolist()
            if i and anchor[i] == anchor[i - 1]:
                run = 0
                for end, size in enumerate([*automaton.matches(words), 0]):
                    if size >= WINDOW:
                        run += 1
                    elif run:
                        for name, value in zip(found, (doc[i], mark[i], start[i] + end - run - WINDOW + 1, run), strict=True):
                            found[name].append(value)
                        run = 0
            else:
                automaton = SuffixAutomaton()
            if i + 1 < len(content) and anchor[i] == anchor[i + 1]:
                automaton.add(words)
        yield pa.RecordBatch.from_pydict(found, schema=pa.schema([("doc", pa.int64()), ("mark", pa.int32()), ("start", pa.int32()), ("n", pa.int32())]))


def tokens(block: spans.Block) -> Sequence:
    starts, ends, firsts = spans.words(block)
    return Sequence(Rolling(spans.BYTE_VALUES[block.data]).spans(starts, ends), firsts)


def contents(block: spans.Block, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    values = tokens(block).values
    return [values[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def dedup_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text (the words left, joined by spaces), n_words, n_removed and kept_sha256.

    Removed is every word inside 20 consecutive words that also start earlier:
    in a document with a smaller id, or before in the same one. A missing id
    is smaller than any. A null text has no words, and a document delivered
    twice (same id and text) is one.
    """

    def apply(batches):
        for batch in slices(batches):
            out = {"text": [], "n_words": [], "n_removed": [], "kept_sha256": []}
            for words, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                # Only ASCII white space separates words.
                words = words.encode().split()
                gone = covered_tokens(found, WINDOW, len(words)) if found else np.zeros(0, bool)
                kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if found else b" ".join(words)
                for name, value in zip(out, (kept.decode(), len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest()), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(out["text"], pa.string()), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_sha256"], pa.string())], names=["doc", *out])

    found = repeated_windows(docs, tokens, contents, compare, WINDOW, GRAM, everywhere=False, limit=SHARD_BYTES // 8, width=PIECE)
    both = keyed(docs).join(found.hint("shuffle_hash"), ["doc", "mark"], "left").select("doc", "text", "spans")
    out = both.mapInArrow(apply, "doc long, text string, n_words long, n_removed long, kept_sha256 string")
    return out.select(plain_id().alias("doc_id"), "text", "n_words", "n_removed", "kept_sha256")
