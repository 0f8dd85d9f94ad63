"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

The library spends most of its time on splitting and merging each word anew.
For vocabularies whose pieces never span white space, a text's ids are its
words' ids in order, so each Python worker encodes a distinct word once and
looks up the rest.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from . import spans
from .spans import Block, Rolling, blocks, expand

#: Distinct words a worker remembers (about 30 bytes each) before it starts afresh.
REMEMBERED_WORDS = 2_000_000
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
STOP = np.zeros(256, dtype=bool)
STOP[list(b",.;:!?")] = True
#: How the vocabulary's special tokens begin; only they tell upper from lower case.
SPECIAL = b"<|"


class WordEncoder:
    """Encodes texts word by word with a vocabulary that drops white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = [np.zeros(0, dtype=np.uint32)]
        self.n_ids = 0

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = [np.asarray(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at = np.insert(self.at, where, self.n_ids + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, where, counts)
        self.ids = [np.concatenate([*self.ids, *found])]
        self.n_ids = len(self.ids[0])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's documents, and where each document's ids begin (one bound more)."""
        data = block.data
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = LETTER[data[:-1]] & STOP[data[1:]]  # a piece always ends there, so "word," needs no entry of its own
        starts, ends, firsts = spans.words(block, cut)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(block.bounds), dtype=np.int64)
        raw = data.tobytes()
        if SPECIAL in raw:
            hashes = ~Rolling(spans.BYTE_VALUES[data]).spans(starts, ends)
        else:
            hashes = Rolling(spans.BYTE_VALUES[spans.LOWER[data]]).spans(starts, ends)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self.forget()
        slot = np.searchsorted(self.keys, keys)
        known = slot < len(self.keys)
        known[known] = self.keys[slot[known]] == keys[known]
        if not known.all():
            new = first[~known]
            self.learn(keys[~known], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            slot = np.searchsorted(self.keys, keys)
        slot = slot[which]
        counts = self.counts[slot]
        ids = self.ids[0][expand(self.at[slot], counts)]
        return ids, np.concatenate([[0], np.cumsum(counts)])[firsts]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded(column: pa.Array, path: str, end_id: int):
    """For each block of a text column: its first row, all ids with ``end_id`` after each document, and the bounds."""
    for block in blocks(column):
        ids, bounds = encoder(path).encode(block)
        docs = np.arange(len(bounds) - 1)
        out = np.empty(len(ids) + len(docs), dtype=np.uint32)
        ends = bounds[1:] + docs
        out[ends] = end_id
        keep = np.ones(len(out), dtype=bool)
        keep[ends] = False
        out[keep] = ids
        yield block.first, out, np.concatenate([[0], ends + 1])
