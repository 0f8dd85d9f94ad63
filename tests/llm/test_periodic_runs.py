"""Runs of repeated passages against brute force over small texts."""

import random

import numpy as np
import pytest

from marquee.llm import periodic_runs
from marquee.llm.periodic_runs import collapse_runs

from .corpus import SCHEMA, WORD, documents, rows


def brute_force(text):
    """All runs and what is left, by trying every period from the shortest on."""
    words = WORD.findall(text or "")
    found, gone = {}, set()
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    for (start, length), q in found.items():
        gone |= set(range(start + q, start + length))
    return sorted((start, length, q) for (start, length), q in found.items()), " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts():
    rng = random.Random(3)
    letters = lambda n, kinds: [rng.choice("abcdefgh"[:kinds]) for _ in range(n)]
    texts = ["the " * 700, "a b " * 12, "a b " * 11 + "a", "a " * 23, "a " * 24]
    for q in (1, 2, 3, 5, 7, 8, 16, 31, 40, 100):
        for copies in (2.9, 3, 3.4, 9):
            passage = letters(q, 8)
            run = (passage * 10)[: int(q * copies)]
            texts.append(" ".join(letters(rng.randint(0, 30), 8) + run + letters(rng.randint(0, 30), 8)))
    texts += [" ".join(letters(400, 2)) for _ in range(5)]
    texts += [" ".join((letters(3, 2) * 20 + letters(2, 2)) * 6)]
    return texts


@pytest.mark.parametrize("short_periods", [4, 512])
def test_fragments_of_tiles_join_to_the_runs_of_brute_force(short_periods):
    """Tiles for periods below 4 are so small that they cut nearly every run."""
    texts = periodic_texts()
    for text in texts:
        words = np.array([hash(w) % (1 << 62) for w in text.split()], np.uint64)
        found = set()
        low, high = 1, short_periods
        while 3 * low <= len(words):
            size = 8 * high
            pieces = {}
            for at in range(0, len(words), size):
                for q, a, b in periodic_runs.agreements(words[at : at + size + high], low, high, size, at > 0, at + size < len(words)).T.tolist():
                    pieces.setdefault(q, []).append((at + a, at + b))
            for q, parts in pieces.items():
                parts.sort()
                while parts:
                    a, b = parts.pop(0)
                    while parts and parts[0][0] == b:
                        b = parts.pop(0)[1]
                    if b - a + q >= max(24, 3 * q):
                        found.add((a, b - a + q, q))
            low, high = high, 2 * high
        shortest = {}
        for start, length, q in sorted(found, key=lambda r: r[2]):
            shortest.setdefault((start, length), q)
        assert sorted((s, n, q) for (s, n), q in shortest.items()) == brute_force(text)[0]


def test_documents_keep_one_period_of_each_run(spark):
    long = " ".join(["x"] * 50 + [str(i) for i in range(1500)] * 4 + ["y"] * 9000)
    edge = " ".join((["p" * 50] * 30 + [str(i) for i in range(300)]) * 20)
    assert len(edge) > periodic_runs.LONG_TEXT
    texts = [*periodic_texts(), long, edge, *[r[1] for r in rows()]]
    docs = spark.createDataFrame([(i, t, None, None, 0, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.row.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        if text is long:
            assert found[i][0] == [(0, 50, 1), (50, 6000, 1500), (6050, 9000, 1)] and len(found[i][1].split()) == 1502
        elif text is None or len(text) < 80_000:
            assert found[i] == brute_force(text)
    assert collapse_runs(documents(spark)).count() == len(rows())
    assert collapse_runs(docs.limit(0)).count() == 0
