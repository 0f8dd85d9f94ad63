"""Hashes of spans against the same polynomial in whole numbers."""

import tracemalloc
from collections import deque

import numpy as np
import pyarrow as pa

from marquee.llm import near_duplicates
from marquee.llm.spans import BASE, PRIME, Rolling, mix


def test_hashes_of_spans_are_polynomials_modulo_the_prime():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 64, 40_000, dtype=np.uint64)
    values[:5] = [0, PRIME, (1 << 64) - 1, 1, PRIME - 1]
    starts = np.concatenate([[0, 0, 39_000], rng.integers(0, 39_900, 40)])
    ends = np.concatenate([[40_000, 0, 40_000], starts[3:] + rng.integers(0, 100, 40)])
    found = Rolling(values).spans(starts, ends)
    for a, b, hashed in zip(starts.tolist(), ends.tolist(), found, strict=True):
        total = sum(v * pow(BASE, i, PRIME) for i, v in enumerate(values[a:b].tolist())) % PRIME
        assert mix(np.array([total + b - a], np.uint64))[0] == hashed


def test_hashing_many_texts_takes_little_memory():
    # Made-up texts, 4 MB in all.
    batch = pa.RecordBatch.from_pydict({"doc": list(range(2_000)), "text": [" ".join(str(i * j) for j in range(340)) for i in range(2_000)]})
    deque(near_duplicates.all_sets([batch.slice(0, 200)]), maxlen=0)
    tracemalloc.start()
    try:
        deque(near_duplicates.all_sets([batch]), maxlen=0)
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()
