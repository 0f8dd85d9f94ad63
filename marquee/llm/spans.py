"""Vectorised splitting and hashing of text held in Arrow columns.

Texts of many documents are handled together as one UTF-8 byte array with
document bounds. Hashes are polynomials modulo 2**64 over random byte
values, taken from prefix sums, so the hash of any span costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes handled at a time; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15 | 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(MULTIPLIER))

PRIME = (1 << 61) - 1
LOW_61, LOW_31, LOW_30 = U64(PRIME), U64((1 << 31) - 1), U64((1 << 30) - 1)
BASE = 0x1B3F9A6C5D27E481
#: Values multiplied at a time, so that intermediate results stay in the processor's cache.
PART = 1 << 14


class Factors(NamedTuple):
    """Factors below ``PRIME``, split into upper and lower 31 bits."""

    high: np.ndarray
    low: np.ndarray


def factors(x: np.ndarray) -> Factors:
    return Factors((x >> U64(31)).astype(np.uint32), (x & LOW_31).astype(np.uint32))


def times(x: np.ndarray, y: Factors) -> np.ndarray:
    """x * y modulo ``PRIME`` (up to 8 above it)."""
    out = np.empty(len(x), U64)
    for at in range(0, len(x), PART):
        part = slice(at, at + PART)
        rest, y_high, y_low = (x[part] & LOW_61) + (x[part] >> U64(61)), y.high[part], y.low[part]
        high, low = rest >> U64(31), rest & LOW_31
        middle = high * y_low + low * y_high
        low *= y_low
        high *= y_high
        # 2**62 is 2 and 2**61 is 1 modulo the prime.
        total = (high << U64(1)) + (middle >> U64(30)) + ((middle & LOW_30) << U64(31)) + (low >> U64(61))
        total = (total & LOW_61) + (total >> U64(61)) + (low & LOW_61)
        out[part] = (total & LOW_61) + (total >> U64(61))
    return out


_powers: dict[int, Factors] = {}


def powers(base: int, n: int) -> Factors:
    """base**0 .. base**(n-1) modulo ``PRIME``, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known.low) < n:
        found = np.ones(1, U64)
        while len(found) < max(n, BLOCK_BYTES + 1):
            step = np.full(len(found), pow(base, len(found), PRIME), U64)
            found = np.concatenate([found, times(found, factors(step))])
        known = factors(found[: max(n, BLOCK_BYTES + 1)])
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return Factors(known.high[:n], known.low[:n])


class Rolling:
    """Hashes of any spans of one sequence of 64-bit values.

    The modulus is a prime: modulo a power of two, texts that follow certain
    patterns (such as the Thue-Morse sequence) collide whatever the base.
    """

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(times(values, powers(BASE, len(values))), out=self.sums[1:])
        # Each overflow lost 2**64, which is 8 modulo the prime.
        overflowed, lost = self.sums[1:] < self.sums[:-1], U64(0)
        for at in range(0, len(values), PART):
            sums = self.sums[1 + at : 1 + at + PART]
            overflows = np.cumsum(overflowed[at : at + PART], dtype=U64) + lost
            lost = overflows[-1]
            sums[:] = (sums & LOW_61) + (sums >> U64(61)) + (overflows << U64(3))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = powers(pow(BASE, -1, PRIME), len(self.sums))
        between = self.sums[ends] + U64(4 * PRIME) - self.sums[starts]
        found = times(between, Factors(shift.high[starts], shift.low[starts]))
        return mix(np.where(found >= LOW_61, found - LOW_61, found) + (ends - starts).astype(U64))


class Block(NamedTuple):
    """Some consecutive documents: row ``first`` onwards, their bytes, and where each begins (one bound more)."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string or binary column in blocks of about ``limit`` bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for code that turns them into Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def words(block: Block, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space), and each document's first word (one bound more).

    ``cut`` marks bytes inside words at which another word shall begin.
    """
    inside = ~SPACE[block.data]
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    if cut is not None:
        begin |= cut
        finish[:-1] |= cut[1:]
    cuts = block.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begin[cuts] = inside[cuts]
    finish[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, block.bounds)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, joined."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift
