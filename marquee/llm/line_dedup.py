"""Dropping lines that an earlier document already has.

Only hashes of lines travel. They are dealt by range and sorted by hash, then
document and position, so one pass over each sorted range sees every line's
first document before the others, and a line that a third of all documents
share is spread over as many ranges as it needs. What returns to a document is
one compressed bitmap of the lines it keeps.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import spans
from .documents import keyed, saved, small, with_keys

#: Shorter lines (in characters, without outer white space) are never dropped.
MIN_CHARS = 10
WHITE = b" \t\n\v\f\r"

LINE = "h1 long, h2 long, doc long, mark int, pos int"
FOUND = "h1 long, h2 long, doc long, mark int, pos int, first_doc long, open boolean"


def line_hashes(batches):
    """(h1, h2, doc, mark, pos) of every line long enough to be dropped; h1 and h2 are halves of one 128-bit digest."""
    for batch in spans.slices(batches):
        rows, positions, digests = [], [], []
        for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
            for pos, line in enumerate(text.split(b"\n")):
                key = line.strip(WHITE).lower()
                # A character has up to four bytes.
                if len(key) >= MIN_CHARS and (len(key) >= 4 * MIN_CHARS or len(key.decode()) >= MIN_CHARS):
                    rows.append(row)
                    positions.append(pos)
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc").take(at), batch.column("mark").take(at), pa.array(positions, pa.int32())], names=["h1", "h2", "doc", "mark", "pos"])


def later_lines(batches):
    """Of rows sorted by hash, document and position: those whose document isn't the first of their hash.

    The first hash of a range may have begun in the range before. Its rows
    are returned ``open``, and so is the first row of the range's last hash,
    which may go on in the next range.
    """
    run = None  # hash and first document of the run that the last batch ended in
    head, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(c).to_numpy() for c in ("h1", "h2", "doc"))
        new = np.ones(len(h1), dtype=bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        if run and (h1[0], h2[0]) == run[:2]:
            new[0] = False
        which = np.cumsum(new) - 1
        firsts = doc[new]
        if not new[0]:
            which, firsts = which + 1, np.concatenate([[run[2]], firsts])
        first_doc = firsts[which]
        if head is None:
            head = (h1[0], h2[0])
        is_open = (h1 == head[0]) & (h2 == head[1])
        out = is_open | (doc != first_doc)
        picked = batch.filter(pa.array(out))
        yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(first_doc[out]), pa.array(is_open[out])], names=[*picked.schema.names, "first_doc", "open"])
        run = (h1[-1], h2[-1], first_doc[-1])
        last = batch.slice(batch.num_rows - 1)
    if run and head != run[:2]:
        yield pa.RecordBatch.from_arrays([*last.columns[:2], pa.array([run[2]]), *last.columns[3:], pa.array([run[2]]), pa.array([True])], names=[*last.schema.names, "first_doc", "open"])


def bitmap(keep: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes())


def kept_lines(keep: bytes | None, n_lines: int) -> np.ndarray:
    """Which of ``n_lines`` a bitmap keeps; lines after its end stay."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[:n_lines] if keep else np.zeros(0, np.uint8)
    return np.concatenate([bits, np.ones(n_lines - len(bits), np.uint8)]).astype(bool)


def kept_text(text: str, keep: bytes) -> str:
    """The lines of ``text`` that a bitmap keeps, joined by line breaks."""
    lines = text.split("\n")
    return "\n".join(line for line, stays in zip(lines, kept_lines(keep, len(lines)).tolist(), strict=True) if stays)


def bitmaps(dropped: pa.Array) -> pa.Array:
    """For each list of dropped positions, the bitmap of what stays, which ends after a whole byte."""
    out = []
    for positions in dropped:
        positions = np.asarray(positions.as_py(), np.int64)
        keep = np.ones((int(positions.max()) // 8 + 1) * 8, bool)
        keep[positions] = False
        out.append(bitmap(keep))
    return pa.array(out, pa.binary())


def dropped_lines(docs: DataFrame) -> DataFrame:
    """(doc, mark, keep): the bitmap of the lines that each document keeps; only documents that lose any."""
    lines = keyed(docs).mapInArrow(line_hashes, LINE)
    order = ["h1", "h2", "doc", "pos"]
    found = saved(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(later_lines, FOUND))
    # At most two hashes per range are open, so the first documents of those are few.
    first = found.where("open").groupBy("h1", "h2").agg(F.min("first_doc").alias("least"))
    still = found.where("open").drop("first_doc").join(small(first), ["h1", "h2"]).where("doc != least")
    columns = ["doc", "mark", "pos"]
    lost = found.where("not open").select(columns).unionByName(still.select(columns)).groupBy("doc", "mark").agg(F.collect_set("pos").alias("dropped"))
    return lost.select("doc", "mark", F.arrow_udf(bitmaps, "binary")("dropped").alias("keep"))


LEFT = "text string, n_lines long, n_dropped long, keep binary, kept_sha256 string"


def without_lines(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    """What is left of each text of the lines that its bitmap keeps (null: all)."""
    out = {"text": [], "n_lines": [], "n_dropped": [], "keep": [], "kept_sha256": []}
    for text, keep in zip(texts, keeps, strict=True):
        text, keep = text.as_py(), keep.as_py()
        n = text.count("\n") + 1
        stays = kept_lines(keep, n)
        kept = kept_text(text, keep) if keep else text
        for name, value in zip(out, (kept, n, n - int(stays.sum()), bitmap(stays), hashlib.sha256(kept.encode()).hexdigest()), strict=True):
            out[name].append(value)
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    return pa.StructArray.from_arrays([pa.array(v, kind) for v, kind in zip(out.values(), kinds, strict=True)], names=list(out))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by what is left of it, and n_lines, n_dropped, keep (bitmap) and kept_sha256.

    Lines are equal when they agree after stripping ASCII white space and
    lower-casing A to Z. Those of at least ten characters that two or more
    documents have stay only in the document with the smallest id (a missing
    id is smaller than any); a document repeated row for row counts once.
    Null and empty texts have one empty line. Existing columns with the names
    of the new ones are replaced.
    """
    new = ("text", "n_lines", "n_dropped", "keep", "kept_sha256")
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in new]).alias("row"), *with_keys())
    both = rows.join(dropped_lines(docs).hint("shuffle_hash"), ["doc", "mark"], "left")
    return both.select("row", F.arrow_udf(without_lines, LEFT).asNondeterministic()("text", "keep").alias("left")).select("row.*", "left.*")
