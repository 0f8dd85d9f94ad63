"""Token files for training: flat unsigned integers with 64-bit document offsets.

A corpus is written as shards in ascending document order. Shard ``k`` has

* ``<name>.ids``: the token ids of its documents one after another,
  little-endian ``uint16`` if the vocabulary allows it, else ``uint32``;
* ``<name>.docs``: little-endian ``int64`` pairs (document id, its first token
  counted from the start of the shard), closed by a pair with the shard's length.

Both are read by memory-mapping. A shard's first token in the whole corpus is
the sum of the lengths before it, so a shard never waits for another.
"""

from __future__ import annotations

import os
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .documents import NO_ID, plain_id
from .token_ids import encoded

SHARD = "shard int, name string, n_docs long, n_tokens long"
DOCUMENT = "doc long, start long, n_tokens long, ids_crc32 long"


class Corpus(NamedTuple):
    """A written corpus: its folder, and one row (shard, name, n_docs, n_tokens, base) per shard in order."""

    folder: str
    shards: list[tuple[int, str, int, int, int]]
    id_bytes: int


def local_path(folder: str) -> str:
    """The folder as a path to open and map; it must be a file system that every machine mounts."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped, so they need a mounted folder, not {folder}")
    return url.path


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_bytes: int = 2) -> Corpus:
    """Encode (doc_id, text) rows and write them in ascending doc_id order, rows without an id first.

    Every attempt of a task writes files of its own name, and only those of
    the attempt that succeeded are listed in the result; retried or
    speculative tasks therefore never mix. A null text is an empty document.
    """
    path, kind = local_path(folder), f"<u{id_bytes}"
    os.makedirs(path, exist_ok=True)

    def write(batches):
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        n_docs = n_tokens = 0
        # A new machine may see the shared folder only after it looks for it.
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/{name}.ids", "wb") as ids_file, open(f"{path}/{name}.docs", "wb") as docs_file:
            for batch in batches:
                doc_ids = batch.column("doc").to_numpy(zero_copy_only=False)
                for first, ids, bounds in encoded(batch.column("text"), vocabulary, end_id):
                    if len(ids) and int(ids.max()) >= 1 << (8 * id_bytes):
                        raise ValueError(f"an id doesn't fit {id_bytes} bytes")
                    ids.astype(kind).tofile(ids_file)
                    rows = np.column_stack([doc_ids[first : first + len(bounds) - 1], n_tokens + bounds[:-1]])
                    rows.astype("<i8").tofile(docs_file)
                    n_docs, n_tokens = n_docs + len(rows), n_tokens + len(ids)
            np.array([0, n_tokens], dtype="<i8").tofile(docs_file)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}, schema=pa.schema([("shard", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc", "text")
    # One row per partition comes to the driver.
    written = sorted(tuple(r) for r in ordered.mapInArrow(write, SHARD).collect())
    bases = np.concatenate([[0], np.cumsum([w[3] for w in written], dtype=np.int64)]).tolist()
    return Corpus(folder, [(*w, base) for w, base in zip(written, bases, strict=False)], id_bytes)


def read_tokens(spark, corpus: Corpus) -> DataFrame:
    """What the files hold, one row per document: doc_id, start in the whole corpus, n_tokens and a checksum of its ids.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    path, kind = local_path(corpus.folder), f"<u{corpus.id_bytes}"

    def read(batches):
        for batch in batches:
            for name, base in zip(batch.column("name").to_pylist(), batch.column("base").to_pylist(), strict=True):
                index = np.memmap(f"{path}/{name}.docs", dtype="<i8", mode="r").reshape(-1, 2)
                if len(index) < 2:
                    continue
                ids = np.memmap(f"{path}/{name}.ids", dtype=kind, mode="r")
                for at in range(0, len(index) - 1, 10_000):
                    part = np.array(index[at : at + 10_001])
                    starts = part[:, 1].tolist()
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, starts[1:], strict=False)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[:-1, 0]), pa.array(part[:-1, 1] + base), pa.array(np.diff(part[:, 1])), pa.array(sums, pa.int64())],
                        names=["doc", "start", "n_tokens", "ids_crc32"],
                    )

    shards = spark.createDataFrame(corpus.shards or [(0, "", 0, 0, 0)], f"{SHARD}, base long").where("name != ''")
    found = shards.repartition(max(1, len(corpus.shards)), "shard").mapInArrow(read, DOCUMENT)
    return found.select(plain_id().alias("doc_id"), "start", "n_tokens", "ids_crc32")
