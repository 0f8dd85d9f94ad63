"""Exact top-k search by tiled matrix products.

Queries and candidates are split by hash into blocks of bounded size. Each
pair of blocks is one tile: a single matrix product, from which only the best
few candidates per query leave the task. Those short lists are merged in a
tree, so no step sees more than a fixed number of entries per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per block; a tile holds one block of queries and one of candidates.
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 8_192
#: Lists merged at a time.
FAN_IN = 16
#: Query rows multiplied at a time within a tile.
STRIPE = 256


def quantised(embedding: Column, scale: int = 64) -> Column:
    """Components as floor(scale * x); null if the vector is null or any component is null, infinite or NaN."""
    number = F.transform(embedding, lambda x: x.cast("double"))
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(number, lambda x: F.floor(x * scale)))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column as rows of equal width; missing components are 0."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def best_of_tile(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        # Smaller ids first, so that a stable order breaks ties by id.
        candidates = candidates.sort_by("vec_id")
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            part = candidates.column("part")[0].as_py()
            lists = [t.column("vector").combine_chunks() for t in (queries, candidates)]
            width = max(int(x.value_lengths().to_numpy(zero_copy_only=False).max()) for x in lists)
            left, right = (matrix(x, width) for x in lists)
            own, ids = (t.column("vec_id").to_numpy() for t in (queries, candidates))
            keep = min(k + 1, len(ids))  # one more, as the query may find itself
            for at in range(0, len(left), STRIPE):
                scores = left[at : at + STRIPE] @ right.T
                scores[own[at : at + STRIPE, None] == ids[None, :]] = -np.inf
                # Everything above the k-th best score, then ties by id up to k.
                edge = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
                row, col = np.nonzero(scores >= edge[:, None])
                value = scores[row, col]
                order = np.lexsort((col, -value, row))
                row, col, value = row[order], col[order], value[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                fine = (rank < k) & np.isfinite(value)
                found["query_id"].append(own[at + row[fine]])
                found["vec_id"].append(ids[col[fine]])
                found["score"].append(value[fine].astype(np.int64))
        else:
            part = 0
        joined = {name: np.concatenate(x) if x else np.zeros(0, np.int64) for name, x in found.items()}
        return pa.table({**joined, "part": np.full(len(joined["score"]), part, np.int64)})

    return search


def top_k(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors of every query: query_id, rank (from 1), vec_id, score.

    ``queries`` says which rows of ``vectors`` are queries. Scores are inner
    products of quantised vectors; ties go to the smaller id. Rows without an
    id, and vectors that are null or hold null or non-finite components, take
    no part; repeated rows count once, and a shorter vector is padded with 0.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantised(F.col(vector_col)).alias("vector"), queries.alias("is_query"))
    rows = rows.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id", "vector"])
    size = rows.agg(F.count("*").alias("n"), F.count(F.when(F.col("is_query"), 1)).alias("q")).first()
    n_query, n_part = max(1, math.ceil(size["q"] / QUERY_BLOCK)), max(1, math.ceil(size["n"] / CANDIDATE_BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = rows.where("is_query").select("vec_id", "vector", block(n_query).alias("band"), each(n_part).alias("part"))
    # Columns of its own: a cogroup of a table with itself mixes up shared ones.
    right = rows.select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), block(n_part).alias("part"), each(n_query).alias("band"))
    lists = (
        left.groupBy("band", "part")
        .cogroup(right.groupBy("band", "part"))
        .applyInArrow(best_of_tile(k), "query_id long, vec_id long, score long, part long")
    )
    while True:
        n_part = math.ceil(n_part / FAN_IN)
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if n_part == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
