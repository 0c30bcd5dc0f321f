"""Exact top-k search by inner product with MaxScore.

Components of a vector are the terms, and a component's column over a shard of candidates is its posting
list. Columns are shifted so that every term adds zero or more to the score of a candidate. For a query
the terms are split by what they can add at most: the non-essential ones together can't lift a candidate over the k-th
best score so far. Essential postings are traversed for all candidates of a shard; the other terms are probed only for those
that are still competitive. Each shard returns its k best, and the shards are merged.

Defined cases: vectors that are null, empty, or hold a null or non-finite component take no part, neither as query nor as
candidate. Components beyond the range of a long count as its ends, and inner products beyond it aren't defined. Vectors of different lengths never match. Repeated ids are separate candidates; a query
skips all rows of its own id. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidates in a shard, queries in a block, and candidates scored between two looks at the k-th best.
SHARD, QUERIES, STEP = 8192, 2048, 2048
# Queries of a block that walk through a shard together.
TOGETHER = 64
# Terms probed at a time, and the share of competitive candidates below which they are probed singly.
PROBED, SPARSE = 16, 0.01


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, in doubles; null for vectors that take no part."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(vector) > 0), F.transform(doubles, lambda x: F.floor(x * scale)))


def _exact_type(largest: int) -> type:
    """The fastest type in which sums of products up to ``largest`` are exact."""
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def best_of_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the ``k`` best candidates of a shard for each query."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    low, high = vectors.min(0), vectors.max(0)
    largest = int(np.abs(queries).max()) * int(np.abs(vectors).max()) * 2 * queries.shape[1]
    vectors = vectors.astype(_exact_type(largest))
    parts = [
        _walk(query_ids[at : at + TOGETHER], queries[at : at + TOGETHER], ids, vectors, low, high, k)
        for at in range(0, len(query_ids), TOGETHER)
    ]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _walk(query_ids, queries, ids, vectors, low, high, k):
    """MaxScore for a few queries at once over candidates in ascending order of their ids.

    A term adds query * x less the least that this can be, so it adds zero or more.
    """
    kind, (n, width) = vectors.dtype.type, queries.shape
    most = np.abs(queries) * (high - low)
    order = np.argsort(-most.sum(0), kind="stable")  # one order of terms for these queries, so that only probed columns are multiplied
    most, queries, vectors = most[:, order], queries[:, order], vectors[:, order]
    least_each, factors = np.minimum(queries * low[order], queries * high[order]), queries.astype(kind)
    # What the terms from each place on can add together; none after the last.
    rest = np.concatenate((np.cumsum(most[:, ::-1], 1)[:, ::-1], np.zeros((n, 1), np.int64)), 1)
    least = np.full(n, -1, np.int64)  # the k-th best score so far
    best = [np.zeros(0, np.int64)] * 3  # row of the query, candidate, score
    for at in range(0, len(ids), STEP):
        own, block = ids[at : at + STEP], vectors[at : at + STEP]
        sums, done = np.zeros((n, len(own)), kind), 0
        upto = int((rest[:, :width] > least[:, None]).sum(1).max())  # without these terms nothing beats a k-th best
        alive = own != query_ids[:, None]
        while True:  # essential terms for all, then the others in turn while many are competitive
            probed = slice(done, upto)
            sums += factors[:, probed] @ block[:, probed].T - least_each[:, probed].sum(1).astype(kind)[:, None]
            done = upto
            alive &= sums > (least - rest[:, done])[:, None]
            if done == width or alive.mean() < SPARSE:
                break
            upto = min(done + PROBED, width)
        row, column = np.nonzero(alive)
        scores = sums[row, column].astype(np.int64)
        if done < width:  # few are left: probe those alone
            scores += np.einsum("ij,ij->i", factors[row, done:], block[column, done:]).astype(np.int64)
            scores -= least_each[:, done:].sum(1)[row]
            alive = scores > least[row]
            row, column, scores = row[alive], column[alive], scores[alive]
        if len(row) > 4 * n * k:  # keep what can be among the k best of this step
            table = np.full((n, len(own)), -1, np.int64)
            table[row, column] = scores
            kept = scores >= np.partition(table, -k, 1)[row, -k] if len(own) > k else slice(None)
            row, column, scores = row[kept], column[kept], scores[kept]
        row, found, scores = (np.concatenate(pair) for pair in zip(best, (row, own[column], scores)))
        sort = np.lexsort((found, -scores, row))
        row, found, scores = row[sort], found[sort], scores[sort]
        starts = np.searchsorted(row, np.arange(n + 1))
        kept = np.arange(len(row)) - starts[row] < k
        full = np.flatnonzero(np.diff(starts) >= k)
        least[full] = scores[starts[full] + k - 1]
        best = [row[kept], found[kept], scores[kept]]
    return query_ids[best[0]], best[1], best[2] + least_each.sum(1)[best[0]]


def top_k(
    rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, scale: int = 64
) -> DataFrame:
    """``(query_id, rank, key, score)``: for each row that ``is_query`` marks, the ``k`` other rows of
    highest inner product after quantising each component to floor(``scale`` * x).

    Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is
    one group, so no task holds all queries or all candidates.
    """
    usable = rows.select(F.col(key).cast("long").alias("id"), is_query.alias("query"), quantised(F.col(vector), scale).alias("v"))
    usable = usable.where(F.col("v").isNotNull() & F.col("id").isNotNull())
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("query")).first()
    shards, blocks = max(1, math.ceil(total / SHARD)), max(1, math.ceil(asked / QUERIES))
    dealt = usable.withColumn("deal", F.xxhash64("id", "v"))
    own_shard, own_block = F.pmod("deal", F.lit(shards)), F.pmod(F.xxhash64("deal"), F.lit(blocks))
    candidates = dealt.select(own_shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("asks"), "id", "v")
    queries = dealt.where("query").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), own_block.alias("block"), F.lit(True).alias("asks"), "id", "v")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        sizes = group["v"].map(len)
        for size in sizes.unique():
            same = group[sizes == size]
            asks = same["asks"].to_numpy(bool)
            ids, vectors = same["id"].to_numpy(np.int64), np.stack(same["v"].to_list()).astype(np.int64)
            if asks.any() and not asks.all():
                found = best_of_shard(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
                out.append(pd.DataFrame(dict(zip(("query_id", "id", "score"), found))))
        return pd.concat(out) if out else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "id", "score")})

    best = candidates.unionByName(queries).groupBy("shard", "block").applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    merged = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", F.col("id").alias(key), "score")
