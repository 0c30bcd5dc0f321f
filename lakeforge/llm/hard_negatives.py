"""Mining of hard negatives with R-trees packed by sort-tile-recursion (STR).

An anchor's positives are the rows of its label with the highest inner products. A hard negative of an anchor and a positive
has another label and scores a little less than the positive does, within a window in percent of that score.

Rows are dealt into shards, and each shard is packed into an R-tree. The bounding box of a node gives, coordinate by coordinate, the
interval in which its inner products with a query lie. Each query keeps a queue of boxes and opens the one of highest upper
bound first. Boxes outside the score window, boxes without a fitting label, and boxes strictly below the k-th best score stay closed.

Defined cases: rows with a null id or label, and vectors that are null, empty or hold a null or non-finite component, take
no part. Of several rows with one id the smallest by label and vector counts. Vectors of different lengths never match. Ties go to the
smaller id. Components and scores beyond the range of a long count as its ends.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.top_k import quantised
from lakeforge.sources.workspace import shared_root

# Rows in a shard, queries in a block, rows in a leaf, and boxes in an inner node.
SHARD, QUERIES, LEAF, FAN = 8192, 2048, 256, 8
LARGEST = np.iinfo(np.int64).max


def _tiles(rows: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    """``rows`` in pages of a leaf each: sorted and cut into slabs by one column after the other."""
    pages = math.ceil(len(rows) / LEAF)
    if pages == 1 or not columns:
        return [rows]
    slab = math.ceil(pages / math.ceil(pages ** (1 / len(columns)))) * LEAF
    rows = rows[np.argsort(columns[0][rows], kind="stable")]
    return [page for at in range(0, len(rows), slab) for page in _tiles(rows[at : at + slab], columns[1:])]


class BoxTree:
    """R-tree over the vectors of a shard; the label is tiled first, so most leaves hold few labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        spread = np.argsort(-vectors.astype(float).var(0), kind="stable")
        pages = [p[np.argsort(ids[p])] for p in _tiles(np.arange(len(ids)), [labels, *vectors.T[spread]])]
        self.leaves = [(ids[p], labels[p], vectors[p]) for p in pages]
        nodes = [(v.min(0), v.max(0), own.min(), own.max(), ()) for _, own, v in self.leaves]
        level = range(len(nodes))
        while len(level) > 1:
            for at in range(0, len(level), FAN):
                children = level[at : at + FAN]
                low, high, first, last, _ = zip(*(nodes[c] for c in children))
                nodes.append((np.min(low, 0), np.max(high, 0), min(first), max(last), children))
            level = range(level.stop, len(nodes))
        low, high, first, last, self.children = zip(*nodes)
        self.low, self.high, self.first, self.last = map(np.array, (low, high, first, last))

    def search(self, own: np.ndarray, label: np.ndarray, query: np.ndarray, floor: np.ndarray, ceiling: np.ndarray, k: int, same: bool):
        """Scores and ids of the ``k`` best rows for each query, of its label or (not ``same``) of all others, that score from
        ``floor`` to ``ceiling``; places left over have a score of minus infinity."""
        kind, each = query.dtype, np.arange(len(query))
        scores, found = np.full((len(query), k), -np.inf, kind), np.full((len(query), k), LARGEST)
        queue = np.full((len(query), len(self.children)), -np.inf, kind)  # upper bounds of the boxes not yet opened
        queue[:, -1] = np.inf
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        while True:
            head = queue.argmax(1)
            bound = queue[each, head]
            going = (bound > -np.inf) & (bound >= scores[:, -1])
            if not going.any():
                return scores, found
            for node in np.unique(head[going]):
                rows = np.flatnonzero(going & (head == node))
                queue[rows, node] = -np.inf
                if children := self.children[node]:
                    c = slice(children.start, children.stop)
                    most = up[rows] @ self.high[c].T + down[rows] @ self.low[c].T
                    least = up[rows] @ self.low[c].T + down[rows] @ self.high[c].T
                    asked = label[rows, None]
                    fits = (self.first[c] <= asked) & (asked <= self.last[c]) if same else (self.first[c] != asked) | (self.last[c] != asked)
                    fits &= (most >= floor[rows, None]) & (least <= ceiling[rows, None])
                    queue[rows, c] = np.where(fits, most, -np.inf)
                    continue
                ids, labels, vectors = self.leaves[node]
                got = query[rows] @ vectors.T
                fits = ((labels == label[rows, None]) == same) & (ids != own[rows, None])
                got = np.where(fits & (got >= floor[rows, None]) & (got <= ceiling[rows, None]), got, -np.inf)
                top = got.max(1)
                better = (top > -np.inf) & (top >= scores[rows, -1])
                rows, got = rows[better], got[better]
                got = np.concatenate((scores[rows], got), 1)
                names = np.concatenate((found[rows], np.broadcast_to(ids, (len(rows), len(ids)))), 1)
                for place in range(k):
                    top = got.max(1)
                    at = np.where(got == top[:, None], names, LARGEST).argmin(1)
                    scores[rows, place], found[rows, place] = top, names[np.arange(len(rows)), at]
                    got[np.arange(len(rows)), at] = -np.inf


def _search_group(group: pd.DataFrame, k: int, same: bool, window: tuple[int, int] | None) -> pd.DataFrame:
    """The best rows of one shard for the queries of one block."""
    out = []
    labels = np.unique(group["label"].to_numpy(), return_inverse=True)[1]
    sizes, asks, ids = group["v"].map(len).to_numpy(), group["asks"].to_numpy(bool), group["id"].to_numpy(np.int64)
    for size in np.unique(sizes):
        q, r = np.flatnonzero(asks & (sizes == size)), np.flatnonzero(~asks & (sizes == size))
        if not len(q) or not len(r):
            continue
        query, vectors = (np.stack(group["v"].iloc[x].to_list()).astype(np.int64) for x in (q, r))
        largest = max(map(int, (query.max(), -int(query.min())))) * max(map(int, (vectors.max(), -int(vectors.min())))) * int(size)
        # The fastest type in which all sums are exact; objects are Python's own whole numbers.
        kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else object
        given = group["given"].to_numpy(np.int64)[q].astype(object if kind is object else np.int64)
        floor, ceiling = np.full(len(q), -np.inf, kind), np.full(len(q), np.inf, kind)
        if window:
            floor, ceiling = (-(-window[0] * given // 100)).astype(kind), (window[1] * given // 100).astype(kind)
        tree = BoxTree(ids[r], labels[r], vectors.astype(kind))
        scores, found = tree.search(ids[q], labels[q], query.astype(kind), floor, ceiling, k, same)
        row, place = np.nonzero(scores > -np.inf)
        score = np.array([max(-LARGEST - 1, min(LARGEST, int(s))) for s in scores[row, place]], np.int64)
        out.append(pd.DataFrame({
            "anchor": ids[q][row], "positive": group["positive"].to_numpy(np.int64)[q][row],
            "given": group["given"].to_numpy(np.int64)[q][row], "id": found[row, place], "score": score,
        }))
    return pd.concat(out) if out else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor", "positive", "given", "id", "score")})


def _best(queries: DataFrame, rows: DataFrame, k: int, same: bool, window: tuple[int, int] | None = None) -> DataFrame:
    """``(anchor, positive, given, id, score, rank)``: the ``k`` best rows for each query.

    Each block of queries meets each shard of rows in a group of its own, whose size is bounded.
    """
    shards, blocks = (max(1, math.ceil(x.count() / size)) for x, size in ((rows, SHARD), (queries, QUERIES)))
    dealt = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.select(everywhere(shards).alias("shard"), dealt(blocks, "id", "positive").alias("block"), F.lit(True).alias("asks"), "id", "label", "v", "positive", "given")
    asked = rows.select(
        dealt(shards, "id").alias("shard"), everywhere(blocks).alias("block"), F.lit(False).alias("asks"), "id", "label", "v",
        F.col("id").alias("positive"), F.lit(0).cast("long").alias("given"),
    )
    found = asking.unionByName(asked).groupBy("shard", "block").applyInPandas(
        lambda group: _search_group(group, k, same, window), "anchor long, positive long, given long, id long, score long"
    )
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    For each row that ``is_anchor`` marks and each of its ``positives`` best rows of the same label: the ``negatives`` best rows of
    other labels whose score is from ``window[0]`` to ``window[1]`` percent of the positive's. Components count as
    floor(``scale`` * x), so scores are whole numbers.
    """
    shared_root(rows.sparkSession)
    usable = rows.select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label).alias("label"), quantised(F.col(vector), scale).alias("v"), is_anchor.alias("asks")).alias("row")
    ).where("id is not null and row.label is not null and row.v is not null")
    usable = usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint()
    anchors = usable.where("asks").select("id", "label", "v")
    near = _best(anchors.select("*", F.col("id").alias("positive"), F.lit(0).cast("long").alias("given")), usable, positives, same=True)
    pairs = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("given")).checkpoint()
    # A window of a negative score is empty.
    asking = pairs.where("given >= 0").join(anchors, F.col("anchor") == F.col("id")).select("id", "label", "v", "positive", "given")
    found = _best(asking, usable, negatives, same=False, window=window)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("given").alias("positive_score"), F.col("score").alias("negative_score"),
    )
