"""Exact Jaccard join of documents on word shingles, with R-trees over count vectors.

1. Each document's set of 5-word shingles is hashed. Any two sets that are similar enough share one of the
   first quarter of their shingles in a common order, so only those become keys. Rare shingles come first in
   that order, by counts over all documents, which keeps passages that many documents share out of the keys.
2. One document of each set stands for all its copies. Documents that share a key meet under the smallest id they share it with. Large groups are cut into
   slices, each with the smallest id.
3. Within a slice every document is a point: its shingles counted in hash groups. An R-tree of these points
   bounds how many shingles two documents can share by the sum of the smaller counts. Only documents with a
   partner in reach are read again, and the pairs in reach are verified on the sets themselves. Pairs
   already known to be connected are skipped.
4. After that, documents of a cut group that aren't connected with its smallest id are held
   against all other slices, so that no link is lost.

Defined cases: null, empty and blank texts have no shingle and link with nothing; a text of fewer than five
words has its whole sequence as one shingle. Equal texts always link. Rows with a null id are ignored, and
repeated ids count as one document with the links of all their texts. Other columns don't matter.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.shingles import shingles
from lakeforge.llm.texts import SLICE_ROWS
from lakeforge.operators.components import connected_components
from lakeforge.sources.workspace import new_run_folder

# Least and most bits of the hash groups whose counts are the coordinates of a document.
BITS = 6, 11
# Documents of one slice of a large group.
SLICE = 128
# Documents are counted for each of 2 ** (8 + 14) groups of shingles, in 2 ** 8 parts of a table.
PARTS, WITHIN = 8, 14
# Rows of ids that are sent whole to every task at most.
BROADCAST_ROWS = 500_000
SUMMARY = "id long, n long, print binary, value binary, part long"
# Points in a leaf, and children of an inner node, of the R-tree.
FANOUT = 8


class CountTree:
    """R-tree over count vectors, packed bottom-up in order of their totals."""

    def __init__(self, points: np.ndarray):
        self.order = np.argsort(points.sum(1), kind="stable")
        level = points[self.order]
        self.levels = [(level, level.sum(1))]
        while len(level) > FANOUT:
            starts = np.arange(0, len(level), FANOUT)
            level, least = np.maximum.reduceat(level, starts), np.minimum.reduceat(self.levels[-1][1], starts)
            self.levels.append((level, least))

    def candidates(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Points that can reach a Jaccard similarity of ``percent`` with ``point``."""
        at, size = np.arange(len(self.levels[-1][0])), int(point.sum())
        for depth in range(len(self.levels) - 1, -1, -1):
            highest, least = self.levels[depth]
            shared = np.minimum(highest[at], point).sum(1)
            # similarity = shared / (size + other - shared), and the other has at least `least`
            at = at[(100 + percent) * shared >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets of hashes have a Jaccard similarity of ``percent`` at least."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def count_vector(found: np.ndarray) -> np.ndarray:
    """Shingles of a set in each hash group, about four to eight a group."""
    bits = min(BITS[1], max(BITS[0], (len(found) // 8).bit_length()))
    return np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


def _stored_counts(counts: np.ndarray) -> bytes:
    """Counts in as few bytes a number as they need, after that number of bytes."""
    width = next(w for w in (1, 2, 4, 8) if counts.max() < 256**w)
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def _counts(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype(np.int64)


def pairs_in_reach(points: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that can reach a similarity of ``percent``, each once, at least one of them of side 1.

    Sets that are similar have vectors of the same length, or one twice as long as the other,
    whose neighbouring groups are then added up.
    """
    lengths = np.array([len(p) for p in points])
    for length in np.unique(lengths):
        own, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        members = np.concatenate((own, double))
        if len(members) > 1:
            tree = CountTree(np.stack([points[i].reshape(length, -1).sum(1) for i in members]))
            for at, i in enumerate(own):
                near = tree.candidates(points[i], percent)
                yield from ((int(i), int(j)) for j in members[near[(near < at) | (near >= len(own))]] if sides[i] or sides[j])


def links_within(slice_: tuple, rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Enough verified pairs of (id, side, text) to connect all that links of these rows connect."""
    sets = [shingles(text) for *_, text in rows]
    root, out = list(range(len(rows))), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in pairs_in_reach([count_vector(s) for s in sets], [side for _, side, _ in rows], percent):
        if find(i) != find(j) and similar(sets[i], sets[j], percent):
            out.append((rows[i][0], rows[j][0]))
            root[find(i)] = find(j)
    return out


def partners_within(slice_: tuple, rows: list[tuple], percent: int) -> list[tuple[int, int, int, int]]:
    """(leader, part, side, id) of the rows (id, side, count vector) with a partner in reach."""
    points = [_counts(stored) for *_, stored in rows]
    found = {i for pair in pairs_in_reach(points, [side for _, side, _ in rows], percent) for i in pair}
    return [(*slice_, rows[i][1], rows[i][0]) for i in sorted(found)]


def shingle_group(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - PARTS - WITHIN)).astype(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (id, text) the size, fingerprint and count vector of each set; then, with a ``part`` and no id, how many
    documents of this task hold a shingle of each group."""
    table = np.zeros(1 << (PARTS + WITHIN), np.uint32)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=SUMMARY.split()[::2])

    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            rows = []
            for id_, text in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                found = shingles(text)
                table[shingle_group(found)] += np.uint32(1)
                rows.append((id_, len(found), _fingerprint(found), _stored_counts(count_vector(found)), None))
            yield made(rows)
    yield made([(None, None, None, _stored_counts(part), k) for k, part in enumerate(table.reshape(1 << PARTS, -1)) if part.any()])


def shingle_ranks(docs: DataFrame, summaries: DataFrame | None = None) -> np.ndarray:
    """For each group of shingles a rank from 0 to 255 that rises with the number of documents, of all ``docs``, that
    hold one of them. Each task counts its own documents, unless their ``summaries`` are there already; only the ranks reach the driver."""

    def add(part: pa.Table) -> pa.Table:
        total = np.zeros(1 << WITHIN, np.int64)
        for stored in part["value"]:
            total += _counts(stored.as_py())
        ranks = np.minimum(255, 8 * np.log2(total + 1)).astype(np.uint8)
        return pa.table({"part": part["part"][:1], "ranks": pa.array([ranks.tobytes()], pa.binary())})

    summaries = summaries or docs.select(F.lit(None).cast("long"), "text").mapInArrow(_summaries, SUMMARY)
    counted = summaries.where(F.col("part").isNotNull()).select("part", "value")
    out = np.zeros((1 << PARTS, 1 << WITHIN), np.uint8)
    for part, ranks in counted.groupBy("part").applyInArrow(add, "part long, ranks binary").collect():
        out[part] = np.frombuffer(ranks, np.uint8)
    return out.ravel()


def _keys(ranks, percent: int):
    """Rows (key, id): the first shingles of each set, rare ones first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = ranks.value
        for batch in batches:
            keys, ids, seen = [], [], set()
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py())
                size = len(found) - -(-percent * len(found) // 100) + 1
                if not len(found) or (same := _fingerprint(found)) in seen:
                    continue  # within a batch, one of several equal sets stands for all
                seen.add(same)
                found = found[np.argsort(rank[shingle_group(found)], kind="stable")]
                keys.append(found[:size])
                ids.append(np.full(min(size, len(found)), id_, np.int64))
            if keys:
                columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "id"])

    return run


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (leader, id) from rows (key, id) in ascending order: the smallest id of each key with every other one, and
    with itself if there is another."""
    last = None
    for batch in batches:
        keys, ids = (c.to_numpy() for c in batch.columns)
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        first = ids[starts]
        if last and last[0] == keys[0]:
            first[0] = last[1]
        leader = np.repeat(first, np.diff(np.append(starts, len(keys))))
        last = keys[-1], leader[-1]
        others = leader != ids
        own = np.unique(leader[others])
        columns = np.concatenate((leader[others], own)), np.concatenate((ids[others], own))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["leader", "id"])


def _by_slice(groups: DataFrame, solve, percent: int, columns: list[str]) -> DataFrame:
    """``solve`` applied to the rows (id, side, value) of each slice (leader, part) of ``groups``,
    one slice in memory at a time."""

    def made(slice_: tuple, rows: list[tuple]) -> pa.RecordBatch:
        found = solve(slice_, rows, percent) if len(rows) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(len(columns))], names=columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                for leader, part, side, id_, value in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns)):
                    if (leader, part) != current:
                        yield made(current, rows)
                        current, rows = (leader, part), []
                    rows.append((id_, side, value))
        yield made(current, rows)

    rows = groups.select("leader", "part", "side", "id", "value")
    rows = rows.repartition("leader", "part").sortWithinPartitions("leader", "part")
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``(key, n_shingles, component_id)`` for each document: the size of its set, and the smallest id
    reachable over links, itself included. Two documents link when the Jaccard similarity of
    their sets is ``percent`` % or more. Ids must be integers.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    summaries = _stored(docs.mapInArrow(_summaries, SUMMARY), new_run_folder(docs.sparkSession, "summaries"), "sets")
    ranks = docs.sparkSession.sparkContext.broadcast(shingle_ranks(docs, summaries))
    keys = docs.mapInArrow(_keys(ranks, percent), "key long, id long")
    return groups_by_keys(docs, keys, percent, summaries).withColumnRenamed("id", key)


def _stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    rows.write.parquet(os.path.join(folder, name))
    # Files of ids are many times smaller than the ids in memory, so their size is no reason to broadcast them.
    return rows.sparkSession.read.parquet(os.path.join(folder, name)).hint("merge")


def groups_by_keys(docs: DataFrame, keys: DataFrame, percent: int, summaries: DataFrame | None = None) -> DataFrame:
    """``(id, n_shingles, component_id)`` for ``docs`` (id, text), with all links between
    documents that share one of ``keys`` (key, id), and between equal sets. ``summaries`` are those of ``docs``, if
    they are stored already."""
    folder = new_run_folder(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return _stored(rows, folder, name)

    summaries = summaries or stored(docs.select("id", "text").mapInArrow(_summaries, SUMMARY), "sets")
    prints = summaries.where(F.col("part").isNull()).select("id", "n", "print", "value")

    sets = prints.where(F.col("n") > 0).groupBy("print").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("copies"))
    equal = stored(prints.join(sets.where(F.col("copies") > 1), "print").select("a", F.col("id").alias("b")), "equal")

    # Sorted keys show the smallest id of each at once, so they needn't be joined with it.
    met = keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_leaders, "leader long, id long").distinct()
    one = met.join(equal.distinct(), F.col("id") == F.col("b"), "left").select("leader", F.coalesce("a", "id").alias("id"))
    met = stored(one.distinct(), "met")

    parts = met.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("parts"))
    cut = stored(met.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")), "cut")
    every = F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    groups = cut.select("leader", F.explode(every).alias("part"), F.lit(1).alias("side"), "id")

    def linked(groups: DataFrame, name: str) -> DataFrame:
        points = groups.join(prints.select("id", "value"), "id")
        near = stored(_by_slice(points, partners_within, percent, ["leader", "part", "side", "id"]), name + "-near")
        near = F.broadcast(near) if near.count() <= BROADCAST_ROWS else near
        texts = docs.withColumnRenamed("text", "value").join(near, "id")
        return stored(_by_slice(texts, links_within, percent, ["a", "b"]), name)

    links = linked(groups, "links")

    components = connected_components(links.unionByName(equal), "a", "b").checkpoint()

    apart = _apart(cut.where(F.col("parts") > 1), components)
    if not apart.isEmpty():
        more = linked(apart, "more")
        known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(more), "a", "b")
    sizes = prints.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return sizes.join(components, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _fingerprint(found: np.ndarray) -> bytes:
    """128 bits that identify a set of hashes."""
    from hashlib import blake2b

    return blake2b(found.tobytes(), digest_size=16).digest()


def _apart(cut: DataFrame, components: DataFrame) -> DataFrame:
    """For each cut group, the documents not yet connected with its smallest id, ``SLICE`` at a
    time, against each of its slices."""
    own = components.select("id", F.col("component").alias("own"))
    leaders = components.select(F.col("id").alias("leader"), F.col("component").alias("main"))
    rows = cut.join(own, "id", "left").join(leaders, "leader", "left")
    main, own_ = F.coalesce("main", "leader"), F.coalesce("own", "id")
    rest = rows.where(main != own_).select("leader", "id", "parts")
    blocks = rest.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("blocks"))
    rest = rest.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int"))
    ones = rest.select("leader", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("slice"), F.lit(1).alias("side"), "id")
    others = cut.join(blocks, "leader").select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("part").alias("slice"), F.lit(0).alias("side"), "id"
    )
    both = ones.unionByName(others).groupBy("leader", "block", "slice", "id").agg(F.max("side").alias("side"))
    return both.select("leader", (F.col("block") * (1 << 31) + F.col("slice")).alias("part"), "side", "id")
