"""Finding and removing benchmark passages in training documents.

The windows of a benchmark are all runs of ``width`` consecutive words of an item; a shorter item is one window.
Hashes of all windows are broadcast, every window of every document is looked up, and each hit is verified word by word. Words are runs
of digits, letters and all characters beyond ASCII, with A-Z in lower case. Windows that overlap or touch form one span.

A benchmark with more windows than one broadcast should hold is cut into slices, and the documents are read once for each.

Defined cases: null texts, and texts without words, have no windows and no hits. Repeated documents each get the
same result; repeated items count once by their id, and a null item id is an empty name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.words import lower_ascii
from lakeforge.sources.workspace import shared_root

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Characters of windows and item ids in one broadcast.
BROADCAST_CHARS = 40_000_000


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def benchmark_windows(items: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """``(hash, size, window, items)``: each distinct window with the ids of the items that hold it."""
    found = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(lower_ascii(F.col(text))).alias("words"))
    found = found.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(width)))
    found = found.select("item", "size", "words", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at"))
    window = F.slice("words", F.col("at"), F.col("size"))
    found = found.select("item", "size", window.alias("window"), F.xxhash64(window).alias("hash"))
    return found.groupBy("hash", "size", "window").agg(F.collect_set("item").alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``(key, digest, start, end, items)`` of each place where a window occurs; ``windows`` is broadcast."""
    sized = docs.withColumn("size", F.explode(F.array(*map(F.lit, sizes))))
    placed = sized.where(F.size("words") >= F.col("size")).select(
        "*", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at")
    )
    here = F.slice("words", F.col("at"), F.col("size"))
    # The hash alone is the key of the join; coalesce keeps the comparison of words out of it.
    verified = F.coalesce(here == F.col("window"), F.lit(False))
    met = placed.join(F.broadcast(windows.select("hash", "window", "items")), (F.xxhash64(here) == F.col("hash")) & verified)
    return met.select("key", "digest", (F.col("at") - 1).alias("start"), (F.col("at") - 1 + F.col("size")).alias("end"), "items")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", width: int = 10,
) -> DataFrame:
    """``(key, digest, n_words, spans, items)`` for each row of ``docs``.

    ``spans`` are the hit words as ``(start, end)``, counted from 0 with the end left out, and ``items`` the ids, as strings in order,
    of all items that have a window there. ``digest`` is a hash of the text; with the key it names a row or its exact copies.
    """
    shared_root(docs.sparkSession)
    windows = benchmark_windows(benchmark, item, item_text, width).checkpoint()
    size = F.aggregate("window", F.lit(0), lambda n, w: n + F.length(w)) + F.aggregate("items", F.lit(0), lambda n, w: n + F.length(w) + 8)
    measured = windows.groupBy("size").agg(F.sum(size.cast("long")).alias("chars")).collect()  # one row a size, so ``width`` at most
    slices = 1 + sum(r.chars for r in measured) // BROADCAST_CHARS
    text_ = F.col(text)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text_).alias("digest"), text_.alias("text"))
    parsed = rows.select("key", "digest", words(lower_ascii(F.col("text"))).alias("words"))
    sizes = sorted(r.size for r in measured) or [width]
    hits = reduce(DataFrame.unionByName, [
        _hits(parsed, windows.where(F.pmod(F.col("hash"), F.lit(slices)) == k), sizes) for k in range(slices)
    ])
    by_place = Window.partitionBy("key", "digest").orderBy("start", "end")
    before = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before >= F.col("start"), 0).otherwise(1)
    spans = hits.withColumn("opens", opens).withColumn("span", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("key", "digest", "span").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("place"), F.collect_set("items").alias("items")
    )
    leaks = spans.groupBy("key", "digest").agg(
        F.array_sort(F.collect_list("place")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"),
    )
    counted = rows.select("key", "digest", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = counted["key"].eqNullSafe(leaks["key"]) & (counted["digest"] == leaks["digest"])
    return counted.join(leaks, same, "left").select(
        counted["key"].alias(key), counted["digest"], "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def span_words(spans: Column) -> Column:
    """How many words lie in spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and the characters that follow each of them."""
    gaps, own = F.split(text, WORD), words(text)
    pieces = F.zip_with(own, F.slice(gaps, F.lit(2), F.size(own)), lambda w, gap: F.concat(w, gap))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(own)))
    kept = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice(pieces, a + 1, b - a), ""))
    return F.concat(gaps[0], F.array_join(kept, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, drop_from: float = 0.5, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Documents of whose words at least the share ``drop_from`` is hit are left out; from the others the spans are cut. ``options``
    are those of ``find_leaks``.
    """
    leaks = find_leaks(docs, benchmark, key, text, **options).where(F.size("spans") > 0)
    found = leaks.select(F.col(key).alias("key"), "digest", "n_words", "spans").dropDuplicates(["key", "digest"])
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(text)).alias("own"))
    met = rows.join(found, F.col(f"row.`{key}`").eqNullSafe(F.col("key")) & (F.col("own") == F.col("digest")), "left")
    kept = met.where(F.col("spans").isNull() | (span_words(F.col("spans")) < drop_from * F.col("n_words")))
    old = F.col(f"row.`{text}`")
    new = F.when(F.col("spans").isNull(), old).otherwise(without_spans(old, F.col("spans")))
    return kept.select(*(new.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
