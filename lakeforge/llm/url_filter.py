"""URL filtering by rules, and by trust that spreads over links between hosts.

Rules decide the pages they fit. For all other pages the host counts: hosts are nodes, and a page that
names another host of the corpus is an edge. Trust starts at hosts with allowed pages and follows the edges
(personalised PageRank); distrust starts at hosts with blocked pages and follows them
backwards, to those that lead there. A host is blocked when more distrust than trust reaches it.

Defined cases: a null url, or one without ``://``, has an empty host and path, fits no rule and is
allowed, as is a host that neither walk reaches. Null page texts have no links. Repeated pages count each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.joins import broadcast_if_small
from lakeforge.sources.workspace import shared_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_NAME = r"[A-Za-z0-9][A-Za-z0-9-]*+(?:\.[A-Za-z0-9-]++)++"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both are empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (like ``example.net/en/``) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """``(source, target, links)``: pages of one host that name another host of the corpus."""
    named = F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(HOST_NAME), F.lit(0)))
    found = pages.select(F.col(host).alias("source"), F.explode(named).alias("target"))
    found = found.groupBy("source", F.translate("target", UPPER, LOWER).alias("target")).agg(F.count(F.lit(1)).alias("links"))
    known = pages.select(F.col(host).alias("target")).distinct()
    return found.where(F.col("source") != F.col("target")).join(known, "target", "left_semi")


def spread(seeds: DataFrame, edges: DataFrame, damping: float = 0.7, change: float = 0.001) -> DataFrame:
    """Personalised PageRank of several walks at once: ``(walk, host, mass)``.

    ``seeds`` are (walk, host, mass) and ``edges`` (walk, host, target, share). The mass of the walks moves on until in four rounds it reaches no
    new host and less than ``change`` of it moves, so chains of links are followed to their ends.
    """
    start = seeds.select("walk", "host", (F.col("mass") * (1 - damping)).alias("mass"))
    now, reached = seeds, -1
    while True:
        before = now
        for _ in range(4):
            flow = now.join(edges, ["walk", "host"]).select(
                "walk", F.col("target").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass")
            )
            now = flow.unionByName(start).groupBy("walk", "host").agg(F.sum("mass").alias("mass"))
        now = now.checkpoint()
        both = now.withColumn("new", F.lit(1)).unionByName(before.select("walk", "host", (-F.col("mass")).alias("mass"), F.lit(0).alias("new")))
        moved = both.groupBy("walk", "host").agg(F.abs(F.sum("mass")).alias("moved"), F.max("new").alias("new"))
        hosts, moved = moved.agg(F.sum("new"), F.coalesce(F.sum("moved"), F.lit(0.0))).first()
        if hosts == reached and moved < change or not hosts:
            return now
        reached = hosts


def judge_urls(
    pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html", key: str = "page_id"
) -> DataFrame:
    """``(key, host, path, rule, verdict, trust, distrust)`` for every page; ``rules`` maps rules
    to ``allow`` or ``block``."""
    shared_root(pages.sparkSession)
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key).alias("key"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule).withColumn("ruled", ruled)

    links = host_links(judged, "host", "html").checkpoint()
    directed = [
        links.select(F.lit("allow").alias("walk"), F.col("source").alias("host"), "target", "links"),
        links.select(F.lit("block").alias("walk"), F.col("target").alias("host"), F.col("source").alias("target"), "links"),
    ]
    edges = reduce(DataFrame.unionByName, directed)
    out = edges.groupBy("walk", "host").agg(F.sum("links").alias("all"))
    edges = edges.join(out, ["walk", "host"]).select("walk", "host", "target", (F.col("links") / F.col("all")).alias("share"))
    counts = judged.where(F.col("ruled").isNotNull()).groupBy(F.col("ruled").alias("walk"), "host").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("walk").agg(F.sum("n").alias("total"))  # one row a verdict
    seeds = counts.join(F.broadcast(totals), "walk").select("walk", "host", (F.col("n") / F.col("total")).alias("mass"))

    mass = spread(seeds.checkpoint(), edges.checkpoint())
    trust, distrust = (F.sum(F.when(F.col("walk") == name, F.col("mass")).otherwise(0.0)) for name in ("allow", "block"))
    hosts = mass.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))
    final = judged.select("key", "host", "path", "rule", "ruled").join(broadcast_if_small(hosts), "host", "left")
    # Sums of doubles differ in their last digits from run to run; ties are allowed.
    found = F.when(F.col("distrust") > F.col("trust") * (1 + 1e-6), "block").otherwise("allow")
    return final.select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", found).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
