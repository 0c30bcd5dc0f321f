"""Toxic passages by maximum-scoring segment search.

Every word has a log-odds weight between toxic and other documents, shrunk by a Dirichlet prior
(see ``train_toxicity``); words without a clear leaning cost a little. One linear scan over a text
finds all maximal segments of positive total weight. In clean text the best of n segments
follows an extreme-value distribution, which turns the weight of a segment into nats of evidence beyond
chance; a logistic curve fitted on labelled documents turns their sum into a score.

Defined cases: null and empty texts have no passage and get the score of a text without
evidence. Without labels of both kinds every score is 0. Equal texts get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from lakeforge.llm.texts import bounded_sample, hash_share, map_texts

WORD = re.compile(r"[^\W\d_]+")
PASSAGE = StructType([
    StructField("start", LongType()), StructField("end", LongType()), StructField("evidence", DoubleType()),
])


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as (first hit, last hit, total weight).

    ``hits`` holds (position, weight) of the items of positive weight, in order; all others
    weigh ``-drift``. Each candidate keeps a link to the nearest one before it that starts lower, so the
    work is linear in the number of hits.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, link
    gained = 0.0
    for i, (position, weight) in enumerate(hits):
        before = gained - drift * (position - i)
        gained += weight
        first, after = i, before + weight
        at = len(stack) - 1
        while True:
            while at >= 0 and stack[at][2] >= before:
                at = stack[at][4]
            if at < 0 or stack[at][3] >= after:
                break
            first, _, before, _, link = stack[at]
            del stack[at:]
            at = link
        stack.append((first, i, before, after, at))
    return [(first, last, after - before) for first, last, before, after, _ in stack]


@dataclass
class ToxicityModel:
    """Weights of the words that lean towards toxic texts, and how to read their totals."""

    weights: dict[str, float] = field(default_factory=dict)
    drift: float = 0.25
    #: Decay of the extreme-value distribution of segment weights in clean text.
    decay: float = 1.0
    #: Logistic curve: intercept and slope; None without labels of both kinds.
    curve: tuple[float, float] | None = None

    def passages(self, text: str | None) -> list[dict]:
        """Segments whose weight is beyond chance for the length of the text."""
        hits, spans, words = [], [], 0
        weights = self.weights
        lowered = (text or "").lower()
        if len(lowered) != len(text or ""):  # a few letters change length: keep offsets right
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for words, match in enumerate(WORD.finditer(lowered), 1):
            weight = weights.get(match.group())
            if weight is not None:
                hits.append((words - 1, weight))
                spans.append(match.span())
        chance = np.log(max(words, 1))
        found = []
        for first, last, weight in maximal_segments(hits, self.drift):
            evidence = self.decay * weight - chance
            if evidence > 0:
                found.append({"start": spans[first][0], "end": spans[last][1], "evidence": float(evidence)})
        return found

    def score(self, texts: list[str | None]) -> list[list]:
        passages = [self.passages(t) for t in texts]
        evidence = np.array([sum(p["evidence"] for p in found) for found in passages])
        score = np.zeros(len(texts))
        if self.curve:
            score = 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * np.log1p(evidence), -30, 30)))
        return [score.tolist(), (score >= 0.5).astype(int).tolist(), evidence.tolist(), passages]


def _count_words(batches):
    """Documents that hold each word, by label; summed per batch."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for word in set(WORD.findall((text.as_py() or "").lower())):
                counts.setdefault(word, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))],
            names=["word", "clean", "toxic"],
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    labels_per_class: int = 20_000,
    prior: float = 500.0,
    drift: float = 0.25,
) -> ToxicityModel:
    """Fit the weights and the curve on at most about ``labels_per_class`` labelled rows a class.

    The weight of a word is its log-odds between toxic and clean documents, smoothed by a Dirichlet
    prior (half a document a word, and ``prior`` spread as in both classes together), less two
    standard errors; words for which that isn't positive weigh ``-drift``. A quarter of the sample is held back to
    fit the curve, weighted to the true share of each class.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel()
    chosen = F.broadcast(bounded_sample(rows, "label", "key", F.lit(1), labels_per_class))
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    counted = hash_share(F.col("key"), 2) < 0.75
    words = sample.where(counted).select("label", "text").mapInArrow(_count_words, "word string, clean long, toxic long")
    words = words.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sums = words.agg(F.sum("clean"), F.sum("toxic")).first()
    if not all(sums):
        return ToxicityModel()
    clean, toxic = (float(x) for x in sums)
    share = F.lit(0.5) + F.lit(prior / (clean + toxic)) * (F.col("clean") + F.col("toxic"))
    ones, zeros = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(ones / (F.lit(toxic + prior) - ones)) - F.log(zeros / (F.lit(clean + prior) - zeros))
    weight = odds - 2 * F.sqrt(1 / ones + 1 / zeros)
    leaning = words.select("word", weight.alias("weight"), (zeros / F.lit(clean + prior)).alias("share"))
    kept = leaning.where(F.col("weight") > 0).toPandas()
    model = ToxicityModel(dict(zip(kept["word"], kept["weight"])), drift)
    model.decay = _decay(kept["weight"].to_numpy(float), kept["share"].to_numpy(float), drift)
    model.curve = (-30.0, 0.0)
    scored = score_toxicity(sample.where(~counted), model, keep=["label"]).select("label", "evidence").toPandas()
    counts = Counter(scored["label"])
    if len(counts) < 2:
        scored = score_toxicity(sample, model, keep=["label"]).select("label", "evidence").toPandas()
        counts = Counter(scored["label"])
    weights = scored["label"].map({k: totals[k] / counts[k] for k in counts}).to_numpy(float)
    model.curve = _logistic(np.log1p(scored["evidence"].to_numpy(float)), scored["label"].to_numpy(float), weights)
    return model


def _decay(weights: np.ndarray, shares: np.ndarray, drift: float) -> float:
    """The positive x at which exp(x * weight), averaged over the words of clean text, is 1."""
    if not len(weights):
        return 1.0
    low, high = 0.0, 50.0
    for _ in range(60):
        x = (low + high) / 2
        mean = (shares * np.exp(np.minimum(x * weights, 700))).sum() + (1 - shares.sum()) * np.exp(-x * drift)
        low, high = (x, high) if mean < 1 else (low, x)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, by Newton's method."""
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    weights = weights * len(x) / weights.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weights * (y - p)) - ridge * beta
        curve = (design * (weights * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5), ``evidence`` and
    ``passages``: start, end (in characters) and evidence of each significant passage.
    ``keep`` names the input columns to return."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [
        StructField("score", DoubleType()), StructField("predicted", IntegerType()),
        StructField("evidence", DoubleType()), StructField("passages", ArrayType(PASSAGE)),
    ]
    return map_texts(docs, text, lambda: shared.value.score, fields, keep)
