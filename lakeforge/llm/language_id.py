"""Language identification with one interpolated Kneser-Ney character model per language.

Texts are lower-cased, every run of other characters than letters becomes one space, and the
language whose model needs the fewest nats per character wins. The n-grams of all languages lie in
sorted arrays of 64-bit hashes, one per order; beside each hash stands the log-probability
under every language, with back-off already applied, so that one binary search scores a
character in all languages.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and is rejected; so
is every text when there is nothing to learn from. Equal texts get equal results.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from lakeforge.llm.texts import bounded_sample, hash_share, map_texts

UNDETERMINED = "und"
ORDER = 4
SPACE = 32
# Characters that a text may hold, for the uniform distribution below the unigrams.
ALPHABET = 100_000
# Weight of the last character of an n-gram, of the one before it, and so on.
POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(ORDER)], np.uint64)
# Characters scored together, and characters of one text read at a time.
BLOCK = 1 << 17

_folded: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    """Lower-case letter for every code point, a space for all that is no letter."""
    if not _folded:
        points = (chr(i) for i in range(0x110000))
        _folded.append(np.fromiter((ord(c.lower()[0]) if c.isalpha() else SPACE for c in points), np.uint32, 0x110000))
    return _folded[0]


def normalised_pieces(text: str):
    """The normalised text in pieces of at most ``BLOCK`` characters; each piece starts with the
    ``ORDER - 1`` characters before it (spaces at the start)."""
    fold = _fold_table()
    before = np.full(ORDER - 1, SPACE, np.uint32)
    for at in range(0, len(text) + 1, BLOCK):
        part = text[at : at + BLOCK] + (" " if at + BLOCK > len(text) else "")
        codes = fold[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        previous = np.concatenate((before[-1:], codes[:-1]))
        piece = np.concatenate((before, codes[(codes != SPACE) | (previous != SPACE)]))
        yield piece
        before = piece[-(ORDER - 1) :]


def gram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the n-gram that ends at each position; the first ``order - 1`` wrap around."""
    out = np.zeros(len(codes), np.uint64)
    for back in range(order):
        out += np.roll(codes, back) * POWERS[back]
    return out


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted hash in the sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def _row_hashes(grams: np.ndarray) -> np.ndarray:
    return (grams * POWERS[: grams.shape[1]][::-1]).sum(1, dtype=np.uint64)


class KneserNey:
    """Interpolated Kneser-Ney model of one language, from its n-grams of the highest order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = {}
        below = []
        for order in range(ORDER, 0, -1):
            hashes, first, inverse = np.unique(_row_hashes(grams), return_index=True, return_inverse=True)
            number = np.bincount(inverse, counts if order == ORDER else None, len(hashes))
            grams = grams[first]
            below.append((order, grams, hashes, number))
            grams = grams[:, 1:]
        for order, grams, hashes, number in reversed(below):
            once, twice = (number == 1).sum(), (number == 2).sum()
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            contexts, inverse = np.unique(_row_hashes(grams[:, :-1]), return_inverse=True)
            total, kinds = np.bincount(inverse, number), np.bincount(inverse)
            weight = discount * kinds / total
            lower = self.probability(grams[:, 1:]) if order > 1 else np.full(len(grams), 1 / ALPHABET)
            self.levels[order] = (hashes, (number - discount) / total[inverse] + weight[inverse] * lower, contexts, weight)

    def back_off(self, order: int, contexts: np.ndarray) -> np.ndarray:
        at, found = _find(self.levels[order][2], contexts)
        return np.where(found, self.levels[order][3][at], 1.0)

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Of the last character of each row after the others."""
        order = grams.shape[1]
        if not order:
            return np.full(len(grams), 1 / ALPHABET)
        at, found = _find(self.levels[order][0], _row_hashes(grams))
        out = self.levels[order][1][at]
        if not found.all():
            rest = grams[~found]
            out[~found] = self.back_off(order, _row_hashes(rest[:, :-1])) * self.probability(rest[:, 1:])
        return out


@dataclass
class LanguageModels:
    """The models of all languages, merged for scoring, with the limits of rejection.

    ``limits`` holds for each language the highest cross-entropy of a long text that is kept,
    and the deviation of a single character, which short texts are allowed on top.
    """

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    contexts: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    limits: np.ndarray | None = None
    tolerance: float = 4.0

    @classmethod
    def merged(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        models = {k: KneserNey(*v) for k, v in sorted(counts.items())}
        out = cls(list(models))
        grams = np.concatenate([g for g, _ in counts.values()]) if counts else np.zeros((0, ORDER), np.uint64)
        for order in range(ORDER, 0, -1):
            hashes, first = np.unique(_row_hashes(grams), return_index=True)
            grams = grams[first]
            table = [np.log(m.probability(grams)) for m in models.values()]
            out.grams[order] = hashes, np.array(table, np.float32).T.copy()
            contexts = np.unique(_row_hashes(grams[:, :-1]))
            table = [np.log(m.back_off(order, contexts)) for m in models.values()]
            out.contexts[order] = contexts, np.array(table, np.float32).T.copy()
            grams = grams[:, 1:]
        return out

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of every character, one column a language."""
        codes = codes.astype(np.uint64)
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = np.arange(len(codes))
        hashes = [gram_hashes(codes, order) for order in range(ORDER + 1)]
        for order in range(ORDER, 0, -1):
            table, values = self.grams[order]
            at, found = _find(table, hashes[order][open_])
            out[open_[found]] += values[at[found]]
            open_ = open_[~found]
            if not len(open_):
                return out
            table, values = self.contexts[order]
            at, found = _find(table, hashes[order - 1][open_ - 1])
            out[open_[found]] += values[at[found]]
        out[open_] -= np.float32(np.log(ALPHABET))
        return out

    def totals(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text under each language, and its characters that count."""
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, np.ndarray]] = []

        def flush() -> None:
            if waiting:
                lengths = np.array([len(p) for _, p in waiting])
                starts = np.cumsum(lengths) - lengths
                scores = self.log_probabilities(np.concatenate([p for _, p in waiting]))
                scores[(starts[:, None] + np.arange(ORDER - 1)).ravel()] = 0
                np.add.at(sums, [i for i, _ in waiting], np.add.reduceat(scores, starts, dtype=np.float64))
                waiting.clear()

        held = 0
        for i, text in enumerate(texts):
            for piece in normalised_pieces(text or ""):
                if len(piece) >= ORDER:
                    sizes[i] += len(piece) - ORDER + 1
                    waiting.append((i, piece))
                    held += len(piece)
                if held >= BLOCK:
                    flush()
                    held = 0
        flush()
        return sums, sizes

    def identify(self, texts: list[str | None]) -> list[list]:
        """Language, score, nats per character and rejection of each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts), [True] * len(texts)]
        sums, sizes = self.totals(texts)
        entropy = -sums / np.maximum(sizes, 1)[:, None]
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        # Neighbouring characters are far from independent: n of them count as its square root.
        score = 1 / np.exp((lowest[:, None] - entropy) * np.sqrt(sizes)[:, None]).sum(1)
        rejected = np.zeros(len(texts), bool)
        if self.limits is not None:
            highest, single = self.limits[best].T
            rejected = lowest > highest + self.tolerance * single / np.sqrt(np.maximum(sizes, 1))
        known = sizes > 0
        return [
            [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            np.where(known, score, 0.0).tolist(),
            [float(e) if k else None for e, k in zip(lowest, known)],
            (rejected | ~known).tolist(),
        ]


def _count_grams(batches):
    """N-grams of the highest order in rows of (language, text), summed per batch."""
    for batch in batches:
        counts: Counter = Counter()
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for piece in normalised_pieces(text.as_py() or ""):
                flat = piece.tobytes().decode("utf-32-le", "surrogatepass")
                counts.update((language, flat[i : i + ORDER]) for i in range(len(flat) - ORDER + 1))
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in keys], pa.string()), pa.array([g for _, g in keys], pa.string()),
             pa.array([counts[k] for k in keys], pa.int64())],
            names=["lang", "gram", "n"],
        )


def train_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    characters: int = 1_000_000,
    tolerance: float = 4.0,
) -> LanguageModels:
    """Models of every non-null value of ``lang``, fitted on a sample of about ``characters``
    characters a language; nine tenths of it, and one text at least, are counted; the rest calibrates the rejection.

    A text is rejected when even in the language that fits it best it is nearer to letters in
    random order than to the usual text, by ``tolerance`` standard errors for its length. The sample bounds the
    tables that reach the driver and the executors; it doesn't grow with the corpus.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sample = bounded_sample(rows, "lang", "key", F.length("text"), characters)
    part = hash_share(F.col("key"), 1)
    first = sample.groupBy("lang").agg(F.min(part).alias("first")).collect()  # one row a language
    limits = [F.lit(x) for r in first for x in (r["lang"], max(0.9, r["first"]))]
    counted = part <= F.create_map(*limits)[F.col("lang")] if limits else F.lit(True)
    grams = sample.where(counted).select("lang", "text").mapInArrow(_count_grams, "lang string, gram string, n long")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().sort_by([("lang", "ascending"), ("gram", "ascending")])
    counts = {}
    languages = np.array(table["lang"].to_pylist(), object)
    joined = "".join(table["gram"].to_pylist()).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, np.uint32).reshape(-1, ORDER).astype(np.uint64)
    numbers = table["n"].to_numpy().astype(np.float64)
    for language in dict.fromkeys(languages):
        own = languages == language
        counts[language] = codes[own], numbers[own]
    models = LanguageModels.merged(counts)
    models.tolerance = tolerance
    if counts:
        models.limits = _limits(models, sample.where(~counted), counts)
    return models


def _limits(models: LanguageModels, held: DataFrame, counts: dict) -> np.ndarray:
    """Per language: halfway between the usual cross-entropy of texts that weren't counted and
    that of the same letters in random order; and the deviation of a single character."""
    scored = identify_languages(held, models, keep=["lang"])
    rows = scored.where(F.col("lang") == F.col("lang_pred")).groupBy("lang").agg(F.avg("entropy").alias("usual")).collect()
    found = {r["lang"]: r["usual"] for r in rows}
    out = []
    for i, language in enumerate(models.languages):
        grams, number = counts[language]
        values = models.grams[ORDER][1][_find(models.grams[ORDER][0], _row_hashes(grams))[0], i]
        mean = np.average(values, weights=number)
        single = np.sqrt(np.average((values - mean) ** 2, weights=number))
        letters = np.random.default_rng(0).choice(grams[:, -1], 20_000, p=number / number.sum())
        random = -models.log_probabilities(letters)[ORDER - 1 :, i].mean(dtype=np.float64)
        out.append(((max(found.get(language, -mean), -mean) + random) / 2, single))
    return np.array(out)


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``entropy`` (nats a character) and
    ``rejected``, from the whole text alone. ``keep`` names the input columns to return."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    fields = [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("entropy", DoubleType()), StructField("rejected", BooleanType()),
    ]
    return map_texts(docs, text, lambda: shared.value.identify, fields, keep)
