"""N-best segmentation of texts into SentencePiece pieces, and decoding.

A forward Viterbi pass over the lattice of pieces gives the best score of every prefix. Those
scores are an exact estimate for an A* search that runs backwards from the end, so it completes
segmentations in order of their scores. No piece reaches across the start of a word or a line break; words are therefore searched one by
one, each once per Python worker, and the best of their combinations are those of the text.

Defined cases: null and empty texts have one segmentation, without pieces. Characters without a piece
fall back to their bytes. Decoding returns the text as the model normalises it.
"""

from __future__ import annotations

import heapq
import math
import os
from array import array
from bisect import insort

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, StructField

from lakeforge.llm.texts import map_texts

# What is searched as one: a word, or if no piece joins letters with other characters, the letters and the rest of a word each.
WORD, PART = regex.compile("\n|▁?[^▁\n]+|▁"), regex.compile(r"\n|▁?\p{L}+|▁?[^\p{L}▁\n]+|▁")
MIXED = regex.compile(r"\p{L}[^\p{L}]|[^\p{L}▁]\p{L}")
# Bytes of words that a worker has met lately, and as many again of those it met before; and what a word takes besides its characters and ids.
REMEMBERED, ENTRY = 250_000_000, 330


class PieceSearch:
    """Segmentations by the pieces of a model file.

    Models that hold merge ranks in place of log-probabilities get those of Zipf's law.
    """

    def __init__(self, path: str, best: int = 3):
        from sentencepiece import SentencePieceProcessor

        self.model, self.best = SentencePieceProcessor(model_file=path), best
        model, size = self.model, len(self.model)
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain if model.get_score(i) > -1e8}
        if all(s == int(s) for s in scores.values()):
            scores = {i: -math.log(2.7 - s) - math.log(math.log(1.78 * size)) for i, s in scores.items()}
        rare = min(scores.values(), default=0.0)
        single = {i: rare for i in plain if i not in scores and len(model.id_to_piece(i)) == 1}
        self.pieces = {model.id_to_piece(i): (s, (i,)) for i, s in (scores | single).items()}
        self.unit = WORD if any(map(MIXED.search, self.pieces)) else PART
        for piece in list(self.pieces):  # beginnings of pieces that are none themselves
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], ())
        # For each beginning of a piece, the letters that may follow it: what follows those in turn, and the piece that they end.
        follow = {piece: {} for piece in ["", *self.pieces]}
        for piece, found in self.pieces.items():
            follow[piece[:-1]][piece[-1]] = follow[piece], found
        self.letters = follow[""]
        self.fallback = rare - math.log(256)
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}
        self.size = 0

    def lattice(self, word: str) -> tuple[list[list[tuple]], list[float]]:
        """For each place in a word the arcs (start, (score, ids)) of all pieces that end there, and the best score up to it."""
        size, letters = len(word), self.letters
        arcs, best = [[] for _ in range(size + 1)], [0.0] + [-math.inf] * size
        for start, single in enumerate(word):
            here, end = best[start], start
            step = letters.get(single)
            if not (step and step[1]):
                ids = tuple(self.bytes.get(b, self.model.unk_id()) for b in single.encode("utf-8", "surrogatepass"))
                score = self.fallback * len(ids)
                arcs[end + 1].append((start, (score, ids)))
                if here + score > best[end + 1]:
                    best[end + 1] = here + score
            while step:  # some piece begins like this
                follow, piece = step
                end += 1
                if piece:
                    arcs[end].append((start, piece))
                    if (total := here + piece[0]) > best[end]:
                        best[end] = total
                if end == size:
                    break
                step = follow.get(word[end])
        return arcs, best

    def search(self, word: str) -> list[tuple[float, bytes]]:
        """The best segmentations of a word, in order, as (score, little-endian 32-bit ids).

        Each entry of the queue stands for its best completion, whose score is exact, so entries beyond the number still
        wanted can't be among the best.
        """
        arcs, forward = self.lattice(word)
        found, queue, wanted = [], [(-forward[-1], 0, len(word), 0.0, None)], self.best
        made = 0
        while queue and wanted:
            total, _, at, behind, chain = queue.pop(0)
            if not at:
                ids = array("I")
                while chain:
                    ids.extend(chain[0])
                    chain = chain[1]
                found.append((-total, ids.tobytes()))
                wanted -= 1
                continue
            last = queue[-1][0] if len(queue) == wanted else math.inf
            for start, piece in arcs[at]:
                score = piece[0] + behind
                if (total := -(forward[start] + score)) < last:
                    made += 1
                    insort(queue, (total, made, start, score, (piece[1], chain)))
                    if len(queue) >= wanted:
                        del queue[wanted:]
                        last = queue[-1][0]
        return found

    def choices(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """For each word the ids and score of its best segmentation, and what the second one loses."""
        if self.size > REMEMBERED:  # words that come again move on from the older ones, the others are dropped
            self.older, self.known, self.size = self.known, {}, 0
        known = self.known
        found = list(map(known.get, words))
        for place in [i for i, choice in enumerate(found) if choice is None]:
            word = words[place]
            if (choice := known.get(word)) is None:
                if (choice := self.older.get(word)) is None:
                    all_ = self.search(word)
                    choice = (all_[0][1], all_[0][0], all_[0][0] - all_[1][0] if len(all_) > 1 else math.inf)
                known[word] = choice
                self.size += ENTRY + len(word) + len(choice[0])
            found[place] = choice
        return found

    def segment(self, text: str | None) -> list[tuple[float, bytes]]:
        """The best segmentations of a whole text, in order."""
        words = self.unit.findall(self.model.normalize(text or ""))
        choices = self.choices(words)
        first, score, losses = [c[0] for c in choices], math.fsum([c[1] for c in choices]), [c[2] for c in choices]
        # In the n best, only the n - 1 cheapest changes of a word can occur; they are in the words whose second choice loses least.
        others = {}
        for _ in range(min(self.best - 1, len(words))):
            place = losses.index(min(losses))
            others[place], losses[place] = self.search(words[place]), math.inf
        changes = heapq.nsmallest(self.best - 1, ((all_[0][0] - all_[k][0], i, k) for i, all_ in others.items() for k in range(1, len(all_))))
        combined = [(0.0, ())]
        for loss, i, k in changes:
            more = [(total + loss, (*made, (i, k))) for total, made in combined if all(i != j for j, _ in made)]
            combined = heapq.nsmallest(self.best, combined + more)
        out = []
        for loss, made in combined:
            ids = first.copy()
            for i, k in made:
                ids[i] = others[i][k][1]
            out.append((score - loss, b"".join(ids)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids, with the spaces that normalisation put in."""
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


_searches: dict[tuple[str, int], PieceSearch] = {}


def piece_search(path: str, best: int) -> PieceSearch:
    """The search of this Python worker for a model file; tasks that follow share it."""
    if (path, best) not in _searches:
        _searches[path, best] = PieceSearch(path, best)
    return _searches[path, best]


def segment_documents(
    docs: DataFrame, model: str | None = None, best: int = 3, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``segmentations`` (ids of the ``best`` segmentations as little-endian unsigned 32-bit integers,
    in order), their ``scores``, and ``restored``: whether the first one decodes to the text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def start():
        search = piece_search(path, best)

        def compute(texts):
            found = [search.segment(t) for t in texts]
            restored = [search.decode(f[0][1]) == (t or "") for f, t in zip(found, texts)]
            return [[[ids for _, ids in f] for f in found], [[s for s, _ in f] for f in found], restored]

        return compute

    fields = [
        StructField("segmentations", ArrayType(BinaryType())), StructField("scores", ArrayType(DoubleType())),
        StructField("restored", BooleanType()),
    ]
    return map_texts(docs, text, start, fields, keep)
