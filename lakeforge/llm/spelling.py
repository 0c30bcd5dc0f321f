"""Grouping of spelling variants: words one edit apart, found by composing finite-state machines.

The pairs of words one edit apart are what the composition of three machines accepts: the acceptor of the vocabulary, a transducer that
inserts, deletes or replaces one character, and the acceptor again. Before the edit both acceptors are in the same state, and after
it they read the same characters, so the composition only branches at the edit.

The vocabulary is cut by initial states. One edit leaves the first or the last half of a word as it is, so words meet under each half, and the
machines start behind it. A half that too many words share is cut again in the same way. Each task builds minimal acceptors
of a bounded number of words.

Defined cases: null words and texts count nothing. Words are compared by code points. A word without near words has no form and is its own root.
A vocabulary without words gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.words import lower_ascii
from lakeforge.sources.workspace import shared_root

# Words under one initial state before it is cut again, and words whose acceptor is built at a time.
GROUP, TOGETHER = 20_000, 50_000
# Words that a task reads.
TASK = 400_000


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 1) -> DataFrame:
    """``(key, word)`` for each run of at least ``min_chars`` Latin letters, with A-Z in lower case."""
    run = F.lit(r"[A-Za-zÀ-ÿ]{%d,}+" % min_chars)
    runs = docs.select(F.col(key).alias(key), F.explode(F.regexp_extract_all(F.col(text), run, F.lit(0))).alias("word"))
    return runs.select(key, lower_ascii(F.col("word")).alias("word"))


class Acceptor:
    """A minimal deterministic acceptor to which groups of words are added, each with an initial state of its own.

    The words accepted from a state are numbered in their order, so a pair of words is a pair of numbers. A state is stored as
    (final, character, next state, character, next state, ...).
    """

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.size: list[int] = []  # words accepted from each state
        self.found: list[list[tuple[int, int]]] = []  # pairs one edit apart among them

    def add(self, words: list[str]) -> int:
        """The initial state of distinct words in ascending order."""
        path, last = [[False]], ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                child = self._state(tuple(path.pop()))
                path[-1] += (last[len(path) - 1], child)

        for word in words:
            same = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                same += 1
            close(same)
            path += [[False] for _ in word[same:]]
            path[-1][0] = True
            last = word
        close(0)
        return self._state(tuple(path[0]))

    def _state(self, state: tuple) -> int:
        number = self.known.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            self.size.append(state[0] + sum(self.size[c] for c in state[2::2]))
            self.found.append([])
            if self.size[number] > 1:
                self.found[number] = self._near(number)
        return number

    def _arcs(self, state: int) -> list[tuple[str, int, int]]:
        """(character, next state, number of the first word behind it)."""
        out, at, parts = [], int(self.states[state][0]), self.states[state]
        for k in range(1, len(parts), 2):
            out.append((parts[k], parts[k + 1], at))
            at += self.size[parts[k + 1]]
        return out

    def _both(self, one: int, other: int, but: str = "") -> Iterator[tuple[int, int]]:
        """Words accepted from two states, as pairs of their numbers; ``but`` is a first character to leave out."""
        queue = [(one, other, 0, 0, but)]
        while queue:
            one, other, i, j, but = queue.pop()
            if one == other:
                yield from ((i + k, j + k) for k in range(self.size[one]))
                continue
            if self.states[one][0] and self.states[other][0]:
                yield i, j
            if len(self.states[one]) > 1 < len(self.states[other]):
                arcs = {c: (to, at) for c, to, at in self._arcs(one)}
                for c, to, at in self._arcs(other):
                    if c in arcs and c != but:
                        queue.append((arcs[c][0], to, i + arcs[c][1], j + at, ""))

    def _near(self, state: int) -> list[tuple[int, int]]:
        """Pairs one edit apart among the words of a state: with the edit here, or behind one of its characters."""
        arcs = self._arcs(state)
        if len(arcs) == 1 and not self.states[state][0]:
            return self.found[arcs[0][1]]
        out = [(i + at, j + at) for _, to, at in arcs for i, j in self.found[to]]
        for (_, a, i0), (_, b, j0) in combinations(arcs, 2):  # replaced
            out += [(i + i0, j + j0) for i, j in self._both(a, b)]
        for c, a, i0 in arcs:  # inserted; in a run of equal characters at its end only
            out += [(i + i0, j) for i, j in self._both(a, state, c)]
        return out


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart from rows (start, middle, word, n) in the order of start and middle."""

    def pairs(rows: pa.Table) -> list[pa.RecordBatch]:
        acceptor, left, right = Acceptor(), [], []
        starts, middles = rows.column("start").to_pylist(), rows.column("middle").to_pylist()
        cuts = [0, *(i for i in range(1, len(starts)) if starts[i] != starts[i - 1]), len(starts)]
        for at, end in zip(cuts, cuts[1:]):
            if end - at > 1:
                for i, j in acceptor.found[acceptor.add(middles[at:end])]:
                    left.append(at + i)
                    right.append(at + j)
        a, b = (rows.select(["word", "n"]).take(pa.array(side, pa.int64())) for side in (left, right))
        made = pa.table([*a.columns, *b.columns], names=["word", "n", "near", "near_n"])
        return made.combine_chunks().to_batches()

    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        if held.num_rows >= TOGETHER:
            starts = held.column("start")
            cut = held.num_rows - 1  # the last start may go on in the next batch
            while cut and starts[cut - 1] == starts[-1]:
                cut -= 1
            yield from pairs(held.slice(0, cut)) if cut else ()
            held = held.slice(cut).combine_chunks()
    if held is not None:
        yield from pairs(held)


def _halves(rows: DataFrame) -> DataFrame:
    """Each row under the first and the last half of its middle, which is what is left of it then.

    Half of an odd length is rounded down and up, to meet the halves of middles one shorter and one longer.
    """
    def cut(size: Column) -> list[Column]:
        middle, length = F.col("middle"), F.length("middle")
        tag = F.concat(size.cast("string"), F.lit(":"))
        first = F.struct(F.concat("start", F.lit("<"), tag, F.substring(middle, F.lit(1), size)).alias("start"), F.substring(middle, size + 1, length).alias("middle"))
        last = F.struct(F.concat("start", F.lit(">"), tag, F.substring(middle, length - size + 1, size)).alias("start"), F.substring(middle, F.lit(1), length - size).alias("middle"))
        return [first, last]

    down, up = F.floor(F.length("middle") / 2).cast("int"), F.ceil(F.length("middle") / 2).cast("int")
    cuts = F.array_distinct(F.array(*cut(down), *cut(up)))
    return rows.select("word", "n", F.explode(cuts).alias("cut")).select("cut.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for each pair of distinct words of ``(word, n)`` exactly one edit apart; some come twice."""
    shared_root(words.sparkSession)
    rows, done = _halves(words.select(F.lit("").alias("start"), F.col("word").alias("middle"), "word", "n")), []
    while True:
        groups = rows.groupBy("start").agg(F.count(F.lit(1)).alias("size"), F.max(F.length("middle")).alias("longest"))
        hot = groups.where((F.col("size") > GROUP) & (F.col("longest") > 1)).select("start").checkpoint()
        if hot.isEmpty():
            break
        hot = F.broadcast(hot)  # one row for GROUP words at least
        done.append(rows.join(hot, "start", "left_anti"))
        rows = _halves(rows.join(hot, "start", "left_semi")).checkpoint()
    for part in done:
        rows = rows.unionByName(part)
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, 4 * words.count() // TASK)
    dealt = rows.repartition(tasks, "start").sortWithinPartitions("start", "middle")
    return dealt.mapInArrow(_compose, "word string, n long, near string, near_n long")


def spelling_groups(
    tokens: DataFrame, word: str = "word", min_chars: int = 7, min_count: int = 2, factor: int = 10
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word that occurs at least ``min_count`` times in ``tokens``, one row an occurrence.

    The form of a word is the most frequent of its near words, if that is at least ``factor`` times as frequent; its root is where forms lead in the end.
    """
    shared_root(tokens.sparkSession)
    words = tokens.select(F.col(word).alias("word")).where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = words.where(F.col("n") >= min_count).checkpoint()
    both = F.array(F.struct("word", F.col("near").alias("to"), F.col("near_n").alias("m")), F.struct(F.col("near").alias("word"), F.col("word").alias("to"), F.col("n").alias("m")))
    near = near_words(words).select(F.explode(both).alias("pair")).select("pair.*")
    near = near.groupBy("word").agg(F.collect_set(F.struct((-F.col("m")).alias("less"), "to")).alias("near"))
    best = F.array_min("near")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"), best["to"].alias("to"), (-best["less"]).alias("m"))
    better = F.col("m") >= factor * F.col("n")
    found = found.select("word", "n", "n_near", F.when(better, F.col("to")).alias("form"), F.when(better, F.col("m")).alias("form_n")).checkpoint()

    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the number of forms followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
