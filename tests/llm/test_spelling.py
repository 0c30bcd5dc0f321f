"""Spelling groups against all pairs of words. The words are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from lakeforge.llm import spelling
from lakeforge.llm.spelling import letter_runs, spelling_groups


def _one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _plain(tokens, min_chars, factor=10):
    n = {w: c for w, c in Counter(w for w in tokens if w is not None).items() if c >= 2 and len(w) >= min_chars}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    form = {w: best for w in n if near[w] and n[best := min(near[w], key=lambda x: (-n[x], x))] >= factor * n[w]}
    out = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return out


@pytest.mark.parametrize("group, together", [(spelling.GROUP, spelling.TOGETHER), (4, 9)])
@pytest.mark.parametrize("min_chars", [0, 7])
def test_groups_match_all_pairs(spark, monkeypatch, group, together, min_chars):
    monkeypatch.setattr(spelling, "GROUP", group)
    monkeypatch.setattr(spelling, "TOGETHER", together)
    draw = np.random.default_rng(min_chars)
    words = ["".join(draw.choice(list("abé<:1"), size)) for size in draw.integers(min_chars, min_chars + 6, 250)] + ["𝔸" * 8, "𝔸" * 7]
    tokens = [w for w in words for _ in range(int(draw.choice([1, 2, 3, 30, 400])))] + [None, None]
    found = spelling_groups(spark.createDataFrame([(w, 1) for w in tokens], "word string, n int"), min_chars=min_chars).collect()
    want = _plain(tokens, min_chars)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_forms_are_followed_to_the_end(spark):
    sizes = {"abcdefgh": 2, "abcdefghi": 20, "abcdefghij": 200, "abcdefghijk": 2000}
    found = spelling_groups(spark.createDataFrame([(w,) for w, n in sizes.items() for _ in range(n)], "word string")).collect()
    assert {r.root for r in found} == {"abcdefghijk"}


def test_very_long_words(spark):
    long = "ab" * 50_000
    found = spelling_groups(spark.createDataFrame([(w,) for w in (long, long[:777] + long[778:], long + "x") for _ in "12"], "word string")).collect()
    assert sorted(r.n_near for r in found) == [1, 1, 2]


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ångström's ÉTÉ x2y", "w"), (2, None, "w"), (3, "", "w"), (3, "12", "w")], "doc_id long, text string, word string")
    assert sorted(map(tuple, letter_runs(docs).collect())) == [(1, "s"), (1, "x"), (1, "y"), (1, "Ångström"), (1, "ÉtÉ")]
    assert spelling_groups(letter_runs(docs.limit(0))).isEmpty()
