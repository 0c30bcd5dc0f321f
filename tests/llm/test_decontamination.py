"""Benchmark passages in documents, against a plain search. All texts are made up for the tests."""

import re

import numpy as np
import pytest

from lakeforge.llm import decontamination
from lakeforge.llm.decontamination import decontaminate, find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, key string, words string"


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _plain(docs, items, width=10):
    known = {}
    for name, text in items:
        words = WORD.findall(_lower(text))
        for at in range(max(1, len(words) - width + 1)) if words else ():
            known.setdefault(tuple(words[at : at + width]), set()).add("" if name is None else str(name))
    out = []
    for row in docs:
        words, hit, names = WORD.findall(_lower(row[1])), set(), set()
        for size in {len(w) for w in known}:
            for at in range(len(words) - size + 1):
                if found := known.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    names |= found
        out.append((row[0], len(words), tuple(sorted(hit)), tuple(sorted(names))))
    return sorted(out, key=str)


def _tables():
    draw = np.random.default_rng(8)
    words = lambda n: " ".join(f"w{k}" for k in draw.integers(0, 400, n))
    items = [(k, words(n)) for k, n in enumerate((30, 12, 10, 9, 3, 1))] + [(None, words(11)), (7, None), (8, " .,"), (9, "Élan vital ÉCOLE")]
    items += [items[0], (10, items[0][1])]
    texts = [None, "", "...", "one", "élan vital école", "Élan, VITAL (École)!", items[0][1], words(5000)]
    texts += [f"{words(20)}. {items[k][1].upper()}! {words(15)} {items[j][1]}" for k in range(6) for j in (0, 2)]
    texts.append(" ".join([items[0][1]] * 300))
    docs = [(k, t, "other", "column") for k, t in enumerate(texts)]
    return docs + [docs[6], docs[6], (None, texts[8], "", "")], items


@pytest.mark.parametrize("chars", [decontamination.BROADCAST_CHARS, 500])
def test_leaks_match_a_plain_search(spark, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "BROADCAST_CHARS", chars)
    docs, items = _tables()
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string")).collect()
    got = [(r.doc_id, r.n_words, tuple(k for s in r.spans for k in range(s.start, s.end)), tuple(r["items"])) for r in found]
    assert sorted(got, key=str) == _plain(docs, items)


def test_passages_are_cut_and_copies_left_out(spark):
    passage = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j10"
    clean = "Nothing of it,\n here! " * 20
    rows = [(1, f"(Before) {passage}, after. {clean}", "k", "w"), (2, passage, "k", "w"), (3, clean, None, "w"), (4, None, "k", None), (3, clean, None, "w")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = decontaminate(docs, spark.createDataFrame([(1, passage.upper())], "item_id int, text string"))
    assert kept.schema == docs.schema
    want = [(1, f"(Before) after. {clean}", "k", "w"), *rows[2:]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_tables_without_rows(spark):
    docs, items = _tables()
    none = spark.createDataFrame([], "item_id int, text string")
    assert all(not r.spans for r in find_leaks(spark.createDataFrame(docs, DOCS), none).collect())
    assert find_leaks(spark.createDataFrame([], DOCS), spark.createDataFrame(items, none.schema)).isEmpty()
