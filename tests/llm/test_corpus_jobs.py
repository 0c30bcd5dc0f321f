"""Joins, files, packing and search on small tables with odd rows, against plain computations. The texts are
random words made up for the tests."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeforge.llm import fingerprints, licenses, ngram_join, packing, piece_search, token_files, top_k, url_filter
from lakeforge.llm.token_ids import WordEncoder, tokenizer_file

DOCS = "doc_id long, text string, id string"


def _corpus():
    draw = np.random.default_rng(3)
    word = lambda n: [f"w{k}" for k in draw.integers(0, 5000, n)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "x" * 300_000]
    shared = word(40)
    for size in (12, 60, 400):
        base = word(size)
        for edits in (0, 0, 1, 2, 3, size // 10, size // 4):
            copy = list(base)
            for at in draw.integers(0, size, edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(shared + word(30)) for _ in range(12)]
    return [(10 + 3 * i, t, "other") for i, t in enumerate(texts)]


def _groups(rows, percent=75):
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest label of any linked document, until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("slice_", [128, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, slice_):
    monkeypatch.setattr(ngram_join, "SLICE", slice_)
    rows = _corpus()
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows)


def test_shingles_are_ranked_by_all_documents(spark):
    texts = ["one text of five words"] * 7 + ["this text is in two"] * 2 + ["and this text in one"] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    ranks = ngram_join.shingle_ranks(docs)
    found = [int(ranks[ngram_join.shingle_group(ngram_join.shingles(t))][0]) for t in (texts[0], texts[7], texts[9])]
    assert found == [24, 12, 8] and np.count_nonzero(ranks) == 3


def test_near_duplicates_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", 0)
    rows = _corpus()
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows)


def test_count_tree_keeps_every_similar_point():
    draw = np.random.default_rng(4)
    points = draw.integers(0, 5, (200, 16))
    tree = ngram_join.CountTree(points)
    for p in points[:40]:
        shared = np.minimum(points, p).sum(1)
        want = np.flatnonzero(100 * shared >= 75 * (p.sum() + points.sum(1) - shared))
        assert sorted(tree.candidates(p, 75)) == want.tolist()


def test_tables_without_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert ngram_join.near_duplicate_groups(empty).isEmpty()
    assert packing.pack_documents(empty, tokenizer_file(), 2).isEmpty()


def test_fingerprints_and_edits(spark):
    rows = _corpus()
    found = {r.doc_id: r for r in fingerprints.fingerprints_with_edits(spark.createDataFrame(rows, DOCS)).collect()}
    order = rows[::-1]
    for (i, text, _), (after, following, _) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fingerprints.fingerprint(text) and found[i].n_chars == len(text)
        assert (found[i].near_next == 1) == (found[i].fingerprint == found[after].fingerprint)


def test_fingerprints_of_long_texts_follow_their_similarity():
    texts = [" ".join(f"{letter}{k}" for k in range(300_000)) for letter in "ab"]
    one, other, both, none = (fingerprints.min_hashes(fingerprints.shingles(t)) for t in (*texts, " ".join(texts), ""))
    assert fingerprints.likeness(one, other) < 0.05 and abs(fingerprints.likeness(one, both) - 0.5) < 0.2
    assert (none == 0xFFFF).all() and fingerprints.likeness(one, none) == 0


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for size in (0, 1, 7, token_files.BLOCK + 13):
        ids = np.random.default_rng(size).integers(0, 1 << 32, size).astype(np.uint32)
        assert (token_files.unpack(token_files.pack(ids, bits)) == ids).all()


def test_token_files_and_packing(spark, scratch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    rows = _corpus() + [(1, "Straße, İstanbul! don't <|endoftext|>x a\x1cb", "")]
    want = {i: plain.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    token_files.write_token_files(docs, os.path.join(scratch, "ids"), tokenizer_file(), 1)
    start = 0
    for r in token_files.read_token_files(spark, os.path.join(scratch, "ids")).orderBy("doc_id").collect():
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] + [1]
        start += len(r.ids) // 4
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file(), 2, capacity=64).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, ids in want.items():
        assert np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist() == ids + [2]
    for parts in sequences.values():
        size = sum(n for _, n in parts)
        assert size & (size - 1) == 0 and size <= 64
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()


def test_words_are_encoded_once_however_they_are_written():
    encoder = WordEncoder(tokenizer_file())
    odd = ["Table table, TABLE!! (table)", None, "", " \n ", "J\u030c. \u20ac. e\u0301, x\u00a0y\u2028z; it's. <|ENDOFTEXT|> a<|endoftext|>.", "\u00c9t\u00e9, \u0416\u0443\u043a 42. \x1cq ***"]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]
    for remembered in (encoder.remembered, -1):  # the second time, everything moves on from the older words
        encoder.remembered = remembered
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(odd))] == want
    encoder = WordEncoder(tokenizer_file())
    encoder.encode(pa.array(["Table table, TABLE!! table", "tAble,"]))
    assert set(encoder.known) == {"", "table", ",", "!!"}


def test_every_piece_is_found_letter_by_letter():
    search = piece_search.PieceSearch(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for piece, wanted in search.pieces.items():
        follow, found = search.letters, None
        for letter in piece:
            follow, found = follow[letter]
        assert found == wanted


def test_pieces_are_cut_only_where_no_sequence_has_room():
    sizes = np.array([3050] * 100 + [1700] * 200 + [1000])
    laid = packing.balanced(sizes, 200, 4096)
    assert [(at, n) for piece, at, n, _, _ in laid if piece == 300] == [(0, 1000)]


def test_segmentations_are_the_best_of_all():
    search = piece_search.PieceSearch(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), best=4)

    def every(word, end):
        if not end:
            return [0.0]
        return [score + rest for start, (score, _) in search.lattice(word)[0][end] for rest in every(word, start)]

    for text in ("unbelievable", "the cat's", "a  b\nç €"):
        found = search.segment(text)
        want = sorted(every(search.model.normalize(text), len(search.model.normalize(text))), reverse=True)[:4]
        assert [s for s, _ in found] == pytest.approx(want) and search.decode(found[0][1]) == text


def test_top_k_matches_all_products(spark):
    draw = np.random.default_rng(8)
    rows = [(i, [float(x) for x in draw.integers(-6, 6, 9) / 8]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)]  # many ties
    odd = [(1000, None), (1020, [1.0, None]), (1040, [float("nan")] * 9), (1060, [])]
    found = defaultdict(list)
    for r in top_k.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), top_k.F.expr("vec_id % 20 = 0")).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    vectors = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    want = {q: sorted(((i, int(v @ vectors[q])) for i, v in vectors.items() if i != q), key=lambda p: (-p[1], p[0]))[:20] for q in range(0, 340, 20)}
    assert found == want


def test_rules_and_trust(spark):
    pages = [
        (1, "http://www.Good.example.net/en/a?x", "see spam.example.com"), (2, "http://x.net/en/", None),
        (3, "https://good.org/fr/", "friend.org"), (4, "http://friend.org/de", ""), (5, "http://leads.org/", "bad.example.com"),
        (6, "http://bad.example.com/de/1#y", "good.org"), (7, None, None), (8, "no url", "x"),
    ]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert [tuple(r)[1:5] for r in found.orderBy("page_id").collect()] == [
        ("www.good.example.net", "/en/a", "example.net/en/", "allow"), ("x.net", "/en/", "net/", "block"),
        ("good.org", "/fr/", "org/fr/", "allow"), ("friend.org", "/de", None, "allow"), ("leads.org", "/", None, "block"),
        ("bad.example.com", "/de/1", "example.com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under CC BY 4.0"), ("a/x.txt", "text"),
        ("a/b/c/y.txt", None), ("a/b/z.txt", "code\n// All rights reserved.\nmore"), (None, "nothing"),
    ]
    found = licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.inherited_from) for r in found} == {
        "LICENSE": ("MIT", None), "a/b/COPYING": ("CC-BY-4.0", None), "a/x.txt": ("MIT", ""), "a/b/c/y.txt": ("CC-BY-4.0", "a/b/"),
        "a/b/z.txt": ("LicenseRef-Proprietary", None), None: (None, None),
    }


def test_licences_by_text_header_notice_and_tag(spark):
    templates = licenses.license_templates()
    prose = " ".join(f"word{k}" for k in range(300))
    files = [(f"{k}/{name}", f"Copyright 2020 A. Person\n\n{text}\n{prose[:200]}") for k, (name, text) in enumerate(templates)]
    header = dict(licenses.NOTICES)["GPL-3.0-or-later"].split()
    lines = "\n".join(" * " + " ".join(header[k : k + 9]) for k in range(0, len(header), 9))
    files += [
        ("x/GPL-3.0-or-later", f"/*\n{lines}\n */\nint main() {{}}\n{prose}"),
        ("y/MIT", f"{prose} This file is released under the MIT License, see the file LICENSE in the top folder {prose}"),
        ("z/GPL-1.0-or-later", "under the terms of the GNU General Public License as published by"),
        ("t/MIT OR Apache-2.0", "# SPDX-License-Identifier: MIT OR Apache-2.0\nAll rights reserved"), ("n/None", prose), ("e/None", None),
    ]
    found = licenses.find_notices(spark.createDataFrame(files + [(f"p{k}/None", f"{prose} the of {k}") for k in range(200)], "path string, text string"))
    wrong = [(r.path, r.license, r.similarity) for r in found.collect() if r.path.split("/", 1)[1] != str(r.license)]
    assert not wrong


def test_fingerprints_and_token_files_of_odd_tables(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    assert fingerprints.fingerprints_with_edits(none).isEmpty()
    token_files.write_token_files(none, os.path.join(scratch, "none"), tokenizer_file(), 1)
    assert token_files.read_token_files(spark, os.path.join(scratch, "none")).isEmpty()
    twice = spark.createDataFrame([(1, "one two", "")] * 3 + [(1, None, "")], DOCS)
    assert {r.fingerprint for r in fingerprints.fingerprints_with_edits(twice).collect()} == {fingerprints.fingerprint("one two"), fingerprints.fingerprint("")}


def test_groups_of_fingerprints_match_all_pairs(spark):
    rows = _corpus()
    found = fingerprints.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows)


def test_licence_scan_keeps_columns_of_any_name(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License.", "x", "d", 1), ("a/b.txt", "", "y", "e", 2)], "path string, text string, license string, directory string, row int")
    found = licenses.file_licenses(files)
    assert found.columns == ["path", "directory", "row", "license", "similarity", "inherited_from"]
    assert sorted(tuple(r)[:4] for r in found.collect()) == [("a/LICENSE", "d", 1, "MIT"), ("a/b.txt", "e", 2, "MIT")]
    assert licenses.file_licenses(files.limit(0)).isEmpty()


def test_leaders_of_sorted_keys():
    rows = [(1, 4), (1, 4), (2, 3), (2, 5), (2, 7), (3, 6), (4, 1), (4, 2)]
    for size in (1, 3, 8):
        batches = [pa.RecordBatch.from_pylist([{"key": k, "id": i} for k, i in rows[at : at + size]]) for at in range(0, len(rows), size)]
        found = {(r["leader"], r["id"]) for batch in ngram_join._leaders(iter(batches)) for r in batch.to_pylist()}
        assert found == {(3, 3), (3, 5), (3, 7), (1, 1), (1, 2)}


def test_texts_are_cut_into_shingles_twice_before_the_join(spark, tmp_path, monkeypatch):
    """Once for the summaries and counts, once for the keys."""
    passes, real = [], type(spark.range(1)).mapInArrow
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda df, *rest, **more: passes.append(df.columns) or real(df, *rest, **more))
    ngram_join.near_duplicate_groups(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string"))
    assert passes.count(["id", "text"]) == 2 and ["text"] not in passes
