"""Licences of files: tags, notices and whole licence texts found by TF-IDF cosine, and inheritance by directory.

The templates are whole licence texts, the standard headers of source files and usual short notices. Each is compared
with the passage of its own length that has the most words in the same places, across lines and comment marks:
a short notice with a part of a line, a header with a block, a licence text with a whole licence file. Words
weigh by how few files hold them. An SPDX tag states the licence by itself and goes before all passages. A file
without a notice of its own inherits from the nearest directory above it that has a licence file.

Defined cases: null and empty texts have no notice but can inherit. A null path inherits nothing. Of several
licence files in one directory the best match counts, then the first path. Repeated rows stay.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from lakeforge.llm.texts import map_texts
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.sources.workspace import new_run_folder

WORD = re.compile(r"[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([.-].*)?$"
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")

_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License as "
    "published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version. "
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License for more details."
)
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}

# Standard headers and usual short notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT license"),
    ("GPL-1.0-or-later", "under the terms of the GNU General Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    *((f"GPL-{v}.0-or-later", _GNU.format("program", "General", v)) for v in (2, 3)),
    *((f"LGPL-{v}-or-later", _GNU.format("library", "Lesser General", v.removesuffix(".0"))) for v in ("2.1", "3.0")),
    ("AGPL-3.0-or-later", _GNU.format("program", "Affero General", 3)),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"CC-{k}-4.0", f"Licensed under CC {k} 4.0") for k in _CC),
    *((f"CC-{k}-4.0", f"licensed under a Creative Commons {name} 4.0 International License") for k, name in _CC.items()),
    ("LicenseRef-Proprietary", "All rights reserved"),
]
# Words that occur more often in a template don't help to find its place.
PLACED = 4

_other = StructType([StructField("word", StringType()), StructField("n", DoubleType())])
_passage = StructType(
    [StructField("name", StringType()), *(StructField(c, DoubleType()) for c in ("weight", "dot", "own")), StructField("others", ArrayType(_other))]
)


def license_templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all notices, headers and whole licence texts."""
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return NOTICES + [(p.stem, p.read_text("utf-8")) for p in texts]


def _counts(words: list[str]) -> dict[str, float]:
    """Counts on a logarithmic scale, so that the common words of long texts don't outweigh the others."""
    return {w: 1 + math.log(n) for w, n in Counter(words).items()}


class PassageFinder:
    """Finds the passages of a text that can be near enough to a template."""

    def __init__(self, templates: list[tuple[str, str]], rarity: dict[str, float], least: float):
        self.least, self.rarity = least, rarity
        self.at = {w: i for i, w in enumerate(sorted(rarity))}
        self.words = frozenset(rarity)
        self.shares = np.zeros((len(rarity), len(templates)), np.float32)
        self.templates = []
        for k, (name, text) in enumerate(templates):
            words, places = WORD.findall(text.lower()), defaultdict(list)
            vector = {w: n * rarity[w] for w, n in _counts(words).items()}
            norm = math.sqrt(sum(x * x for x in vector.values()))
            for i, word in enumerate(words):
                places[word].append(i)
            for word, x in vector.items():
                self.shares[self.at[word], k] = (x / norm) ** 2
            places = {w: p for w, p in places.items() if len(p) <= PLACED}
            self.templates.append((name, len(words), norm, {w: x / norm for w, x in vector.items()}, places))

    def passages(self, text: str | None) -> list[tuple]:
        """(name, weight of the template, dot product, squared norm of the known words, other words)."""
        words, out = WORD.findall((text or "").lower()), []
        known = self.words.intersection(words)
        if not known:
            return out
        # A cosine is at most the root of the template's share that lies on words of the text.
        shares = self.shares[[self.at[w] for w in known]].sum(0)
        near = np.flatnonzero(shares >= self.least**2 - 1e-4).tolist()
        held = [(i, w) for i, w in enumerate(words) if w in known] if near else []
        for k in near:
            name, size, norm, vector, places = self.templates[k]
            votes: dict[int, float] = defaultdict(float)
            for i, word in held:
                for place in places.get(word, ()):
                    votes[i - place] += self.rarity[word]
            if not votes:
                continue
            start = min(votes, key=lambda s: (-votes[s], s))
            counts = _counts(words[max(0, start) : start + size])
            mine = {w: n * self.rarity[w] for w, n in counts.items() if w in known}
            others = [(w, n) for w, n in counts.items() if w not in known]
            dot, own = sum(x * vector.get(w, 0.0) for w, x in mine.items()), sum(x * x for x in mine.values())
            if dot >= self.least * math.sqrt(own + sum(n * n for _, n in others)) - 1e-9:  # no word weighs less than 1
                out.append((name, norm, dot, own, others))
        return out


def _holders(batches):
    """How many texts hold each word; the empty word stands for all texts."""
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for value in batch.column(0):
            counts.update({"", *WORD.findall((value.as_py() or "").lower())})
            if len(counts) > 1 << 18:
                yield rows()
                counts.clear()
    yield rows()


def find_notices(files: DataFrame, text: str = "text", templates: list[tuple[str, str]] | None = None, least: float = 0.6) -> DataFrame:
    """``files`` without their text, with ``license`` and ``similarity`` of the tag or the passage that says most, null
    and 0 below a cosine of ``least``. The rarity of words comes from all files."""
    spark, folder = files.sparkSession, new_run_folder(files.sparkSession, "licenses")
    templates = license_templates() if templates is None else templates

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(folder, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(folder, name))

    counted = files.select(F.col(f"`{text}`")).mapInArrow(_holders, "word string, n long")
    counted = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    words = {w for _, t in templates for w in WORD.findall(t.lower())}
    wanted = F.broadcast(spark.createDataFrame([(w,) for w in sorted({"", *words})], "word string"))
    found = {r["word"]: r["n"] for r in counted.join(wanted, "word").collect()}  # one row for each word of the templates
    total = found.pop("", 0)
    finder = PassageFinder(templates, {w: math.log((1 + total) / (1 + found.get(w, 0))) + 1 for w in words}, least)

    def start():
        def compute(texts):
            tags = [TAG.search(t or "") for t in texts]
            return [[t and t[1] for t in tags], [[] if tag else finder.passages(t) for t, tag in zip(texts, tags)]]

        return compute

    kept = F.struct(*(F.col(f"`{c}`") for c in files.columns if c not in (text, "license", "similarity"))).alias("row")
    fields = [StructField("tag", StringType()), StructField("passages", ArrayType(_passage))]
    scanned = map_texts(files.select(kept, F.col(f"`{text}`").alias("text")), "text", start, fields, keep=["row"])
    scanned = stored(scanned.withColumn("file", F.monotonically_increasing_id()), "passages")

    passages = scanned.select("file", F.posexplode("passages").alias("k", "p")).select("file", "k", "p.*")
    others = passages.select("file", "k", F.explode("others").alias("o")).select("file", "k", "o.word", F.col("o.n").alias("times"))
    weight = F.col("times") * (F.log((1 + F.lit(total)) / (1 + F.col("n"))) + 1)
    rest = others.join(counted, "word").groupBy("file", "k").agg(F.sum(weight * weight).alias("rest"))
    cosine = F.round(F.col("dot") / F.sqrt(F.col("own") + F.coalesce("rest", F.lit(0.0))), 6)
    scored = passages.drop("others").join(rest, ["file", "k"], "left").withColumn("cosine", cosine).where(F.col("cosine") >= least)
    # A long text says more than a short notice within it, unless it fits much worse.
    says = F.struct((F.pow("cosine", F.lit(6.0)) * F.col("weight")).alias("says"), "cosine", "name")
    best = scored.groupBy("file").agg(F.max(says).alias("best"))
    tagged = F.col("tag").isNotNull()
    return stored(
        scanned.join(best, "file", "left").select(
            "row.*", F.coalesce("tag", "best.name").alias("license"),
            F.when(tagged, 1.0).otherwise(F.coalesce("best.cosine", F.lit(0.0))).alias("similarity"),
        ),
        "found",
    )


def file_licenses(files: DataFrame, path: str = "path", text: str = "text", least: float = 0.6) -> DataFrame:
    """``files`` without their text, with ``license``, ``similarity`` and ``inherited_from``: the directory
    whose licence file applies, null for a file with a notice of its own. Input columns of these names give way."""
    others = [c for c in files.columns if c not in (text, "license", "similarity", "inherited_from")]
    rows = files.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(f"`{path}`").alias("path"), F.col(f"`{text}`").alias("text"))
    found = find_notices(rows, least=least)
    directory, name = F.regexp_extract("path", "^(.*/)?[^/]*$", 1), F.regexp_extract("path", "[^/]*$", 0)
    found = found.withColumn("directory", F.when(F.col("path").isNotNull(), directory))
    sources = found.where(name.rlike(LICENSE_FILE) & F.col("license").isNotNull())
    first = F.min(F.struct((-F.col("similarity")).alias("order"), F.col("path").alias("path"), F.col("license").alias("given")))
    sources = sources.groupBy(F.col("directory").alias("above")).agg(first.alias("first")).select("above", "first.given")
    parts = F.split("directory", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")),
    )
    ancestors = found.where(F.col("license").isNull() & F.col("directory").isNotNull()).select("directory").distinct()
    ancestors = ancestors.select("directory", F.explode(above).alias("above")).join(sources, "above")
    nearest = ancestors.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("n"), "above", "given")).alias("nearest"))
    joined = found.join(broadcast_if_small(nearest), "directory", "left").drop("directory")
    own = F.col("license").isNotNull()
    return joined.select(
        "row.*",
        F.coalesce("license", "nearest.given").alias("license"), "similarity",
        F.when(~own, F.col("nearest.above")).alias("inherited_from"),
    )
