"""Find licence notices and full licence texts by their word pairs.

A passage of a document and a known wording are compared by the Dice coefficient
of their neighbouring word pairs, ``2 * common / (pairs of one + pairs of the
other)``, after normalising case, punctuation, spacing and line ends. A passage may
start and end anywhere, so notices inside a longer line or wrapped over several are
found too.

A coefficient of ``t`` needs a share of ``t / (2 - t)`` of the wording's pairs. So a
document is compared only with wordings of which it holds enough of the rarer pairs,
and a passage is at most ``(2 - t) / t`` times as long as the wording. Everything is
built-in functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIMILARITY = 0.8

# Usual notices of public licences: (SPDX identifier, wording).
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
     distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
     either express or implied. See the License for the specific language governing permissions and limitations
     under the License."""),
    *((f"{name}GPL-{version}", f"""{it} is free software: you can redistribute it and/or modify it under the terms of the
     GNU {kind}General Public License as published by the Free Software Foundation, either version {version[0]} of the
     License, or (at your option) any later version. {it} is distributed in the hope that it will be useful, but
     WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
     See the GNU {kind}General Public License for more details.""")
      for it, name, kind, version in [
          ("This program", "", "", "2.0"), ("This program", "", "", "3.0"), ("This program", "A", "Affero ", "3.0"),
          ("This library", "L", "Lesser ", "3.0")]),
    # Full texts, in files named by identifier.
    *((f.stem, f.read_text("utf-8")) for f in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def _pairs(words: Column) -> Column:
    """Neighbouring words joined by a space, which no word holds, with the first one's line."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.struct(
        F.concat(a["word"], F.lit(" "), b["word"]).alias("pair"), a["line"].alias("line")))


def _paired(df: DataFrame, text: Column, *keep: str) -> DataFrame:
    """``keep`` and, for each word pair of ``text``, its place ``at``, ``pair`` and ``line``."""
    words = F.flatten(F.transform(F.split(text, "\n"), lambda said, line: F.transform(
        _words(said), lambda w: F.struct(w.alias("word"), line.alias("line")))))
    # inline() keeps the words from being computed once for each use.
    return (df.select(*keep, F.inline(F.array(F.struct(words.alias("words")))))
            .select(*keep, F.posexplode(_pairs(F.col("words"))).alias("at", "p")).select(*keep, "at", "p.pair", "p.line"))


def _needed(size: int, similarity: float) -> int:
    """The fewest common pairs with which a passage can be close to a wording of ``size`` pairs."""
    return max(1, math.ceil(similarity * size / (2 - similarity) - 1e-9))


def _passages(hits: Column, size: Column, reach: Column, need: Column, similarity: float) -> Column:
    """Every close passage between the start of one run of common pairs and the end of another.

    ``hits`` are the common pairs in text order: ``at``, ``line``, the place ``before``
    of the same pair's last occurrence, and whether a run ``ends``. A passage has
    ``reach`` pairs at most. A repeated common pair counts once.
    """
    place = lambda i: F.get(hits, i)["at"]
    # A beginning with too few common pairs is better left off.
    dense = lambda i, n: (need <= n) | (place(i + n) - place(i) - n < n * (2 / similarity - 1) + 1e-9)
    starts = F.filter(F.sequence(F.lit(0), F.size(hits) - need), lambda i: (
        ((i == 0) | (place(i - 1) < place(i) - 1)) & (place(i + need - 1) - place(i) < reach)
        & dense(i, 1) & dense(i, 4) & dense(i, 16) & dense(i, 64)))

    def ends(i):
        first = F.get(hits, i)
        near = F.filter(F.slice(hits, i + 1, reach), lambda h: h["at"] - first["at"] < reach)
        none = F.array().cast("array<struct<score:double,first:int,last:int,line:int,dice:double>>")

        def step(state, h):
            seen, common = state["seen"] + 1, state["common"] + (h["before"] < first["at"]).cast("int")
            own = common + h["at"] - first["at"] + 1 - seen
            dice = 2 * common / (own + size)
            found = F.struct((2 * common - F.lit(similarity) * (own + size)).alias("score"), first["at"].alias("first"),
                             h["at"].alias("last"), first["line"].alias("line"), dice.alias("dice"))
            return F.struct(seen.alias("seen"), common.alias("common"), F.when(
                h["ends"] & (dice >= similarity), F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

        start = F.struct(F.lit(0).alias("seen"), F.lit(0).alias("common"), none.alias("found"))
        return F.aggregate(near, start, step, lambda state: state["found"])

    return F.when(F.size(hits) >= need, F.flatten(F.transform(starts, ends)))


def find_licences(docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, licences): the known wordings in each document, in line order.

    Each entry has the number of the line it begins on, from 0, the licence's
    identifier and the Dice coefficient. Of passages that share words, the one whose
    common pairs exceed what ``similarity`` asks for by most counts, so a full text
    hides the notices within it; ties go to the first identifier. Rows with equal
    doc_ids, nulls included, are reported together. A null text, or one without a
    notice, has an empty list.
    """
    spark = docs.sparkSession
    wordings = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, licence string, wording string")
    known: dict[int, set[str]] = {}
    lengths: Counter[tuple[int, str]] = Counter()
    for r in _paired(wordings, F.col("wording"), "notice", "licence").collect():
        known.setdefault(r.notice, set()).add(r.pair)
        lengths[r.notice, r.licence] += 1
    number = {pair: i for i, pair in enumerate(sorted(set().union(*known.values())))}
    # Long words are rare. Of a wording's rarer pairs, a close passage holds ``least``.
    marks: dict[str, list[int]] = {}
    sizes = []
    for (notice, licence), length in lengths.items():
        pairs = known[notice]
        need = _needed(len(pairs), similarity)
        least = max(1, need // 4)
        reach = math.floor(length * (2 - similarity) / similarity + 1e-9)
        sizes.append((notice, licence, len(pairs), reach, need, least))
        for pair in sorted(pairs, key=lambda p: (-len(p), p))[:len(pairs) - need + least]:
            marks.setdefault(pair, []).append(notice)
    lexicon = F.broadcast(spark.createDataFrame([(p, i, marks.get(p)) for p, i in number.items()],
                                                "pair string, id int, marks array<int>"))
    members = F.broadcast(spark.createDataFrame([(n, number[p]) for n, pairs in known.items() for p in pairs],
                                                "notice int, id int"))
    sizes = F.broadcast(spark.createDataFrame(sizes, "notice int, licence string, size int, reach int, need int, least int"))

    own = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(f"`{text}`").alias("said"))
    rows = (_paired(own, F.col("said"), "doc", "row").join(lexicon, "pair").groupBy("row").agg(
        F.first("doc").alias("doc"), F.collect_list(F.struct("at", "line", "id")).alias("hits"),
        F.collect_set(F.when(F.col("marks").isNotNull(), F.struct("id", "marks"))).alias("marked"))
        .filter(F.size("marked") > 0))
    likely = (rows.select("row", "doc", "hits", F.flatten("marked.marks").alias("marks"))
              .select("row", "doc", "hits", "marks", F.explode(F.array_distinct("marks")).alias("notice")).join(sizes, "notice")
              .filter(F.size(F.filter("marks", lambda m: m == F.col("notice"))) >= F.col("least")))
    each = Window.partitionBy("row", "notice")
    hits = (likely.select("row", "doc", "notice", "licence", "size", "reach", "need", F.inline("hits"))
            .join(members, ["notice", "id"])
            .withColumn("ends", F.coalesce(F.lead("at").over(each.orderBy("at")) > F.col("at") + 1, F.lit(True)))
            .withColumn("before", F.lag("at", 1, -1).over(Window.partitionBy("row", "notice", "id").orderBy("at"))))
    own = ["doc", "licence", "size", "reach", "need"]
    close = (hits.groupBy("row", "notice").agg(*[F.first(c).alias(c) for c in own], F.array_sort(F.collect_list(
                F.struct("at", "line", "before", "ends"))).alias("hits"))
             .select("row", "doc", "licence", F.inline(_passages(*map(F.col, ("hits", "size", "reach", "need")), similarity))))
    ranked = close.groupBy("row").agg(F.first("doc").alias("doc"), F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("rank"), "licence", "first", "last", "line", "dice"))).alias("all"))
    apart = lambda a, b: (a["last"] + 1 < b["first"]) | (b["last"] + 1 < a["first"])
    chosen = F.aggregate("all", F.slice("all", 1, 0), lambda taken, p: F.when(
        F.forall(taken, lambda t: apart(t, p)), F.concat(taken, F.array(p))).otherwise(taken))
    best = ranked.select("doc", F.explode(chosen).alias("p")).select("doc", F.struct("p.line", "p.licence", "p.dice").alias("found"))
    every = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.lit(None).cast(best.schema["found"].dataType).alias("found"))
    return every.unionByName(best).groupBy("doc").agg(F.array_sort(F.collect_list("found")).alias("licences")).select(
        F.col("doc").alias(doc_id), "licences")
