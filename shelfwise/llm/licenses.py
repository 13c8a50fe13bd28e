"""Which licence each file is under: notices in its text, else the nearest licence file above it.

Licences are known by their whole texts (``license_texts``), their standard
headers and the lines that usually name them.  A text matches when the TF-IDF
vectors of its words and of the notice have a high cosine; each word counts
once.  Compared are the whole text of a licence file, and every line and every
run of passages of any file, joined across line breaks.  All steps are
DataFrame operations.  Only files that hold a telling word of some notice are
looked at closely; without one no part can reach the cosine, because the
remaining words weigh too little.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.working import materialize

#: A notice by which an author keeps all rights.
RESERVED = "LicenseRef-All-Rights-Reserved"

#: A BSD licence whose clauses are not told.
SOME_BSD = "LicenseRef-BSD"

#: What the texts of other licences may say too; counts only where no other licence matches, the first before the second.
VAGUE = [SOME_BSD, RESERVED]

_GNU = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
        "as published by the Free Software Foundation; either version {version} of the License, or (at your option) "
        "any later version.")
_NO_WARRANTY = (" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more "
                "details. You should have received a copy of the GNU {name} along with this {work}.")
_AS_IS = (" Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
          "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
          "for the specific language governing permissions and limitations under the License.")
_APACHE = (" you may not use this file except in compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0")
_ASF = ("Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE "
        "file distributed with this work for additional information regarding copyright ownership. The ASF licenses this "
        "file to You under the Apache License, Version 2.0 (the \"License\");")


def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    """The line that names a GNU licence, and its standard header without and with the warranty's part."""
    words = {"name": name, "version": version, "work": work}
    return [f"This work is licensed under the GNU {name}, version {version}.", _GNU.format(**words),
            (_GNU + _NO_WARRANTY).format(**words)]


def _creative_commons(code: str, name: str) -> list[str]:
    return [f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 License.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"{name} 4.0 International", f"Creative Commons {name} 4.0 International Public License"]


#: Lines and headers by which files state their licence, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\");" + _APACHE,
                   "Licensed under the Apache License, Version 2.0 (the \"License\");" + _APACHE + _AS_IS,
                   _ASF + _APACHE, _ASF + _APACHE + _AS_IS],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": ["Released under the ISC License."],
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    SOME_BSD: ["Redistribution and use in source and binary forms, with or without modification, are permitted",
               "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    RESERVED: ["All rights reserved.", "Proprietary and confidential.",
               "Unauthorized copying of this file, via any medium, is strictly prohibited."],
}

#: A licence file that matches no known licence.
UNKNOWN = "unknown"

#: Names of files that license their whole directory, such as LICENSE-MIT, COPYING.LESSER or MIT-LICENSE.txt; not license.py.
LICENSE_FILE = (r"(?i)(?:^|/)(?:[a-z0-9.]+[-_])?(?:copying|(?:un)?licen[cs]e)(?:[-_][^./]*(?:\.\d[^./]*)*)?"
                r"(?:\.(?:txt|text|md|markdown|rst|adoc|html?|rtf|lesser|lib|mit|apache2?|bsd|isc|mpl|[al]?gpl)(?:[-_]?v?\d[\d.]*)?)*$")

#: A file of this name licenses its directory if it states a licence; many only name authors.
NOTICE_FILE = r"(?i)(?:^|/)notice(?:[-_.][^/]*)?$"

#: Least cosine of a text and a notice.
SIMILARITY = 0.8

#: Notices of up to so many passages are looked for inside files; longer texts are compared with whole licence files.
PASSAGES = 5

#: A line that names a holder of rights; it stands between passages and belongs to none.
_HOLDER = r"(?im)^[^\p{Alnum}\n]*(?:copyright[^\w\n]*(?:c\b|©|by\b|\d{4})|\(c\)[^\w\n]*\d{4}|©).*$"

_TAG = "SPDX-License-Identifier:"
_ID = r"\(*[\w.:+-]*[\w+]\)*"


def license_texts() -> dict[str, str]:
    """The whole texts of licences, by SPDX identifier."""
    return {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def _terms(text: Column) -> Column:
    """The distinct words of a text: small letters and digits."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), "[^a-z0-9]+")), "")


def _passages(text: Column) -> Column:
    """The words of each run of lines; a line without words ends it, such as a bare comment sign."""
    parts = F.split(F.regexp_replace(text, _HOLDER, ""), "\n[^a-zA-Z0-9\n]*\n")
    return F.filter(F.transform(parts, _terms), lambda terms: F.size(terms) > 0)


def _constant(terms: list[str]) -> Column:
    return F.split(F.lit(" ".join(terms)), " ")


def _is_license_file() -> Column:
    return F.coalesce(F.col("path").rlike(LICENSE_FILE) | F.col("path").rlike(NOTICE_FILE), F.lit(False))


def _weights(files: DataFrame, notices: list[list[str]]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of every notice's word over all files, and that of a word seen nowhere."""
    vocabulary = sorted({term for terms in notices for term in terms})
    per_file = files.select(F.explode(F.array_intersect(_terms("text"), _constant(vocabulary))).alias("term"))
    # one row per notice word, and one for the number of files
    counts = {row.term: row["count"] for row in per_file.groupBy("term").count().collect()}
    total = files.count()
    weight = {term: math.log((1 + total) / (1 + counts.get(term, 0))) + 1 for term in vocabulary}
    return weight, math.log(1 + total) + 1


def _telling(terms: list[str], weight: dict[str, float], similarity: float) -> list[str]:
    """The heaviest words of a notice; those left out could not reach the cosine together."""
    ordered = sorted(terms, key=lambda term: weight[term])
    norm = math.fsum(weight[term] ** 2 for term in terms)
    left_out = 0.0
    for i, term in enumerate(ordered):
        left_out += weight[term] ** 2
        if left_out >= norm * similarity ** 2 * (1 - 1e-9):
            return ordered[i:]
    return ordered


def _parts(signal: Column) -> Column:
    """What is compared of ``(path, text, passages)``, as ``(whole, terms)``.

    That is each line, each run of passages, and all of a licence file.
    """
    # of "Copyright (c) 2020 Somebody. All rights reserved." the end is the notice
    lines = F.split(F.regexp_replace("text", r"(?im)^.*(?:copyright|\(c\)|©).*(?=all rights reserved)", ""), "\n")
    n = F.size("passages")
    runs = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda first: F.filter(
        F.transform(F.sequence(F.lit(1), F.least(F.lit(PASSAGES), n - first + 1)),
                    lambda length: F.array_distinct(F.flatten(F.slice("passages", first, length)))),
        lambda terms: F.arrays_overlap(terms, signal))))
    inside = F.array_distinct(F.concat(
        F.filter(F.transform(lines, _terms), lambda terms: F.arrays_overlap(terms, signal)), runs))
    whole = F.when(_is_license_file(), F.array(F.array_distinct(F.flatten("passages")))).otherwise(F.array())
    as_parts = lambda parts, is_whole: F.transform(
        parts, lambda terms: F.struct(F.lit(is_whole).alias("whole"), terms.alias("terms")))
    return F.when(n > 0, F.concat(as_parts(inside, False), as_parts(whole, True)))


def _tagged() -> Column:
    """The licence by a file's SPDX tags, which are taken at their word; several hold together."""
    tags = F.array_distinct(F.regexp_extract_all(
        "text", F.lit(rf"{_TAG}[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"), 1))
    several = F.transform(tags, lambda tag: F.when(tag.contains(" OR "), F.concat(F.lit("("), tag, F.lit(")"))).otherwise(tag))
    return F.when(F.size(tags) == 1, tags[0]).when(F.size(tags) > 1, F.array_join(several, " AND "))


def license_notices(files: DataFrame, notices: dict[str, list[str]] | None = None,
                    similarity: float = SIMILARITY) -> DataFrame:
    """``(path, license, score)``: the best-matching licence of each file that states one.

    An SPDX tag counts before all else.  Ties go to the first identifier in
    alphabetical order.  Given ``notices`` take the place of the known ones.
    """
    spark = files.sparkSession
    short = [(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    long = [] if notices else list(license_texts().items())
    listed = spark.createDataFrame(short + long, "license string, text string").select(
        "license", F.array_distinct(F.flatten(_passages(F.col("text")))).alias("terms"), F.size(_passages(F.col("text"))).alias("n"))
    # (licence, whether it is compared with whole files, words)
    known = []
    for i, row in enumerate(listed.collect()):
        if row.n <= PASSAGES:
            known.append((row.license, False, row.terms))
        if i >= len(short):
            known.append((row.license, True, row.terms))
    weight, unseen = _weights(files, [terms for *_, terms in known])
    telling = sorted({term for _, whole, terms in known if not whole for term in _telling(terms, weight, similarity)})
    signal = _constant(telling)
    held = {(whole, term): [] for whole in (False, True) for term in weight}
    for i, (_, whole, terms) in enumerate(known):
        for term in terms:
            held[whole, term].append(i)
    words = spark.createDataFrame([(whole, term, weight[term] ** 2, ids) for (whole, term), ids in held.items()],
                                  "whole boolean, term string, square double, notices array<int>")
    norms = spark.createDataFrame([(i, name, math.sqrt(math.fsum(weight[term] ** 2 for term in terms)))
                                   for i, (name, _, terms) in enumerate(known)], "notice int, license string, norm double")
    tagged = F.col("text").contains(_TAG)
    closer = files.select("path", "text").where(F.arrays_overlap(_terms("text"), signal) | _is_license_file() | tagged)
    parts = (closer.select("path", "text", _passages(F.col("text")).alias("passages"))
             .select("path", F.monotonically_increasing_id().alias("row"), F.posexplode(_parts(signal)).alias("part", "of"))
             .select("path", "row", "part", "of.whole", F.explode("of.terms").alias("term")))
    # the notices' words are a constant of some thousand rows
    lengths = (parts.join(F.broadcast(words), ["whole", "term"], "left")
               .groupBy("path", "row", "part")
               .agg(F.sqrt(F.sum(F.coalesce("square", F.lit(unseen ** 2)))).alias("length"),
                    F.collect_list(F.when(F.size("notices") > 0, F.struct("square", "notices"))).alias("hits")))
    scored = (lengths.select("path", "row", "part", "length", F.explode("hits").alias("hit"))
              .select("path", "row", "part", "length", "hit.square", F.explode("hit.notices").alias("notice"))
              .groupBy("path", "row", "part", "notice").agg((F.sum("square") / F.first("length")).alias("shared"))
              .join(F.broadcast(norms), "notice")
              .select("path", "license", F.round(F.col("shared") / F.col("norm"), 9).alias("score"))
              .where(F.col("score") >= similarity))
    vague = F.array_position(F.array(*[F.lit(name) for name in VAGUE]), F.col("license")).cast("int")
    stated = scored.select("path", vague.alias("rank"), "license", "score").unionByName(
        closer.where(tagged).select("path", F.lit(-1).alias("rank"), _tagged().alias("license"), F.lit(1.0).alias("score"))
        .where("license is not null"))
    return (stated.groupBy("path").agg(F.min(F.struct("rank", (-F.col("score")).alias("away"), "license")).alias("best"))
            .select("path", "best.license", (-F.col("best.away")).alias("score")))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _ancestors(folder: Column) -> Column:
    """A folder and all those above it; the top is the empty string."""
    parts = F.split(folder, "/")
    return F.array_union(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None,
                  similarity: float = SIMILARITY) -> DataFrame:
    """``(doc, path, license, score, licensed_by)`` for every row of ``files(path, text, ...)``.

    A file's own notice counts first; ``licensed_by`` is then its own path.
    Otherwise the file inherits from the licence files in the nearest folder
    above it that has any, and ``licensed_by`` names the first of them.  If
    they state several licences, all are listed, and ``score`` is the least.
    A licence file that matches none is ``unknown``, without a score, and so
    is what lies below it, unless another one beside it is known.  All three
    are null when there is neither notice nor licence file.  Whole texts are
    read.  A null text states nothing, a null path inherits nothing, and rows
    with the same path share their notices.  ``doc`` has the other columns.
    """
    stated = materialize(license_notices(files, notices, similarity), "licenses")
    unmatched = (files.select("path").where(F.col("path").rlike(LICENSE_FILE)).distinct().join(stated, "path", "left_anti")
                 .select("path", F.lit(UNKNOWN).alias("license"), F.lit(None).cast("double").alias("score")))
    own = materialize(stated.unionByName(unmatched), "licenses")
    is_known = F.col("license") != UNKNOWN
    folders = materialize(
        own.where(_is_license_file()).groupBy(_folder(F.col("path")).alias("folder"))
        .agg(F.coalesce(F.min(F.when(is_known, F.col("path"))), F.min("path")).alias("path"),
             F.array_join(F.array_sort(F.collect_set(F.when(is_known, F.col("license")))), ", ").alias("known"),
             F.min("score").alias("score"))
        .select("folder", F.struct("path", F.when(F.col("known") != "", F.col("known")).otherwise(UNKNOWN).alias("license"),
                                   "score").alias("above")), "licenses")
    others = [files[c] for c in files.columns if c not in ("path", "text")]
    paths = files.select(F.struct(*others).alias("doc") if others else F.struct(F.lit(None)).alias("doc"), "path")
    below = paths.select(_folder(F.col("path")).alias("within")).distinct()
    inherited = materialize(
        below.select("within", F.explode(_ancestors(F.col("within"))).alias("folder")).join(folders, "folder")
        .groupBy("within").agg(F.max_by("above", F.length("folder")).alias("above")), "licenses")
    found = (paths.withColumn("within", _folder(F.col("path"))).join(own, "path", "left")
             .join(inherited, "within", "left"))
    has_own = F.col("license").isNotNull()
    return found.select(
        "doc", "path", F.coalesce("license", "above.license").alias("license"),
        F.when(has_own, F.col("score")).otherwise(F.col("above.score")).alias("score"),
        F.when(has_own, F.col("path")).otherwise(F.col("above.path")).alias("licensed_by"))
