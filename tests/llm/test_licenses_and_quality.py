"""Licence notices and their inheritance, held-out accuracy, and the whole pipeline."""

import random
import textwrap

import corpus_pipeline
from shelfwise.llm.licenses import NOTICES, RESERVED, license_texts, scan_licenses
from shelfwise.llm.quality import fit_quality, score_quality

FILES = "path string, text string, license string, doc_id long"


def test_own_notice_else_nearest_licence_file(spark):
    rows = [("LICENSE", NOTICES["MIT"][0]), ("a/b/COPYING.txt", "some words\n  " + NOTICES["GPL-3.0"][0]),
            ("a/x.py", "# nothing here\n\nof the and"), ("a/b/c/d.py", "code"), ("a/b/c/e.py", "# licensed under CC BY-NC 4.0"),
            ("top.py", None), (None, "no path"), ("a/bc/x.py", ""), ("a/x.py", "# nothing here\n\nof the and")]
    files = spark.createDataFrame([(*row, "own", i) for i, row in enumerate(rows)], FILES)
    got = {row.doc.doc_id: (row.license, row.licensed_by) for row in scan_licenses(files).collect()}
    assert got == {0: ("MIT", "LICENSE"), 1: ("GPL-3.0", "a/b/COPYING.txt"), 2: ("MIT", "LICENSE"),
                   3: ("GPL-3.0", "a/b/COPYING.txt"), 4: ("CC-BY-NC-4.0", "a/b/c/e.py"), 5: ("MIT", "LICENSE"),
                   6: (None, None), 7: ("MIT", "LICENSE"), 8: ("MIT", "LICENSE")}
    assert scan_licenses(files.limit(0)).collect() == []


def test_every_notice_finds_its_licence(spark):
    rows = [(f"{i}/{name}", f"text before\n{line}\ntext after", name, i)
            for i, (name, lines) in enumerate(NOTICES.items()) for line in lines[:1]]
    for row in scan_licenses(spark.createDataFrame(rows, FILES)).collect():
        assert row.license == row.doc.license


def test_whole_texts_and_wrapped_headers_find_their_licence(spark):
    # made-up holders; the headers are wrapped and commented as in source files
    texts = license_texts()
    gpl = textwrap.fill(NOTICES["GPL-3.0"][2].replace("software;", "software:"), 60)
    asf = textwrap.fill(NOTICES["Apache-2.0"][4], 70)
    comment = lambda text: "# A tool.\n#\n" + textwrap.indent("Copyright (C) 2020 A. Nobody\n" + text, "# ", lambda line: True) + "\n\nimport os\n"
    rows = [(f"{name}/LICENSE", "Copyright (c) 2020 A. Nobody\n\n" + text, name) for name, text in texts.items()]
    rows += [("h/gpl.py", comment(gpl), "GPL-3.0"), ("h/asf.py", comment(asf), "Apache-2.0"),
             ("h/mit.py", comment(texts["MIT"]), "MIT"), ("h/bsd2.py", comment(texts["BSD-2-Clause"]), "BSD-2-Clause"),
             ("h/bsd3.py", comment(texts["BSD-3-Clause"]), "BSD-3-Clause"),
             ("h/line.txt", " ".join(texts["MIT"].split()), "MIT"),
             ("h/tag.c", "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */\nint x;", "GPL-2.0-only WITH Linux-syscall-note"),
             ("h/tag.html", "<!-- SPDX-License-Identifier: MIT-->", "MIT")]
    rows += [(f"prose/{i}", "the work of a person and the use of it in this or any other form", None) for i in range(200)]
    files = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], FILES)
    got = {row.path: row.license for row in scan_licenses(files).collect()}
    assert got == {path: name for path, _, name in rows}


def test_nearest_licence_file_counts_whatever_it_says(spark):
    # made-up terms and holders
    own_terms = "You may look at this code on Mondays if Nobody Inc. agrees."
    rows = [("LICENSE", NOTICES["MIT"][0], "MIT", "LICENSE"), ("a.py", "code", "MIT", "LICENSE"),
            ("vendor/LICENSE.txt", own_terms, "unknown", "vendor/LICENSE.txt"),
            ("vendor/deep/b.py", "code", "unknown", "vendor/LICENSE.txt"),
            ("empty/COPYING", None, "unknown", "empty/COPYING"), ("empty/b.py", "code", "unknown", "empty/COPYING"),
            ("c.py", "# Copyright (c) 2020 Nobody Inc. All rights reserved.\ncode", RESERVED, "c.py"),
            ("two/LICENSE-APACHE", license_texts()["Apache-2.0"], "Apache-2.0", "two/LICENSE-APACHE"),
            ("two/LICENSE-MIT", license_texts()["MIT"], "MIT", "two/LICENSE-MIT"),
            ("two/d.py", "code", "Apache-2.0, MIT", "two/LICENSE-APACHE"),
            ("names/NOTICE", "Written by A. Nobody", "MIT", "LICENSE"), ("names/license.py", "code", "MIT", "LICENSE"),
            ("names/e.py", "code", "MIT", "LICENSE")]
    files = spark.createDataFrame([(path, text, name, i) for i, (path, text, name, _) in enumerate(rows)], FILES)
    got = {row.path: (row.license, row.licensed_by) for row in scan_licenses(files).collect()}
    assert got == {path: (name, by) for path, _, name, by in rows}


def test_quality_separates_held_out_texts(spark):
    # made-up prose and made-up junk: shouting and symbols after each word
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["an", "the", "re", "or", "sh"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(5, 80))]
        bad = i % 3 == 0
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), "s", int(not bad)))
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", "s", 0)],
                                 "doc_id long, text string, score string, quality int")
    labels = docs.select("doc_id", "quality")
    model = fit_quality(docs, labels.where("doc_id % 4 > 0"))
    got = {row.doc.doc_id: row.score for row in score_quality(docs, model).collect()}
    held = [row for row in rows if row[0] % 4 == 0]
    assert sum((got[row[0]] >= 0.5) == bool(row[3]) for row in held) >= 0.97 * len(held)
    assert all(0 <= score <= 1 for score in got.values()) and len(got) == 602
    nothing = fit_quality(docs, labels.limit(0))
    assert {row.score for row in score_quality(docs, nothing).collect()} == {0.5}


def test_pipeline_keeps_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    got = corpus_pipeline.run(spark, tiny)
    rows = got.collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert all(row.round_trip for row in rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tiny).columns == docs.columns, name
        assert stage(spark, docs.limit(0), tiny).count() == 0, name
