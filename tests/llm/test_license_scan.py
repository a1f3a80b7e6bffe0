"""Licence scan on stored texts and on made-up texts around templates."""

from __future__ import annotations

from sluice.llm import license_scan as s
from sluice.sources.tables import read_table

LINES = {"Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License.",
         "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0."}


def test_finds_all_notices_of_stored_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    found = {(r.doc_id, r.license) for r in s.scan_licenses(docs, s.TEMPLATES).collect()}
    want = {(r.doc_id, name) for r in docs.collect() for name, line in LINES.items() if line in " ".join(r.text.split())}
    assert want and found == want


def test_whole_part_and_absent_templates(spark):
    terms = s.TEMPLATES["GPL-terms"]
    half = " ".join(terms.split()[:14])
    changed = terms.replace("published", "given out")
    texts = [None, "", "a b", f"{'word ' * 999}{terms.upper()} {'word ' * 50}{terms}", half, f"x {changed} y", "free software " * 20_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "y")], "doc_id long, text string, license string")
    rows = sorted((r.doc_id, r.license, r.first_word) for r in s.scan_licenses(docs, s.TEMPLATES).collect())
    size = len(terms.split())
    assert rows == [(3, "GPL-terms", 999)] * 2 + [(3, "GPL-terms", 999 + size + 50)] * 2 + [(5, "GPL-terms", 1)]


def test_notices_and_whole_texts(spark):
    """Names and years here are made up."""
    isc = s.TEXTS["ISC-text"].replace("<copyright notice>", "Copyright (c) 2001, A. Nobody")
    gpl = s.TEXTS["GPL-2.0-text"].split()
    texts = {
        "MPL-2.0-terms": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not",
        "CC-BY-SA-4.0": "Text: this work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "ISC-text": f"some_tool\n\n{isc}",
        "BSD-3-Clause-text": s.TEXTS["BSD-3-Clause-text"].replace("University", "Nobody Company"),
        "GPL-2.0-text": " ".join(gpl[300:2700]),
        "own": "Nobody may copy this made-up manual without a written permit",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    templates = s.TEMPLATES | {"own": texts["own"]}
    found = {(r.doc_id, r.license) for r in s.scan_licenses(docs, templates).collect()}
    assert found >= set(enumerate(texts))
    assert {name for k, name in found if k in (0, 1, 5)} == {"MPL-2.0-terms", "CC-BY-SA-4.0", "own"}


def test_every_template_is_found_in_itself(spark):
    docs = spark.createDataFrame([(name, text) for name, text in s.TEMPLATES.items()], "doc_id string, text string")
    rows = s.scan_licenses(docs, s.TEMPLATES).where("doc_id = license").collect()
    assert sorted((r.doc_id, r.containment) for r in rows) == [(name, 1.0) for name in sorted(s.TEMPLATES)]


def test_edited_notice_at_every_start(spark):
    """Made-up template of 25 shingles; ten words inserted after the fifteenth leave 21 of them."""
    words = [f"t{k}" for k in range(29)]
    edited = [*words[:15], *(f"new{k}" for k in range(10)), *words[15:]]
    docs = spark.createDataFrame([(k, " ".join(["x"] * k + edited + ["y"] * 60)) for k in range(60)], "doc_id long, text string")
    rows = sorted(tuple(r) for r in s.scan_licenses(docs, {"made-up": " ".join(words)}).collect())
    assert rows == [(k, "made-up", k, 21 / 25) for k in range(60)]


def test_copies_in_a_row_and_moved_parts(spark):
    words = [f"t{k}" for k in range(40)]
    texts = [words * 3, words[20:] + words[:20], words[:20] + ["x"] * 60 + words[20:]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = sorted((r.doc_id, r.first_word) for r in s.scan_licenses(docs, {"made-up": " ".join(words)}).collect())
    assert rows == [(0, 0), (0, 40), (0, 80), (1, 0)]


def test_no_documents(spark):
    assert s.scan_licenses(spark.createDataFrame([], "doc_id long, text string"), s.TEMPLATES).collect() == []
