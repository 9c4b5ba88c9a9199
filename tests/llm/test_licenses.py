"""The licence scan against a search word by word, and its signatures on texts whose licence is known."""

import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from valuelens.llm.license_rules import RULES
from valuelens.llm.licenses import PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

KNOWN = [
    ("Licensed under the Apache License, Version 2.0 (the \"License\");", "apache-2.0", 1.0),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0-or-later", 0.8),
    ("// Released under\n// the MIT License.", "mit", 0.8),
    ("under GPLv2, see below", "gpl-2.0", 0.8),
    ("the GNU Lesser General Public License, version 2.1", "gpl,lgpl-2.1", 0.8),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit", 1.0),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa-4.0", 0.8),
    ("CC BY-SA 4.0", "cc-by,cc-by-sa-4.0", 0.8),
    ("CC-BY", "cc-by", 0.4),
    ("Copyright (c) 2020. All rights reserved.", "copyright,reserved", 0.4),
    ("The apache flew to a general meeting of the public.", "", 0.0),
]


def test_known_texts(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _, _) in enumerate(KNOWN)], "doc_id long, text string, labels string")
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()}
    assert got == {k: (labels, score) for k, (_, labels, score) in enumerate(KNOWN)}


def test_phrases_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["CC", "by", "General", "public", "license", "all", "Rights", "reserved", "é", "x1"]
    texts = ["".join(w + rng.choice([" ", "-", ".\n", "_"]) for w in rng.choices(parts, k=60)) for _ in range(150)]
    texts += ["cc by cc by", "cc by" * 3, "general public license " * 20_000, None, "", " . ", "cc", "a" * 100_000]
    rows = [(k, t) for k, t in enumerate(texts)] + [(0, texts[0])]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = WORD.findall((texts[r.doc_id] or "").translate(LOWER))
        hits = sorted((i, label) for p, label in PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base) == (len(words), len(hits))
        assert (r.first_word, r.last_word) == ((hits[0][0], hits[-1][0]) if hits else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(r.labels.split(",")) >= {label for _, label in hits}


def test_matches_inside_stronger_ones_are_left_out(spark):
    text = "see the GNU General Public License version 3 or later, and the gpl"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(m.label, m.start, m.end) for m in row.matches] == [("gpl-3.0-or-later", 2, 10), ("gpl", 12, 13)]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("strength", [1, 2, 3])
def test_every_match_has_a_keyword_of_its_rule(strength):
    # What only looks ahead is no part of the match.
    rules = [(set(keywords), re.compile(re.sub(r"\(\?=.*$|\(\?!.*?\)", "", expression).replace(r"\S", "[a-z]"), re.ASCII))
             for s, _, keywords, expression in RULES if s == strength]

    @settings(max_examples=300, deadline=None, database=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
    @given(st.data())
    def check(data):
        keywords, matched = data.draw(st.sampled_from(rules))
        assert keywords & set(data.draw(st.from_regex(matched, fullmatch=True)).split())

    check()
