"""Ranked search against scores worked out term by term.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from valuelens.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _want(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in _terms(text)), i))
        want += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(want)


def _texts():
    rng = random.Random(1)
    words = [f"W{k}" for k in range(60)] + ["é", "Été", "汉字", "a-b", "x_y", "foo.bar"]
    docs = [(k, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for k in range(300)]
    docs += [(1000 + k, docs[7][1]) for k in range(40)]
    return rng, words, [*docs, (2000, None), (2001, ""), (2002, "... !"), (2003, "w1" * 50_000), (2004, "w1 " * 50_000)]


def test_ranks_match_brute_force(spark):
    rng, words, docs = _texts()
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)] + [(90, "w3 w3 W3"), (91, None), (92, ""), (93, "unheard"), (94, "w1w1")]
    table = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, rank int").repartition(7)
    for block in (4_000_000, 300):
        found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), block_chars=block)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == _want(docs, items, 10)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).collect()] == [(1, 1, 1), (1, 2, 1)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
