"""Each operator on small rows: against a brute-force version, a round trip or texts whose answer is known.

All texts are made up for the tests.
"""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuelens.llm import (decontamination, language, mixing, near_duplicates, neighbours, pages, quality, repeated_lines,
                           token_counts, tokens, toxicity)

DOCS = "doc_id long, text string, lang string, source string, kept boolean, id long, component long"


def _docs(spark, texts, sources=None, langs=None):
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), None, 7, 7) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def _words(rng, n, pool=400):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    return [(1, None), (2, ""), (3, "  \n\t "), (4, "word"), (5, "word"), (6, "a" * 20000), (7, "x y " * 30000), (8, "... 123 !")]


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    rng = random.Random(1)
    texts = list(odd_texts)
    for k in range(12):
        base = _words(rng, rng.choice([6, 12, 60, 200]))
        for j in range(5):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 12) + 1)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append((100 + 10 * k + j, " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(_docs(spark, texts), words=2).collect()}
    sets = {i: {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for i, t in texts}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root[a], root[b]))
            root = {i: x if r == y else r for i, r in root.items()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_duplicates_compare_few_texts_of_one_origin(spark, monkeypatch):
    """Texts made from one, each with words of its own, are alike but do not link: their pairs must not all be compared in full."""
    rng = random.Random(12)
    base, texts, compared = _words(rng, 300, 100_000), [], []
    for k in range(60):
        copy = list(base)
        for at in rng.sample(range(300), 18):
            copy[at] = f"own{k}x{at}"
        texts.append((k, " ".join(copy)))
    texts.append((60, texts[59][1] + " end"))
    group = near_duplicates.group_similar

    def counting(items, keys, distance, near, confirm):
        def counted(pairs):
            compared.append(pairs.count())
            return confirm(pairs)
        return group(items, keys, distance, near, counted)

    monkeypatch.setattr(near_duplicates, "group_similar", counting)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(_docs(spark, texts), words=2).collect()}
    assert got == {k: k for k in range(60)} | {60: 59}
    assert sum(compared) <= len(texts)


def test_repeated_lines_keep_one_of_each_group(spark, odd_texts):
    line = "the quick brown fox jumps over a lazy dog near the old river bank at noon"
    texts = [*odd_texts, (20, f"{line}\nshort one"), (21, f"own words of this text here now\n{line}\nshort one\n{line.upper()}"), (22, line)]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got[20] == (texts[-3][1], 0)
    assert got[21] == ("own words of this text here now", 3)
    assert got[22] == ("", 1)
    assert {i: got[i] for i, _ in odd_texts} == {i: (t, 0) for i, t in odd_texts} | {5: ("", 1)}


def test_repeated_lines_may_be_short_or_without_blanks(spark):
    unspaced = "".join(chr(0x4E00 + k * 37 % 5000) for k in range(60))
    texts = [(1, f"Home\n\nall rights reserved.\n{unspaced}"), (2, f"home\n\nAll rights reserved.\n{unspaced[:30]}x{unspaced[31:]}\nown")]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {1: (texts[0][1], 0), 2: ("\nown", 3)}


def test_repeated_lines_find_small_edits(spark):
    rng = random.Random(2)
    words = _words(rng, 400, 10_000)
    edited = list(words)
    edited[200] = edited[200] + "x"
    texts = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(_words(rng, 400, 10_000)))]
    got = {r.doc_id: r.lines_dropped for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_repeated_lines_find_a_changed_word_in_lines_of_any_length(spark):
    rng = random.Random(8)
    texts = []
    for k in range(120):
        words = _words(rng, (10, 25, 50)[k % 3], 10_000)
        edited = list(words)
        edited[rng.randrange(len(words))] = "other"
        texts += [(k, " ".join(words)), (1000 + k, " ".join(edited))]
    got = {r.doc_id: r.lines_dropped for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert not any(got[k] for k in range(120))
    assert all(sum(got[1000 + k] for k in range(n, 120, 3)) >= 39 for n in range(3))


def test_repeated_lines_compare_few_lines_of_one_origin(spark, monkeypatch):
    """Lines made from one, each with more words of its own than may differ, must not all be compared word by word."""
    rng = random.Random(13)
    base, texts, compared = _words(rng, 60, 100_000), [], []
    for k in range(80):
        line = list(base)
        for at in rng.sample(range(60), 9):
            line[at] = f"own{k}x{at}"
        texts.append((k, " ".join(line)))
    texts.append((80, texts[79][1] + " end"))
    group = repeated_lines.group_similar

    def counting(items, keys, distance, near, confirm):
        def counted(pairs):
            compared.append(pairs.count())
            return confirm(pairs)
        return group(items, keys, distance, near, counted)

    monkeypatch.setattr(repeated_lines, "group_similar", counting)
    got = {r.doc_id: r.lines_dropped for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got[80] == 1
    assert sum(compared) <= 2 * len(texts)


def test_repeated_lines_meet_under_one_key_only(spark, monkeypatch):
    """Near-copies share most of their keys: a pair must come up once, not once under every key."""
    rng = random.Random(14)
    base, texts, met = _words(rng, 40, 100_000), [], []
    for k in range(20):
        texts.append((k, " ".join([*base[:2 * k], f"own{k}", *base[2 * k + 1:]])))
    group = repeated_lines.group_similar

    def counting(items, keys, distance, near, confirm):
        held = items.join(keys, "id")
        pairs = held.alias("x").join(held.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & near("x", "y"))
        met.append((pairs.count(), pairs.select("x.id", "y.id").distinct().count()))
        return group(items, keys, distance, near, confirm)

    monkeypatch.setattr(repeated_lines, "group_similar", counting)
    got = {r.doc_id: r.lines_dropped for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {k: int(k > 0) for k in range(20)}
    assert met[0][0] == met[0][1] > 100


def test_benchmark_items_are_found_despite_edits(spark, odd_texts):
    rng = random.Random(3)
    items = [(k, " ".join(_words(rng, 20 + k, 5000))) for k in range(30)]
    texts = list(odd_texts)
    for k, item in items:
        words = item.split()
        for _ in range(k % 4):
            del words[rng.randrange(len(words))]
        texts.append((100 + k, " ".join(_words(rng, 50, 5000) + words + _words(rng, 50, 5000))))
    texts.append((500, " ".join(_words(rng, 3000, 5000))))
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(_docs(spark, texts), benchmark).collect()}
    assert got == {(100 + k, k): k % 4 for k, _ in items}
    kept = {r.doc_id for r in decontamination.drop_contaminated(_docs(spark, texts), benchmark).collect()}
    assert kept == {i for i, _ in odd_texts} | {500}


def test_languages(spark, odd_texts):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sche", "rung", "ein", "ach"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(40))

    train = [(k, text("ab"[k % 2] * 2)) for k in range(40)]
    pieces = language.vocabulary()
    names, p = language.train_languages(_docs(spark, train, langs={k: "ab"[k % 2] * 2 for k in range(40)}), pieces)
    test = [*odd_texts, *((100 + k, text("ab"[k % 2] * 2)) for k in range(20))]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(_docs(spark, test), names, pieces, p).collect()}
    assert all(got[100 + k][0] == "ab"[k % 2] * 2 for k in range(20))
    assert [got[i] for i in (1, 2, 3, 8)] == [("und", 0.0)] * 4
    assert all(0 <= s <= 1 for _, s in got.values())


def test_copies_take_one_place_in_the_language_sample(spark):
    texts = [*((k, "gleich " * 5) for k in range(50)), *((100 + k, f"wort{chr(97 + k)} ") for k in range(9))]
    docs = _docs(spark, texts, langs={k: "de" for k, _ in texts})
    assert sorted(language.sample_texts(docs, 10)) == sorted(("de", t) for t in {t for _, t in texts})


def test_forward_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    p = np.array([[0.3], [0.2], [0.25], [0.15], [0.1]])
    got = language.forward(language.PieceTable(pieces), language._letters([b"abab"]), p)[0, -1, 0]

    def total(word):
        return 1.0 if not word else sum(p[k, 0] * total(word[len(x):]) for k, x in enumerate(pieces) if word.startswith(x))

    assert got == pytest.approx(total(b"abab"))


def test_mix_fills_sources_up_to_three_times(spark, odd_texts):
    texts = [(k, "w " * (5 + k % 7)) for k in range(10, 400)]
    sources = {k: "big" if k > 60 else "tiny" if k < 20 else None for k, _ in texts}
    rows = mixing.mix_sources(_docs(spark, [*odd_texts, *texts], sources)).collect()
    assert len(rows) == len(texts) + len(odd_texts)
    sizes, targets, taken = {}, {}, {}
    for r in rows:
        sizes[r.source] = r.source_size
        targets[r.source] = r.target
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 3 * r.size
    weights, left, want = {"big": 5, "tiny": 2, None: 1}, sum(sizes.values()), {}
    while True:
        full = [s for s in sizes if s not in want and left * weights[s] / sum(w for x, w in weights.items() if x not in want) > 3 * sizes[s]]
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        left = sum(sizes.values()) - sum(want.values())
    open_weight = sum(w for s, w in weights.items() if s not in want)
    want |= {s: left * w / open_weight for s, w in weights.items() if s not in want}
    assert targets == pytest.approx(want)


def test_tokens_of_lines_sum_to_the_text(spark, odd_texts):
    texts = [*odd_texts, (50, "one two\n\nthree <|endoftext|> four\n"), (51, "é" * 50 + "\nß")]
    got = {r.doc_id: r for r in token_counts.count_tokens(_docs(spark, texts)).collect()}
    assert all(sum(r.section_tokens) == r.n_tokens for r in got.values())
    assert len(got[50].section_tokens) == 3 and got[1].n_tokens == got[2].n_tokens == 0
    assert token_counts.attribute(np.array([2, 5, 6]), np.array([3, 6])).tolist() == [2, 1]
    assert token_counts.attribute(np.array([2, 5, 6]), np.array([3, 6]), "end").tolist() == [1, 2]


def test_tokens_of_very_long_runs(spark):
    texts = [(1, " " * 1_000_000), (2, "a" + " \n" * 500_000 + "b"), (3, "é" * 300_000), (4, None)]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(_docs(spark, texts)).collect()}
    assert got[1] == 1_000_000 and got[2] > 500_000 and got[3] > 0 and got[4] == 0


def test_long_runs_of_blanks_are_cut_like_short_ones():
    ranks = {bytes([k]): k for k in range(256)} | {b"  ": 256, b"    ": 257, b" b": 258, b"\n\n": 259}
    encode = tokens.ByteEncoder(ranks)
    for blank in (" ", "\n", " \n", "\u2003"):
        for text in ("a{}b", "{}b", "a{}", "{}", "{}a{}b", "x 1{}!{}"):
            text = text.replace("{}", blank * 12_000)
            assert encode(text) == encode.split.encode_ordinary(text)


def test_toxicity_on_held_out_texts(spark, odd_texts):
    rng = random.Random(5)
    insults = ["grobbelwutz", "schnarfling", "plonkhead"]

    def text(toxic):
        words = _words(rng, 120)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(100), rng.choice(insults))
        return " ".join(words)

    train = spark.createDataFrame([(text(k % 2), k % 2) for k in range(200)], "text string, toxic int")
    test = [*odd_texts, *((100 + k, text(k % 2)) for k in range(40))]
    got = {r.doc_id: r for r in toxicity.score_toxicity(_docs(spark, test), toxicity.train_toxicity(train)).collect()}
    assert sum(got[100 + k].predicted == k % 2 for k in range(40)) >= 38
    assert all(got[i].predicted == 0 for i, _ in odd_texts)
    none = toxicity.score_toxicity(_docs(spark, test), toxicity.train_toxicity(train.where("toxic = 9")))
    assert none.where("predicted = 1").count() == 0


def test_quality_tells_prose_from_junk(spark, odd_texts):
    rng = random.Random(6)
    good = [(1000 + k, " ".join(w.replace("w", "word") + "abc"[k % 3] for w in _words(rng, 150))) for k in range(60)]
    good = [(i, "".join(c if not c.isdigit() else "etaoinshrd"[int(c)] for c in t)) for i, t in good]
    junk = [(2000 + k, " ".join(f"X{k}***$$ BUY!!" for _ in range(60))) for k in range(20)]
    got = {r.doc_id: r for r in quality.score_quality(_docs(spark, [*odd_texts, *good, *junk])).collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in junk)
    assert got[1].score == got[2].score == 0


def test_quality_does_not_judge_scripts_by_bytes_or_blanks(spark):
    russian = " ".join("обычное предложение номер которое рассказывает историю маленького города возле широкой реки где люди живут спокойно работают учатся".split())
    chinese = "".join(chr(0x4E00 + k * 37 % 3000) for k in range(300))
    votes = {r.doc_id: r.votes for r in quality.score_quality(_docs(spark, [(1, russian), (2, chinese)])).collect()}
    assert "0" not in votes[1] and "0" not in votes[2]


def test_copies_take_one_place_in_the_quality_sample(spark):
    texts = spark.createDataFrame([("same text",)] * 50 + [(f"text {k}",) for k in range(9)] + [(None,), ("",)], "text string")
    assert sorted(r.text for r in quality.different_texts(texts, 10).collect()) == sorted(["same text", *(f"text {k}" for k in range(9))])


def test_page_text_leaves_furniture_out(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=x>menu words</a></nav><article><h1>Head &amp; line {0}</h1><p>Some  text of {0}"
            " page, long enough to be a text.<p>More\n<b>text</b> here.</article><div class='ad'>buy this now</div><footer>foot</footer></body></html>")
    table = spark.createDataFrame([(k, "u", page.format(k)) for k in range(30)] + [(90, None, None), (91, "u", ""), (92, "u", "<p"), (93, "u", "</div>plain")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in pages.extract_text(table, pages.train_extraction(table)).collect()}
    assert got[3].text == "Head & line 3\n\nSome text of 3 page, long enough to be a text.\n\nMore text here."
    assert (got[90].text, got[91].text, got[90].n_chars) == ("", "", 0) and len(got) == 34


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta name=a><body><p>All words</p></body></html>",
    "<html><head><title>t</title><script>x</script><div><p>All words</p></div>",
    "<head><style>x</style>All words",
    "<head><title>t</title></head><body><div><button>Buy</div><p>All words</p>",
    "<body><div><select><option>One</div><div><object>none</div><p>All words</p>",
    "<body><p><button><div>Buy</div></button>All words</p>"])
def test_unclosed_silent_elements_end_with_their_parent(html):
    assert [text for _, text in pages.read_page(html)[2]] == ["All words"]


def test_kept_nodes_lie_in_kept_nodes():
    parents = np.array([0, 0, 1, 1, 0, 4])
    assert pages.kept_nodes(parents, np.array([0, -1.0, 3, -2, -5, 4])).tolist() == [True, True, True, False, False, False]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    v = rng.standard_normal((400, 16)).round(3)
    v[50:90] = v[50]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0").select("vec_id")).collect()
    assert len(got) == 20 * 20
    hits = 0
    for q in range(0, 400, 20):
        s = v @ v[q]
        s[q] = -np.inf
        want = np.lexsort((np.arange(400), -s.round(9)))[:20].tolist()
        hits += len({r.vec_id for r in got if r.query_id == q} & set(want))
    assert hits >= 0.98 * 400


@pytest.mark.parametrize("factor", [1e5, 1e-7])
def test_nearest_vectors_of_any_magnitude(spark, factor):
    v = np.random.default_rng(9).standard_normal((200, 8)) * factor
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0").select("vec_id")).collect()
    scores = v @ v.T
    np.fill_diagonal(scores, -np.inf)
    assert len(got) == 10 * 20
    assert sum(r.vec_id in np.argsort(-scores[r.query_id])[:20] for r in got) >= 190


@pytest.mark.parametrize("n", [1000, 4000])
def test_neighbour_graph_holds_its_recall_as_the_table_grows(spark, n):
    rng = np.random.default_rng(3)
    v = rng.standard_normal((n, 32))
    v[:n // 3] = 3 * v[0] + 0.3 * v[:n // 3]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, vector array<double>")
    near = {r.id: set(r.near) for r in neighbours.neighbour_graph(table, together=60, orders=6).collect()}
    scores = v @ v.T
    np.fill_diagonal(scores, -np.inf)
    found = np.array([len(near[i] & set(np.argsort(-scores[i])[:20].tolist())) / 20 for i in range(n)])
    assert found[:n // 3].mean() > 0.8 and found[n // 3:].mean() > 0.8, (found[:n // 3].mean(), found[n // 3:].mean())


def test_empty_tables(spark):
    none = _docs(spark, [])
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality.score_quality(none).count() == 0
    assert token_counts.count_tokens(none).count() == 0
    pieces = language.vocabulary()
    assert language.identify_languages(none, *language.train_languages(none, pieces)[:1], pieces, np.zeros((len(pieces), 0))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors.select("vec_id")).count() == 0
