"""Token alignment against a walk over the tokens of both vocabularies.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from valuelens.llm.alignment import Aligner, align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _walk(text, first, second):
    """(a ids, b ids, groups, links) by comparing every two tokens' bytes; None if a vocabulary does not keep the text."""
    a = first.encode(f" {text}", add_special_tokens=False).ids
    b = second.encode(text)
    spans = []
    for tokens in ([_bytes_a(first, i) for i in a], [_bytes_b(second, i) for i in b]):
        if b"".join(tokens) != f" {text}".encode():
            return None
        at, found = 0, []
        for t in tokens:
            found.append((at, at + len(t)))
            at += len(t)
        spans.append(found)
    links = [(x, y) for x, (p, q) in zip(a, spans[0]) for y, (r, s) in zip(b, spans[1]) if p < s and r < q]
    ends = sorted({q for _, q in spans[0]} & {q for _, q in spans[1]})
    groups = [[[str(i) for i, (_, q) in zip(ids, s) if low < q <= high] for ids, s in zip((a, b), spans)] for low, high in zip([0, *ends], ends)]
    return a, b, ";".join("|".join(map(",".join, g)) for g in groups), len(ends), links


def _bytes_a(tokenizer, i, shown={}):
    if not shown:
        plain = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
        shown.update({chr(c): c for c in plain})
        shown.update({chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in plain)})
    return bytes(shown[c] for c in tokenizer.id_to_token(i))


def _bytes_b(model, i):
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def test_alignment_matches_brute_force(spark):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    rng = random.Random(1)
    words = ["hello", "Worlds", "naïve", "汉字", "🙂", "\n\n", "\t", "<|endoftext|>", "</s>", "<0x41>", "  ", "tokenization", "12345", "\x00", "​"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    texts += [texts[3]] * 200 + [None, "", " ", "▁x", "a▁", "\n" * 500, "ab" * 300]
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(spark.createDataFrame(
        [(k, t, 7, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a int, pairs string")).collect()}
    found = {t: _walk(t, first, second) if t else None for t in set(texts)}
    counts = Counter(link for t in texts if found[t] for link in set(found[t][4]))
    top = {}
    for (a, _), n in counts.items():
        top[a] = max(top.get(a, 0), n)
    for k, t in enumerate(texts):
        want = (0, 0, 0, 0, 0, 0, "")
        if found[t]:
            a, b, groups, n_groups, links = found[t]
            want = (len(a), len(b), n_groups, len(links), sum(counts[x] == top[x[0]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(groups.encode()).hexdigest())
        assert got[k] == want, t
    assert found["▁x"] is None and found["\n" * 500]


def test_groups_and_links_of_a_small_case():
    a, b = [b" ab", b"c", b"d"], [b" a", b"bc", b"d"]
    n, groups, links = Aligner(a, b)(b" abcdd", [0, 1, 2, 2], [0, 1, 2, 2])
    assert (n, groups) == (3, b"0,1|0,1;2|2;2|2")
    assert [divmod(int(x), 1 << 32) for x in links] == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 2)]
    assert Aligner(a, b)(b" abcd", [0, 1, 2], [0, 1]) is None


def test_very_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "a" * 300_000), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in align_tokens(docs).collect()}
    assert got[1].n_a > 0 and got[2].n_links >= got[2].n_a and got[3].groups_sha256 == ""
    assert align_tokens(docs.limit(0)).count() == 0
    assert align_tokens(docs.where("doc_id = 3")).count() == 1
