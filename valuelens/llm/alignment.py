"""How the tokens of two vocabularies lie over each other in the same texts.

Both vocabularies keep every byte of a text, so the tokens of each cut the same bytes.  Equal texts come together in a
shuffle by their full text and are encoded and aligned once; what they say about pairs of tokens counts once for each
document that has the text.
"""

from __future__ import annotations

import hashlib
import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.grouping import cut, join_counted
from valuelens.llm.tokens import ByteEncoder, read_vocabulary

_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def _pieces(model) -> list[bytes]:
    """The bytes of each piece of a sentence-piece model."""
    return [bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
            for k in range(model.get_piece_size())]


class Aligner:
    """Aligns the ids that two vocabularies, given as the bytes of each token, have for one text.

    Those of the first always spell the text; the second may have changed it.
    """

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.spelled = np.array(b, object)
        self.size = len(a)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (a, b)]
        # Each id as text with what may follow it, in rows of equal width filled up with zeros.
        shown = np.array([f"{k}{end}" for tokens, ends in ((a, ",|"), (b, ",;")) for end in ends for k in range(len(tokens))], "S")
        self.shown = shown.view(np.uint8).reshape(len(shown), -1)

    def __call__(self, data: bytes, *ids: list[int]):
        """(groups, groups as text, links): tokens are grouped between the places where tokens of both end, and links has
        (a << 32) + b for every two tokens that share a byte.  None if the second ids do not spell ``data``."""
        a, b = (np.frombuffer(array("q", x), np.int64) for x in ids)
        if b"".join(self.spelled[b].tolist()) != data:
            return None
        ends = np.zeros(len(data) + 1, np.uint8)
        for bit, size, x in zip((1, 2), self.sizes, (a, b)):
            ends[size[x].cumsum()] |= bit
        ends = ends[ends > 0]
        of_a, of_b, both = (ends & 1) > 0, ends > 1, ends == 3
        # Tokens that end before each place where one ends, and of these the ones up to the end of its group.
        done_a, done_b = of_a.cumsum() - of_a, of_b.cumsum() - of_b
        links = (a[done_a] << 32) + b[done_b]
        groups = both.cumsum() - both
        last = np.flatnonzero(both)
        text = np.empty((len(a) + len(b), self.shown.shape[1]), np.uint8)
        text[np.arange(len(a)) + np.concatenate([[0], done_b[last] + 1])[groups[of_a]]] = self.shown[a + both[of_a] * self.size]
        text[np.arange(len(b)) + (done_a[last] + 1)[groups[of_b]]] = self.shown[2 * self.size + b + both[of_b] * len(self.spelled)]
        return len(last), text[text > 0].tobytes()[:-1], links


def _aligned(ranks: dict[bytes, int], model: bytes):
    def run(batches):
        from sentencepiece import SentencePieceProcessor
        first, second = ByteEncoder(ranks), SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            tokens[k] = token
        align = Aligner(tokens, _pieces(second))
        for batch in batches:
            measures, digests, pairs, times = [], [], [], []
            for value in batch.column(2):
                text = value.as_py()
                a, b = first(f" {text}"), second.encode(text, num_threads=1)
                found = align(f" {text}".encode(), a, b)
                if found is None:
                    found, a, b = (0, b"", np.zeros(0, np.int64)), [], []
                pair, n = np.unique(found[2], return_counts=True)
                measures.append((len(a), len(b), found[0], len(found[2])))
                digests.append(hashlib.sha256(found[1]).hexdigest() if a else "")
                pairs.append(pair)
                times.append(n.astype(np.int32))
            edges = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, np.array(measures, np.int64).reshape(-1, len(_MEASURES)).T.copy()),
                 pa.array(digests, pa.string()), *(pa.ListArray.from_arrays(edges, pa.array(np.concatenate([np.zeros(0, kind), *x])))
                                                   for x, kind in ((pairs, np.int64), (times, np.int32)))],
                names=["text_key", "copies", *_MEASURES, "groups_sha256", "pairs", "times"])
    return run


def align_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``vocabulary`` is the file of a byte-level vocabulary (a), ``model`` that of a sentence-piece model with byte fallback
    (b); by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.  Both encode the text
    after one blank.  Tokens between two places where tokens of both end are a group; ``groups_sha256`` is the digest of all
    groups written as ``a1,a2|b1;a3|b2,b3``.  Every two tokens that share bytes are a link.  A pair of ids counts once for each
    document that links it anywhere; ``count_sum`` sums this over a document's links, and ``n_best`` is how many of its links
    no other partner of the same a id beats.

    A text that is null or empty, or that one of the vocabularies does not spell byte by byte, has zeros and an empty digest.
    Rows of one doc_id are documents of their own.  Other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(vocabulary or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        ranks = read_vocabulary(file.read())
    with open(model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("text_key")
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    aligned = cut(texts.mapInArrow(_aligned(ranks, model), "text_key binary, copies long, " + ", ".join(f"{m} long" for m in _MEASURES)
                                   + ", groups_sha256 string, pairs array<long>, times array<int>")
                  .withColumn("id", F.monotonically_increasing_id()))

    links = aligned.select("id", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("id", "copies", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = cut(links.groupBy("pair").agg(F.sum("copies").alias("n"), F.count("*").alias("texts"))
                 .withColumn("a", F.shiftright("pair", 32)))
    # An id has at most as many partners as the other vocabulary has tokens.
    counts = cut(counts.join(counts.groupBy("a").agg(F.max("n").alias("top")), "a").select("pair", "n", "texts", (F.col("n") == F.col("top")).alias("best")))
    weighed = (join_counted(links.drop("copies"), counts, "pair", "texts").groupBy("id")
               .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")))
    measured = aligned.drop("pairs", "times").join(weighed, "id", "left").select(
        "text_key", "copies", *_MEASURES, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")

    columns = ["doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256"]
    found = join_counted(docs.where("text != ''").select("doc_id", key), cut(measured), "text_key", "copies").select(*columns)
    zeros = [F.lit(0).cast("long").alias(c) for c in columns[1:-1]]
    return found.unionByName(docs.where("coalesce(text, '') = ''").select("doc_id", *zeros, F.lit("").alias("groups_sha256")))
