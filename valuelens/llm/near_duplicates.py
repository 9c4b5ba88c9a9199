"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's signature has 32 minwise values of 16 bits, four to a 64-bit chunk.  Two signatures that differ
in at most 15 values have a chunk with at most one differing value, so masking each value of each chunk in turn
gives 32 keys of which such a pair shares one.  At a similarity of 0.8, 15 or fewer values differ in 9,998 of
10,000 pairs, more often above.

Many texts made from one differ a little too much to link, yet share most of these keys.  So each document also has
a parity sketch: 512 bits, each of which tells whether an odd number of its shingles fall there.  A shingle that only one of two
documents has changes one bit, so sketches that differ in more bits than the sets may differ in shingles rule a pair out
for certain.  Pairs left are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.grouping import Steps, cut, group_similar
from valuelens.llm.words import shingle_hashes, text_blocks, word_hashes

CHUNKS, LANES, PARITY_BITS = 8, 4, 512
_SIGNATURE = [f"s{k}" for k in range(CHUNKS)]
_PARITY = [f"p{k}" for k in range(PARITY_BITS // 64)]
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, CHUNKS * LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(column):
        words, first = word_hashes(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            yield shingle_hashes(words[a:b], length)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(CHUNKS * LANES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1 << 12):
        np.minimum(least, (shingles[None, k:k + (1 << 12)] * _FACTORS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(8)).astype(np.uint16).view(np.int64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    places = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def _signed(length: int):
    def run(batches):
        for batch in batches:
            rows = [(len(s), int(s.sum().view(np.int64)), int((s * s).sum().view(np.int64)), np.concatenate([_signature(s), _parity(s)]))
                    for s in _shingles(batch.column(1), length)]
            signatures = np.array([r[3] for r in rows], np.int64).reshape(-1, CHUNKS + len(_PARITY))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                 *(pa.array(signatures[:, k]) for k in range(signatures.shape[1]))],
                names=["doc_id", "n_shingles", "sum1", "sum2", *_SIGNATURE, *_PARITY])
    return run


def _repeated_shingles(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The shingles of each text of a column where texts repeat."""
    encoded = column.dictionary_encode()
    different = list(_shingles(encoded.dictionary, length))
    return (different[k] for k in encoded.indices.to_pylist())


def _confirmed(length: int, percent: int):
    """The pairs (a, b, text of a, text of b) whose full shingle sets share enough of their union."""
    def run(batches):
        for batch in batches:
            keep = []
            for p, q in zip(_repeated_shingles(batch.column(2), length), _repeated_shingles(batch.column(3), length)):
                if len(p) > len(q):
                    p, q = q, p
                common = int((q[np.minimum(np.searchsorted(q, p), len(q) - 1)] == p).sum())
                keep.append(100 * common >= percent * (len(p) + len(q) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _differing(x: str, y: str) -> Column:
    """In how many bits two parity sketches differ."""
    return reduce(add, (F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in _PARITY))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents link if their sets of ``words``-word shingles share ``percent`` % of their union; component_id is
    the smallest doc_id reachable over links, and the document with that id is kept.  A text with fewer words is
    one shingle.  A null, empty or blank text has no shingle and links with nothing.  Rows of one doc_id, which is
    expected to be unique, count as documents of their own with the same id.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut(texts.mapInArrow(_signed(words), "doc_id long, n_shingles long, sum1 long, sum2 long, "
                                  + ", ".join(f"{s} long" for s in [*_SIGNATURE, *_PARITY])))
    same = ["n_shingles", "sum1", "sum2"]
    classes = cut(signed.where("n_shingles > 0").groupBy(*same)
                  .agg(F.min("doc_id").alias("id"), *(F.max(s).alias(s) for s in [*_SIGNATURE, *_PARITY])))
    # Different sets that share enough of their union hold more shingles than this.
    least = percent / (100 - percent) if percent < 100 else float("inf")
    large = classes.where(F.col("n_shingles") >= least)
    items = large.select("id", "n_shingles", *_PARITY)
    masks = [~(0xFFFF << 16 * k) & 0xFFFFFFFFFFFFFFFF for k in range(LANES)]
    keys = large.select("id", F.explode(F.array(*(
        F.xxhash64(F.lit(LANES * i + k), F.col(s).bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, s in enumerate(_SIGNATURE) for k, m in enumerate(masks)))).alias("key"))

    def near(x: str, y: str) -> Column:
        sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
        return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
                & ((100 + percent) * _differing(x, y) <= (100 - percent) * (sizes[0] + sizes[1])))

    steps = Steps(docs.sparkSession)

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = steps.write("pairs", pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        # Texts compress well on their way, which sets of hashes do not.
        held = texts.join(wanted, "doc_id", "left_semi")
        return (pairs.join(held.select(F.col("doc_id").alias("a"), F.col("text").alias("p")), "a")
                .join(held.select(F.col("doc_id").alias("b"), F.col("text").alias("q")), "b")
                .select("a", "b", "p", "q").mapInArrow(_confirmed(words, percent), "a long, b long"))

    groups = group_similar(items, keys, _differing, near, confirm)
    steps.remove("pairs")
    joined = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (signed.join(joined, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))
