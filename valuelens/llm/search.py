"""Ranked search for many items at once, by one scan of the documents instead of an index.

An automaton of all terms of all items, each guarded by a separator on both sides, reads every text once and counts
the terms in it.  Those counts give the statistics of the corpus and then, with the items that hold each term, the
scores.  Every task keeps the best documents of each item it has seen, so few rows are left to compare at the end.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.grouping import cut
from valuelens.llm.words import LOWER, text_blocks

# A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPACE = 32
_READ = LOWER.copy()
for _first, _last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    _READ[_first:_last + 1] = _SPACE
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# How strongly a long document counts against its terms, in percent, and how fast repeats of a term lose weight.
_LENGTH_SHARE, _SATURATION = 75, 8
_UNIT = 1_000_000_000


def _counted(terms: list[str]):
    """Terms of each text: how many it has in all, and number and count of those in ``terms``."""
    def run(batches):
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for k, term in enumerate(terms):
            # One character for each byte, so positions in the text are positions in its buffer.
            automaton.add_word(f" {term.encode().decode('latin-1')} ", k)
        if terms:
            automaton.make_automaton()
        for batch in batches:
            totals, numbers, counts, sizes = [], [], [], []
            for _, data, offsets in text_blocks(batch.column(1)):
                starts = offsets[:-1] + np.arange(1, len(offsets))
                read = np.insert(_READ[data], offsets, _SPACE)
                begins = np.flatnonzero((read[:-1] == _SPACE) & (read[1:] != _SPACE)) + 1
                totals.append(np.bincount(np.searchsorted(starts, begins, "right") - 1, minlength=len(starts)))
                found = automaton.iter(read.tobytes().decode("latin-1")) if terms else ()
                ends, hits = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
                pairs, times = np.unique((np.searchsorted(starts, ends - 1, "right") - 1) * len(terms) + hits, return_counts=True)
                sizes.append(np.bincount(pairs // max(1, len(terms)), minlength=len(starts)))
                numbers.append(pairs % max(1, len(terms)))
                counts.append(times)
            edges = pa.array(np.concatenate([[0], *sizes]).cumsum().astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *totals])),
                 *(pa.ListArray.from_arrays(edges, pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int32))) for x in (numbers, counts))],
                names=["doc_id", "n_terms", "terms", "counts"])
    return run


def _best(k: int, weights: np.ndarray, n_docs: int, n_terms: int, first: np.ndarray, items: np.ndarray, n_items: int):
    """The ``k`` best documents of every item among those of one task.

    Term t is in ``items[first[t]:first[t + 1]]``, once for each time an item has it.
    """
    def run(batches):
        top = np.zeros((3, 0), np.int64)
        least = np.ones(n_items, np.int64)
        step = max(1, (1 << 22) // n_items)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lengths = batch.column(1).to_numpy()
            edges = batch.column(2).offsets.to_numpy()
            terms = batch.column(2).values.to_numpy()
            times = batch.column(3).values.to_numpy().astype(np.int64)
            for a in range(0, len(ids), step):
                b = min(len(ids), a + step)
                t, tf = terms[edges[a]:edges[b]], times[edges[a]:edges[b]]
                doc = np.repeat(np.arange(b - a), np.diff(edges[a:b + 1]))
                length = 100 - _LENGTH_SHARE + _LENGTH_SHARE * lengths[a:b] * n_docs // n_terms
                gain = weights[t] * (_UNIT * tf // (1000 * tf + _SATURATION * length[doc]))
                held = first[t + 1] - first[t]
                at = np.arange(held.sum()) + np.repeat(first[t] - np.concatenate([[0], held.cumsum()[:-1]]), held)
                scores = np.zeros((b - a, n_items), np.int64)
                np.add.at(scores, (np.repeat(doc, held), items[at]), np.repeat(gain, held))
                rows, found = np.nonzero(scores >= least)
                top = np.concatenate([top, [found, -scores[rows, found], ids[a:b][rows]]], axis=1)
                top = top[:, np.lexsort(top[::-1])]
                begins = np.searchsorted(top[0], np.arange(n_items + 1))
                top = top[:, np.arange(top.shape[1]) - begins[top[0]] < k]
                full = np.flatnonzero(np.diff(begins) >= k)
                least[full] = -top[1, np.searchsorted(top[0], full) + k - 1]
        yield pa.RecordBatch.from_arrays([pa.array(top[0]), pa.array(top[2]), pa.array(-top[1])], names=["item", "doc_id", "score"])
    return run


def _ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each item, all that share a term with it if fewer.

    A term weighs more the fewer documents hold it, each repeat in a document adds less, and long documents need more
    repeats; all scores are whole numbers.  Equal scores go by doc_id.  Items are searched in blocks of about
    ``block_chars`` characters, each of them one scan of the documents, so what is sent to every task stays bounded.

    Null and empty texts have no terms: such items find nothing, such documents are never found.  Rows of one item_id
    are one item with the terms of its different texts.  Rows of one doc_id are documents of their own.  Rows without
    an id are left out, other columns ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = (items.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct())
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    words = (items.select("item_id", F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_TERM), F.lit(0))).alias("term"))
             .groupBy("item_id", "term").agg(F.count("*").alias("times")))
    results = [_search(docs, words.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search(docs: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """One scan for the items whose terms are in ``words`` (item_id, term, times)."""
    spark = docs.sparkSession
    held = words.toPandas()
    terms, number = np.unique(held["term"].to_numpy(str), return_inverse=True)
    ids, item = np.unique(held["item_id"].to_numpy(np.int64), return_inverse=True)
    counted = cut(docs.mapInArrow(_counted(terms.tolist()), "doc_id long, n_terms long, terms array<int>, counts array<int>"))
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    holders = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row[0]] = row[1]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    order = np.argsort(number, kind="stable")
    times = held["times"].to_numpy(np.int64)[order]
    first = np.concatenate([[0], np.bincount(number[order], times, len(terms)).astype(np.int64).cumsum()])
    best = counted.mapInArrow(_best(k, weights, n_docs, n_terms, first, np.repeat(item[order], times), max(1, len(ids))),
                              "item long, doc_id long, score long")
    # Two steps, so that the best of very many tasks do not meet in one.
    parted = _ranked(best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "item", "part")
    names = spark.createDataFrame([(n, int(i)) for n, i in enumerate(ids)], "item long, item_id long")
    return _ranked(parted.drop("rank", "part"), k, "item").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
