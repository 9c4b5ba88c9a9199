"""Finding benchmark items inside documents, exact or lightly edited.

Words are compared, not characters.  A CGK random walk turns a run of words into a longer string such that a small
edit distance becomes a small Hamming distance; sampled positions of that string are the buckets of an LSH.
Windows of each item's length are hashed under repeated walks, and what shares a bucket with an item is confirmed
by its exact edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.words import mix, text_blocks, word_hashes

_SAMPLED, _REPEATS = 3, 60
_ITEMS_AT_ONCE = 20_000


def walk(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes (repeats x runs) of the CGK embeddings of ``runs`` at the positions ``at`` (repeats x samples).

    Each run is a row of word hashes.  At each step a walk writes the word under it and then moves on or stays, by a
    coin that depends on the repeat, the step and the word.  Runs that differ by an edit fall back into step soon.
    """
    repeats = np.arange(len(at), dtype=np.uint64)[:, None]
    place = np.zeros((len(at), len(runs)), np.int64)
    key = np.broadcast_to(mix(repeats), place.shape).copy()
    rows = np.arange(len(runs))
    padded = np.hstack([runs, np.zeros((len(runs), 1), np.uint64)])
    for step in range(int(at.max()) + 1):
        word = padded[rows, place]
        taken = (at == step).any(axis=1)
        key[taken] = mix(key[taken] * np.uint64(31) + word[taken])
        coin = mix(word ^ ((repeats << np.uint64(20)) + np.uint64(step + 1))) & np.uint64(1)
        place = np.minimum(place + coin.astype(np.int64), runs.shape[1])
    return key


def edits(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """(edit distance of ``a`` to the closest prefix of ``b``, length of that prefix), in words."""
    row = np.arange(len(b) + 1)
    steps = np.arange(len(b) + 1)
    for i, word in enumerate(a):
        new = np.minimum(row + 1, np.concatenate([[i + 1], row[:-1] + (b != word)]))
        row = np.minimum.accumulate(new - steps) + steps
    best = int(row.argmin())
    return int(row[best]), best


def _known_runs(words: np.ndarray, runs: np.ndarray, length: int) -> np.ndarray:
    """For each word, how many runs of ``length`` words that begin before it are among the sorted ``runs``."""
    known = np.zeros(len(words) + 1, np.int64)
    found = _runs(words, length)
    if len(found) and len(runs):
        known[1:len(found) + 1] = np.cumsum(runs[np.minimum(np.searchsorted(runs, found), len(runs) - 1)] == found)
        known[len(found) + 1:] = known[len(found)]
    return known


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    out = words[:max(0, len(words) - length + 1)]
    for k in range(1, length):
        out = out * np.uint64(3) + words[k:k + len(out)]
    return out


def _finder(items: list[tuple[int, np.ndarray]], percent: int):
    """Arrow function that finds ``items`` in batches of (doc_id, text)."""
    by_length: dict[int, list[int]] = {}
    for k, (_, words) in enumerate(items):
        by_length.setdefault(len(words), []).append(k)
    all_triples = np.unique(np.concatenate([_runs(w, 3) for _, w in items]))
    rng = np.random.default_rng(11)
    tables = []
    for length, group in sorted(by_length.items()):
        at = np.stack([rng.choice(max(2 * length, _SAMPLED), _SAMPLED, replace=False) for _ in range(_REPEATS)])
        keys = walk(np.stack([items[k][1] for k in group]), at).ravel()
        order = np.argsort(keys, kind="stable")
        triples = np.unique(np.concatenate([_runs(items[k][1], 3) for k in group]))
        tables.append((length, length * (100 - percent) // 100, triples, at, keys[order], np.tile(group, _REPEATS)[order]))

    def windows(words: np.ndarray, first: np.ndarray, length: int, most: int, triples: np.ndarray, known: np.ndarray):
        """(text, first word, words) where an item of this length may begin.

        Each edit breaks at most three runs of three words and may push one out of the window, so a window with too
        few runs known from items holds none.
        """
        reach = min(max(length - 2, 0), len(words))
        inside = np.append(known[reach:] - known[:len(known) - reach], known[-1] - known[len(known) - reach:])[:len(words)]
        starts = np.flatnonzero(inside >= length - 2 - 4 * most)
        text = np.searchsorted(first, starts, "right") - 1
        left = first[text + 1] - starts
        starts, text, left = (x[left >= length - most] for x in (starts, text, left))
        at = starts[:, None] + np.arange(length + most)
        runs = np.where(np.arange(length + most) < left[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
        # The same once more, with the runs of the items of this length alone.
        own = np.isin(_runs(runs[:, :length].T, 3), triples).sum(axis=0) >= length - 2 - 4 * most
        return text[own], (starts - first[text])[own], runs[own]

    def run(batches):
        for batch in batches:
            seen = [[] for _ in tables]
            for row, data, offsets in text_blocks(batch.column(1)):
                words, first = word_hashes(data, offsets)
                if not len(words):
                    continue
                known = _known_runs(words, all_triples, 3)
                for (length, most, triples, *_), into in zip(tables, seen):
                    text, start, runs = windows(words, first, length, most, triples, known)
                    if len(text):
                        into.append((text + row, start, runs))
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for (length, most, _, at, keys, owners), parts in zip(tables, seen):
                whole = [np.concatenate(x) for x in zip(*parts)]
                for k in range(0, len(whole[0]) if parts else 0, 2000):
                    text, start, runs = (x[k:k + 2000] for x in whole)
                    got = walk(runs[:, :length], at)
                    low, high = np.searchsorted(keys, got, "left"), np.searchsorted(keys, got, "right")
                    tried = {(w, k) for r, w in zip(*np.nonzero(high > low)) for k in owners[low[r, w]:high[r, w]].tolist()}
                    for w, k in tried:
                        # Each word of the item that the window lacks is an edit.
                        if len(items[k][1]) - np.isin(items[k][1], runs[w]).sum() > most:
                            continue
                        off, size = edits(items[k][1], runs[w][runs[w] > 0])
                        place = (int(text[w]), k)
                        if off <= most and (off, int(start[w])) < best.get(place, (most + 1,))[:2]:
                            best[place] = (off, int(start[w]), size)
            out = [(text, items[k][0], start, size, off) for (text, k), (off, start, size) in sorted(best.items())]
            rows, *rest = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pc.take(batch.column(0), pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in rest)],
                                             names=["doc_id", "item_id", "first_word", "n_words", "edits"])
    return run


def find_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits): the closest place of each benchmark item in each document.

    An item is found where a run of words of ``docs.text`` is within ``100 - percent`` % of the item's length in word
    edits.  Each item is looked for whole; both sides are compared in lower case.  The benchmark is a stated query set
    and is taken in blocks of 20,000 items, each sent to every task.  Items and documents without words match
    nothing.  Repeated items report each item_id, and repeated documents each row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"
    found, block = None, []

    def add(found, block):
        part = texts.mapInArrow(_finder(block, percent), schema)
        return part if found is None else found.unionByName(part)

    for item_id, text in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        data = np.frombuffer(text.encode(), np.uint8)
        words, _ = word_hashes(data, np.array([0, len(data)]))
        if len(words):
            block.append((item_id, words))
        if len(block) == _ITEMS_AT_ONCE:
            found, block = add(found, block), []
    if block:
        found = add(found, block)
    return texts.sparkSession.createDataFrame([], schema) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns pass through."""
    return docs.join(find_items(docs, benchmark, percent).select("doc_id").distinct(), "doc_id", "left_anti")
