"""Text quality without labels: simple rules vote, and a linear scorer learns what they agree on.

The rules overlap and err.  Expectation-maximisation over how often each pattern of votes occurs estimates how far
each rule can be trusted; the resulting probabilities train a linear model on hashed word shapes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.words import text_blocks, word_hashes

_SLOTS = 1 << 14
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 48, 65, 97, 97
_BAD, _UNSURE, _GOOD = 0, 1, 2


def _vote(value: np.ndarray, good: float, bad: float) -> np.ndarray:
    """Good below ``good``, bad above ``bad``, else unsure."""
    return np.where(value < good, _GOOD, np.where(value > bad, _BAD, _UNSURE))


def _read(column: pa.Array):
    """(votes, slots, first slot of each row) for blocks of rows."""
    for _, data, offsets in text_blocks(column):
        kind = _SHAPE[data]
        size = np.maximum(np.diff(offsets), 1)

        def share(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]) / size

        words, first = word_hashes(data, offsets)
        n = np.diff(first)
        letters = size * share((data & 0xC0) != 0x80)
        again = np.append(False, words[1:] == words[:-1])
        repeated = np.diff(np.concatenate([[0], np.cumsum(again)])[first]) / np.maximum(n, 1)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
        signs = (kind < 48) & (kind > 32) | (kind > 57) & (kind < 65) | (kind > 90) & (kind < 97) | (kind > 122)
        votes = np.stack([_vote(share(signs), 0.05, 0.12), _vote(share(kind == 65), 0.1, 0.3), _vote(repeated, 0.02, 0.2),
                          _vote(1 - distinct / np.maximum(n, 1), 0.75, 0.9), _vote(np.abs(letters / np.maximum(n, 1) - 6.5), 2.5, 6),
                          _vote(1 / np.maximum(n, 1), 0.05, 0.3)], axis=1)
        # Chinese and Japanese have no blanks between words, so rules about words say nothing there.
        votes[share((data >= 0xE3) & (data <= 0xE9)) > 1 / 6, 2:] = _UNSURE
        # The shape of a word is its kinds of characters without repeats, such as Aa, or a* for "word***".
        keep = np.append(True, kind[1:] != kind[:-1]) if len(kind) else np.zeros(0, bool)
        keep[offsets[:-1][offsets[:-1] < len(kind)]] = True
        shapes, first_shape = word_hashes(kind[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])
        slots = (shapes % np.uint64(_SLOTS - 1)).astype(np.int64)
        if len(slots) == len(again):
            slots[again] = _SLOTS - 1
        yield votes, slots, first_shape


def trust_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a text with each pattern of votes is good, by expectation-maximisation.

    Texts are good or bad; given which, the rules vote independently.  The start is the share of good votes.
    """
    good = (patterns.mean(axis=1) / 2).clip(0.01, 0.99)
    for _ in range(rounds if len(patterns) else 0):
        total = []
        for weight in (counts * good, counts * (1 - good)):
            p = np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.zeros(len(patterns))
            for k in range(patterns.shape[1]):
                seen = np.bincount(patterns[:, k], weight, 3) + 1
                p += np.log(seen / seen.sum())[patterns[:, k]]
            total.append(p)
        good = 1 / (1 + np.exp(np.clip(total[1] - total[0], -30, 30)))
    return good


def different_texts(texts: DataFrame, most: int) -> DataFrame:
    """(h, text) of the ``most`` different non-empty texts with the smallest hashes ``h``, however often each occurs."""
    known = texts.where("text != ''").select(F.xxhash64("text").alias("h"), "text")
    chosen = known.select("h").distinct().orderBy("h").limit(most)
    return known.join(F.broadcast(chosen), "h").dropDuplicates(["h"])


def score_quality(docs: DataFrame, sample_texts: int = 4000) -> DataFrame:
    """(doc_id, votes, agreed, score, kept) of every row of ``docs`` (doc_id, text), read whole.

    ``votes`` holds what each rule says as digits (0 bad, 1 unsure, 2 good), ``agreed`` the probability of a good text
    given the votes, estimated over all rows, and ``score`` the linear scorer's.  ``kept`` is a score of 0.5 or more.
    The scorer is fitted on the ``sample_texts`` different texts with the smallest hashes, read whole.  Null and empty texts score 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def cast(batches):
        for batch in batches:
            votes = ["".join(map(str, v)) for part, *_ in _read(batch.column(0)) for v in part.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.string())], names=["votes"])

    seen = texts.select("text").mapInArrow(cast, "votes string").groupBy("votes").count().orderBy("votes").collect()
    patterns = np.array([[int(c) for c in r["votes"]] for r in seen], int).reshape(-1, 6)
    agreed = dict(zip((r["votes"] for r in seen), trust_votes(patterns, np.array([r["count"] for r in seen], float)).tolist()))
    sample = [r.text for r in different_texts(texts, sample_texts).collect()]
    weights = _fit(pa.array(sample, pa.string()), agreed)

    def run(batches):
        for batch in batches:
            votes, scores = [], []
            for part, slots, first in _read(batch.column(1)):
                votes += ["".join(map(str, v)) for v in part.tolist()]
                total = np.concatenate([[0], np.cumsum(weights[slots])])
                n = np.diff(first)
                mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(n, 1)
                scores.append(np.where(n > 0, 1 / (1 + np.exp(-np.clip(mean, -30, 30))), 0))
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.string()), pa.array([agreed.get(v, 0.5) for v in votes], pa.float64()),
                                              pa.array(score), pa.array(score >= 0.5)], names=["doc_id", "votes", "agreed", "score", "kept"])

    return texts.mapInArrow(run, "doc_id long, votes string, agreed double, score double, kept boolean")


def _fit(texts: pa.Array, agreed: dict[str, float], rounds: int = 200) -> np.ndarray:
    """Weight of every slot, such that the mean weight of a text gives the log odds of its votes' probability."""
    rows, slots, goal = [], [], []
    for votes, found, first in _read(texts):
        rows.append(np.repeat(np.arange(len(first) - 1), np.diff(first)) + len(goal))
        slots.append(found)
        goal += [agreed.get("".join(map(str, v)), 0.5) for v in votes.tolist()]
    weights = np.zeros(_SLOTS)
    if not goal:
        return weights
    rows, slots, goal = np.concatenate(rows), np.concatenate(slots), np.array(goal)
    cells, n = np.unique(rows * _SLOTS + slots, return_counts=True)
    rows, slots = np.divmod(cells, _SLOTS)
    share = n / np.bincount(rows, n, len(goal))[rows]
    speed = np.full(_SLOTS, 1e-8)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, share * weights[slots], len(goal)), -30, 30)))
        slope = np.bincount(slots, share * (goal - p)[rows], _SLOTS) / len(goal)
        speed += slope ** 2
        weights += 0.5 * slope / np.sqrt(speed)
    return weights
