"""Toxic text told by how well it compresses with a dictionary of toxic words.

Two zstandard dictionaries hold the same ordinary text; one also holds the words that are typical of toxic documents.
A window that becomes shorter with the second has such words in it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.quality import different_texts

_WINDOW, _SAVED = 160, 4
_WORD = re.compile(r"[^\W\d_]{3,}")


def train_dictionaries(toxic: list[str], ordinary: list[str], size: int = 6000) -> tuple[bytes, bytes]:
    """(toxic, ordinary) dictionary text: different words first, then the same ``size`` bytes of common ones.

    A word is typical of toxic text if more of its documents are toxic than chance explains, given how many words are
    tried.  The ordinary dictionary has blanks in that place, so that all other words cost the same in both.
    """
    bad, good = (Counter(w for t in texts for w in set(_WORD.findall(t.lower()))) for texts in (toxic, ordinary))
    rate = len(toxic) / max(1, len(toxic) + len(ordinary))
    evidence = {}
    for w, n in bad.items():
        share = n / (n + good[w])
        if share > rate:
            evidence[w] = n * np.log(share / rate) + (good[w] * np.log((1 - share) / (1 - rate)) if good[w] else 0)
    telling = [w for w in sorted(evidence, key=lambda w: (-evidence[w], w))
               if evidence[w] > 2 * np.log(len(bad)) and bad[w] > 4 * good[w] * rate / (1 - rate)]
    known = set(telling)
    first = " ".join(telling).encode()[:size]
    common = " ".join(w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if w not in known).encode()
    return first + b" " + common[:size], b" " * len(first) + b" " + common[:size]


def _features(text: str, toxic, ordinary) -> tuple[float, float, float]:
    """What the best window saves, how many windows save enough, and their share, all damped."""
    data = text.lower().encode()
    saved = [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in
             (data[max(0, k - 16):k + _WINDOW] for k in range(0, len(data), _WINDOW))] or [0]
    hits = sum(s >= _SAVED for s in saved)
    return min(max(saved), 20) / 10, np.log1p(hits), hits / len(saved)


def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters.from_level(6, min_match=4, write_content_size=False, write_dict_id=False)
    out = []
    for d in dictionaries:
        held = zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=params)
        out.append(zstandard.ZstdCompressor(dict_data=held, compression_params=params))
    return out


def train_toxicity(labelled: DataFrame, texts_per_label: int = 1500):
    """Dictionaries and calibration from ``labelled`` (text, toxic 0 or 1).

    Fitted on a bounded sample: of each label the ``texts_per_label`` different texts with the smallest hashes, read whole.
    Without texts of both labels every score is 0.
    """
    sample = {k: [r.text for r in different_texts(labelled.where(F.col("toxic") == k).select("text"), texts_per_label).orderBy("h").collect()]
              for k in (0, 1)}
    dictionaries = train_dictionaries(sample[1], sample[0])
    held = _compressors(dictionaries)
    x = np.array([(1, *_features(t, *held)) for k in (0, 1) for t in sample[k]]).reshape(-1, 4)
    y = np.repeat([0.0, 1.0], [len(sample[k]) for k in (0, 1)])
    if not 0 < y.sum() < len(y):
        return dictionaries, np.array([-50.0, 0, 0, 0])
    weights = np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + 0.1 * np.eye(4)
        weights += np.linalg.solve(slope, x.T @ (y - p) - 0.1 * weights)
    return dictionaries, weights


def score_toxicity(docs: DataFrame, model) -> DataFrame:
    """(doc_id, score, predicted) of every whole text; a null or empty text has no window that saves anything."""
    dictionaries, weights = model

    def run(batches):
        held = _compressors(dictionaries)
        for batch in batches:
            x = np.array([(1, *_features(t.as_py() or "", *held)) for t in batch.column(1)]).reshape(-1, 4)
            score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double, predicted int"))
