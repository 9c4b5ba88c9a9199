"""Language identification with unigram piece models over a fixed public vocabulary.

Each language has a probability for every vocabulary piece.  A word's probability is the sum over all its
segmentations into pieces, found by a forward pass; a text's is the product over its words.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.words import BLANK, LOWER, text_blocks, word_spans

_LETTERS = BLANK.copy()
_LETTERS[:128] = True
_LETTERS[[*range(65, 91), *range(97, 123)]] = False
_LONGEST_PIECE, _LONGEST_WORD = 10, 48


def vocabulary(path: str | None = None) -> list[bytes]:
    """Lower-case pieces of letters in a sentencepiece model file, at most ten bytes long, and every single byte."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(k).replace("▁", "").lower() for k in range(model.vocab_size())}
    return sorted({p.encode() for p in pieces if p.isalpha() and len(p.encode()) <= _LONGEST_PIECE}
                  | {bytes([b]) for b in range(97, 123)} | {bytes([b]) for b in range(128, 256)})


def _packed(letters: np.ndarray) -> np.ndarray:
    """Rows of at most ten bytes, 0 where there is none, as one number each."""
    steps = np.uint64(0x9E3779B97F4A7C15) ** np.arange(letters.shape[1], dtype=np.uint64)
    return (letters.astype(np.uint64) * steps).sum(axis=1)


class PieceTable:
    """Piece numbers by their bytes."""

    def __init__(self, pieces: list[bytes]):
        rows = np.zeros((len(pieces), _LONGEST_PIECE), np.uint8)
        for k, p in enumerate(pieces):
            rows[k, :len(p)] = list(p)
        keys = _packed(rows)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def find(self, words: np.ndarray, start: int) -> np.ndarray:
        """Piece numbers (words x lengths) of what begins at ``start`` in each word; -1 where there is no piece."""
        steps = np.uint64(0x9E3779B97F4A7C15) ** np.arange(_LONGEST_PIECE, dtype=np.uint64)
        part = words[:, start:start + _LONGEST_PIECE].astype(np.uint64)
        keys = np.cumsum(part * steps[:part.shape[1]], axis=1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (part > 0), self.order[at], -1)


def _letters(words: list[bytes]) -> np.ndarray:
    width = max(map(len, words))
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def forward(table: PieceTable, words: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Prefix probabilities (words x positions x languages), summed over all segmentations.  ``p``: pieces x languages."""
    sums = np.zeros((len(words), words.shape[1] + 1, p.shape[1]))
    sums[:, 0] = 1
    padded = np.vstack([p, np.zeros(p.shape[1])])
    for start in range(words.shape[1]):
        for k, piece in enumerate(table.find(words, start).T):
            sums[:, start + k + 1] += sums[:, start] * padded[piece]
    return sums


def _fit(table: PieceTable, pieces: int, counts: dict[str, dict[bytes, int]], rounds: int = 3) -> np.ndarray:
    """Piece probabilities per language by expectation-maximisation over word counts."""
    out = []
    for lang in sorted(counts):
        p = np.full((pieces, 1), 1 / pieces)
        by_length: dict[int, list[bytes]] = {}
        for w in counts[lang]:
            by_length.setdefault(len(w), []).append(w)
        for _ in range(rounds):
            use = np.full(pieces + 1, 0.01)
            for length, group in by_length.items():
                words, n = _letters(group), np.array([counts[lang][w] for w in group], float)
                ahead = forward(table, words, p)[:, :, 0]
                back = np.zeros_like(ahead)
                back[:, length] = 1
                padded = np.append(p[:, 0], 0)
                for start in range(length - 1, -1, -1):
                    found = table.find(words, start)
                    part = padded[found] * back[:, start + 1:start + 1 + found.shape[1]]
                    back[:, start] = part.sum(axis=1)
                    weight = part * (ahead[:, start] * n / np.maximum(ahead[:, length], 1e-300))[:, None]
                    use += np.bincount(np.where(found < 0, pieces, found).ravel(), weight.ravel(), pieces + 1)
            p = (use[:pieces] / use[:pieces].sum())[:, None]
        out.append(p[:, 0])
    return np.array(out).T


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """(lower-case words, row of each); a word of over 48 bytes is read as consecutive parts."""
    starts, ends = word_spans(data, offsets, _LETTERS)
    rows = np.searchsorted(offsets, starts, "right") - 1
    text = LOWER[data].tobytes()
    if len(starts) and (ends - starts).max() > _LONGEST_WORD:
        parts = [(k, e, r) for s, e, r in zip(starts.tolist(), ends.tolist(), rows.tolist()) for k in range(s, e, _LONGEST_WORD)]
        return [text[k:min(e, k + _LONGEST_WORD)] for k, e, _ in parts], np.array([r for *_, r in parts])
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], rows


def sample_texts(docs: DataFrame, texts_per_language: int) -> list[tuple[str, str]]:
    """(lang, text) of the ``texts_per_language`` different texts of each language with the smallest hashes, whole.

    Copies count once, or a few texts could fill the sample."""
    from pyspark.sql.window import Window
    known = (docs.where("lang is not null and text is not null").select("lang", "text")
             .withColumn("h", F.xxhash64("text")))
    # One language may hold most texts, so its smallest hashes are first found in 64 parts.
    part = F.row_number().over(Window.partitionBy("lang", F.pmod("h", F.lit(64))).orderBy("h"))
    few = known.select("lang", "h").distinct().withColumn("k", part).where(F.col("k") <= texts_per_language)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = few.withColumn("k", rank).where(F.col("k") <= texts_per_language).select("lang", "h")
    return [(r.lang, r.text) for r in known.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"]).collect()]


def train_languages(docs: DataFrame, pieces: list[bytes], texts_per_language: int = 300) -> tuple[list[str], np.ndarray]:
    """(languages, piece probabilities) from labelled ``docs`` (text, lang).

    The model is fitted on a bounded sample: for each language ``texts_per_language`` different texts with the smallest
    hashes, read whole.  Null texts and languages are left out.
    """
    counts: dict[str, dict[bytes, int]] = {}
    for lang, text in sample_texts(docs, texts_per_language):
        data = np.frombuffer(text.encode(), np.uint8)
        of = counts.setdefault(lang, {})
        for w in _words(data, np.array([0, len(data)]))[0]:
            of[w] = of.get(w, 0) + 1
    return sorted(counts), _fit(PieceTable(pieces), len(pieces), counts) if counts else np.zeros((len(pieces), 0))


def identify_languages(docs: DataFrame, languages: list[str], pieces: list[bytes], probabilities: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text), read whole.

    ``score`` is the share of the best language, with the evidence spread as if each text had at most 20 words, so
    that long mixed texts do not all end at 1.  A null text, one without a letter, or an empty model gives ``und``
    and 0.  Ties go to the first language in order.
    """
    known: dict[bytes, int] = {}
    kept = np.zeros((0, len(languages)))
    table = PieceTable(pieces)

    def scores(words: list[bytes]) -> np.ndarray:
        """Log probability of each word per language, kept for up to 300,000 words of a task."""
        nonlocal kept
        if len(known) > 300_000:
            known.clear()
            kept = kept[:0]
        new: dict[int, list[bytes]] = {}
        for w in set(words) - known.keys():
            new.setdefault(len(w), []).append(w)
        found = [kept]
        for group in new.values():
            for k in range(0, len(group), 4096):
                part = group[k:k + 4096]
                known.update(zip(part, range(len(known), len(known) + len(part))))
                found.append(np.log(np.maximum(forward(table, _letters(part), probabilities)[:, -1], 1e-280)))
        kept = np.concatenate(found)
        return kept[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

    def run(batches):
        for batch in batches:
            best = np.full(batch.num_rows, -1)
            score = np.zeros(batch.num_rows)
            for first, data, offsets in text_blocks(batch.column(1)) if languages else ():
                words, rows = _words(data, offsets)
                if not words:
                    continue
                each = scores(words)
                n = np.bincount(rows, minlength=len(offsets) - 1)
                total = np.stack([np.bincount(rows, each[:, k], len(offsets) - 1) for k in range(len(languages))], axis=1)
                total *= (np.minimum(n, 20) / np.maximum(n, 1))[:, None]
                share = np.exp(total - total.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                here = slice(first, first + len(n))
                best[here] = total.argmax(axis=1)
                score[here] = share.max(axis=1)
            lettered = np.array(batch.column(2).fill_null(False))
            score[~lettered | (best < 0)] = 0
            names = np.array([*languages, "und"], object)[np.where(lettered, best, -1)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"doc_id": batch.column(0).to_pandas(), "lang_pred": names, "score": score}),
                                             preserve_index=False)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.col("text").rlike(r"\p{L}").alias("lettered"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
