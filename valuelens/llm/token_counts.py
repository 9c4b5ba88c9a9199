"""Token counts of documents and of their sections, from one encoding of each whole text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.tokens import ByteEncoder, read_ranks


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens of each section, both given by where they end in the text (sections cover it).

    A token that crosses a boundary goes to the section of its first byte (``start``) or of its last (``end``).
    """
    at = token_ends - 1 if rule == "end" else np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    return np.bincount(np.searchsorted(section_ends, at[:len(token_ends)], "right"), minlength=len(section_ends))


def count_tokens(docs: DataFrame, path: str | None = None, rule: str = "start") -> DataFrame:
    """(doc_id, n_tokens, section_tokens) of every row of ``docs`` (doc_id, text).

    ``path`` is a file of base64 token ranks, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    A section is a line with its line end, and ``section_tokens`` has the tokens of each in order; it sums to
    ``n_tokens``.  An empty or null text has no token and no section.  ``rule`` says where a token goes that crosses
    the end of a line; see ``attribute``.  Strings of special tokens count as ordinary text.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())

    def run(batches):
        encode = ByteEncoder(ranks)
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, k in ranks.items():
            sizes[k] = len(token)
        for batch in batches:
            counts, totals = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                ends = np.flatnonzero(data == 10) + 1
                if len(data) and (not len(ends) or ends[-1] < len(data)):
                    ends = np.append(ends, len(data))
                tokens = np.cumsum(sizes[np.array(encode(text), np.int64)])
                counts.append(attribute(tokens, ends, rule) if len(data) else ends)
                totals.append(len(tokens))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(counts, pa.list_(pa.int64()))],
                                             names=["doc_id", "n_tokens", "section_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, section_tokens array<long>"))
