"""Encoding whole texts with public byte-level vocabularies."""

from __future__ import annotations

import base64
import json
import re

# How these vocabularies split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split looks ahead from every blank of a run, which ends a task if the run is very long.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Id of each token in a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def read_vocabulary(file: str) -> dict[bytes, int]:
    """Id of each token, special ones left out, of a byte-level vocabulary in JSON whose ids follow the order of its merges.

    Its token strings show a byte that Latin-1 can print as that character, and the others, in order, from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    content = json.loads(file)
    ids = content["model"]["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte[c] for c in token): k for token, k in ids.items() if token not in special}


class ByteEncoder:
    """Encodes texts of any kind and length; strings of special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        from tiktoken import Encoding
        self.split = Encoding("split", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        ids, done = [], 0
        for run in _LONG_BLANK.finditer(text):
            # The last blank before a word belongs to what follows.
            end = run.end() - (run.end() < len(text))
            ids += self.split.encode_ordinary(text[done:run.start()]) + self.whole.encode_ordinary(text[run.start():end])
            done = end
        return ids + self.split.encode_ordinary(text[done:]) if done else self.split.encode_ordinary(text)
