"""Reproducible per-key random draws.

A draw is a pure function of (seed, stream tag, key): the first 13 hex digits of
``md5("<seed>:<tag>:<key>")`` give a 52-bit integer, turned into a uniform in
(0, 1).  Reruns, repartitioning and row order never change it, and other engines
with ``md5`` reproduce it exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = float(2 ** 52)


def _bits52(seed: int, tag: str, key: Column) -> Column:
    text = F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def keyed_uniform(seed: int, tag: str, key: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Uniform draw in [low, high): ``low + (high - low) * bits / 2^52``."""
    u = _bits52(seed, tag, key).cast("double") / F.lit(_SPAN)
    return F.lit(low) + F.lit(high - low) * u


def keyed_open_uniform(seed: int, tag: str, key: Column) -> Column:
    """Uniform draw in the open interval (0, 1): ``(bits + 0.5) / 2^52``."""
    return (_bits52(seed, tag, key).cast("double") + F.lit(0.5)) / F.lit(_SPAN)


def keyed_normal(seed: int, tag: str, key: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal draw by Box-Muller from two independent keyed uniforms."""
    u1 = keyed_open_uniform(seed, f"{tag}/1", key)
    u2 = keyed_open_uniform(seed, f"{tag}/2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def keyed_hash(seed: int, tag: str, key: Column) -> Column:
    """A seeded 52-bit integer per key, for shuffles that must not follow row order."""
    return _bits52(seed, tag, key)
