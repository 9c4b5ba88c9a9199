"""Latest row per key, with ties detected, as one mergeable aggregation.

Snapshot-style tables (accounts, predictions, deliveries, score runs) keep, per key,
the row with the latest time; if two *different* rows share that time the key is
ambiguous and gets no row, while exact copies count once.

For every key we aggregate two structs in a single pass:

* ``_hi = max(struct(t, row))``: the latest time, with the largest row at it;
* ``_lo = min(struct(-t, row))``: the latest time, with the smallest row at it.

The latest row is unique exactly when the two rows are equal.  Both are ordinary
``max``/``min`` aggregates, so Spark combines them map-side (a key holding a third
of all rows never lands whole in one task), and the state is associative: merging
the state of two loads is the same aggregate over their union.  That makes batch
upserts and streaming state the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HI = "_hi"
LO = "_lo"


def _row(df: DataFrame, cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in cols])


def latest_state(df: DataFrame, keys: Sequence[str], time_col: str,
                 value_cols: Sequence[str] | None = None) -> DataFrame:
    """Per key: ``_hi`` and ``_lo`` structs over (time, row).  ``row`` holds ``value_cols``
    (default: every non-key column, the time included)."""
    cols = list(value_cols) if value_cols is not None else [c for c in df.columns if c not in keys]
    t = F.unix_micros(F.col(time_col))
    row = _row(df, cols)
    return (df.where(F.col(time_col).isNotNull())
              .groupBy(*keys)
              .agg(F.max(F.struct(t.alias("t"), row.alias("r"))).alias(HI),
                   F.min(F.struct((-t).alias("t"), row.alias("r"))).alias(LO)))


def merge_states(keys: Sequence[str], *states: DataFrame) -> DataFrame:
    """Combine states of several loads; equal to the state of their union."""
    present = [s for s in states if s is not None]
    union = present[0]
    for s in present[1:]:
        union = union.unionByName(s)
    return union.groupBy(*keys).agg(F.max(HI).alias(HI), F.min(LO).alias(LO))


def is_unique(state: DataFrame) -> Column:
    return F.col(f"{HI}.r").eqNullSafe(F.col(f"{LO}.r"))


def resolve_latest(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose latest row is unique, with that row's columns."""
    return state.where(is_unique(state)).select(*keys, f"{HI}.r.*")


def tied_keys(state: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Keys whose latest time holds two or more different rows."""
    return (state.where(~is_unique(state))
                 .select(*keys, F.timestamp_micros(F.col(f"{HI}.t")).alias(time_col)))


def latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """One row per key: its unique latest row (ties give none)."""
    return resolve_latest(latest_state(df, keys, time_col), keys)
