"""Exact global positions and running sums without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Instead:

1. range-partition on the full sort key (which must include a unique tie-break) and
   sort within partitions, tagging rows with ``monotonically_increasing_id``, whose
   high bits are the partition index and low bits the position inside it;
2. checkpoint that result to the shared folder, so the sampled range bounds are
   fixed once and every later pass sees the same partitions;
3. count (and sum) per partition: a table with one row per partition, whose prefix
   sums are the offsets; broadcast it back (its size is the partition count).

Positions are exact and independent of how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.session import checkpoint_root

_LOW_BITS = 33
_MASK = (1 << _LOW_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), _LOW_BITS).cast("int"))
    return ranged.checkpoint(eager=True)


def _offsets(ranged: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Per-partition start offsets (row count and sums of earlier partitions)."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(F.col(c)).alias(f"_s_{c}") for c in sum_cols]
    per_part = ranged.groupBy("_pid").agg(*aggs).orderBy("_pid").collect()
    rows, run_n, run_s = [], 0, {c: 0 for c in sum_cols}
    for r in per_part:
        rows.append((int(r["_pid"]), run_n, *[run_s[c] for c in sum_cols]))
        run_n += int(r["_n"])
        for c in sum_cols:
            run_s[c] = run_s[c] + (r[f"_s_{c}"] or 0)
    fields = [T.StructField("_pid", T.IntegerType()), T.StructField("_off_n", T.LongType())]
    for c in sum_cols:
        dtype = ranged.schema[c].dataType
        fields.append(T.StructField(f"_off_{c}", T.LongType() if isinstance(dtype, T.IntegralType) else T.DoubleType()))
    schema = T.StructType(fields)
    fixed = [tuple(int(v) if isinstance(f.dataType, T.LongType) or isinstance(f.dataType, T.IntegerType)
                   else float(v) for v, f in zip(row, schema.fields)) for row in rows]
    return ranged.sparkSession.createDataFrame(fixed, schema)


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key)."""
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, [])
    out = ranged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, F.col("_off_n") + F.col("_mid").bitwiseAND(F.lit(_MASK)))
    return out.drop("_mid", "_pid", "_off_n")


def with_running_sums(df: DataFrame, order: Sequence[Column], sum_cols: Sequence[str],
                      name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the position and, per column ``c``, ``cum_<c>``: the sum of ``c`` over this row
    and every earlier row in ``order`` (NULL counts as 0).

    Within a partition the running sum is a sequential pass over the ordered rows in
    pandas (``mapInPandas`` keeps the partitioning, so no further shuffle); partition
    offsets are added back from the broadcast offset table."""
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, sum_cols)
    cols = list(sum_cols)
    in_fields = ranged.schema.fields
    out_fields = list(in_fields) + [
        T.StructField(f"_cum_{c}", T.LongType() if isinstance(ranged.schema[c].dataType, T.IntegralType)
                      else T.DoubleType()) for c in cols]

    integral = {c: isinstance(ranged.schema[c].dataType, T.IntegralType) for c in cols}

    def running(batches):
        carry = {c: 0 for c in cols}
        for pdf in batches:
            pdf = pdf.sort_values("_mid", kind="stable")
            for c in cols:
                vals = pdf[c].fillna(0).astype("int64" if integral[c] else "float64")
                cum = vals.cumsum() + carry[c]
                if len(cum):
                    carry[c] = cum.iloc[-1]
                pdf[f"_cum_{c}"] = cum
            yield pdf

    scanned = ranged.mapInPandas(running, T.StructType(out_fields))
    out = scanned.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, F.col("_off_n") + F.col("_mid").bitwiseAND(F.lit(_MASK)))
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_cum_{c}"))
    drop = ["_mid", "_pid", "_off_n"] + [f"_off_{c}" for c in cols] + [f"_cum_{c}" for c in cols]
    return out.drop(*drop)


