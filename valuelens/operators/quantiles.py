"""Exact and approximate quantiles that never buffer a whole column in one task.

Exact quantiles use the global position helper: sort once (range-partitioned), count,
and read the order statistics at the wanted positions.  Approximate ones use Spark's
``percentile_approx`` (a mergeable Greenwald-Khanna sketch) whose accuracy parameter
bounds the rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.operators.ordering import with_global_position


def exact_quantiles(df: DataFrame, value: str, tiebreak: Sequence[str], qs: Sequence[float],
                    group: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position ``q*(n-1)``) of the non-NULL ``value``,
    optionally per ``group``.  Returns (group?, q, value).  Groups with no values are absent."""
    keys = [group] if group else []
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"),
                                                       *[F.col(t) for t in tiebreak])
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()] + [F.col(t).asc() for t in tiebreak]
    pos = with_global_position(vals, order, "_pos")
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if keys:
        # One row per group: a window over this small table is cheap.
        before = Window.orderBy(F.col(group).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))
    else:
        starts = counts.withColumn("_start", F.lit(0).cast("long"))
    qdf = df.sparkSession.createDataFrame([(float(q),) for q in qs], "q double")
    # One row per (group, q): groups are few and the q list is fixed.
    wanted = starts.join(F.broadcast(qdf), how="cross").withColumns({
        "_at": F.col("q") * (F.col("_n") - 1),
    }).withColumns({
        "_lo": F.col("_start") + F.floor("_at").cast("long"),
        "_hi": F.col("_start") + F.ceil("_at").cast("long"),
        "_frac": F.col("_at") - F.floor("_at"),
    })
    picked = pos.select("_pos", "_v")
    lo = wanted.join(picked.withColumnRenamed("_pos", "_lo").withColumnRenamed("_v", "_vlo"), "_lo")
    both = lo.join(picked.withColumnRenamed("_pos", "_hi").withColumnRenamed("_v", "_vhi"), "_hi")
    result = both.select(*keys, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(value))
    return result


def exact_median(df: DataFrame, value: str, tiebreak: Sequence[str]) -> DataFrame:
    """One row, column ``median``: the mean of the two middle values when the count is even."""
    med = exact_quantiles(df, value, tiebreak, [0.5])
    return med.agg(F.max(F.col(value)).alias("median"))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], rank_error: float = 0.01,
                     out: str | None = None) -> DataFrame:
    """Rows (q, value) from a mergeable sketch whose rank error is at most ``rank_error``.

    ``percentile_approx`` with accuracy ``A`` has relative rank error ``1/A``; the
    accuracy is set to ten times what the bound needs."""
    accuracy = max(1000, int(math.ceil(10.0 / rank_error)))
    vals = df.where(F.col(value).isNotNull())
    arr = vals.agg(F.percentile_approx(F.col(value), list(qs), accuracy).alias("_a"),
                   F.count(F.lit(1)).alias("_n"))
    name = out or value
    return (arr.where(F.col("_n") > 0)
               .select(F.posexplode("_a").alias("_i", name))
               .join(df.sparkSession.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "_i int, q double"), "_i")
               .select("q", name))
