"""What was known before: running figures over the earlier rows of a key, and the join built on them.

A window over a key puts all its rows into one task, which a very busy client would overload.  Here rows are
range-partitioned by key and time, so a busy key spreads over several slices.  Windows run inside a slice, and what the
earlier slices of a key add is worked out from one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from valuelens.session import checkpoint_root

SLICE = "_slice"

Figures = dict[str, tuple[str, Column]]

_AGGREGATES = {"max": F.max, "min": F.min, "sum": F.sum}


def _together(kind: str, earlier: Column, here: Column) -> Column:
    if kind == "sum":
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(here, F.lit(0))
    return (F.greatest if kind == "max" else F.least)(earlier, here)


def up_to_now(window: WindowSpec) -> WindowSpec:
    """This row, its equals in the order, and all before them."""
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Rows strictly before this one in an order by a single whole number."""
    return window.rangeBetween(Window.unboundedPreceding, -1)


def rows_before(window: WindowSpec) -> WindowSpec:
    """Rows before this one; the order must leave no ties."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def slice_by_time(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``df`` in slices that follow ``keys`` and ``time``; rows equal in both share a slice."""
    checkpoint_root(df.sparkSession)
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    return df.repartitionByRange(n, *keys, time).withColumn(SLICE, F.spark_partition_id()).checkpoint()


def with_running(sliced: DataFrame, keys: Sequence[str], order: Sequence[str], frame, figures: Figures,
                 within: Sequence[str] = ()) -> DataFrame:
    """Add each figure (``max``, ``min`` or ``sum`` of a column) over the rows of the same key in ``frame``.

    ``sliced`` comes from :func:`slice_by_time` with ``keys``, and ``order`` starts with its time.  ``within`` narrows the
    rows to those that agree in further columns as well."""
    group = [*keys, *within]
    window = frame(Window.partitionBy(*group, SLICE).orderBy(*order))
    here = sliced.select("*", *(_AGGREGATES[kind](col).over(window).alias(f"_here_{name}") for name, (kind, col) in figures.items()))
    # Only the last key of a slice can go on in the next, so this is about one key per slice.
    last = sliced.groupBy(SLICE).agg(F.max(F.struct(*keys)).alias("key")).select("key.*").distinct()
    totals = (sliced.join(F.broadcast(last), list(keys), "left_semi").groupBy(*group, SLICE)
              .agg(*(_AGGREGATES[kind](col).alias(name) for name, (kind, col) in figures.items())))
    before = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*group, SLICE, *(_AGGREGATES[kind](name).over(before).alias(f"_carried_{name}") for name, (kind, _) in figures.items()))
    return here.join(carried, [*group, SLICE], "left").select(
        *sliced.columns, *(_together(kind, F.col(f"_carried_{name}"), F.col(f"_here_{name}")).alias(name) for name, (kind, _) in figures.items()))


def as_of(events: DataFrame, facts: DataFrame, keys: Sequence[str], event_time: str, fact_time: str, figures: Figures,
          same_time: bool = True) -> DataFrame:
    """``events`` with ``figures`` over the facts of the same key known at ``event_time``.

    Facts of that very time count unless ``same_time`` is false.  Events without an earlier fact have NULL figures."""
    # Doubled times leave room to put facts before or after the events of the same time.
    late = {"event": int(same_time), "fact": int(not same_time)}

    def rows(df: DataFrame, kind: str, time: str, *values: Column) -> DataFrame:
        return df.select(*keys, (2 * F.unix_micros(time) + late[kind]).alias("_position"), *values)

    event, fact = F.struct(*events.columns).alias("_event"), [col.alias(f"_{name}") for name, (_, col) in figures.items()]
    both = rows(events, "event", event_time, event).unionByName(rows(facts, "fact", fact_time, *fact), allowMissingColumns=True)
    found = with_running(slice_by_time(both, keys, "_position"), keys, ["_position"], up_to_now,
                         {name: (kind, F.col(f"_{name}")) for name, (kind, _) in figures.items()})
    return found.where("_event is not null").select("_event.*", *figures)
