"""Groups of similar items from shared keys, without listing all pairs inside a group."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps survive a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class Steps:
    """Tables between the steps of one search, in a shared folder of their own; each new state of a table replaces the last."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/valuelens/steps/{uuid.uuid4().hex}"
        self.written: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as written; what was written under ``name`` before is removed, so nothing may read it any more."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.remove(name)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        if name in self.written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def free_shuffles(self) -> None:
        """Have Spark delete the shuffle files of finished steps, which it does when the driver's collector finds their plans unused."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()


def components(links: DataFrame, steps: Steps | None = None) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable from it.

    Alternates two rewrites of the links: each node hangs its larger neighbours, then its smaller ones, on the
    smallest neighbour known.  The links shrink to stars in a few rounds, whatever the shape of a group.  Every state
    replaces the last in ``steps``.
    """
    steps = steps or Steps(links.sparkSession)
    edges = steps.write("edges", links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                .where("u < v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m"))
        large = (both.join(least, "v").where("u > v")
                 .select(F.col("u").alias("v"), F.least("m", "v").alias("u")).where("u < v").distinct())
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v")
        edges = steps.write("edges", small.select("v", F.col("m").alias("u"))
                    .unionByName(small.where("u > m").select(F.col("u").alias("v"), F.col("m").alias("u")))
                    .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
        edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct())


def group_similar(items: DataFrame, keys: DataFrame, distance: Callable[[str, str], Column],
                  near: Callable[[str, str], Column], confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of the items that a confirmed link joins to another.

    ``items`` has an ``id`` and what ``distance`` and ``near`` read under two aliases; ``keys`` (id, key) puts
    every pair that may link under one key at least; ``confirm`` keeps the pairs (a, b) that truly link.  ``near`` may
    also read ``key``, the key that brings a pair together, to accept it under one of its keys only; it is null for pairs that come once.

    Two rounds hold one item of each group so far against one item of each key: the one that shares its keys with
    the most others, as the text that many copies were made from does.  That settles most of a large group with a
    few pairs per item.  Then all pairs under a key that are still in different groups are tried, so no link that
    would join two groups is missed.  There the group with the smallest id of a key, mostly its largest, is not held against itself.
    """
    steps = Steps(items.sparkSession)
    single = items.withColumn("key", F.lit(None).cast("long"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # An item has few keys, so gathering them with their sizes is bounded.
    held = steps.write("held", keys.join(shared, "key").groupBy("id").agg(F.sum("n").alias("weight"), F.collect_list("key").alias("keys"))
               .select("id", "weight", F.explode("keys").alias("key"), F.col("id").alias("component")))
    links = None
    for closest in (False, True):
        top = F.struct("weight", F.bitwise_not("id").alias("id"))
        # At first every item is a group of its own.
        members = (held.select("key", "component", top.alias("top")) if links is None
                   else held.groupBy("key", "component").agg(F.max(top).alias("top")))
        first = (members.groupBy("key").agg(F.max(F.struct("top", "component")).alias("first"))
                 .select("key", F.col("first.component").alias("target"), F.bitwise_not("first.top.id").alias("lo"), F.col("first.top.weight").alias("weight")))
        tried = (members.join(first, "key").where("component != target")
                 .select("component", F.bitwise_not("top.id").alias("hi"), "lo", "weight").distinct()
                 .join(single.alias("x"), F.col("x.id") == F.col("hi"))
                 .join(single.alias("y"), (F.col("y.id") == F.col("lo")) & near("x", "y"))
                 .groupBy("component").agg(F.min_by(F.struct("hi", "lo"), F.struct(distance("x", "y"), "lo") if closest
                                                    else F.struct(-F.col("weight"), "lo")).alias("pair")))
        steps.free_shuffles()
        found = steps.write("found", confirm(tried.select(F.least("pair.lo", "pair.hi").alias("a"), F.greatest("pair.lo", "pair.hi").alias("b")).distinct()))
        groups = components(found if links is None else links.unionByName(found), steps)
        links = groups.select(F.col("component").alias("a"), F.col("id").alias("b"))
        held = steps.write("held", _open(held.select("key", "id", "weight"), groups))
    steps.free_shuffles()
    held = held.join(items, "id")
    rest = (held.where("component > least").alias("x").join(held.alias("y"), (F.col("x.key") == F.col("y.key"))
                                                            & (F.col("x.component") > F.col("y.component")) & near("x", "y"))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    groups = components(links.unionByName(steps.write("found", confirm(rest))), steps)
    steps.remove("held")
    steps.remove("found")
    steps.free_shuffles()
    return groups


def _open(held: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the keys whose items are in different groups, with the ``least`` of these groups."""
    placed = held.join(groups, "id", "left").select("key", "id", "weight", F.coalesce("component", "id").alias("component"))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("key", F.col("lo").alias("least")))
    return placed.join(mixed, "key")


def join_counted(rows: DataFrame, table: DataFrame, key: str, size: str, most: int = 50_000) -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``key`` and in ``size`` how many of ``rows`` have it.

    Keys with more than one in ``most`` of all rows, of which there are fewer than ``most``, are sent to every task, so no
    frequent key gathers its rows in one; the others are shuffled.  Rows whose key is not in ``table`` drop out.
    """
    total = table.agg(F.sum(size)).first()[0] or 0
    often = F.broadcast(table.where(F.col(size) * most > total))
    rest = rows.join(often.select(key), key, "left_anti").join(table.where(F.col(size) * most <= total), key)
    return rows.join(often, key).unionByName(rest)
