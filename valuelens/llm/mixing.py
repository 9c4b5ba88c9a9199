"""Mixing sources to target weights by capped water-filling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.llm.grouping import cut

_WORD = r"[^\x20\x09-\x0D]+"
_ROWS_IN_BUCKET = 2_000


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (5, 2, 1), epochs: int = 3) -> DataFrame:
    """``totals`` (source, source_size) with each source's ``target``.

    Sources in code point order, null last, take ``weights`` in turn and share the whole size by weight.  A source
    stops at ``epochs`` times its size; what it leaves is shared among the others until none is above.  Filling
    sources in order of size by weight makes that one running sum: a source is full if the level at which it
    fills lies under the level that the rest would reach.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    filling = Window.orderBy(F.col("source_size") / F.col("w"), "i")
    cap = epochs * F.col("source_size")
    levels = (totals.withColumn("i", F.row_number().over(order) - 1)
              .withColumn("w", F.get(F.array(*map(F.lit, weights)), F.col("i") % len(weights)))
              .withColumn("all", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("full", F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("open", F.sum("w").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("level", (F.col("all") - F.col("full")) / F.col("open"))
              .withColumn("capped", F.col("level") * F.col("w") >= cap)
              .withColumn("filled", F.row_number().over(filling)))
    # The level of the first source that is not full holds for it and all after it.
    rest = F.min(F.when(~F.col("capped"), F.struct("filled", "level"))).over(Window.partitionBy())["level"]
    return (levels.withColumn("rest", rest)
            .select("source", "source_size", F.when(F.col("capped"), cap.cast("double"))
                    .otherwise(F.col("rest") * F.col("w")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), epochs: int = 3, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies and taken.

    ``size`` counts the words of the text (null: 0).  ``copies`` is how often the mix takes the document: every
    document of a source as many whole times as its target holds the source, and a seeded choice of them once
    more, which comes within half a document of the target.  ``taken`` is size times copies.  No document is taken
    more than ``epochs`` times.  Documents without words are never taken.  Repeated rows count each; rows that agree
    in doc_id and size may swap places, which changes no result.
    """
    sizes = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                            F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")))
    totals = cut(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs))
    buckets = max(1, sizes.count() // _ROWS_IN_BUCKET)
    place = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sizes.withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    # A large source is summed bucket by bucket, and each bucket then starts where the one before it ended.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("source", "bucket").agg(F.sum("size").alias("s"))
              .withColumn("start", F.coalesce(F.sum("s").over(before), F.lit(0))).drop("s")
              .join(totals.withColumnRenamed("source", "src"), F.col("source").eqNullSafe(F.col("src"))).drop("src")
              .select(F.col("source").alias("src"), F.col("bucket").alias("b"), "start", "source_size", "target"))
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.floor(F.try_divide("target", "source_size"))
    extra = F.col("target") - whole * F.col("source_size")
    return (dealt.withColumn("upto", F.sum("size").over(within))
            .join(starts, F.col("source").eqNullSafe(F.col("src")) & (F.col("bucket") == F.col("b")))
            .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(
                whole + F.when(F.col("start") + F.col("upto") - F.col("size") / 2 <= extra, 1).otherwise(0)).cast("long"))
            .select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), epochs: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with every document repeated as often as ``mix_sources`` takes it, and ``copy`` counting from 1."""
    mix = (mix_sources(docs, weights, epochs, seed).where("copies > 0")
           .groupBy("doc_id").agg(F.max("copies").alias("_copies")))
    return (docs.drop("copy").join(mix, "doc_id")
            .select(*docs.drop("copy").columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("copy")))
