"""Which ids of a raw table reached the table made from it, and why the others did not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# By level: not in the raw table; only unusable rows; usable rows that lost to a tie or another delivery; in the made table.
STATUSES = ("absent", "invalid", "displaced", "ok")


def id_levels(raw: DataFrame, usable: Column, made: DataFrame, key: str) -> DataFrame:
    """(id, level) of every ``key`` in ``raw`` or ``made``; ``level`` is a place in ``STATUSES``."""
    return (raw.select(F.col(key).alias("id"), F.when(usable, 2).otherwise(1).alias("level"))
            .unionByName(made.select(F.col(key).alias("id"), F.lit(3).alias("level")))
            .groupBy("id").agg(F.max("level").alias("level")))


def missing_ids(book: str, profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """Ids that lack a usable profile or a usable score, with the status of both."""
    both = (profiles.withColumnRenamed("level", "profile").join(scores.withColumnRenamed("level", "score"), "id", "full")
            .fillna(0, ["profile", "score"]).where("least(profile, score) < 3"))
    status = F.array(*map(F.lit, STATUSES))
    return both.select(F.lit(book).alias("book"), "id", F.get(status, "profile").alias("profile_status"), F.get(status, "score").alias("score_status"))
