"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; ``run`` writes each result as Parquet in
the shared checkpoint folder and reads it again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import decontamination, language, mixing, near_duplicates, repeated_lines
from valuelens.session import work_folder
from valuelens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those that no language explains better than the others together."""
    pieces = language.vocabulary()
    names, p = language.train_languages(docs, pieces)
    found = language.identify_languages(docs, names, pieces, p)
    rejected = found.where((F.col("lang_pred") == "und") | (F.col("score") < 0.5)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated lines out, brings ``n_chars`` up to date and drops documents that nothing is left of."""
    left = repeated_lines.drop_repeated_lines(docs).where("lines_dropped = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats each document as often as the mix takes it; ``copy`` counts the repeats."""
    return mixing.take_mix(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_folder(spark, sf_dir, "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
