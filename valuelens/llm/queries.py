"""The operators applied to a folder of tables: ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import (alignment, decontamination, language, licenses, mixing, near_duplicates, neighbours, pages, quality, repeated_lines, search,
                           token_counts, toxicity)
from valuelens.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _remainder(parts: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that repeat elsewhere in the corpus taken out."""
    return repeated_lines.drop_repeated_lines(_read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold benchmark items, exact or lightly edited."""
    return decontamination.find_items(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = _read(spark, tables_dir, "documents")
    pieces = language.vocabulary()
    names, p = language.train_languages(docs.where(_remainder(4) != 2), pieces)
    found = language.identify_languages(docs, names, pieces, p)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(_read(spark, tables_dir, "documents"), words=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix with sources weighted 5, 2, 1 takes."""
    return mixing.mix_sources(_read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_tokens(_read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest are held out."""
    docs = _read(spark, tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").where(_remainder(5) != 0).select("doc_id", "toxic")
    # The model takes 1,500 texts of each label, so at most 2,000 ids of each are chosen before any text is read.
    few = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2000) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(few[0].unionByName(few[1])), "doc_id")
    found = toxicity.score_toxicity(docs, toxicity.train_toxicity(sample))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from rules alone."""
    return quality.score_quality(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, out of all."""
    vectors = _read(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0").select("vec_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    table = _read(spark, tables_dir, "pages")
    return pages.extract_text(table, pages.train_extraction(table))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item."""
    return search.rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.scan_licenses(_read(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies cut every document."""
    return alignment.align_tokens(_read(spark, tables_dir, "documents"))
