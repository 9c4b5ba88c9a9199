"""Reading the bank tables and writing derived ones.

Tables are Parquet folders or files named ``<tables_dir>/<name>.parquet``.  Reads
use the declared schema so a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.sources.schemas import schema_of


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_files(tables_dir: str, name: str) -> str:
    """Pattern that streams read bank table ``name`` by, whether it is one file or a folder of files.

    A stream takes a plain path for a folder; a pattern, here with a single choice, may also name a file."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one bank table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files holding rows of the bank table ``name``."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
