"""Stream sources, triggers and the idempotent merge used by every streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valuelens.sources.schemas import schema_of
from valuelens.sources.versioned import VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of bank table ``name`` arriving in ``folder``.

    ``file_glob`` picks files by name (e.g. ``churn_accounts.parquet`` when the
    folder holds several tables)."""
    reader = spark.readStream.schema(schema_of(name))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], name: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start an update-mode query feeding ``sink`` through ``foreachBatch``.

    Its state has a row per key.  Unless the session names another store, executors keep it on disk, not in memory."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .queryName(name).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    conf = df.sparkSession.conf
    if conf.get(_STATE_STORE, None) is not None:
        return writer.start()
    conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE)


def start_quarantine(rejects: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rejected rows to a Parquet folder (the file sink is exactly-once)."""
    writer = rejects.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def merge_by_key(old: DataFrame | None, changed_keys: DataFrame, new_rows: DataFrame,
                 keys: Sequence[str]) -> DataFrame:
    """``old`` without the changed keys, plus the new rows of those keys."""
    if old is None:
        return new_rows
    return old.join(changed_keys, list(keys), "left_anti").unionByName(new_rows)


def commit_source(batch: DataFrame, name: str) -> str:
    """``name`` with the id of the running query.

    The id stays with the checkpoint folder.  A query with a new folder counts its batches from 0 again, and they
    must not be taken for those of the query before it."""
    return f"{name}/{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"


def commit_once(table: VersionedTable, source: str, batch_id: int, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` as this batch's version unless the batch is already committed."""
    if table.has_batch(source, batch_id):
        return table.read()
    return table.write(build(), source=source, batch_id=batch_id)


def rejects_of(prepared: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]) -> DataFrame:
    """Invalid rows of a prepared stream with their reasons."""
    return (prepared.where(F.size("_reasons") > 0)
            .select(*keys, time_col, F.array_join("_reasons", "; ").alias("reason"),
                    F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])).alias("row")))
