"""Batch ingest jobs that keep a mergeable current-snapshot table.

Every load is folded into the kept latest-row state (an associative aggregate), so
later loads upsert by key, rerunning a load changes nothing, and the current table
is always the one a single pass over all loads would give.  Rejected rows of every load
and the keys that are tied now are in a quarantine table with a reason, equal rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.operators.ingest import ACCOUNTS, CONTACTS, PREDICTIONS, SnapshotSpec
from valuelens.session import work_folder
from valuelens.sources.tables import read_table
from valuelens.sources.versioned import VersionedTable


def run_snapshot_ingest(spark: SparkSession, raw: DataFrame, spec: SnapshotSpec, folder: str) -> DataFrame:
    """Fold one load into the state under ``folder`` and publish current and quarantine tables."""
    state_table = VersionedTable(spark, f"{folder}/state")
    previous = state_table.read()
    load_state = spec.state(raw)
    merged = load_state if previous is None else spec.merge(previous, load_state)
    state = state_table.write(merged)
    current = VersionedTable(spark, f"{folder}/current").write(spec.publish(state))
    rejected, quarantine = spec.quarantine(raw, state), VersionedTable(spark, f"{folder}/quarantine")
    earlier = quarantine.read()
    if earlier is not None:
        # Tied keys carry no row; whether they are still tied is told by the merged state alone.
        rejected = rejected.unionByName(earlier.where("row is not null"))
    quarantine.write(rejected.distinct())
    return current


def ingest_table(spark: SparkSession, tables_dir: str, spec: SnapshotSpec) -> DataFrame:
    raw = read_table(spark, tables_dir, spec.table)
    return run_snapshot_ingest(spark, raw, spec, work_folder(spark, tables_dir, "ingest", spec.table))


def quarantine_table(spark: SparkSession, tables_dir: str, spec: SnapshotSpec) -> DataFrame | None:
    return VersionedTable(spark, work_folder(spark, tables_dir, "ingest", spec.table, "quarantine")).read()


def ingest_churn_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid snapshot per churn-book customer, merged into the kept account table."""
    return ingest_table(spark, tables_dir, ACCOUNTS)


def ingest_churn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable churn prediction per customer, merged into the kept prediction table."""
    return ingest_table(spark, tables_dir, PREDICTIONS)


def ingest_campaign_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid delivery per contact, text normalised, merged into the kept contact table."""
    return ingest_table(spark, tables_dir, CONTACTS)
