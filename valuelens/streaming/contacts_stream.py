"""Cleaned contact table and running campaign uptake, kept current from the delivery stream.

Redeliveries (however late) replace the earlier delivery of the same contact by the
batch ingest's rules.  Campaign counts move incrementally: a changed contact's old
contribution is subtracted and its new one added, so a redelivery that turns ``no``
into ``yes`` moves the contact between columns instead of adding one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.ingest import CONTACTS
from valuelens.operators.profiling import campaign_counts, campaign_uptake_from_counts
from valuelens.session import work_folder
from valuelens.sources.tables import read_table, table_files
from valuelens.sources.versioned import VersionedTable
from valuelens.streaming.common import (commit_once, commit_source, merge_by_key, rejects_of, start, start_quarantine,
                                        table_stream)

COUNT_COLUMNS = ("contacts", "subscribed", "outside_window")


def _signed_counts(rows: DataFrame, campaigns: DataFrame, sign: int) -> DataFrame:
    counts = campaign_counts(rows, campaigns)
    return counts.select("campaign_id", *[(F.col(c) * F.lit(sign)).alias(c) for c in COUNT_COLUMNS])


class ContactsSink:
    """foreachBatch sink: merge changed contacts; with ``campaigns``, publish their uptake too."""

    def __init__(self, spark: SparkSession, root: str, campaigns: DataFrame | None = None):
        self.contacts = VersionedTable(spark, f"{root}/contacts")
        self.counts = VersionedTable(spark, f"{root}/campaign_counts")
        self.uptake = VersionedTable(spark, f"{root}/campaign_uptake")
        self.campaigns = campaigns

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.checkpoint(eager=True)
        source = commit_source(changed, "contacts_stream")
        keys = changed.select("contact_id")
        published = CONTACTS.publish(changed)
        old = self.contacts.read()
        if self.campaigns is not None:
            # Counts first: if the contact table is committed, so are the counts.
            def counts() -> DataFrame:
                delta = _signed_counts(published, self.campaigns, 1)
                if old is not None:
                    delta = delta.unionByName(_signed_counts(old.join(keys, "contact_id", "left_semi"),
                                                             self.campaigns, -1))
                previous = self.counts.read()
                if previous is not None:
                    delta = delta.unionByName(previous)
                return delta.groupBy("campaign_id").agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
            current = commit_once(self.counts, source, batch_id, counts)
            commit_once(self.uptake, source, batch_id, lambda: campaign_uptake_table(self.campaigns, current))
        commit_once(self.contacts, source, batch_id,
                    lambda: merge_by_key(old, keys, published, ["contact_id"]))


def run_contacts_stream(spark: SparkSession, folder: str, root: str, file_glob: str | None = None,
                        campaigns: DataFrame | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    raw = table_stream(spark, folder, "campaign_contacts", file_glob, max_files_per_trigger)
    state = CONTACTS.state(raw)
    q = start(state, f"{root}/_checkpoints/state", ContactsSink(spark, root, campaigns), "contacts_ingest",
              available_now)
    rejects = rejects_of(CONTACTS.prepare(raw), ["contact_id"], "loaded_at", CONTACTS.columns)
    qq = start_quarantine(rejects, f"{root}/quarantine", f"{root}/_checkpoints/quarantine", available_now)
    return q, qq


def stream_campaign_contacts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the delivery stream until caught up; return the maintained cleaned contact table."""
    root = root or work_folder(spark, tables_dir, "streams", "campaign_contacts")
    for q in run_contacts_stream(spark, table_files(tables_dir, "campaign_contacts"), root):
        q.awaitTermination()
    return VersionedTable(spark, f"{root}/contacts").read().select(*[F.col(f"`{c}`") for c in CONTACTS.columns])


def campaign_uptake_table(campaigns: DataFrame, counts: DataFrame) -> DataFrame:
    """Uptake of every campaign, those without contacts included."""
    full = campaign_uptake_from_counts(campaigns, counts)
    return full.select("campaign_id", "contacts", "subscribed", "uptake_rate", "outside_window")


def stream_campaign_uptake(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the delivery stream with running campaign counts; return the per-campaign table, which every batch publishes."""
    root = root or work_folder(spark, tables_dir, "streams", "campaign_uptake")
    campaigns = read_table(spark, tables_dir, "campaigns")
    for q in run_contacts_stream(spark, table_files(tables_dir, "campaign_contacts"), root, campaigns=campaigns):
        q.awaitTermination()
    published = VersionedTable(spark, f"{root}/campaign_uptake").read()
    if published is not None:
        return published
    return campaign_uptake_table(campaigns, spark.createDataFrame(
        [], "campaign_id bigint, contacts bigint, subscribed bigint, outside_window bigint"))
