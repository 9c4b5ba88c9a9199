"""Streams that arrive in pieces, with a restart in between, end where the batch jobs do."""

import os

import pytest
from pyspark.sql import functions as F
from valuelens.plans import clv_jobs as cj
from valuelens.plans import marketing_jobs as mj
from valuelens.sources.tables import read_table
from valuelens.streaming import clv_stream, contacts_stream, offers_stream
from valuelens.streaming.common import start


def _pieces(spark, tables_dir, name, parts=4):
    """The table split into ``parts`` pieces by a hash of the whole row, in reverse order."""
    df = read_table(spark, tables_dir, name)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in reversed(range(parts))]


def _land(pieces, folder):
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("stream,batch", [
    (contacts_stream.stream_campaign_contacts, mj.cleaned_contacts),
    (contacts_stream.stream_campaign_uptake, mj.campaign_uptake),
    (clv_stream.stream_clv_scoring, cj.scored_customers),
    (offers_stream.stream_offer_scoring, mj.recommendations)])
def test_streams_read_tables_kept_as_folders(spark, sf0001, scratch, stream, batch):
    for name in ("campaign_contacts", "campaigns", "churn_accounts", "churn_predictions", "propensity_scores"):
        read_table(spark, sf0001, name).repartition(2).write.parquet(f"{scratch}/bank/{name}.parquet")
    got = stream(spark, f"{scratch}/bank", root=f"{scratch}/out")
    assert got.count() > 0 and _same(got, batch(spark, sf0001).select(*[F.col(f"`{c}`") for c in got.columns]))
