"""Next-best-offer recommendations kept current from score runs and contact deliveries.

One streaming aggregation holds two kinds of keyed state: the latest score per
(client, product) and the latest delivery per contact.  Each micro-batch refreshes
the affected clients' profiles and offers and re-ranks the table (ranks are global,
so they are recomputed with the range-partitioned position helper).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.config import DEFAULT_CATALOG, Catalog
from valuelens.operators.ingest import CONTACTS
from valuelens.operators.latest import HI, LO
from valuelens.operators.marketing import client_profile, propensities_from_state
from valuelens.operators.offers import offer_columns, rank_by_opportunity, recommendation_columns
from valuelens.session import work_folder
from valuelens.sources.schemas import schema_of
from valuelens.sources.tables import table_files
from valuelens.sources.versioned import VersionedTable
from valuelens.streaming.common import commit_once, commit_source, merge_by_key, start, table_stream

OFFER_STREAM_COLUMNS = ("client_id", "next_best_offer", "nbo_expected_value", "opportunity_value", "opportunity_rank")


def _contact_row_type() -> T.StructType:
    schema = schema_of("campaign_contacts")
    return T.StructType([schema[c] for c in CONTACTS.columns if c != "contact_id"])


def offer_state(scores: DataFrame, contacts: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Keyed state over both streams: ``kind`` 's' keyed by client, 'c' keyed by contact."""
    score_row = T.StructType([T.StructField("propensity", T.DoubleType()), T.StructField("model_version",
                                                                                         T.StringType())])
    s = (scores.withColumn("product", F.lower(F.trim("product"))).where(F.col("product").isin(*catalog.codes))
         .where(F.col("scored_at").isNotNull())
         .select(F.lit("s").alias("kind"), F.col("client_id").alias("key"), "product",
                 F.unix_micros("scored_at").alias("t"), F.struct("propensity", "model_version").alias("sr"),
                 F.lit(None).cast(_contact_row_type()).alias("cr")))
    valid = CONTACTS.valid(contacts).where(F.col("loaded_at").isNotNull())
    c = valid.select(F.lit("c").alias("kind"), F.col("contact_id").cast("string").alias("key"),
                     F.lit(None).cast("string").alias("product"), F.unix_micros("loaded_at").alias("t"),
                     F.lit(None).cast(score_row).alias("sr"),
                     F.struct(*[F.col(f"`{x}`") for x in CONTACTS.columns if x != "contact_id"]).alias("cr"))
    both = s.unionByName(c)
    aggs = []
    for code in catalog.codes:
        mine = (F.col("kind") == "s") & (F.col("product") == code)
        aggs.append(F.max(F.when(mine, F.struct(F.col("t").alias("t"), F.col("sr").alias("r")))).alias(f"_hi_{code}"))
        aggs.append(F.min(F.when(mine, F.struct((-F.col("t")).alias("t"), F.col("sr").alias("r")))).alias(f"_lo_{code}"))
    is_c = F.col("kind") == "c"
    aggs.append(F.max(F.when(is_c, F.struct(F.col("t").alias("t"), F.col("cr").alias("r")))).alias(HI))
    aggs.append(F.min(F.when(is_c, F.struct((-F.col("t")).alias("t"), F.col("cr").alias("r")))).alias(LO))
    return both.groupBy("kind", "key").agg(*aggs)


class OfferSink:
    """foreachBatch sink; tables are committed in dependency order so a replay resumes cleanly."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog = DEFAULT_CATALOG):
        self.scores = VersionedTable(spark, f"{root}/score_state")
        self.unranked = VersionedTable(spark, f"{root}/offers_unranked")
        self.ranked = VersionedTable(spark, f"{root}/recommendations")
        self.contacts = VersionedTable(spark, f"{root}/contacts")
        self.catalog = catalog

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        src = commit_source(changed, "offers_stream")
        changed = changed.checkpoint(eager=True)
        codes = self.catalog.codes
        score_cols = [c for code in codes for c in (f"_hi_{code}", f"_lo_{code}")]
        score_changes = changed.where(F.col("kind") == "s").select(F.col("key").alias("client_id"), *score_cols)
        contact_changes = (changed.where(F.col("kind") == "c")
                           .select(F.col("key").cast("long").alias("contact_id"), HI, LO))
        contact_keys = contact_changes.select("contact_id")
        published = CONTACTS.publish(contact_changes)
        old_contacts = self.contacts.read()
        new_contacts = merge_by_key(old_contacts, contact_keys, published, ["contact_id"])

        state = commit_once(self.scores, src, batch_id, lambda: merge_by_key(
            self.scores.read(), score_changes.select("client_id"), score_changes, ["client_id"]))

        affected = score_changes.select("client_id").unionByName(published.select("client_id"))
        if old_contacts is not None:
            affected = affected.unionByName(old_contacts.join(contact_keys, "contact_id", "left_semi")
                                            .select("client_id"))
        affected = affected.distinct()

        def offers() -> DataFrame:
            profiles = client_profile(new_contacts.join(affected, "client_id", "left_semi"))
            props = propensities_from_state(state.join(affected, "client_id", "left_semi"), self.catalog)
            joined = props.join(profiles.select("client_id", "age", "job", "balance", "housing", "loan", "y"),
                                "client_id")
            fresh = offer_columns(joined, self.catalog)
            cols = [c for c in recommendation_columns(self.catalog) if c != "opportunity_rank"]
            return merge_by_key(self.unranked.read(), affected, fresh.select(*cols), ["client_id"])

        unranked = commit_once(self.unranked, src, batch_id, offers)
        commit_once(self.ranked, src, batch_id, lambda: rank_by_opportunity(unranked))
        commit_once(self.contacts, src, batch_id, lambda: new_contacts)


def run_offer_stream(spark: SparkSession, scores_folder: str, contacts_folder: str, root: str,
                     scores_glob: str | None = None, contacts_glob: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    scores = table_stream(spark, scores_folder, "propensity_scores", scores_glob, max_files_per_trigger)
    contacts = table_stream(spark, contacts_folder, "campaign_contacts", contacts_glob, max_files_per_trigger)
    return start(offer_state(scores, contacts), f"{root}/_checkpoints/state", OfferSink(spark, root),
                 "offer_scoring", available_now)


def stream_offer_scoring(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run both streams until caught up; return the maintained recommendation table."""
    root = root or work_folder(spark, tables_dir, "streams", "offer_scoring")
    run_offer_stream(spark, table_files(tables_dir, "propensity_scores"), table_files(tables_dir, "campaign_contacts"), root).awaitTermination()
    return VersionedTable(spark, f"{root}/recommendations").read().select(*OFFER_STREAM_COLUMNS)
