"""Marketing inputs: current client profiles and lined-up propensity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.config import DEFAULT_CATALOG, Catalog

PROFILE_COLUMNS = ("client_id", "contact_id", "campaign_id", "age", "job", "marital", "education", "default",
                   "balance", "housing", "loan", "y", "contacted_at")


def client_profile(contacts: DataFrame) -> DataFrame:
    """One row per client from its most recent cleaned contact (ties: larger contact_id).

    A single ``max(struct)`` aggregate: map-side partial aggregation keeps a client
    with very many contacts from landing whole in one task."""
    cols = [c for c in PROFILE_COLUMNS if c != "client_id"]
    ordered = [c for c in ("contacted_at", "contact_id")] + [c for c in cols if c not in ("contacted_at", "contact_id")]
    latest = contacts.groupBy("client_id").agg(
        F.max(F.struct(*[F.col(f"`{c}`") for c in ordered])).alias("_p"))
    return latest.select("client_id", *[F.col(f"_p.`{c}`").alias(c) for c in cols])


def combine_propensity_scores(scores: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """One wide row per client: the latest propensity per product (NULL if tied or never scored).

    Per product the latest score run wins, NULL included; two different rows at that
    time give NULL.  One pass: for each product, ``max``/``min`` of (time, row)."""
    codes = catalog.codes
    norm = scores.withColumn("product", F.lower(F.trim(F.col("product")))).where(F.col("product").isin(*codes))
    t = F.unix_micros(F.col("scored_at"))
    row = F.struct(F.col("propensity"), F.col("model_version"))
    aggs = []
    for code in codes:
        mine = F.col("product") == code
        aggs.append(F.max(F.when(mine, F.struct(t.alias("t"), row.alias("r")))).alias(f"_hi_{code}"))
        aggs.append(F.min(F.when(mine, F.struct((-t).alias("t"), row.alias("r")))).alias(f"_lo_{code}"))
    state = norm.where(F.col("scored_at").isNotNull()).groupBy("client_id").agg(*aggs)
    return propensities_from_state(state, catalog)


def propensities_from_state(state: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    out = [F.col("client_id")]
    for code in catalog.codes:
        hi, lo = F.col(f"_hi_{code}"), F.col(f"_lo_{code}")
        out.append(F.when(hi.isNotNull() & hi["r"].eqNullSafe(lo["r"]), hi["r"]["propensity"])
                   .cast("double").alias(f"propensity_{code}"))
    return state.select(*out)
