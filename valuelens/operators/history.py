"""Figures that depend on what was known at a past moment."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.config import DEFAULT_CATALOG, DEFAULT_CLV, Catalog, ClvAssumptions
from valuelens.functions.text import clean_category
from valuelens.operators.asof import as_of, earlier, rows_before, slice_by_time, up_to_now, with_running
from valuelens.operators.clv import enrich_customers, value_columns
from valuelens.operators.ingest import ACCOUNTS, PREDICTIONS

_DAY = 24 * 60 * 60 * 1_000_000


def _sold_value(catalog: Catalog, product: Column, balance: Column) -> Column:
    """What a product sold to a client with this balance is worth; an unknown balance counts as none."""
    value = F.lit(None).cast("double")
    for p in catalog.products:
        value = F.when(product == p.code, F.lit(p.base_value) + F.lit(p.balance_share) * F.greatest(F.coalesce(balance, F.lit(0)), F.lit(0))).otherwise(value)
    return value


def credited_openings(openings: DataFrame, contacts: DataFrame, campaigns: DataFrame, days: int = 90, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """(opening_id, client_id, product, opened_at, campaign_id, contact_id, value_eur) of every known opening.

    An opening goes to the client's latest contact before it, at most ``days`` days earlier, in a campaign for the opened
    product; equal times go to the larger contact_id.  Without such a contact the last three columns are NULL.  Exact
    copies of an opening count once."""
    promoted = campaigns.select("campaign_id", clean_category(F.col("product")).alias("product"))
    facts = contacts.join(promoted, "campaign_id").select("client_id", "product", "contacted_at", "contact_id", "campaign_id", "balance")
    known = openings.distinct().withColumn("product", clean_category(F.col("product"))).where(F.col("product").isin(*catalog.codes))
    found = as_of(known.select("opening_id", "client_id", "product", "opened_at"), facts, ["client_id", "product"], "opened_at", "contacted_at",
                  {"contact": ("max", F.struct("contacted_at", "contact_id", "campaign_id", "balance"))}, same_time=False)
    recent = F.unix_micros("opened_at") - F.unix_micros("contact.contacted_at") <= days * _DAY
    contact = F.when(recent, F.col("contact"))
    return found.select("opening_id", "client_id", "product", "opened_at", contact["campaign_id"].alias("campaign_id"), contact["contact_id"].alias("contact_id"),
                        F.when(recent, _sold_value(catalog, F.col("product"), F.col("contact.balance"))).alias("value_eur"))


def campaign_return(openings: DataFrame, contacts: DataFrame, campaigns: DataFrame, days: int = 90, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Per campaign: its contacts, the openings credited to it, their value and what that makes of the budget."""
    reached = contacts.groupBy("campaign_id").agg(F.count("*").alias("contacts"))
    sold = (credited_openings(openings, contacts, campaigns, days, catalog).where("campaign_id is not null")
            .groupBy("campaign_id").agg(F.count("*").alias("openings"), F.sum("value_eur").alias("value_eur")))
    return (campaigns.select("campaign_id", clean_category(F.col("product")).alias("product"), "budget_eur")
            .join(reached, "campaign_id", "left").join(sold, "campaign_id", "left")
            .na.fill(0, ["contacts", "openings", "value_eur"])
            .select("campaign_id", "product", "contacts", "openings", "value_eur", "budget_eur",
                    F.try_divide("budget_eur", "openings").alias("cost_per_opening"), F.try_divide("value_eur", "budget_eur").alias("return_ratio")))


def contact_history(contacts: DataFrame) -> DataFrame:
    """(contact_id, client_id, previous, pdays, poutcome) of every contact, from the client's earlier contacts in other campaigns.

    ``previous`` counts them, ``pdays`` is full days since the latest and ``poutcome`` how it ended; without any they are 0,
    -1 and ``unknown``.  A contact at the same time is not earlier.  Of equally late ones the larger contact_id is the latest."""
    rows = contacts.select("client_id", F.unix_micros("contacted_at").alias("t"), "contact_id", "campaign_id", "y")
    sliced, key, order = slice_by_time(rows, ["client_id"], "t"), ["client_id"], ["t", "contact_id"]
    contact = F.struct("t", "contact_id", "campaign_id", "y")
    # A contact in another campaign than the one before it marks that one.  The last mark so far is then the latest
    # contact in a campaign other than the present one.
    marked = with_running(sliced, key, order, rows_before, {"last": ("max", contact)})
    marked = marked.withColumn("mark", F.when(F.col("last.campaign_id") != F.col("campaign_id"), F.col("last"))).drop("last")
    marked = with_running(marked.checkpoint(), key, order, up_to_now, {"other": ("max", F.col("mark"))}).drop("mark").checkpoint()
    known = with_running(marked, key, ["t"], earlier, {
        "latest": ("max", F.struct("t", "contact_id", "campaign_id", "y", "other")), "n": ("sum", F.lit(1))}).drop("other")
    own = with_running(sliced, key, ["t"], earlier, {"n_own": ("sum", F.lit(1))}, within=["campaign_id"]).select("contact_id", "n_own")
    latest = F.when(F.col("latest.campaign_id") != F.col("campaign_id"), F.col("latest").dropFields("other")).otherwise(F.col("latest.other"))
    found = known.join(own, "contact_id").withColumn("latest", latest)
    return found.select(
        "contact_id", "client_id", (F.col("n") - F.col("n_own")).cast("long").alias("previous"),
        F.coalesce(F.floor((F.col("t") - F.col("latest.t")) / _DAY), F.lit(-1)).cast("int").alias("pdays"),
        F.when(F.col("latest").isNull(), "unknown").when(F.col("latest.y") == "yes", "success").when(F.col("latest.y") == "no", "failure")
        .otherwise("other").alias("poutcome"))


def clv_history(accounts: DataFrame, predictions: DataFrame, a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    """Each customer's value as of every scoring run, from the account snapshot known then, and its change since the run before.

    ``accounts`` and ``predictions`` are the raw tables.  Customers whose latest snapshots or predictions at that time are
    tied have no row for the run."""
    runs = replace(PREDICTIONS, keys=("customer_id", "model_version")).current(predictions)
    t, row = F.unix_micros("snapshot_at"), F.struct(*(c for c in ACCOUNTS.columns if c != "customer_id"))
    known = as_of(runs, ACCOUNTS.valid(accounts), ["customer_id"], "scored_at", "snapshot_at",
                  {"latest": ("max", F.struct(t.alias("t"), row.alias("row"))), "least": ("min", F.struct((-t).alias("t"), row.alias("row")))})
    known = known.where(F.col("latest").isNotNull() & F.col("latest.row").eqNullSafe(F.col("least.row")))
    scored = value_columns(enrich_customers(known.select(*runs.columns, "latest.row.*"), a)
                           .withColumnRenamed("prediction_confidence_percentage", "confidence"), a)
    before = Window.partitionBy("customer_id").orderBy("scored_at", "model_version")
    return scored.select("customer_id", "model_version", "scored_at", "snapshot_at", "survival_probability", "pd_risk", "risk_adjusted_clv",
                         (F.col("risk_adjusted_clv") - F.lag("risk_adjusted_clv").over(before)).alias("clv_change"))
