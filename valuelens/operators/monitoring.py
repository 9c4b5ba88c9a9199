"""How scoring runs behave: size, level, accuracy and drift from one run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.config import DEFAULT_CATALOG, Catalog
from valuelens.functions.numeric import round_half_even
from valuelens.functions.text import clean_category
from valuelens.operators.asof import slice_by_time, up_to_now, with_running
from valuelens.operators.clv import churn_probability
from valuelens.operators.ingest import PREDICTIONS

_RUN = ["score", "model_version"]


def run_scores(predictions: DataFrame, propensities: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """(score, model_version, customer_id, scored_at, value) of every usable churn prediction and product propensity.

    A customer's latest time in a run counts; with different scores at that time the customer drops out of the run."""
    churn = PREDICTIONS.valid(predictions).select(
        F.lit("churn").alias("score"), "model_version", "customer_id", "scored_at",
        round_half_even(churn_probability(F.col("predicted_value"), F.col("prediction_confidence_percentage")), 4).alias("value"))
    products = (propensities.select(clean_category(F.col("product")).alias("score"), "model_version", F.col("client_id").alias("customer_id"),
                                    "scored_at", F.col("propensity").alias("value"))
                .where(F.col("score").isin(*catalog.codes) & F.col("value").isNotNull()))
    latest = churn.unionByName(products).groupBy(*_RUN, "customer_id").agg(
        F.max(F.struct("scored_at", "value")).alias("hi"), F.min(F.struct((-F.unix_micros("scored_at")).alias("t"), "value")).alias("lo"))
    return latest.where("hi.value = lo.value").select(*_RUN, "customer_id", "hi.scored_at", "hi.value")


def outcomes(accounts: DataFrame, profiles: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """(score, customer_id, label): who left the bank, and who holds or took each product."""
    left = accounts.where("churn is not null").select(F.lit("churn").alias("score"), "customer_id", F.col("churn").cast("int").alias("label"))
    for p in catalog.products:
        left = left.unionByName(profiles.select(F.lit(p.code).alias("score"), F.col("client_id").alias("customer_id"),
                                                F.col(p.column).eqNullSafe("yes").cast("int").alias("label")))
    return left


def monitor_runs(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per run of each score: scored, mean_score, labelled, auc, brier and drift.

    ``drift`` is the largest difference between the shares of scores up to any value in this run and in the one before
    (Kolmogorov-Smirnov), NULL for the first.  ``auc`` counts ties half and is NULL without both classes."""
    by_value = scores.join(labels, ["score", "customer_id"], "left").groupBy(*_RUN, "value").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"),
        F.max("scored_at").alias("last")).checkpoint()
    v = F.col("value")
    runs = by_value.groupBy(*_RUN).agg(
        F.sum("n").alias("scored"), (F.sum(v * F.col("n")) / F.sum("n")).alias("mean_score"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.pow(v - 1, 2) * F.col("pos") + F.pow(v, 2) * F.col("neg")).alias("error"), F.max("last").alias("last"))
    # One row per run from here on.
    order = Window.partitionBy("score").orderBy("last", "model_version")
    runs = runs.withColumns({"run": F.row_number().over(order), "scored_before": F.lag("scored").over(order)}).checkpoint()

    numbered = by_value.join(runs.select(*_RUN, "run"), _RUN)
    here = numbered.select("score", "run", "value", "n", F.lit(0).cast("long").alias("n_before"), "pos", "neg")
    before = numbered.select("score", (F.col("run") + 1).alias("run"), "value", F.lit(0).cast("long").alias("n"), F.col("n").alias("n_before"),
                             F.lit(0).cast("long").alias("pos"), F.lit(0).cast("long").alias("neg"))
    merged = here.unionByName(before).groupBy("score", "run", "value").agg(*(F.sum(c).alias(c) for c in ("n", "n_before", "pos", "neg")))
    summed = with_running(slice_by_time(merged, ["score", "run"], "value"), ["score", "run"], ["value"], up_to_now,
                          {"upto": ("sum", F.col("n")), "upto_before": ("sum", F.col("n_before")), "neg_upto": ("sum", F.col("neg"))})
    found = summed.join(runs.select("score", "run", "scored", "scored_before"), ["score", "run"]).groupBy("score", "run").agg(
        F.max(F.abs(F.col("upto") / F.col("scored") - F.col("upto_before") / F.col("scored_before"))).alias("drift"),
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") / 2)).alias("won"))
    labelled = F.col("positives") + F.col("negatives")
    return runs.join(found, ["score", "run"]).select(
        *_RUN, "scored", "mean_score", labelled.alias("labelled"),
        F.try_divide("won", F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
        F.try_divide("error", labelled).alias("brier"), "drift")


def retention_curve(accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """Share of customers still with the bank after each year of tenure, for all and per product segment (Kaplan-Meier).

    Customers who have not left count for as long as they have stayed.  Those without tenure or churn flag are left out."""
    stays = (accounts.where("tenure is not null and churn is not null").select("customer_id", "tenure", "churn")
             .join(segments.select("customer_id", "product_segment"), "customer_id"))
    by_year = (stays.select(F.explode(F.array_distinct(F.array_compact(F.array(F.lit("ALL"), "product_segment")))).alias("segment"), "tenure", "churn")
               .groupBy("segment", "tenure").agg(F.count("*").alias("customers"), F.sum("churn").cast("long").alias("churned")))
    # A few rows per segment: one for each year of tenure.
    order = Window.partitionBy("segment").orderBy("tenure")
    at_risk = by_year.withColumn("at_risk", F.sum("customers").over(order.rowsBetween(0, Window.unboundedFollowing)))
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("segment", "tenure", "at_risk", "churned", stayed.alias("retention"))
