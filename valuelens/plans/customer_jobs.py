"""Jobs that bring what is known of each customer together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import DEFAULT_CATALOG
from valuelens.operators import coverage
from valuelens.operators.clv import waterfall_columns
from valuelens.operators.ingest import ACCOUNTS, CONTACTS, PREDICTIONS
from valuelens.operators.offers import retention_adjusted
from valuelens.operators.portfolio import value_risk_quadrants
from valuelens.operators.segments import churn_features, with_segments
from valuelens.plans.clv_jobs import current_accounts, latest_predictions, scored_customers
from valuelens.plans.marketing_jobs import client_profiles, propensities, scored_offers
from valuelens.session import checkpoint_root, work_folder
from valuelens.sources.files import write_csv, write_records
from valuelens.sources.tables import read_table

CLV_DATASET_COLUMNS = (
    "customer_id", "gender", "age", "age_sq", "age_group", "tenure", "tenure_sq", "tenure_group", "credit_score", "credit_tier", "balance",
    "estimated_salary", "balance_salary_ratio", "has_zero_balance", "products_number", "product_segment", "credit_card", "active_member",
    "health_score", "age_tenure_interaction", "churn", "predicted_value", "prediction_confidence_percentage", "prediction_group",
    "base_revenue", "ftp_cost", "waterfall_ftp", "allocated_cost", "waterfall_allocated", "pd_risk", "survival_probability",
    "risk_adjusted_margin", "risk_adjusted_clv")


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person of either half of the bank, with what each half knows.

    Values of the churn book are in dollars, those of the marketing side in euros; what a half does not know stays NULL."""
    checkpoint_root(spark)
    scored = scored_customers(spark, tables_dir).checkpoint()
    book = (current_accounts(spark, tables_dir).select("customer_id", F.lit(True).alias("in_churn_book"))
            .join(scored.select("customer_id", "survival_probability", "risk_adjusted_clv"), "customer_id", "left")
            .join(value_risk_quadrants(scored).select("customer_id", "quadrant"), "customer_id", "left"))
    marketing = (client_profiles(spark, tables_dir).select("client_id", F.lit(True).alias("in_marketing"))
                 .join(scored_offers(spark, tables_dir).select("client_id", "next_best_offer", "nbo_expected_value", "opportunity_value"), "client_id", "left")
                 .withColumnRenamed("client_id", "customer_id"))
    return book.join(marketing, "customer_id", "full").select(
        "customer_id", F.coalesce("in_churn_book", F.lit(False)).alias("in_churn_book"), F.coalesce("in_marketing", F.lit(False)).alias("in_marketing"),
        "survival_probability", "risk_adjusted_clv", "quadrant", "next_best_offer", "nbo_expected_value", "opportunity_value",
        retention_adjusted(F.col("opportunity_value"), F.col("survival_probability")).alias("retention_adjusted_opportunity"))


def unscored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer without a value and every client without an offer, with what became of their profile and score rows."""
    def levels(spec, made: DataFrame, key: str) -> DataFrame:
        return coverage.id_levels(spec.prepare(read_table(spark, tables_dir, spec.table)), F.size("_reasons") == 0, made, key)

    known = F.coalesce(F.lower(F.trim("product")).isin(*DEFAULT_CATALOG.codes), F.lit(False))
    scores = coverage.id_levels(read_table(spark, tables_dir, "propensity_scores"), known, propensities(spark, tables_dir), "client_id")
    value = coverage.missing_ids("value", levels(ACCOUNTS, current_accounts(spark, tables_dir), "customer_id"),
                                 levels(PREDICTIONS, latest_predictions(spark, tables_dir), "customer_id"))
    return value.unionByName(coverage.missing_ids("offers", levels(CONTACTS, client_profiles(spark, tables_dir), "client_id"), scores))


def publish_clv_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the complete lifetime-value dataset as CSV and as JSON records; returns the rows as read back from the CSV.

    Each run replaces the dataset of the last one, which readers see until the new files are complete."""
    checkpoint_root(spark)
    scored = with_segments(scored_customers(spark, tables_dir)).checkpoint()
    rows = (scored.join(churn_features(scored), "customer_id").join(waterfall_columns(scored), "customer_id")
            .join(latest_predictions(spark, tables_dir).select("customer_id", "prediction_group"), "customer_id", "left")
            .withColumnRenamed("confidence", "prediction_confidence_percentage").select(*CLV_DATASET_COLUMNS))
    published = write_csv(rows, work_folder(spark, tables_dir, "clv", "dataset_csv"))
    write_records(published, work_folder(spark, tables_dir, "clv", "dataset_json"))
    return published
