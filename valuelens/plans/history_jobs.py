"""Jobs that follow campaigns, clients and customer value through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.operators import history, monitoring
from valuelens.operators.segments import customer_segments
from valuelens.plans.clv_jobs import current_accounts
from valuelens.plans.marketing_jobs import cleaned_contacts, client_profiles
from valuelens.sources.tables import read_table


def campaign_return(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Openings and their value credited to the campaigns that led to them, against each campaign's budget."""
    return history.campaign_return(read_table(spark, tables_dir, "product_openings"), cleaned_contacts(spark, tables_dir),
                                   read_table(spark, tables_dir, "campaigns"), days)


def rebuild_contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact's campaign-history features, derived from the contact log itself."""
    return history.contact_history(cleaned_contacts(spark, tables_dir))


def clv_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer value as of every churn scoring run."""
    return history.clv_history(read_table(spark, tables_dir, "churn_accounts"), read_table(spark, tables_dir, "churn_predictions"))


def monitor_score_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean, accuracy and drift of every churn and propensity scoring run."""
    scores = monitoring.run_scores(read_table(spark, tables_dir, "churn_predictions"), read_table(spark, tables_dir, "propensity_scores"))
    return monitoring.monitor_runs(scores, monitoring.outcomes(current_accounts(spark, tables_dir), client_profiles(spark, tables_dir)))


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long customers stay, overall and per product segment."""
    accounts = current_accounts(spark, tables_dir)
    return monitoring.retention_curve(accounts, customer_segments(accounts))
