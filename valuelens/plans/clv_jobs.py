"""Lifetime-value jobs and reports over the churn book.

Inputs are the raw ``churn_accounts`` and ``churn_predictions`` tables; the current
accounts and latest predictions are derived with the ingest rules, so every report
is a pure function of the tables and Catalyst can prune what it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import DEFAULT_CLV, ClvAssumptions
from valuelens.operators import clv as clv_ops
from valuelens.operators import portfolio as pf
from valuelens.operators.ingest import ACCOUNTS, PREDICTIONS
from valuelens.operators.segments import churn_features, customer_segments, with_segments
from valuelens.session import work_folder
from valuelens.sources.tables import read_table
from valuelens.sources.versioned import VersionedTable


def current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ACCOUNTS.current(read_table(spark, tables_dir, "churn_accounts"))


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PREDICTIONS.current(read_table(spark, tables_dir, "churn_predictions"))


def enriched_accounts(spark: SparkSession, tables_dir: str, a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    return clv_ops.enrich_customers(current_accounts(spark, tables_dir), a)


def scored_customers(spark: SparkSession, tables_dir: str, a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    """Scored lifetime-value rows (lazy; see :func:`score_clv` for the written table)."""
    return clv_ops.score_clv(enriched_accounts(spark, tables_dir, a), latest_predictions(spark, tables_dir), a)


def scored_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows with the four segment columns (computed from the same account row)."""
    return with_segments(scored_customers(spark, tables_dir))


# ---- jobs that write tables -------------------------------------------------------

def enrich_churn_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched account table (a new version replaces the previous one)."""
    table = VersionedTable(spark, work_folder(spark, tables_dir, "clv", "enriched_accounts"))
    return table.write(enriched_accounts(spark, tables_dir))


def score_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scored lifetime-value table and its headline figures; return the table."""
    scored = VersionedTable(spark, work_folder(spark, tables_dir, "clv", "scored")).write(
        scored_customers(spark, tables_dir))
    VersionedTable(spark, work_folder(spark, tables_dir, "clv", "summary")).write(pf.clv_summary(scored))
    return scored


# ---- per-customer columns ----------------------------------------------------------

def revenue_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed revenue noise and FTP rate per current customer."""
    return clv_ops.revenue_factors(current_accounts(spark, tables_dir).select("customer_id")).select(
        "customer_id", "noise", "ftp_pct")


def customer_segments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments(current_accounts(spark, tables_dir))


def churn_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_features(current_accounts(spark, tables_dir))


def waterfall_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv_ops.waterfall_columns(scored_customers(spark, tables_dir))


def single_period_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv_ops.single_period_clv(enriched_accounts(spark, tables_dir), latest_predictions(spark, tables_dir))


def normalize_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv_ops.normalize_scored(scored_customers(spark, tables_dir)).select(
        "customer_id", "predicted_value", "confidence", "survival_probability", "churn_probability",
        "net_operating_margin", "risk_adjusted_margin")


def value_risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.value_risk_flags(scored_customers(spark, tables_dir))


def value_risk_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.value_risk_quadrants(scored_customers(spark, tables_dir))


# ---- portfolio reports -----------------------------------------------------------

def clv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.clv_summary(scored_customers(spark, tables_dir))


def portfolio_kpis(spark: SparkSession, tables_dir: str, selection: dict | None = None) -> DataFrame:
    return pf.portfolio_kpis(scored_segments(spark, tables_dir), selection)


def segment_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.segment_value_at_risk(scored_segments(spark, tables_dir))


def portfolio_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.portfolio_kpi_cube(scored_segments(spark, tables_dir))


def churn_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.churn_outlook(scored_customers(spark, tables_dir))


def clv_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.clv_tiers(scored_customers(spark, tables_dir))


def clv_by_tier_and_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated lifetime value is in each product segment."""
    return pf.clv_by_tier_and_segment(scored_segments(spark, tables_dir))


def segment_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.segment_average(scored_segments(spark, tables_dir))


def segment_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.segment_comparison(scored_customers(spark, tables_dir))


def segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.segment_mix(scored_segments(spark, tables_dir))


def value_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.value_bridge(scored_customers(spark, tables_dir))


def clv_histogram(spark: SparkSession, tables_dir: str, bins: int = 8) -> DataFrame:
    return pf.histogram(scored_customers(spark, tables_dir), pf.CLV, bins)


def health_histogram(spark: SparkSession, tables_dir: str, bins: int = 8) -> DataFrame:
    return pf.histogram(scored_customers(spark, tables_dir), "health_score", bins)


def driver_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.driver_correlations(scored_customers(spark, tables_dir))


def yearly_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.yearly_projection(scored_customers(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.filter_options(scored_segments(spark, tables_dir))


def pareto_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.pareto_curve(scored_customers(spark, tables_dir))


def value_risk_sample(spark: SparkSession, tables_dir: str, max_rows: int = 2000) -> DataFrame:
    return pf.value_risk_sample(scored_customers(spark, tables_dir), max_rows)


def top_risk_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return pf.top_risk_customers(scored_segments(spark, tables_dir), k)


def customer_explorer(spark: SparkSession, tables_dir: str, search: str = "", sort_col: str | None = None,
                      descending: bool = False, limit: int = 100) -> DataFrame:
    from valuelens.operators.explorer import customer_explorer as explore
    return explore(scored_segments(spark, tables_dir), search, sort_col, descending, limit)


def approx_clv_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_clv_quantiles(scored_customers(spark, tables_dir))


def clv_dashboard_refresh(spark: SparkSession, tables_dir: str, selection: dict | None = None) -> DataFrame:
    from valuelens.plans.dashboards import refresh_clv_dashboard
    return refresh_clv_dashboard(scored_segments(spark, tables_dir), selection)
