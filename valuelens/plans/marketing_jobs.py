"""Cross-sell jobs and reports over campaign contacts and propensity score runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import DEFAULT_CATALOG
from valuelens.operators import evaluation as ev
from valuelens.operators import offers as of
from valuelens.operators import profiling as pr
from valuelens.operators.ingest import CONTACTS
from valuelens.operators.marketing import client_profile, combine_propensity_scores
from valuelens.operators.sampling import product_labels, stratified_folds, stratified_split
from valuelens.plans.clv_jobs import scored_customers
from valuelens.session import checkpoint_root, work_folder
from valuelens.sources.files import write_records
from valuelens.sources.tables import read_table
from valuelens.sources.versioned import VersionedTable


def cleaned_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CONTACTS.current(read_table(spark, tables_dir, "campaign_contacts"))


def client_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per marketing client."""
    return client_profile(cleaned_contacts(spark, tables_dir))


def propensities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest propensity per client and product, one wide row per client."""
    return combine_propensity_scores(read_table(spark, tables_dir, "propensity_scores"))


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-best-offer recommendations (lazy; :func:`recommend_offers` writes them)."""
    return of.recommend_offers(propensities(spark, tables_dir), client_profiles(spark, tables_dir))


def scored_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendations without ranks, for reports that need none."""
    return of.score_offers(propensities(spark, tables_dir), client_profiles(spark, tables_dir))


def recommend_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the recommendation table with its KPI and offer-mix reports; return it."""
    recs = VersionedTable(spark, work_folder(spark, tables_dir, "offers", "recommendations")).write(
        recommendations(spark, tables_dir))
    VersionedTable(spark, work_folder(spark, tables_dir, "offers", "kpis")).write(of.opportunity_kpis(recs))
    VersionedTable(spark, work_folder(spark, tables_dir, "offers", "mix")).write(of.offer_mix(recs))
    return recs


def outcome_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.outcome_pairs(client_profiles(spark, tables_dir), propensities(spark, tables_dir))


def client_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_profiles(spark, tables_dir)


def combine_propensity_scores_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return propensities(spark, tables_dir)


def rank_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.rank_offers(propensities(spark, tables_dir), client_profiles(spark, tables_dir))


def opportunity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.opportunity_kpis(recommendations(spark, tables_dir))


def offer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.offer_mix(scored_offers(spark, tables_dir))


def opportunity_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.opportunity_by_age(scored_offers(spark, tables_dir))


def opportunity_by_job(spark: SparkSession, tables_dir: str, min_size: int = 300) -> DataFrame:
    return of.opportunity_by_job(scored_offers(spark, tables_dir), min_size)


def uptake_by_job(spark: SparkSession, tables_dir: str, min_size: int = 300) -> DataFrame:
    return of.uptake_by_job(client_profiles(spark, tables_dir), min_size)


def target_list(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    return of.target_list(scored_offers(spark, tables_dir), k)


def search_target_list(spark: SparkSession, tables_dir: str, search: str = "", sort_col: str = "opportunity_rank",
                       descending: bool = False) -> DataFrame:
    from valuelens.operators.explorer import search_target_list as search_list
    return search_list(target_list(spark, tables_dir), search, sort_col, descending)


def retention_adjusted_opportunity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.retention_adjusted_opportunity(scored_offers(spark, tables_dir), scored_customers(spark, tables_dir))


def approx_opportunity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.approx_opportunity_quantiles(scored_offers(spark, tables_dir))


# ---- evaluation of the given propensities --------------------------------------------

def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(outcome_pairs(spark, tables_dir))


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.brier_score(outcome_pairs(spark, tables_dir))


def lift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.lift_table(outcome_pairs(spark, tables_dir))


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product model figures; also written as one JSON document keyed by product."""
    checkpoint_root(spark)
    metrics = ev.model_metrics(outcome_pairs(spark, tables_dir).checkpoint()).checkpoint()
    from valuelens.sources.files import write_metrics
    write_metrics(metrics, work_folder(spark, tables_dir, "offers", "metrics"))
    return metrics


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.calibration_table(outcome_pairs(spark, tables_dir))


def isotonic_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.isotonic_calibration(outcome_pairs(spark, tables_dir))


def gains_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.gains_curves(lift_table(spark, tables_dir))


# ---- splits and folds -----------------------------------------------------------------

def stratified_split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_split(product_labels(cleaned_contacts(spark, tables_dir)))


def stratified_folds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_folds(product_labels(cleaned_contacts(spark, tables_dir)))


# ---- profiling ---------------------------------------------------------------------

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.column_profile(cleaned_contacts(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.missing_counts(cleaned_contacts(spark, tables_dir))


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.sentinel_counts(cleaned_contacts(spark, tables_dir))


def product_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.product_rates(cleaned_contacts(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.numeric_summary(cleaned_contacts(spark, tables_dir))


def uptake_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.uptake_by_segment(cleaned_contacts(spark, tables_dir))


def uptake_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.uptake_by_age_band(cleaned_contacts(spark, tables_dir))


def co_holding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.co_holding(cleaned_contacts(spark, tables_dir))


def conditional_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.conditional_uptake(cleaned_contacts(spark, tables_dir))


def campaign_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.campaign_uptake(cleaned_contacts(spark, tables_dir), read_table(spark, tables_dir, "campaigns"))


def campaign_channel_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which channels work for which promoted product."""
    return pr.campaign_channel_uptake(cleaned_contacts(spark, tables_dir), read_table(spark, tables_dir, "campaigns"))


def approx_distinct_clients_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_distinct_clients_by_campaign(cleaned_contacts(spark, tables_dir))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.assign_row_ids(cleaned_contacts(spark, tables_dir))


def profile_marketing_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    from valuelens.plans.dashboards import marketing_profile_document
    return marketing_profile_document(cleaned_contacts(spark, tables_dir))


def publish_offer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cross-sell report as one JSON document, in place of the last one, and return it."""
    from valuelens.plans.dashboards import offer_report_document
    checkpoint_root(spark)
    report = offer_report_document(spark, tables_dir).checkpoint()
    write_records(report, work_folder(spark, tables_dir, "offers", "report"))
    return report


