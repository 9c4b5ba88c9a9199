"""Every query that has reference SQL returns exactly what the SQL returns."""

import pytest

from tests.helpers import duck, rows, sql_rows
from valuelens.plans import clv_jobs as cj
from valuelens.plans import clv_sql as cs
from valuelens.plans import customer_jobs as uj
from valuelens.plans import customer_sql as us
from valuelens.plans import history_jobs as hj
from valuelens.plans import history_sql as hs
from valuelens.plans import ingest_jobs as ij
from valuelens.plans import marketing_jobs as mj
from valuelens.plans import marketing_sql as ms

CASES = [
    (ij.ingest_churn_accounts, cs.INGEST_CHURN_ACCOUNTS_SQL),
    (ij.ingest_churn_predictions, cs.INGEST_CHURN_PREDICTIONS_SQL),
    (cj.enrich_churn_accounts, cs.ENRICH_CHURN_ACCOUNTS_SQL),
    (cj.score_clv, cs.SCORE_CLV_SQL),
    (cj.customer_segments_report, cs.CUSTOMER_SEGMENTS_SQL),
    (cj.churn_features_report, cs.CHURN_FEATURES_SQL),
    (cj.waterfall_columns, cs.WATERFALL_COLUMNS_SQL),
    (cj.single_period_clv, cs.SINGLE_PERIOD_CLV_SQL),
    (cj.clv_summary, cs.CLV_SUMMARY_SQL),
    (cj.portfolio_kpis, cs.PORTFOLIO_KPIS_SQL),
    (cj.segment_value_at_risk, cs.SEGMENT_VALUE_AT_RISK_SQL),
    (cj.churn_outlook, cs.CHURN_OUTLOOK_SQL),
    (cj.value_risk_quadrants, cs.VALUE_RISK_QUADRANTS_SQL),
    (cj.clv_tiers, cs.CLV_TIERS_SQL),
    (cj.segment_average, cs.SEGMENT_AVERAGE_SQL),
    (cj.value_bridge, cs.VALUE_BRIDGE_SQL),
    (cj.yearly_projection, cs.YEARLY_PROJECTION_SQL),
    (cj.value_risk_flags, cs.VALUE_RISK_FLAGS_SQL),
    (cj.top_risk_customers, cs.TOP_RISK_CUSTOMERS_SQL),
    (ij.ingest_campaign_contacts, ms.INGEST_CAMPAIGN_CONTACTS_SQL),
    (mj.client_profile_report, ms.CLIENT_PROFILE_SQL),
    (mj.combine_propensity_scores_report, ms.COMBINE_PROPENSITY_SCORES_SQL),
    (mj.recommend_offers, ms.RECOMMEND_OFFERS_SQL),
    (mj.offer_mix, ms.OFFER_MIX_SQL),
    (mj.opportunity_by_age, ms.OPPORTUNITY_BY_AGE_SQL),
    (mj.opportunity_by_job, ms.OPPORTUNITY_BY_JOB_SQL),
    (mj.uptake_by_job, ms.UPTAKE_BY_JOB_SQL),
    (mj.target_list, ms.TARGET_LIST_SQL),
    (mj.rank_offers, ms.RANK_OFFERS_SQL),
    (mj.brier_score, ms.BRIER_SCORE_SQL),
    (mj.product_rates, ms.PRODUCT_RATES_SQL),
    (mj.uptake_by_segment, ms.UPTAKE_BY_SEGMENT_SQL),
    (mj.uptake_by_age_band, ms.UPTAKE_BY_AGE_BAND_SQL),
    (mj.conditional_uptake, ms.CONDITIONAL_UPTAKE_SQL),
    (mj.campaign_uptake, ms.CAMPAIGN_UPTAKE_SQL),
    (mj.assign_row_ids, ms.ASSIGN_ROW_IDS_SQL),
    (mj.missing_counts, ms.MISSING_COUNTS_SQL),
    (hj.campaign_return, hs.CAMPAIGN_RETURN_SQL),
    (hj.rebuild_contact_history, hs.REBUILD_CONTACT_HISTORY_SQL),
    (hj.clv_history, hs.CLV_HISTORY_SQL),
    (hj.monitor_score_runs, hs.MONITOR_SCORE_RUNS_SQL),
    (hj.retention_curve, hs.RETENTION_CURVE_SQL),
    (cj.clv_by_tier_and_segment, cs.CLV_BY_TIER_AND_SEGMENT_SQL),
    (mj.campaign_channel_uptake, ms.CAMPAIGN_CHANNEL_UPTAKE_SQL),
    (uj.unscored_customers, us.UNSCORED_CUSTOMERS_SQL),
    (uj.customer_360, us.CUSTOMER_360_SQL),
    (uj.publish_clv_dataset, us.PUBLISH_CLV_DATASET_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, tables, query, sql):
    tables_dir = request.getfixturevalue(tables)
    df = query(spark, tables_dir)
    cols, expected = sql_rows(duck(tables_dir), sql)
    assert df.columns == cols
    assert rows(df) == expected
