"""Reference SQL (DuckDB dialect) for the jobs that bring what is known of each customer together."""

from __future__ import annotations

from valuelens.plans.clv_sql import SCORED_CTES
from valuelens.plans.history_sql import BOTH_CTES

CUSTOMER_360_SQL = BOTH_CTES + """,
means AS (SELECT avg(coalesce(risk_adjusted_clv, 0)) AS mv, avg(coalesce(churn_probability, 0)) AS mr FROM scored),
placed AS (
  SELECT customer_id, survival_probability, risk_adjusted_clv,
    CASE WHEN coalesce(risk_adjusted_clv, 0) >= mv AND coalesce(churn_probability, 0) < mr THEN 'Protect & Grow'
         WHEN coalesce(risk_adjusted_clv, 0) >= mv THEN 'Intervene Now'
         WHEN coalesce(churn_probability, 0) < mr THEN 'Monitor' ELSE 'Deprioritise' END AS quadrant
  FROM scored, means
),
ids AS (SELECT customer_id AS id FROM accounts UNION SELECT client_id FROM profiles)
SELECT id AS customer_id, id IN (SELECT customer_id FROM accounts) AS in_churn_book, id IN (SELECT client_id FROM profiles) AS in_marketing,
       survival_probability, risk_adjusted_clv, quadrant, next_best_offer, nbo_expected_value, opportunity_value,
       round_even(opportunity_value * survival_probability * 100, 0) / 100 AS retention_adjusted_opportunity
FROM ids LEFT JOIN placed ON placed.customer_id = id LEFT JOIN unranked ON unranked.client_id = id
"""

PUBLISH_CLV_DATASET_SQL = SCORED_CTES + """
SELECT s.customer_id, gender, age, CAST(age * age AS INT) AS age_sq, age_group, tenure, CAST(tenure * tenure AS INT) AS tenure_sq, tenure_group,
       credit_score, credit_tier, balance, estimated_salary, balance / nullif(estimated_salary, 0) AS balance_salary_ratio,
       CAST(balance <= 0 AS INT) AS has_zero_balance, products_number, product_segment, credit_card, active_member, health_score,
       CAST(age * tenure AS INT) AS age_tenure_interaction, churn, s.predicted_value, confidence AS prediction_confidence_percentage,
       p.prediction_group, base_revenue, ftp_cost, -ftp_cost + 0.0 AS waterfall_ftp, allocated_cost, -allocated_cost + 0.0 AS waterfall_allocated,
       pd_risk, survival_probability, risk_adjusted_margin, risk_adjusted_clv
FROM segmented s JOIN predictions p ON p.customer_id = s.customer_id
"""

UNSCORED_CUSTOMERS_SQL = BOTH_CTES + """,
value_ids AS (SELECT customer_id AS id FROM churn_accounts UNION SELECT customer_id FROM churn_predictions),
offer_ids AS (SELECT client_id AS id FROM campaign_contacts UNION SELECT client_id FROM propensity_scores)
SELECT 'value' AS book, id,
       CASE WHEN id IN (SELECT customer_id FROM accounts) THEN 'ok' WHEN id NOT IN (SELECT customer_id FROM churn_accounts) THEN 'absent'
            WHEN id NOT IN (SELECT customer_id FROM acc_d) THEN 'invalid' ELSE 'displaced' END AS profile_status,
       CASE WHEN id IN (SELECT customer_id FROM predictions) THEN 'ok' WHEN id NOT IN (SELECT customer_id FROM churn_predictions) THEN 'absent'
            WHEN id NOT IN (SELECT customer_id FROM pred_d) THEN 'invalid' ELSE 'displaced' END AS score_status
FROM value_ids WHERE id NOT IN (SELECT customer_id FROM scored)
UNION ALL
SELECT 'offers', id,
       CASE WHEN id IN (SELECT client_id FROM profiles) THEN 'ok' WHEN id NOT IN (SELECT client_id FROM campaign_contacts) THEN 'absent'
            WHEN id NOT IN (SELECT client_id FROM c_valid) THEN 'invalid' ELSE 'displaced' END AS profile_status,
       CASE WHEN id IN (SELECT client_id FROM props) THEN 'ok' WHEN id NOT IN (SELECT client_id FROM propensity_scores) THEN 'absent'
            WHEN id NOT IN (SELECT client_id FROM s_norm) THEN 'invalid' ELSE 'displaced' END AS score_status
FROM offer_ids WHERE id NOT IN (SELECT client_id FROM unranked)
"""
