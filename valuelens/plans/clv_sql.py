"""Reference SQL (DuckDB dialect) for the lifetime-value queries.

Each constant states, independently of the DataFrame code, what one query returns
when the raw tables are registered as views under their own names.  The tests run
both and compare.
"""

from __future__ import annotations

# Current accounts, latest predictions, enrichment and scoring, as shared CTEs.
SCORED_CTES = r"""
WITH acc_norm AS (
  SELECT customer_id,
         CASE lower(trim(gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
         age, tenure, credit_score, balance, estimated_salary, products_number, credit_card,
         active_member, health_score, churn, snapshot_at
  FROM churn_accounts
  WHERE snapshot_at IS NOT NULL
    AND coalesce(credit_score BETWEEN 350 AND 850, true)
    AND coalesce(products_number BETWEEN 1 AND 4, true)
    AND coalesce(credit_card IN (0, 1), true)
    AND coalesce(active_member IN (0, 1), true)
    AND coalesce(churn IN (0, 1), true)
),
acc_d AS (SELECT DISTINCT * FROM acc_norm),
acc_t AS (SELECT customer_id, max(snapshot_at) AS t FROM acc_d GROUP BY customer_id),
acc_f AS (SELECT d.* FROM acc_d d JOIN acc_t m ON d.customer_id = m.customer_id AND d.snapshot_at = m.t),
accounts AS (
  SELECT * FROM acc_f
  WHERE customer_id IN (SELECT customer_id FROM acc_f GROUP BY customer_id HAVING count(*) = 1)
),
pred_d AS (
  SELECT DISTINCT * FROM churn_predictions
  WHERE predicted_value IN (0, 1) AND prediction_confidence_percentage BETWEEN 0 AND 1
    AND scored_at IS NOT NULL
),
pred_t AS (SELECT customer_id, max(scored_at) AS t FROM pred_d GROUP BY customer_id),
pred_f AS (SELECT d.* FROM pred_d d JOIN pred_t m ON d.customer_id = m.customer_id AND d.scored_at = m.t),
predictions AS (
  SELECT * FROM pred_f
  WHERE customer_id IN (SELECT customer_id FROM pred_f GROUP BY customer_id HAVING count(*) = 1)
),
draws AS (
  SELECT *,
    1.0 + 0.1 * sqrt(-2.0 * ln((('0x' || substr(md5('42:noise/1:' || customer_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0))
        * cos(2.0 * pi() * ((('0x' || substr(md5('42:noise/2:' || customer_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0)) AS noise,
    0.2 + 0.1 * (('0x' || substr(md5('42:ftp:' || customer_id), 1, 13))::BIGINT / 4503599627370496.0) AS ftp_pct
  FROM accounts
),
rev AS (
  SELECT *,
    round_even(CASE WHEN (0.04 * balance + 0.005 * estimated_salary) * noise < 50
                    THEN 50.0 ELSE (0.04 * balance + 0.005 * estimated_salary) * noise END * 100, 0) / 100 AS base_revenue
  FROM draws
),
enriched AS (
  SELECT customer_id, gender, age, tenure, credit_score, balance, estimated_salary, products_number,
         credit_card, active_member, health_score, churn, snapshot_at, base_revenue,
         round_even(base_revenue * ftp_pct * 100, 0) / 100 AS ftp_cost,
         CAST(100 + 50 * products_number + 25 * active_member AS DOUBLE) AS allocated_cost,
         CASE WHEN credit_score IS NOT NULL THEN
           round_even(least(greatest((850.0 - credit_score) / 2500.0, 0.005), 0.25) * 10000, 0) / 10000 END AS pd_risk
  FROM rev
),
joined AS (
  SELECT e.*, p.predicted_value, p.prediction_confidence_percentage AS confidence,
         CASE WHEN p.predicted_value = 1 THEN 1 - p.prediction_confidence_percentage
              ELSE p.prediction_confidence_percentage END AS s_raw,
         (e.base_revenue - e.ftp_cost - e.allocated_cost) AS net,
         (e.base_revenue - e.ftp_cost - e.allocated_cost) * (1 - e.pd_risk) AS m_raw
  FROM enriched e JOIN predictions p ON e.customer_id = p.customer_id
),
scored AS (
  SELECT customer_id, gender, age, tenure, credit_score, balance, estimated_salary, products_number,
         credit_card, active_member, health_score, churn, snapshot_at, predicted_value, confidence,
         base_revenue, ftp_cost, allocated_cost, pd_risk,
         round_even(s_raw * 10000, 0) / 10000 AS survival_probability,
         1 - s_raw AS churn_probability,
         net AS net_operating_margin,
         round_even(m_raw * 100, 0) / 100 AS risk_adjusted_margin,
         round_even(m_raw * CASE WHEN s_raw / 1.1 = 1 THEN 5.0
              ELSE (s_raw / 1.1) * (1 - pow(s_raw / 1.1, 5)) / (1 - s_raw / 1.1) END * 100, 0) / 100
           AS risk_adjusted_clv
  FROM joined
),
segmented AS (
  SELECT *,
    CASE WHEN age >= 60 THEN '60+' WHEN age >= 45 THEN '45-59' WHEN age >= 30 THEN '30-44'
         WHEN age >= 18 THEN '18-29' END AS age_group,
    CASE WHEN tenure >= 6 THEN '6+' WHEN tenure >= 3 THEN '3-5' WHEN tenure >= 0 THEN '0-2' END AS tenure_group,
    CASE WHEN credit_score >= 800 THEN 'Excellent' WHEN credit_score >= 740 THEN 'Very Good'
         WHEN credit_score >= 670 THEN 'Good' WHEN credit_score >= 580 THEN 'Fair'
         WHEN credit_score IS NOT NULL THEN 'Poor' END AS credit_tier,
    CASE WHEN products_number BETWEEN 3 AND 4 THEN 'Multi' WHEN products_number = 2 THEN 'Dual'
         WHEN products_number = 1 THEN 'Single' END AS product_segment
  FROM scored
)
"""

INGEST_CHURN_ACCOUNTS_SQL = SCORED_CTES + "SELECT * FROM accounts"

INGEST_CHURN_PREDICTIONS_SQL = SCORED_CTES + "SELECT * FROM predictions"

ENRICH_CHURN_ACCOUNTS_SQL = SCORED_CTES + "SELECT * FROM enriched"

SCORE_CLV_SQL = SCORED_CTES + "SELECT * FROM scored"

CUSTOMER_SEGMENTS_SQL = SCORED_CTES + """
SELECT customer_id,
  CASE WHEN age >= 60 THEN '60+' WHEN age >= 45 THEN '45-59' WHEN age >= 30 THEN '30-44'
       WHEN age >= 18 THEN '18-29' END AS age_group,
  CASE WHEN tenure >= 6 THEN '6+' WHEN tenure >= 3 THEN '3-5' WHEN tenure >= 0 THEN '0-2' END AS tenure_group,
  CASE WHEN credit_score >= 800 THEN 'Excellent' WHEN credit_score >= 740 THEN 'Very Good'
       WHEN credit_score >= 670 THEN 'Good' WHEN credit_score >= 580 THEN 'Fair'
       WHEN credit_score IS NOT NULL THEN 'Poor' END AS credit_tier,
  CASE WHEN products_number BETWEEN 3 AND 4 THEN 'Multi' WHEN products_number = 2 THEN 'Dual'
       WHEN products_number = 1 THEN 'Single' END AS product_segment
FROM accounts"""

CHURN_FEATURES_SQL = SCORED_CTES + """
SELECT customer_id, CAST(age * age AS INTEGER) AS age_sq, CAST(tenure * tenure AS INTEGER) AS tenure_sq,
       CAST(age * tenure AS INTEGER) AS age_tenure_interaction,
       CASE WHEN estimated_salary = 0 THEN NULL ELSE balance / estimated_salary END AS balance_salary_ratio,
       CASE WHEN balance IS NULL THEN NULL WHEN balance <= 0 THEN 1 ELSE 0 END AS has_zero_balance
FROM accounts"""

WATERFALL_COLUMNS_SQL = SCORED_CTES + """
SELECT customer_id, -ftp_cost + 0.0 AS waterfall_ftp, -allocated_cost + 0.0 AS waterfall_allocated FROM scored"""

SINGLE_PERIOD_CLV_SQL = SCORED_CTES + """
SELECT customer_id, round_even(m_raw * s_raw * 100, 0) / 100 AS single_period_clv FROM joined"""

CLV_SUMMARY_SQL = SCORED_CTES + """
SELECT count(*)::BIGINT AS customers,
       sum(CAST(risk_adjusted_clv AS DECIMAL(38, 2)))::DOUBLE AS total_clv,
       avg(risk_adjusted_clv) AS mean_clv,
       median(risk_adjusted_clv) AS median_clv,
       count_if(risk_adjusted_clv < 0)::BIGINT AS negative_clv_count,
       count_if(predicted_value = 1)::BIGINT AS predicted_churners,
       avg(pd_risk) AS mean_pd_risk, avg(confidence) AS mean_confidence
FROM scored"""

PORTFOLIO_KPIS_SQL = SCORED_CTES + """,
k AS (
  SELECT count(*)::BIGINT AS n,
         coalesce(sum(CAST(coalesce(risk_adjusted_clv, 0) AS DECIMAL(38, 2)))::DOUBLE, 0) AS total,
         count_if(predicted_value = 1)::BIGINT AS churners,
         count_if(risk_adjusted_clv < 0)::BIGINT AS neg,
         coalesce(sum(CASE WHEN coalesce(risk_adjusted_clv, 0) > 0
                           THEN coalesce(risk_adjusted_clv, 0) * coalesce(churn_probability, 0) END), 0) AS var
  FROM segmented
)
SELECT n AS customers, total AS total_clv, total / greatest(n, 1) AS mean_clv,
       CASE WHEN n = 0 THEN 0.0 ELSE churners / n END AS churn_rate,
       neg AS negative_clv_count, neg / greatest(n, 1) AS negative_share,
       var AS value_at_risk, var / greatest(total, 1) AS var_share
FROM k"""

SEGMENT_VALUE_AT_RISK_SQL = SCORED_CTES + """,
k AS (
  SELECT product_segment, count(*)::BIGINT AS n,
         coalesce(sum(CAST(coalesce(risk_adjusted_clv, 0) AS DECIMAL(38, 2)))::DOUBLE, 0) AS total,
         count_if(predicted_value = 1)::BIGINT AS churners,
         coalesce(sum(CASE WHEN coalesce(risk_adjusted_clv, 0) > 0
                           THEN coalesce(risk_adjusted_clv, 0) * coalesce(churn_probability, 0) END), 0) AS var
  FROM segmented GROUP BY product_segment
)
SELECT product_segment, n AS customers, total AS total_clv, total / greatest(n, 1) AS mean_clv,
       churners / n AS churn_rate, var AS value_at_risk, var / greatest(total, 1) AS var_share
FROM k"""

CHURN_OUTLOOK_SQL = SCORED_CTES + """
SELECT 'Predicted Loyal' AS outlook, count_if(predicted_value = 0)::BIGINT AS customers FROM scored
UNION ALL
SELECT 'Predicted Churn', count_if(predicted_value = 1)::BIGINT FROM scored"""

VALUE_RISK_QUADRANTS_SQL = SCORED_CTES + """,
m AS (SELECT avg(coalesce(risk_adjusted_clv, 0)) AS mv, avg(coalesce(churn_probability, 0)) AS mr FROM scored)
SELECT customer_id, risk_adjusted_clv, churn_probability,
  CASE WHEN coalesce(risk_adjusted_clv, 0) >= mv AND coalesce(churn_probability, 0) < mr THEN 'Protect & Grow'
       WHEN coalesce(risk_adjusted_clv, 0) >= mv THEN 'Intervene Now'
       WHEN coalesce(churn_probability, 0) < mr THEN 'Monitor'
       ELSE 'Deprioritise' END AS quadrant
FROM scored, m"""

CLV_TIERS_SQL = SCORED_CTES + """,
t AS (
  SELECT CASE WHEN coalesce(risk_adjusted_clv, 0) >= 4000 THEN 1 WHEN coalesce(risk_adjusted_clv, 0) >= 1000 THEN 2
              WHEN coalesce(risk_adjusted_clv, 0) >= 0 THEN 3 ELSE 4 END AS tier_order,
         CAST(greatest(coalesce(risk_adjusted_clv, 0), 0) AS DECIMAL(38, 2)) AS pos
  FROM scored
),
names AS (SELECT * FROM (VALUES (1, 'Premium'), (2, 'Standard'), (3, 'Basic'), (4, 'Negative')) v(tier_order, tier)),
g AS (SELECT tier_order, count(*) AS n, sum(pos) AS s FROM t GROUP BY tier_order),
tot AS (SELECT sum(pos)::DOUBLE AS total FROM t)
SELECT names.tier_order::INTEGER AS tier_order, tier, coalesce(n, 0)::BIGINT AS customers,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE 100.0 * coalesce(s, 0)::DOUBLE / total END AS clv_share_pct
FROM names LEFT JOIN g ON names.tier_order = g.tier_order, tot"""

CLV_BY_TIER_AND_SEGMENT_SQL = SCORED_CTES + """,
t AS (
  SELECT product_segment, greatest(coalesce(risk_adjusted_clv, 0), 0) AS pos,
         CASE WHEN coalesce(risk_adjusted_clv, 0) >= 4000 THEN 1 WHEN coalesce(risk_adjusted_clv, 0) >= 1000 THEN 2
              WHEN coalesce(risk_adjusted_clv, 0) >= 0 THEN 3 ELSE 4 END AS tier_order
  FROM segmented
),
names AS (SELECT * FROM (VALUES (1, 'Premium'), (2, 'Standard'), (3, 'Basic'), (4, 'Negative')) v(tier_order, tier)),
g AS (SELECT product_segment, tier_order, count(*) AS n, sum(pos) AS s FROM t GROUP BY ALL),
tot AS (SELECT product_segment, sum(pos) AS total FROM t GROUP BY product_segment)
SELECT tot.product_segment, names.tier_order::INTEGER AS tier_order, tier, coalesce(n, 0)::BIGINT AS customers, coalesce(s, 0)::DOUBLE AS positive_clv,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * coalesce(s, 0) / total END AS clv_share_pct
FROM tot CROSS JOIN names LEFT JOIN g ON g.product_segment IS NOT DISTINCT FROM tot.product_segment AND g.tier_order = names.tier_order"""

SEGMENT_AVERAGE_SQL = SCORED_CTES + """
SELECT 'age_group' AS dimension, age_group AS segment, count(*)::BIGINT AS customers,
       avg(coalesce(risk_adjusted_clv, 0)) AS mean_clv FROM segmented GROUP BY age_group
UNION ALL
SELECT 'tenure_group', tenure_group, count(*)::BIGINT, avg(coalesce(risk_adjusted_clv, 0)) FROM segmented GROUP BY tenure_group
UNION ALL
SELECT 'credit_tier', credit_tier, count(*)::BIGINT, avg(coalesce(risk_adjusted_clv, 0)) FROM segmented GROUP BY credit_tier
UNION ALL
SELECT 'product_segment', product_segment, count(*)::BIGINT, avg(coalesce(risk_adjusted_clv, 0))
FROM segmented GROUP BY product_segment"""

VALUE_BRIDGE_SQL = SCORED_CTES + """,
a AS (
  SELECT greatest(count(*), 1) AS n,
         coalesce(sum(coalesce(base_revenue, 0)), 0) AS s1, coalesce(sum(coalesce(ftp_cost, 0)), 0) AS s2,
         coalesce(sum(coalesce(allocated_cost, 0)), 0) AS s3,
         coalesce(sum(coalesce(risk_adjusted_margin, 0) - coalesce(net_operating_margin, 0)), 0) AS s4,
         coalesce(sum(coalesce(risk_adjusted_clv, 0) - coalesce(risk_adjusted_margin, 0)), 0) AS s5,
         coalesce(sum(coalesce(risk_adjusted_clv, 0)), 0) AS s6
  FROM scored
)
SELECT 1 AS step_order, 'Base Revenue' AS step, s1 / n AS amount FROM a
UNION ALL SELECT 2, 'FTP', -(s2 / n) + 0.0 FROM a
UNION ALL SELECT 3, 'Allocated', -(s3 / n) + 0.0 FROM a
UNION ALL SELECT 4, 'PD Impact', s4 / n FROM a
UNION ALL SELECT 5, 'Retention', s5 / n FROM a
UNION ALL SELECT 6, 'Final CLV', s6 / n FROM a"""

YEARLY_PROJECTION_SQL = SCORED_CTES + """,
years AS (SELECT range::INTEGER AS year FROM range(1, 6))
SELECT year, coalesce(sum(coalesce(risk_adjusted_margin, 0) * pow(coalesce(survival_probability, 0), year)
                    / pow(1.1, year)), 0) / greatest(count(risk_adjusted_margin IS NULL OR true), 1) AS mean_value
FROM years, scored GROUP BY year"""

VALUE_RISK_FLAGS_SQL = SCORED_CTES + """
SELECT customer_id,
  CASE WHEN risk_adjusted_clv IS NULL THEN NULL WHEN risk_adjusted_clv >= 2000 THEN 'premium'
       WHEN risk_adjusted_clv >= 0 THEN 'positive' ELSE 'negative' END AS value_class,
  coalesce(churn_probability >= 0.5, false) AS high_churn
FROM scored"""

TOP_RISK_CUSTOMERS_SQL = SCORED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(risk_adjusted_clv, 0) DESC, customer_id) AS INTEGER) AS rank,
       customer_id, risk_adjusted_clv, churn_probability, credit_tier, products_number, active_member
FROM segmented WHERE churn_probability >= 0.5
ORDER BY rank LIMIT 10"""
