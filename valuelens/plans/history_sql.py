"""Reference SQL (DuckDB dialect) for the jobs that follow campaigns, clients and value through time."""

from __future__ import annotations

from valuelens.plans.clv_sql import SCORED_CTES
from valuelens.plans.marketing_sql import MARKETING_CTES

CAMPAIGN_RETURN_SQL = MARKETING_CTES + """,
known AS (
  SELECT DISTINCT * FROM product_openings WHERE lower(trim(product)) IN ('term_deposit', 'housing_loan', 'personal_loan')
),
matched AS (
  SELECT o.opening_id, o.opened_at, o.sales_channel, o.amount_eur, o.client_id, o.product AS raw_product,
         lower(trim(o.product)) AS product, c.campaign_id, c.balance,
         row_number() OVER (PARTITION BY o.opening_id, o.opened_at, o.sales_channel, o.amount_eur, o.client_id, o.product
                            ORDER BY c.contacted_at DESC, c.contact_id DESC) AS k
  FROM known o JOIN contacts c ON c.client_id = o.client_id AND c.contacted_at < o.opened_at
    AND epoch_us(o.opened_at) - epoch_us(c.contacted_at) <= 90 * 86400000000
  JOIN campaigns g ON g.campaign_id = c.campaign_id AND lower(trim(g.product)) = lower(trim(o.product))
),
sold AS (
  SELECT campaign_id, count(*) AS openings,
         sum(CASE product WHEN 'term_deposit' THEN 300 + 0.05 * greatest(coalesce(balance, 0), 0)
                          WHEN 'housing_loan' THEN 1500 ELSE 800 END) AS value_eur
  FROM matched WHERE k = 1 GROUP BY campaign_id
)
SELECT g.campaign_id, lower(trim(g.product)) AS product,
       (SELECT count(*) FROM contacts c WHERE c.campaign_id = g.campaign_id) AS contacts,
       coalesce(openings, 0) AS openings, CAST(coalesce(value_eur, 0) AS DOUBLE) AS value_eur, budget_eur,
       budget_eur / nullif(coalesce(openings, 0), 0) AS cost_per_opening,
       CAST(coalesce(value_eur, 0) AS DOUBLE) / nullif(budget_eur, 0) AS return_ratio
FROM campaigns g LEFT JOIN sold s ON s.campaign_id = g.campaign_id
"""

REBUILD_CONTACT_HISTORY_SQL = MARKETING_CTES + """,
matched AS (
  SELECT x.contact_id, e.contacted_at AS t, e.y,
         row_number() OVER (PARTITION BY x.contact_id ORDER BY e.contacted_at DESC, e.contact_id DESC) AS k,
         count(*) OVER (PARTITION BY x.contact_id) AS previous
  FROM contacts x JOIN contacts e
    ON e.client_id = x.client_id AND e.campaign_id <> x.campaign_id AND e.contacted_at < x.contacted_at
)
SELECT x.contact_id, x.client_id, coalesce(p.previous, 0) AS previous,
       CAST(coalesce((epoch_us(x.contacted_at) - epoch_us(t)) // 86400000000, -1) AS INT) AS pdays,
       CASE WHEN t IS NULL THEN 'unknown' WHEN p.y = 'yes' THEN 'success' WHEN p.y = 'no' THEN 'failure' ELSE 'other' END AS poutcome
FROM contacts x LEFT JOIN matched p ON p.contact_id = x.contact_id AND k = 1
"""

CLV_HISTORY_SQL = SCORED_CTES + """,
run_t AS (SELECT customer_id, model_version, max(scored_at) AS t FROM pred_d GROUP BY ALL),
run_f AS (
  SELECT d.* FROM pred_d d JOIN run_t m ON d.customer_id = m.customer_id AND d.model_version = m.model_version AND d.scored_at = m.t
),
runs AS (SELECT * FROM run_f QUALIFY count(*) OVER (PARTITION BY customer_id, model_version) = 1),
seen AS (
  SELECT r.model_version, r.scored_at, r.predicted_value, r.prediction_confidence_percentage AS conf, a.*,
         rank() OVER (PARTITION BY r.customer_id, r.model_version ORDER BY a.snapshot_at DESC) AS k
  FROM runs r JOIN acc_d a ON a.customer_id = r.customer_id AND a.snapshot_at <= r.scored_at
),
known AS (SELECT * FROM seen WHERE k = 1 QUALIFY count(*) OVER (PARTITION BY customer_id, model_version) = 1),
rates AS (
  SELECT *,
    1.0 + 0.1 * sqrt(-2.0 * ln((('0x' || substr(md5('42:noise/1:' || customer_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0))
        * cos(2.0 * pi() * ((('0x' || substr(md5('42:noise/2:' || customer_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0)) AS noise,
    0.2 + 0.1 * (('0x' || substr(md5('42:ftp:' || customer_id), 1, 13))::BIGINT / 4503599627370496.0) AS ftp
  FROM known
),
earned AS (
  SELECT *, round_even(CASE WHEN (0.04 * balance + 0.005 * estimated_salary) * noise < 50
                            THEN 50.0 ELSE (0.04 * balance + 0.005 * estimated_salary) * noise END * 100, 0) / 100 AS revenue,
    CASE WHEN credit_score IS NOT NULL THEN
      round_even(least(greatest((850.0 - credit_score) / 2500.0, 0.005), 0.25) * 10000, 0) / 10000 END AS risk,
    CASE WHEN predicted_value = 1 THEN 1 - conf ELSE conf END AS s
  FROM rates
),
valued AS (
  SELECT customer_id, model_version, scored_at, snapshot_at, round_even(s * 10000, 0) / 10000 AS survival_probability, risk AS pd_risk,
    round_even((revenue - round_even(revenue * ftp * 100, 0) / 100 - (100 + 50 * products_number + 25 * active_member)) * (1 - risk)
      * CASE WHEN s / 1.1 = 1 THEN 5.0 ELSE (s / 1.1) * (1 - pow(s / 1.1, 5)) / (1 - s / 1.1) END * 100, 0) / 100 AS risk_adjusted_clv
  FROM earned
)
SELECT *, risk_adjusted_clv - lag(risk_adjusted_clv) OVER (PARTITION BY customer_id ORDER BY scored_at, model_version) AS clv_change
FROM valued
"""

# The propensities of each run are compared with the profiles of the other half, so both sets of shared steps are needed.
BOTH_CTES = SCORED_CTES + "," + MARKETING_CTES.strip().removeprefix("WITH")

MONITOR_SCORE_RUNS_SQL = BOTH_CTES + """,
raw_scores AS (
  SELECT 'churn' AS score, model_version, customer_id AS id, scored_at,
         round_even(CASE WHEN predicted_value = 1 THEN prediction_confidence_percentage ELSE 1 - prediction_confidence_percentage END * 10000, 0) / 10000 AS v
  FROM pred_d
  UNION ALL
  SELECT product, model_version, client_id, scored_at, propensity FROM s_norm WHERE propensity IS NOT NULL
),
newest AS (
  SELECT DISTINCT score, model_version, id, scored_at, v FROM raw_scores
  QUALIFY scored_at = max(scored_at) OVER (PARTITION BY score, model_version, id)
),
single AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY score, model_version, id) = 1),
truth AS (
  SELECT 'churn' AS score, customer_id AS id, churn AS label FROM accounts WHERE churn IS NOT NULL
  UNION ALL SELECT 'term_deposit', client_id, CAST(coalesce(y = 'yes', false) AS INT) FROM profiles
  UNION ALL SELECT 'housing_loan', client_id, CAST(coalesce(housing = 'yes', false) AS INT) FROM profiles
  UNION ALL SELECT 'personal_loan', client_id, CAST(coalesce(loan = 'yes', false) AS INT) FROM profiles
),
judged AS (SELECT s.*, t.label FROM single s LEFT JOIN truth t ON t.score = s.score AND t.id = s.id),
run AS (
  SELECT score, model_version, count(*) AS scored, avg(v) AS mean_score, count(label) AS labelled,
         count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n, avg((v - label) ** 2) AS brier,
         row_number() OVER (PARTITION BY score ORDER BY max(scored_at), model_version) AS k
  FROM judged GROUP BY score, model_version
),
ranked AS (
  SELECT score, model_version, label,
         rank() OVER w + (count(*) OVER (PARTITION BY score, model_version, v) - 1) / 2.0 AS r
  FROM judged WHERE label IS NOT NULL WINDOW w AS (PARTITION BY score, model_version ORDER BY v)
),
area AS (SELECT score, model_version, sum(r) FILTER (WHERE label = 1) AS r FROM ranked GROUP BY score, model_version),
points AS (
  SELECT x.score, a.k, x.v FROM (SELECT DISTINCT score, model_version, v FROM judged) x
  JOIN run b ON b.score = x.score AND b.model_version = x.model_version
  JOIN run a ON a.score = x.score AND a.k IN (b.k, b.k + 1) AND a.k > 1
),
shares AS (
  SELECT score, model_version, v, sum(count(*)) OVER (PARTITION BY score, model_version ORDER BY v) / sum(count(*)) OVER (PARTITION BY score, model_version) AS f
  FROM judged GROUP BY score, model_version, v
),
curves AS (SELECT r.score, r.k, s.v, s.f FROM shares s JOIN run r ON r.score = s.score AND r.model_version = s.model_version),
grid AS (SELECT DISTINCT score, k, v, k - 1 AS k0 FROM points),
mine AS (SELECT g.*, c.f FROM grid g ASOF LEFT JOIN curves c ON c.score = g.score AND c.k = g.k AND g.v >= c.v),
drifts AS (
  SELECT m.score, m.k, max(abs(coalesce(m.f, 0) - coalesce(c.f, 0))) AS drift
  FROM mine m ASOF LEFT JOIN curves c ON c.score = m.score AND c.k = m.k0 AND m.v >= c.v GROUP BY m.score, m.k
)
SELECT run.score, run.model_version, scored, mean_score, labelled,
       (area.r - p * (p + 1) / 2.0) / nullif(CAST(p AS DOUBLE) * n, 0) AS auc, brier, drift
FROM run LEFT JOIN area ON area.score = run.score AND area.model_version = run.model_version
LEFT JOIN drifts ON drifts.score = run.score AND drifts.k = run.k
"""

RETENTION_CURVE_SQL = SCORED_CTES + """,
stays AS (
  SELECT tenure, churn, CASE WHEN products_number >= 3 THEN 'Multi' WHEN products_number = 2 THEN 'Dual' WHEN products_number = 1 THEN 'Single' END AS segment
  FROM accounts WHERE tenure IS NOT NULL AND churn IS NOT NULL
),
each AS (SELECT 'ALL' AS segment, tenure, churn FROM stays UNION ALL SELECT segment, tenure, churn FROM stays WHERE segment IS NOT NULL),
years AS (
  SELECT e.segment, e.tenure, (SELECT count(*) FROM each x WHERE x.segment = e.segment AND x.tenure >= e.tenure) AS at_risk,
         CAST(sum(e.churn) AS BIGINT) AS churned
  FROM each e GROUP BY e.segment, e.tenure
)
SELECT segment, tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY tenure) AS retention
FROM years
"""
