"""Reference SQL (DuckDB dialect) for the cross-sell queries, over the raw tables."""

from __future__ import annotations

from valuelens.operators.ingest import CONTACT_DOMAINS, CONTACTS


def _in(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _q(c: str) -> str:
    return f'"{c}"'


_NORMALISED = [c for c in CONTACTS.columns]
_SELECT = ", ".join(f"lower(trim({_q(c)})) AS {_q(c)}" if c in CONTACT_DOMAINS else _q(c) for c in _NORMALISED)
_VALID = " AND ".join(f"coalesce({_q(c)} IN ({_in(d)}), true)" for c, d in CONTACT_DOMAINS.items())

# Cleaned contacts, client profiles and the wide latest propensities, as shared CTEs.
MARKETING_CTES = f"""
WITH c_norm AS (SELECT {_SELECT} FROM campaign_contacts WHERE loaded_at IS NOT NULL),
c_valid AS (SELECT * FROM c_norm WHERE {_VALID}),
c_d AS (SELECT DISTINCT * FROM c_valid),
c_t AS (SELECT contact_id, max(loaded_at) AS t FROM c_d GROUP BY contact_id),
c_f AS (SELECT d.* FROM c_d d JOIN c_t m ON d.contact_id = m.contact_id AND d.loaded_at = m.t),
contacts AS (
  SELECT * FROM c_f WHERE contact_id IN (SELECT contact_id FROM c_f GROUP BY contact_id HAVING count(*) = 1)
),
profiles AS (
  SELECT client_id, contact_id, campaign_id, age, job, marital, education, "default", balance, housing, loan, y,
         contacted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY contacted_at DESC, contact_id DESC) AS rn
        FROM contacts)
  WHERE rn = 1
),
s_norm AS (
  SELECT client_id, lower(trim(product)) AS product, propensity, model_version, scored_at
  FROM propensity_scores
  WHERE lower(trim(product)) IN ('term_deposit', 'housing_loan', 'personal_loan') AND scored_at IS NOT NULL
),
s_d AS (SELECT DISTINCT * FROM s_norm),
s_t AS (SELECT client_id, product, max(scored_at) AS t FROM s_d GROUP BY client_id, product),
s_f AS (SELECT d.* FROM s_d d JOIN s_t m ON d.client_id = m.client_id AND d.product = m.product AND d.scored_at = m.t),
s_one AS (
  SELECT client_id, product, CASE WHEN count(*) = 1 THEN max(propensity) END AS propensity
  FROM s_f GROUP BY client_id, product
),
props AS (
  SELECT client_id,
         max(propensity) FILTER (WHERE product = 'term_deposit') AS propensity_term_deposit,
         max(propensity) FILTER (WHERE product = 'housing_loan') AS propensity_housing_loan,
         max(propensity) FILTER (WHERE product = 'personal_loan') AS propensity_personal_loan
  FROM s_one GROUP BY client_id
),
offer_in AS (
  SELECT p.*, f.age, f.job, f.balance, f.housing, f.loan, f.y FROM props p JOIN profiles f ON p.client_id = f.client_id
),
ev AS (
  SELECT *,
    CASE WHEN balance IS NOT NULL THEN 300 + 0.05 * CASE WHEN balance > 0 THEN CAST(balance AS DOUBLE) ELSE 0.0 END END AS v_td,
    CASE WHEN balance IS NOT NULL AND propensity_term_deposit IS NOT NULL
         THEN propensity_term_deposit * (300 + 0.05 * CASE WHEN balance > 0 THEN CAST(balance AS DOUBLE) ELSE 0.0 END) END AS e_td,
    CASE WHEN housing = 'no' AND propensity_housing_loan IS NOT NULL THEN propensity_housing_loan * 1500.0 END AS e_h,
    CASE WHEN loan = 'no' AND propensity_personal_loan IS NOT NULL THEN propensity_personal_loan * 800.0 END AS e_p
  FROM offer_in
),
best AS (
  SELECT *,
    CASE WHEN e_td IS NOT NULL AND e_td >= coalesce(e_h, -1e300) AND e_td >= coalesce(e_p, -1e300) THEN 'Term Deposit'
         WHEN e_h IS NOT NULL AND e_h >= coalesce(e_p, -1e300) THEN 'Housing Loan'
         WHEN e_p IS NOT NULL THEN 'Personal Loan' END AS next_best_offer
  FROM ev
),
unranked AS (
  SELECT client_id, age, job, balance, propensity_term_deposit, propensity_housing_loan, propensity_personal_loan,
         round_even(v_td, 0) AS value_term_deposit, 1500.0 AS value_housing_loan, 800.0 AS value_personal_loan,
         round_even(e_td * 100, 0) / 100 AS ev_term_deposit, round_even(e_h * 100, 0) / 100 AS ev_housing_loan,
         round_even(e_p * 100, 0) / 100 AS ev_personal_loan, next_best_offer,
         round_even(CASE next_best_offer WHEN 'Term Deposit' THEN e_td WHEN 'Housing Loan' THEN e_h
                         WHEN 'Personal Loan' THEN e_p END * 100, 0) / 100 AS nbo_expected_value,
         round_even((coalesce(e_td, 0) + coalesce(e_h, 0) + coalesce(e_p, 0)) * 100, 0) / 100 AS opportunity_value
  FROM best
),
recs AS (
  SELECT *, row_number() OVER (ORDER BY opportunity_value DESC, client_id) AS opportunity_rank FROM unranked
),
pairs AS (
  SELECT 'term_deposit' AS product, p.client_id, p.propensity_term_deposit AS score,
         CASE WHEN f.y = 'yes' THEN 1 ELSE 0 END AS label
  FROM props p JOIN profiles f ON p.client_id = f.client_id WHERE p.propensity_term_deposit IS NOT NULL
  UNION ALL
  SELECT 'housing_loan', p.client_id, p.propensity_housing_loan, CASE WHEN f.housing = 'yes' THEN 1 ELSE 0 END
  FROM props p JOIN profiles f ON p.client_id = f.client_id WHERE p.propensity_housing_loan IS NOT NULL
  UNION ALL
  SELECT 'personal_loan', p.client_id, p.propensity_personal_loan, CASE WHEN f.loan = 'yes' THEN 1 ELSE 0 END
  FROM props p JOIN profiles f ON p.client_id = f.client_id WHERE p.propensity_personal_loan IS NOT NULL
)
"""

INGEST_CAMPAIGN_CONTACTS_SQL = MARKETING_CTES + "SELECT * FROM contacts"

CLIENT_PROFILE_SQL = MARKETING_CTES + "SELECT * FROM profiles"

COMBINE_PROPENSITY_SCORES_SQL = MARKETING_CTES + "SELECT * FROM props"

RECOMMEND_OFFERS_SQL = MARKETING_CTES + "SELECT * FROM recs"

OFFER_MIX_SQL = MARKETING_CTES + """,
names AS (SELECT * FROM (VALUES (1, 'Term Deposit'), (2, 'Housing Loan'), (3, 'Personal Loan')) v(catalog_order, product)),
g AS (SELECT next_best_offer AS product, count(*) AS c, sum(CAST(nbo_expected_value AS DECIMAL(38, 2))) AS v
      FROM recs GROUP BY next_best_offer),
n AS (SELECT count(*) AS n FROM recs)
SELECT names.catalog_order::INTEGER AS catalog_order, names.product, coalesce(c, 0)::BIGINT AS customers,
       CASE WHEN n = 0 THEN 0.0 ELSE coalesce(c, 0) / n END AS share, coalesce(v::DOUBLE, 0.0) AS value
FROM names LEFT JOIN g ON names.product = g.product, n"""

OPPORTUNITY_BY_AGE_SQL = MARKETING_CTES + """,
b AS (
  SELECT CASE WHEN age > 17 AND age <= 30 THEN 1 WHEN age > 30 AND age <= 40 THEN 2 WHEN age > 40 AND age <= 50 THEN 3
              WHEN age > 50 AND age <= 60 THEN 4 WHEN age > 60 AND age <= 120 THEN 5 END AS band_order,
         opportunity_value
  FROM recs
)
SELECT band_order::INTEGER AS band_order,
       CASE band_order WHEN 1 THEN '18-30' WHEN 2 THEN '31-40' WHEN 3 THEN '41-50' WHEN 4 THEN '51-60' ELSE '60+' END AS band,
       count(*)::BIGINT AS customers, avg(opportunity_value) AS mean_opportunity
FROM b WHERE band_order IS NOT NULL GROUP BY band_order"""

OPPORTUNITY_BY_JOB_SQL = MARKETING_CTES + """,
g AS (SELECT job, count(*)::BIGINT AS customers, avg(opportunity_value) AS mean_opportunity
      FROM recs WHERE job IS NOT NULL GROUP BY job HAVING count(*) >= 300)
SELECT job, customers, mean_opportunity,
       CAST(row_number() OVER (ORDER BY mean_opportunity DESC, job) AS INTEGER) AS rank
FROM g"""

UPTAKE_BY_JOB_SQL = MARKETING_CTES + """,
g AS (SELECT job, count(*)::BIGINT AS customers, avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) AS rate
      FROM profiles WHERE job IS NOT NULL GROUP BY job HAVING count(*) >= 300),
b AS (SELECT avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) AS base_rate FROM profiles)
SELECT job, customers, rate, CAST(row_number() OVER (ORDER BY rate DESC, job) AS INTEGER) AS rank, base_rate
FROM g, b"""

TARGET_LIST_SQL = MARKETING_CTES + """
SELECT opportunity_rank, client_id, age, job, balance,
       round_even(propensity_term_deposit * 1000, 0) / 1000 AS propensity_term_deposit,
       round_even(propensity_housing_loan * 1000, 0) / 1000 AS propensity_housing_loan,
       round_even(propensity_personal_loan * 1000, 0) / 1000 AS propensity_personal_loan,
       next_best_offer, nbo_expected_value, opportunity_value
FROM recs WHERE opportunity_rank <= 500"""

RANK_OFFERS_SQL = MARKETING_CTES + """,
o AS (
  SELECT client_id, 0 AS pos, 'Term Deposit' AS product, e_td AS e FROM ev
  UNION ALL SELECT client_id, 1, 'Housing Loan', e_h FROM ev
  UNION ALL SELECT client_id, 2, 'Personal Loan', e_p FROM ev
)
SELECT client_id, CAST(row_number() OVER (PARTITION BY client_id ORDER BY e DESC, pos) AS INTEGER) AS offer_rank,
       product, round_even(e * 100, 0) / 100 AS expected_value
FROM o WHERE e IS NOT NULL"""

BRIER_SCORE_SQL = MARKETING_CTES + """,
names AS (SELECT * FROM (VALUES ('term_deposit'), ('housing_loan'), ('personal_loan')) v(product)),
g AS (SELECT product, count(*) AS n, avg((score - label) * (score - label)) AS brier FROM pairs GROUP BY product)
SELECT names.product, coalesce(n, 0)::BIGINT AS pairs, brier FROM names LEFT JOIN g ON names.product = g.product"""

PRODUCT_RATES_SQL = MARKETING_CTES + """
SELECT 'term_deposit' AS product, 'y' AS "column", avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) AS rate FROM contacts
UNION ALL SELECT 'housing_loan', 'housing', avg(CASE WHEN housing = 'yes' THEN 1.0 ELSE 0.0 END) FROM contacts
UNION ALL SELECT 'personal_loan', 'loan', avg(CASE WHEN loan = 'yes' THEN 1.0 ELSE 0.0 END) FROM contacts"""

UPTAKE_BY_SEGMENT_SQL = MARKETING_CTES + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{d}' AS dimension, CAST({_q(d)} AS VARCHAR) AS value, CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END AS yy "
    f"FROM contacts WHERE {_q(d)} IS NOT NULL"
    for d in ("job", "education", "marital", "housing", "loan", "poutcome")) + """
),
g AS (SELECT dimension, value, count(*)::BIGINT AS size, avg(yy) AS rate FROM long GROUP BY dimension, value)
SELECT dimension, value, size, rate,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY rate DESC, value) AS INTEGER) AS rank_in_dimension
FROM g"""

UPTAKE_BY_AGE_BAND_SQL = MARKETING_CTES + """,
b AS (
  SELECT CASE WHEN age > 0 AND age <= 30 THEN 1 WHEN age > 30 AND age <= 40 THEN 2 WHEN age > 40 AND age <= 50 THEN 3
              WHEN age > 50 AND age <= 60 THEN 4 WHEN age > 60 AND age <= 120 THEN 5 END AS band_order,
         CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END AS yy
  FROM contacts
)
SELECT band_order::INTEGER AS band_order,
       CASE band_order WHEN 1 THEN '(0, 30]' WHEN 2 THEN '(30, 40]' WHEN 3 THEN '(40, 50]' WHEN 4 THEN '(50, 60]'
            ELSE '(60, 120]' END AS band,
       count(*)::BIGINT AS size, avg(yy) AS rate
FROM b WHERE band_order IS NOT NULL GROUP BY band_order"""

CONDITIONAL_UPTAKE_SQL = MARKETING_CTES + """
SELECT 'yes' AS housing, count_if(housing = 'yes')::BIGINT AS rows,
       avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE housing = 'yes') AS rate FROM contacts
UNION ALL
SELECT 'no', count_if(housing = 'no')::BIGINT,
       avg(CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE housing = 'no') FROM contacts"""

CAMPAIGN_UPTAKE_SQL = MARKETING_CTES + """,
g AS (
  SELECT c.campaign_id, count(*) AS n, count_if(c.y = 'yes') AS s,
         count_if(CAST(timezone('UTC', c.contacted_at) AS DATE) < k.start_date
                  OR (k.end_date IS NOT NULL AND CAST(timezone('UTC', c.contacted_at) AS DATE) > k.end_date)) AS o
  FROM contacts c JOIN campaigns k ON c.campaign_id = k.campaign_id GROUP BY c.campaign_id
)
SELECT k.campaign_id, k.campaign_name, k.product, k.channel, coalesce(n, 0)::BIGINT AS contacts,
       coalesce(s, 0)::BIGINT AS subscribed, CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE s / n END AS uptake_rate,
       coalesce(o, 0)::BIGINT AS outside_window
FROM campaigns k LEFT JOIN g ON k.campaign_id = g.campaign_id"""

CAMPAIGN_CHANNEL_UPTAKE_SQL = MARKETING_CTES + """
SELECT lower(trim(k.channel)) AS channel, lower(trim(k.product)) AS product, count(DISTINCT k.campaign_id)::BIGINT AS campaigns,
       count(c.contact_id)::BIGINT AS contacts, count_if(c.y = 'yes')::BIGINT AS subscribed,
       count_if(c.y = 'yes') / nullif(count(c.contact_id), 0) AS uptake_rate
FROM campaigns k LEFT JOIN contacts c ON c.campaign_id = k.campaign_id GROUP BY 1, 2"""

ASSIGN_ROW_IDS_SQL = MARKETING_CTES + """
SELECT contact_id, 'C' || CAST(99999 + row_number() OVER (ORDER BY contacted_at, contact_id) AS VARCHAR) AS row_id
FROM contacts"""

MISSING_COUNTS_SQL = MARKETING_CTES + ",\nm AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, (count(*) - count({_q(c)}))::BIGINT AS missing FROM contacts"
    for c in CONTACTS.columns) + "\n)\nSELECT * FROM m WHERE missing > 0"
