"""Hand-computed cases and boundaries, on rows the tests build themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from valuelens.config import ClvAssumptions
from valuelens.operators import clv, offers, portfolio as pf
from valuelens.operators.ingest import ACCOUNTS, PREDICTIONS
from valuelens.operators.marketing import combine_propensity_scores
from valuelens.operators.segments import customer_segments

T0 = dt.datetime(2025, 1, 1)


def _enriched(spark, rows):
    """Rows already carrying economics (noise 1 and FTP 25% applied by hand)."""
    schema = ("customer_id string, balance double, estimated_salary double, products_number int, "
              "active_member int, credit_score int")
    df = spark.createDataFrame(rows, schema)
    a = ClvAssumptions()
    return df.withColumns({
        "base_revenue": clv.base_revenue(F.col("balance"), F.col("estimated_salary"), F.lit(1.0), a),
        "ftp_pct": F.lit(0.25),
    }).withColumns({
        "ftp_cost": clv.ftp_cost(F.col("base_revenue"), F.col("ftp_pct")),
        "allocated_cost": clv.allocated_cost(F.col("products_number"), F.col("active_member"), a),
        "pd_risk": clv.pd_risk(F.col("credit_score"), a),
    }).drop("ftp_pct")


def test_clv_hand_cases(spark):
    enriched = _enriched(spark, [("a", 100000.0, 100000.0, 2, 1, 650), ("b", 0.0, 5000.0, 1, 0, 850),
                                 ("c", 50000.0, 80000.0, 4, 0, 350), ("d", 25000.0, 20000.0, 1, 1, 750)])
    preds = spark.createDataFrame([("a", 0, 0.8), ("b", 1, 0.7), ("c", 1, 1.0), ("d", 0, 1.0)],
                                  "customer_id string, predicted_value int, prediction_confidence_percentage double")
    got = {r["customer_id"]: r for r in clv.score_clv(enriched, preds).collect()}
    expect = {"a": (4500, 1125, 225, 0.08, 0.8, 2898.00, 6155.63), "b": (50, 12.5, 150, 0.005, 0.3, -111.94, -41.91),
              "c": (2400, 600, 300, 0.2, 0.0, 1200.00, 0.00), "d": (1100, 275, 175, 0.04, 1.0, 624.00, 2365.45)}
    for cid, (rev, ftp, alloc, pd_, surv, margin, value) in expect.items():
        r = got[cid]
        assert (r.base_revenue, r.ftp_cost, r.allocated_cost, r.pd_risk) == (rev, ftp, alloc, pd_)
        assert r.survival_probability == surv
        assert r.risk_adjusted_margin == margin
        assert r.risk_adjusted_clv == value
        assert abs(r.survival_probability + r.churn_probability - 1) < 5e-5


def test_yearly_values_of_first_case(spark):
    scored = spark.createDataFrame([(2898.0, 0.8)], "risk_adjusted_margin double, survival_probability double")
    years = [r.mean_value for r in pf.yearly_projection(scored).orderBy("year").collect()]
    assert [round(v, 2) for v in years] == [2107.64, 1532.83, 1114.78, 810.75, 589.64]


def test_factor_at_rate_zero_and_full_survival(spark):
    df = spark.range(1).select(clv.multi_year_clv(F.lit(10.0), F.lit(1.0), 0.0, 5).alias("v"))
    assert df.first().v == 50.0


def test_null_inputs_stay_null(spark):
    df = spark.createDataFrame([(None, 1000.0, 100)], "balance double, estimated_salary double, credit_score int")
    r = df.select(clv.base_revenue(F.col("balance"), F.col("estimated_salary"), F.lit(1.0)).alias("rev"),
                  clv.pd_risk(F.lit(100)).alias("pd"), clv.pd_risk(F.lit(None).cast("int")).alias("pd_null")).first()
    assert r.rev is None and r.pd == 0.25 and r.pd_null is None


def test_confidence_column_is_found_by_prefix(spark):
    two = spark.createDataFrame([(1, 0.6, 0.9)], "predicted_value int, prediction_confidence_a double, "
                                                 "prediction_confidence_b double")
    assert clv.resolve_confidence(two) == "prediction_confidence_a"
    with pytest.raises(ValueError):
        clv.resolve_confidence(spark.createDataFrame([(1,)], "predicted_value int"))


def _nbo_rows(spark, rows):
    schema = ("client_id string, balance bigint, housing string, loan string, propensity_term_deposit double, "
              "propensity_housing_loan double, propensity_personal_loan double")
    return offers.offer_columns(spark.createDataFrame(rows, schema))


def test_next_best_offer_cases(spark):
    df = _nbo_rows(spark, [("value", 2000, "no", "no", 0.4, 0.2, 0.1), ("held", -500, "yes", "yes", 0.1, 0.9, 0.9),
                           ("tie", 9000, "no", "yes", 0.5, 0.25, 0.5), ("unknown", 0, "unknown", "no", 0.1, 0.9, 0.25)])
    got = {r.client_id: r for r in df.collect()}
    assert (got["value"].next_best_offer, got["value"].opportunity_value) == ("Housing Loan", 540.0)
    assert (got["held"].next_best_offer, got["held"].opportunity_value) == ("Term Deposit", 30.0)
    assert got["held"].ev_housing_loan is None and got["held"].ev_personal_loan is None
    assert (got["tie"].next_best_offer, got["tie"].opportunity_value) == ("Term Deposit", 750.0)
    assert (got["unknown"].next_best_offer, got["unknown"].opportunity_value) == ("Personal Loan", 230.0)


def test_no_eligible_product_gives_no_offer(spark):
    r = _nbo_rows(spark, [("x", None, "yes", "yes", 0.5, 0.5, 0.5)]).first()
    assert r.next_best_offer is None and r.opportunity_value == 0.0


def _pairs(spark, scores, labels, product="p"):
    return spark.createDataFrame([(product, f"c{i}", s, y) for i, (s, y) in enumerate(zip(scores, labels))],
                                 "product string, client_id string, score double, label int")


def test_clv_tier_boundaries(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (1000.0,), (4000.0,)], "risk_adjusted_clv double")
    got = {r.tier: r.customers for r in pf.clv_tiers(df).collect()}
    assert got == {"Negative": 1, "Basic": 1, "Standard": 1, "Premium": 1}


def test_age_band_boundaries(spark):
    df = spark.createDataFrame([(a, 1.0) for a in (17, 18, 30, 60, 61, 121)], "age int, opportunity_value double")
    got = {r.band: r.customers for r in offers.opportunity_by_age(df).collect()}
    assert got == {"18-30": 2, "51-60": 1, "60+": 1}


def test_job_size_filter(spark):
    rows = [(f"a{i}", "admin.", 1.0) for i in range(299)] + [(f"b{i}", "retired", 2.0) for i in range(300)]
    df = spark.createDataFrame(rows, "client_id string, job string, opportunity_value double")
    assert [r.job for r in offers.opportunity_by_job(df).collect()] == ["retired"]


def _scored_segments(spark, rows):
    schema = ("customer_id string, gender string, credit_tier string, product_segment string, age_group string, "
              "tenure_group string, active_member int, predicted_value int, risk_adjusted_clv double, "
              "churn_probability double, products_number int")
    return spark.createDataFrame(rows, schema)


def test_empty_selection_gives_zeros(spark):
    df = _scored_segments(spark, [("c1", "Male", "Good", "Single", "18-29", "0-2", 1, 0, 100.0, 0.2, 1)])
    r = pf.portfolio_kpis(df, {"gender": "Female"}).first()
    assert (r.customers, r.total_clv, r.mean_clv, r.churn_rate, r.value_at_risk, r.var_share) == (0, 0, 0, 0, 0, 0)


def test_prediction_zero_at_half_is_not_a_churner_but_is_at_risk(spark):
    df = _scored_segments(spark, [("c1", "Male", "Good", "Single", "18-29", "0-2", 1, 0, 100.0, 0.5, 1)])
    assert pf.portfolio_kpis(df).first().churn_rate == 0.0
    assert pf.top_risk_customers(df).count() == 1


def test_constant_column_histogram_and_correlation(spark):
    df = spark.createDataFrame([(f"c{i}", 5.0, 1.0 * i) for i in range(6)],
                               "customer_id string, risk_adjusted_clv double, balance double")
    hist = {r.bin: r.customers for r in pf.histogram(df, "risk_adjusted_clv").collect()}
    assert hist[0] == 6 and sum(hist.values()) == 6 and len(hist) == 8
    corr = pf.driver_correlations(df.withColumns({c: F.lit(1) for c in
                                                  ("products_number", "health_score", "credit_score", "tenure")}))
    assert all(r.correlation == 0.0 for r in corr.collect())


def test_search_is_literal(spark):
    from valuelens.operators.explorer import customer_explorer
    df = spark.createDataFrame([("CU_1%", 1.0), ("CUX1", 2.0)], "customer_id string, risk_adjusted_clv double")
    df = df.withColumns({c: F.lit(None).cast("double") for c in ("churn_probability", "balance")}).withColumns(
        {"credit_tier": F.lit("Good"), "tenure": F.lit(1), "products_number": F.lit(1), "active_member": F.lit(1)})
    assert [r.customer_id for r in customer_explorer(df, "_1%").collect()] == ["CU_1%"]


def test_top_decile_share_needs_ten_clients(spark):
    df = spark.createDataFrame([(f"c{i}", 10.0 - i, i + 1) for i in range(9)],
                               "client_id string, opportunity_value double, opportunity_rank long")
    assert offers.opportunity_kpis(df).first().top_decile_share == 0.0


def test_segment_defaults(spark):
    df = spark.createDataFrame([("a", 17, 0, 579, 1), ("b", 30, 3, 580, 2), ("c", 60, 6, 800, 4)],
                               "customer_id string, age int, tenure int, credit_score int, products_number int")
    got = {r.customer_id: tuple(r)[1:] for r in customer_segments(df).collect()}
    assert got == {"a": (None, "0-2", "Poor", "Single"), "b": ("30-44", "3-5", "Fair", "Dual"),
                   "c": ("60+", "6+", "Excellent", "Multi")}


def test_ingest_ties_copies_and_gender_case(spark):
    # Made-up snapshots: an exact copy, a tie at the latest time, and gender case variants.
    rows = [("k1", " male", 40, 1, 600, 10.0, 1.0, 1, 1, 1, 50.0, 0, T0),
            ("k1", "MALE", 40, 1, 600, 10.0, 1.0, 1, 1, 1, 50.0, 0, T0),
            ("k2", "Female", 30, 1, 600, 10.0, 1.0, 1, 1, 1, 50.0, 0, T0),
            ("k2", "Female", 30, 1, 600, 99.0, 1.0, 1, 1, 1, 50.0, 0, T0),
            ("k3", "x", 30, 1, 900, 10.0, 1.0, 1, 1, 1, 50.0, 0, T0 + dt.timedelta(days=1)),
            ("k3", None, 30, 1, 700, 10.0, 1.0, 1, 1, 1, 50.0, 0, T0)]
    from valuelens.sources.schemas import schema_of
    raw = spark.createDataFrame(rows, schema_of("churn_accounts"))
    cur = {r.customer_id: r for r in ACCOUNTS.current(raw).collect()}
    assert set(cur) == {"k1", "k3"}
    assert cur["k1"].gender == "Male"
    assert cur["k3"].credit_score == 700 and cur["k3"].gender is None
    reasons = {r.customer_id: r.reason for r in ACCOUNTS.quarantine(raw, ACCOUNTS.state(raw)).collect()}
    assert "credit_score" in reasons["k3"] and "share the latest" in reasons["k2"]


def test_ingest_state_merges_like_one_pass(spark):
    from valuelens.sources.schemas import schema_of
    raw = spark.createDataFrame([("p1", "m", T0, 1, 0.7, "g"), ("p1", "m", T0 + dt.timedelta(hours=1), 0, 0.6, "g"),
                                 ("p2", "m", T0, 1, 1.5, "g"), ("p2", "m", T0, 0, 0.9, "g")],
                                schema_of("churn_predictions"))
    first, second = raw.limit(0).unionByName(raw.where("scored_at = '2025-01-01 00:00:00'")), \
        raw.where("scored_at > '2025-01-01 00:00:00'")
    merged = PREDICTIONS.publish(PREDICTIONS.merge(PREDICTIONS.state(second), PREDICTIONS.state(first)))
    one = PREDICTIONS.current(raw)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, one.collect()))
    assert {r.customer_id: r.predicted_value for r in one.collect()} == {"p1": 0, "p2": 0}


def test_latest_propensity_tie_gives_null(spark):
    from valuelens.sources.schemas import schema_of
    raw = spark.createDataFrame([("c1", " Term_Deposit", 0.2, "m", T0), ("c1", "term_deposit", 0.3, "m", T0),
                                 ("c1", "housing_loan", None, "m", T0 + dt.timedelta(days=1)),
                                 ("c1", "housing_loan", 0.9, "m", T0), ("c1", "other", 0.5, "m", T0)],
                                schema_of("propensity_scores"))
    r = combine_propensity_scores(raw).first()
    assert (r.propensity_term_deposit, r.propensity_housing_loan, r.propensity_personal_loan) == (None, None, None)
