"""Invariants of the reports on the test tables, checked against brute force."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.operators.ordering import with_global_position, with_running_sums
from valuelens.plans import clv_jobs as cj
from valuelens.plans import marketing_jobs as mj


def test_positions_equal_row_number_under_any_partitioning(spark):
    df = spark.range(3000).select((F.col("id") % 7).alias("k"), F.col("id").alias("u"))
    want = {r.u: r.rn - 1 for r in df.select("u", F.row_number().over(Window.orderBy("k", "u")).alias("rn")).collect()}
    for parts in (1, 3, 7):
        got = with_global_position(df.repartition(parts), [F.col("k"), F.col("u")], "pos", partitions=parts)
        assert {r.u: r.pos for r in got.collect()} == want


def test_running_sums_match_cumsum(spark):
    df = spark.range(500).select((F.col("id") * 37 % 101).alias("k"), F.col("id").alias("u"),
                                 (F.col("id") % 5).alias("v"))
    got = with_running_sums(df.repartition(5), [F.col("k"), F.col("u")], ["v"], "pos", partitions=4).toPandas()
    pdf = df.toPandas().sort_values(["k", "u"]).reset_index(drop=True)
    pdf["cum"] = pdf["v"].cumsum()
    merged = got.merge(pdf, on="u")
    assert (merged["cum_v"] == merged["cum"]).all()
    assert sorted(merged["pos"]) == list(range(500))


def test_pareto_curve_brute_force(spark, sf001):
    curve = cj.pareto_curve(spark, sf001).toPandas().sort_values("point_index")
    s = cj.scored_customers(spark, sf001).where("risk_adjusted_clv > 0").select("customer_id", "risk_adjusted_clv")
    pdf = s.toPandas().sort_values(["risk_adjusted_clv", "customer_id"], ascending=[False, True]).reset_index(drop=True)
    n, total = len(pdf), pdf["risk_adjusted_clv"].sum()
    stride = max(1, n // 100)
    idx = [i for i in range(n) if i % stride == 0 or i == n - 1]
    cum = pdf["risk_adjusted_clv"].cumsum()
    assert list(curve["point_index"]) == idx
    assert curve["y_pct"].tolist() == pytest.approx([100 * cum[i] / total for i in idx], rel=1e-9)
    assert curve["y_pct"].is_monotonic_increasing and curve["y_pct"].iloc[-1] == pytest.approx(100)
    assert (curve["y_pct"] >= curve["x_pct"] - 1e-9).all()


def test_value_risk_sample_positions(spark, sf001):
    sample = cj.value_risk_sample(spark, sf001, max_rows=500).toPandas().sort_values("sample_index")
    ids = sorted(r.customer_id for r in cj.scored_customers(spark, sf001).select("customer_id").collect())
    n = len(ids)
    assert list(sample["customer_id"]) == [ids[math.floor(i * (n / 500))] for i in range(500)]


def test_split_and_folds_are_exact_and_stable(spark, sf001):
    split = mj.stratified_split_report(spark, sf001).toPandas()
    for (_, _), g in split.groupby(["product", "label"]):
        assert abs(g["in_test"].sum() - 0.25 * len(g)) <= 0.5
    again = mj.stratified_split_report(spark, sf001).toPandas()
    key = ["contact_id", "product"]
    assert split.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    folds = mj.stratified_folds_report(spark, sf001).toPandas()
    for _, g in folds.groupby(["product", "label"]):
        sizes = g["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5


def _rank_ok(values, q, v, e=0.01):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return le >= (q - e) * n and lt <= (q + e) * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    vals = [r[0] for r in cj.scored_customers(spark, sf001).where("risk_adjusted_clv IS NOT NULL")
            .select("risk_adjusted_clv").collect()]
    got = cj.approx_clv_quantiles(spark, sf001).orderBy("q").collect()
    assert len(got) == 9 and all(_rank_ok(vals, r.q, r.clv) for r in got)
    assert [r.clv for r in got] == sorted(r.clv for r in got)


def test_approx_distinct_clients_error_bound(spark, sf001):
    est = {r.campaign_id: r.clients for r in mj.approx_distinct_clients_by_campaign(spark, sf001).collect()}
    exact = {r.campaign_id: r.n for r in mj.cleaned_contacts(spark, sf001).groupBy("campaign_id")
             .agg(F.countDistinct("client_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n and (n > 100 or est[k] == n)


def test_revenue_factor_distribution(spark, sf001):
    pdf = cj.revenue_factors(spark, sf001).toPandas()
    n = len(pdf)
    assert pdf["ftp_pct"].between(0.2, 0.3, inclusive="left").all()
    assert abs(pdf["ftp_pct"].mean() - 0.25) <= 4 * 0.0289 / math.sqrt(n)
    assert abs(pdf["noise"].mean() - 1) <= 4 * 0.1 / math.sqrt(n)
    assert abs(pdf["noise"].std() - 0.1) <= 0.01
    assert abs((pdf["noise"] < 0.8).mean() - 0.023) <= 0.01


def test_histograms_and_projection_reconcile(spark, sf001):
    scored = cj.scored_customers(spark, sf001)
    n = scored.count()
    assert sum(r.customers for r in cj.clv_histogram(spark, sf001).collect()) == n
    assert sum(r.customers for r in cj.health_histogram(spark, sf001).collect()) == n
    years = sum(r.mean_value for r in cj.yearly_projection(spark, sf001).collect())
    mean = scored.agg(F.avg(F.coalesce("risk_adjusted_clv", F.lit(0.0)))).first()[0]
    assert abs(years - mean) <= 0.01 * 5
    from valuelens.operators.portfolio import value_bridge
    complete = scored.dropna(subset=["base_revenue", "ftp_cost", "allocated_cost", "risk_adjusted_margin",
                                     "net_operating_margin", "risk_adjusted_clv"])
    bridge = {r.step_order: r.amount for r in value_bridge(complete).collect()}
    assert sum(bridge[i] for i in range(1, 6)) == pytest.approx(bridge[6], abs=1.0)


def test_cube_all_row_equals_kpis(spark, sf001):
    cube = cj.portfolio_kpi_cube(spark, sf001)
    dims = ["gender", "credit_tier", "product_segment", "age_group", "tenure_group", "active_member"]
    top = cube.where(" AND ".join(f"{d} = 'ALL'" for d in dims)).first()
    kpi = cj.portfolio_kpis(spark, sf001).first()
    assert top.customers == kpi.customers and top.total_clv == pytest.approx(kpi.total_clv)
    assert top.value_at_risk == pytest.approx(kpi.value_at_risk)
    one = cube.where("gender = 'Male' AND credit_tier = 'ALL' AND product_segment = 'ALL' AND age_group = 'ALL' "
                     "AND tenure_group = 'ALL' AND active_member = '1'").first()
    sel = cj.portfolio_kpis(spark, sf001, {"gender": "Male", "active_member": 1}).first()
    assert one.customers == sel.customers and one.mean_clv == pytest.approx(sel.mean_clv)


def test_segment_rollups_sum_to_table(spark, sf001):
    n = cj.scored_customers(spark, sf001).count()
    var = cj.segment_value_at_risk(spark, sf001).agg(F.sum("customers"), F.sum("value_at_risk")).first()
    kpi = cj.portfolio_kpis(spark, sf001).first()
    assert var[0] == n and var[1] == pytest.approx(kpi.value_at_risk)
    avg = cj.segment_average(spark, sf001).groupBy("dimension").agg(F.sum("customers").alias("c")).collect()
    assert all(r.c == n for r in avg)


def test_offers_laws(spark, sf001):
    recs = mj.recommendations(spark, sf001).toPandas()
    assert sorted(recs["opportunity_rank"]) == list(range(1, len(recs) + 1))
    props = mj.client_profiles(spark, sf001).select("client_id", "housing", "loan").toPandas()
    m = recs.merge(props, on="client_id")
    assert not ((m["next_best_offer"] == "Housing Loan") & (m["housing"] != "no")).any()
    assert not ((m["next_best_offer"] == "Personal Loan") & (m["loan"] != "no")).any()
    ranks = mj.rank_offers(spark, sf001).where("offer_rank = 1").toPandas().merge(recs, on="client_id")
    assert (ranks["product"] == ranks["next_best_offer"]).all()
    retention = mj.retention_adjusted_opportunity(spark, sf001).toPandas()
    assert (retention["retention_adjusted_opportunity"] <= retention["opportunity_value"] + 1e-9).all()


def test_isotonic_calibration_laws(spark, sf001):
    cal = mj.isotonic_calibration(spark, sf001).toPandas()
    for _, g in cal.sort_values("score").groupby("product"):
        assert g["calibrated"].is_monotonic_increasing
        assert g["calibrated"].between(0, 1).all()
        assert (g["calibrated"] * g["rows"]).sum() == pytest.approx(g["positives"].sum(), rel=1e-9)


def test_auc_matches_brute_force(spark, sf001):
    pairs = mj.outcome_pairs(spark, sf001).toPandas()
    got = {r.product: r.auc for r in mj.roc_auc(spark, sf001).collect()}
    for product, g in pairs.groupby("product"):
        pos, neg = g[g.label == 1]["score"].values, g[g.label == 0]["score"].values
        s = pd.Series(list(pos) + list(neg)).rank()
        u = s[:len(pos)].sum() - len(pos) * (len(pos) + 1) / 2
        assert got[product] == pytest.approx(u / (len(pos) * len(neg)), rel=1e-12)


def test_calibration_table_weights(spark, sf001):
    cal = mj.calibration_table(spark, sf001).toPandas()
    for _, g in cal.groupby("product"):
        overall = g[g.decile == 0].iloc[0]
        parts = g[(g.decile > 0) & (g.rows > 0)]
        assert parts["rows"].sum() == overall["rows"]
        assert (parts["mean_score"] * parts["rows"]).sum() / overall["rows"] == pytest.approx(overall["mean_score"])


def test_numeric_summary_matches_pandas(spark, sf001):
    got = {r.column_name: r for r in mj.numeric_summary(spark, sf001).collect()}
    pdf = mj.cleaned_contacts(spark, sf001).select("age", "balance", "pdays").toPandas()
    for c in ("age", "balance", "pdays"):
        s = pdf[c].dropna().astype(float)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert getattr(got[c], name) == pytest.approx(round(s.quantile(q), 1), abs=0.051)
        assert got[c].std == pytest.approx(round(s.std(), 1), abs=0.051)


def test_column_profile_distincts(spark, sf001):
    got = {r.column_name: r.distinct_values for r in mj.column_profile(spark, sf001).collect()}
    pdf = mj.cleaned_contacts(spark, sf001).toPandas()
    assert len(got) == 23
    for c in ("client_id", "job", "balance", "y"):
        assert got[c] == pdf[c].dropna().nunique()


def test_filter_options_order(spark, sf001):
    opts = cj.filter_options(spark, sf001).toPandas()
    for _, g in opts.groupby("dimension"):
        g = g.sort_values("position")
        assert g.iloc[0]["value"] == "ALL" and list(g["value"][1:]) == sorted(g["value"][1:])
