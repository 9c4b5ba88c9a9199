"""Histories of very busy clients against a search through all earlier rows.  All rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from valuelens.operators.asof import as_of
from valuelens.operators.history import contact_history, credited_openings
from valuelens.operators.monitoring import monitor_runs, retention_curve

T0 = dt.datetime(2024, 1, 1)


def _contacts(spark, rng):
    rows = []
    for k in range(900):
        client = "busy" if k % 3 else f"c{rng.randrange(60)}"
        rows.append((k, client, rng.randrange(4), T0 + dt.timedelta(hours=rng.randrange(3000)), rng.choice(["yes", "no", None]), rng.choice([None, -5, 100])))
    return rows, spark.createDataFrame(rows, "contact_id long, client_id string, campaign_id long, contacted_at timestamp, y string, balance long")


def test_contact_history_of_a_busy_client(spark):
    rows, df = _contacts(spark, random.Random(1))
    want = {}
    for i, client, campaign, t, _, _ in rows:
        before = [(u, j, y) for j, c, g, u, y, _ in rows if c == client and g != campaign and u < t]
        last = max(before, key=lambda x: x[:2], default=None)
        want[i] = (len(before), (t - last[0]).days if last else -1,
                   {"yes": "success", "no": "failure", None: "other"}[last[2]] if last else "unknown")
    assert {r.contact_id: (r.previous, r.pdays, r.poutcome) for r in contact_history(df).collect()} == want


def test_openings_of_a_busy_client(spark):
    rng = random.Random(2)
    rows, contacts = _contacts(spark, rng)
    campaigns = spark.createDataFrame([(k, ["term_deposit", " Housing_Loan ", "term_deposit", "personal_loan"][k], 1.0) for k in range(4)],
                                      "campaign_id long, product string, budget_eur double")
    opened = [(k, rng.choice(["busy", "c1", "c2", "nobody"]), rng.choice(["TERM_DEPOSIT", "housing_loan", "gold"]),
               rng.choice(rows)[3] + dt.timedelta(hours=rng.choice([0, 0, 1, 90 * 24]))) for k in range(200)]
    openings = spark.createDataFrame(opened + opened[:20], "opening_id long, client_id string, product string, opened_at timestamp")
    want = {}
    for i, client, product, t in opened:
        of = {"TERM_DEPOSIT": (0, 2), "housing_loan": (1,)}.get(product)
        if of:
            before = [(u, j, b) for j, c, g, u, _, b in rows if c == client and g in of and u < t and t - u <= dt.timedelta(days=90)]
            last = max(before, key=lambda x: x[:2], default=None)
            want[i] = last and (last[1], 1500.0 if of == (1,) else 300 + 0.05 * max(last[2] or 0, 0))
    got = credited_openings(openings, contacts, campaigns).collect()
    assert len(got) == len(want)
    assert {r.opening_id: None if r.contact_id is None else (r.contact_id, r.value_eur) for r in got} == want


def test_facts_of_the_same_time(spark):
    events = spark.createDataFrame([("a", T0), ("a", T0 + dt.timedelta(1)), ("b", T0)], "k string, t timestamp")
    facts = spark.createDataFrame([("a", T0, 5), ("a", T0 + dt.timedelta(2), 9)], "k string, u timestamp, v int")
    for same, want in ((True, [5, 5, None]), (False, [None, 5, None])):
        got = as_of(events, facts, ["k"], "t", "u", {"v": ("max", F.col("v"))}, same_time=same)
        assert [r.v for r in got.orderBy("k", "t").collect()] == want


def test_retention_may_reach_zero(spark):
    accounts = spark.createDataFrame([("a", 1, 1), ("b", 1, 0), ("c", 2, 0), ("d", 3, 1), ("e", None, 1), ("f", 3, None)], "customer_id string, tenure int, churn int")
    segments = accounts.select("customer_id", F.when(F.col("customer_id") != "d", "Single").alias("product_segment"))
    got = {(r.segment, r.tenure): (r.at_risk, r.churned, round(r.retention, 9)) for r in retention_curve(accounts, segments).collect()}
    assert got == {("ALL", 1): (4, 1, 0.75), ("ALL", 2): (2, 0, 0.75), ("ALL", 3): (1, 1, 0.0), ("Single", 1): (3, 1, round(2 / 3, 9)), ("Single", 2): (1, 0, round(2 / 3, 9))}


def test_drift_and_area_of_two_runs(spark):
    scores = spark.createDataFrame([("s", m, f"c{i}", T0 + dt.timedelta(k), v) for k, (m, values) in enumerate([("m1", [0.1, 0.2, 0.2, 0.9]), ("m0", [0.2, 0.9, 0.9])])
                                    for i, v in enumerate(values)], "score string, model_version string, customer_id string, scored_at timestamp, value double")
    labels = spark.createDataFrame([("s", "c0", 0), ("s", "c1", 1), ("s", "c2", 0)], "score string, customer_id string, label int")
    got = {r.model_version: r for r in monitor_runs(scores, labels).collect()}
    assert got["m1"].drift is None and round(got["m0"].drift, 9) == round(3 / 4 - 1 / 3, 9)
    assert (got["m1"].scored, got["m1"].labelled, got["m1"].auc) == (4, 3, 0.75)
    assert got["m0"].auc == 0.75 and round(got["m0"].brier, 9) == round((0.04 + 0.01 + 0.81) / 3, 9)
