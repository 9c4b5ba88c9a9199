from valuelens.plans import marketing_jobs
from valuelens.session import checkpoint_root


def test_target_list_is_the_head_of_the_ranking(spark, sf0001):
    ranked = marketing_jobs.recommendations(spark, sf0001).where("opportunity_rank <= 500")
    want = {r.client_id: (r.opportunity_rank, r.opportunity_value) for r in ranked.collect()}
    assert {r.client_id: (r.opportunity_rank, r.opportunity_value) for r in marketing_jobs.target_list(spark, sf0001).collect()} == want


def test_offer_reports_sort_nothing_globally(spark, sf0001):
    plan = marketing_jobs.scored_offers(spark, sf0001)._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan and "Scan ExistingRDD" not in plan


def test_work_root_stays_the_same(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)
