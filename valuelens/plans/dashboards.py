"""Report documents: every section of a dashboard or report as one row of nested
columns (structs and arrays), ready to serialise with ``to_json``.

Each section is a bounded aggregate (a few rows, a capped sample or a top-k), so
collecting a section into an array never gathers customer-scale data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import DEFAULT_CATALOG, DEFAULT_CLV
from valuelens.operators import evaluation as ev
from valuelens.operators import offers as of
from valuelens.operators import portfolio as pf
from valuelens.operators import profiling as pr
from valuelens.operators.common import attach_scalars


def _section(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
    """All rows of a bounded report as one array column ``name``."""
    cols = df.columns
    rows = F.collect_list(F.struct(*[F.col(f"`{c}`") for c in cols]))
    if order:
        key = F.struct(*[F.col(f"`{c}`") for c in order])
        rows = F.transform(F.sort_array(F.collect_list(F.struct(key.alias("k"), F.struct(*[F.col(f"`{c}`")
                                                                                           for c in cols]).alias("v")))),
                           lambda x: x["v"])
    return df.agg(rows.alias(name))


def _one(df: DataFrame, name: str) -> DataFrame:
    """A one-row report as a struct column ``name``."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))


def _combine(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = attach_scalars(out, p)
    return out


def refresh_clv_dashboard(scored_segments: DataFrame, selection: Mapping[str, object] | None = None) -> DataFrame:
    """Every lifetime-value dashboard report for one filter selection, as one row.

    The filtered rows are checkpointed once to the shared folder, since a dozen
    reports read them."""
    options = pf.filter_options(scored_segments)
    kept = pf.selection_filter(scored_segments, selection).checkpoint(eager=True)
    parts = [
        _one(pf.portfolio_kpis(kept), "kpis"),
        _section(pf.churn_outlook(kept), "churn_outlook", ["outlook"]),
        _section(pf.clv_tiers(kept), "tiers", ["tier_order"]),
        _section(pf.segment_average(kept), "segment_average", ["dimension", "segment"]),
        _section(pf.segment_comparison(kept), "segment_comparison", ["dimension", "member"]),
        _section(pf.segment_mix(kept), "segment_mix", ["product_segment"]),
        _section(pf.value_bridge(kept), "value_bridge", ["step_order"]),
        _section(pf.histogram(kept, pf.CLV), "clv_histogram", ["bin"]),
        _section(pf.histogram(kept, "health_score"), "health_histogram", ["bin"]),
        _section(pf.driver_correlations(kept), "driver_correlations", ["driver_order"]),
        _section(pf.yearly_projection(kept), "yearly_projection", ["year"]),
        _section(pf.pareto_curve(kept), "pareto_curve", ["point_index"]),
        _section(pf.value_risk_sample(kept), "value_risk_sample", ["sample_index"]),
        _section(pf.top_risk_customers(kept), "top_risk_customers", ["rank"]),
        _section(options, "filter_options", ["dimension", "position"]),
    ]
    sel = {k: str(v) for k, v in (selection or {}).items()}
    doc = _combine(parts)
    return doc.withColumn("selection", F.create_map(*[x for kv in sel.items() for x in map(F.lit, kv)])
                          if sel else F.create_map().cast("map<string,string>"))


def marketing_profile_document(contacts: DataFrame) -> DataFrame:
    """Profile of the cleaned contact data before modelling, as one row."""
    kept = contacts.checkpoint(eager=True)
    return _combine([
        _section(pr.column_profile(kept), "columns", ["position"]),
        _section(pr.missing_counts(kept), "missing", ["column_name"]),
        _section(pr.sentinel_counts(kept), "sentinels", ["column_name"]),
        _section(pr.product_rates(kept), "product_rates", ["product"]),
        _section(pr.numeric_summary(kept), "numeric_summary", ["column_name"]),
        _section(pr.uptake_by_segment(kept), "uptake_by_segment", ["dimension", "rank_in_dimension"]),
        _section(pr.uptake_by_age_band(kept), "uptake_by_age_band", ["band_order"]),
        _section(pr.co_holding(kept), "co_holding", ["housing", "loan"]),
        _section(pr.conditional_uptake(kept), "conditional_uptake", ["housing"]),
    ])


def offer_report_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-sell report: KPIs, model metrics, gains, offer mix, opportunity by age
    and job, uptake by job, the target list and the assumptions behind the values."""
    from valuelens.plans import marketing_jobs as mj
    recs = mj.recommendations(spark, tables_dir).checkpoint(eager=True)
    profiles = mj.client_profiles(spark, tables_dir)
    pairs = ev.outcome_pairs(profiles, mj.propensities(spark, tables_dir)).checkpoint(eager=True)
    lift = ev.lift_table(pairs)
    base = pr.product_rates(profiles).where(F.col("product") == "term_deposit").select(F.col("rate").alias("td_base_rate"))
    assumptions = spark.createDataFrame(
        [(p.code, p.name, p.base_value, p.balance_share, p.eligible_when_column_is) for p in DEFAULT_CATALOG.products],
        "product string, name string, base_value double, balance_share double, eligible_when string")
    return _combine([
        _one(of.opportunity_kpis(recs), "kpis"),
        _section(ev.model_metrics(pairs), "models", ["product"]),
        _section(ev.gains_curves(lift), "gains", ["product"]),
        _section(of.offer_mix(recs), "nbo_mix", ["catalog_order"]),
        _section(of.opportunity_by_age(recs), "opp_by_age", ["band_order"]),
        _section(of.opportunity_by_job(recs), "opp_by_job", ["rank"]),
        _section(of.uptake_by_job(profiles), "td_uptake_by_job", ["rank"]),
        base,
        _section(of.target_list(recs), "target_list", ["opportunity_rank"]),
        _section(assumptions, "assumptions", ["product"]),
        spark.range(1).select(F.lit(DEFAULT_CLV.seed).alias("seed")),
    ])
