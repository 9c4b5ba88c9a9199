"""Customer economics and five-year lifetime value (row-wise, no shuffle but one join).

Revenue is a yield on balance and salary times a per-customer noise draw, floored;
the bank charges a funds-transfer-pricing (FTP) share of it and an allocated cost per
product and activity; credit risk is a default probability from the credit score;
churn risk comes from the churn model's prediction.  Lifetime value discounts the
risk-adjusted margin over the horizon, weighted by the chance of still being a
customer each year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.config import DEFAULT_CLV, ClvAssumptions
from valuelens.functions.keyed import keyed_normal, keyed_uniform
from valuelens.functions.numeric import clip, round_half_even


def revenue_factors(df: DataFrame, key: str = "customer_id", a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    """Add ``noise`` ~ Normal(mean, sd) and ``ftp_pct`` ~ Uniform[low, high), each a
    function of (seed, key) only."""
    k = F.col(key)
    return df.withColumns({
        "noise": keyed_normal(a.seed, "noise", k, a.noise_mean, a.noise_sd),
        "ftp_pct": keyed_uniform(a.seed, "ftp", k, a.ftp_low, a.ftp_high),
    })


def base_revenue(balance: Column, salary: Column, noise: Column, a: ClvAssumptions = DEFAULT_CLV) -> Column:
    """``max(floor, (yield_b*balance + yield_s*salary)*noise)`` at 2 dp; NULL in, NULL out."""
    raw = (F.lit(a.balance_yield) * balance + F.lit(a.salary_yield) * salary) * noise
    return round_half_even(clip(raw, lower=a.revenue_floor), 2)


def ftp_cost(revenue: Column, ftp_pct: Column) -> Column:
    return round_half_even(revenue * ftp_pct, 2)


def allocated_cost(products: Column, active: Column, a: ClvAssumptions = DEFAULT_CLV) -> Column:
    return (F.lit(a.cost_base) + F.lit(a.cost_per_product) * products + F.lit(a.cost_active) * active).cast("double")


def pd_risk(score: Column, a: ClvAssumptions = DEFAULT_CLV) -> Column:
    """Default probability ``(anchor - score)/divisor`` clipped to [floor, cap], 4 dp."""
    raw = (F.lit(a.pd_anchor_score) - score) / F.lit(a.pd_divisor)
    return round_half_even(clip(raw, a.pd_floor, a.pd_cap), 4)


def enrich_customers(accounts: DataFrame, a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    """Accounts plus base_revenue, ftp_cost, allocated_cost and pd_risk."""
    f = revenue_factors(accounts, "customer_id", a)
    f = f.withColumn("base_revenue", base_revenue(F.col("balance"), F.col("estimated_salary"), F.col("noise"), a))
    f = f.withColumns({
        "ftp_cost": ftp_cost(F.col("base_revenue"), F.col("ftp_pct")),
        "allocated_cost": allocated_cost(F.col("products_number"), F.col("active_member"), a),
        "pd_risk": pd_risk(F.col("credit_score"), a),
    })
    return f.drop("noise", "ftp_pct")


def resolve_confidence(df: DataFrame, prefix: str = DEFAULT_CLV.confidence_prefix) -> str:
    """Name of the first column whose name starts with ``prefix`` (case-insensitive)."""
    for c in df.columns:
        if c.lower().startswith(prefix.lower()):
            return c
    raise ValueError(f"no column starts with {prefix!r}")


def survival_probability(pred: Column, conf: Column) -> Column:
    """Chance of staying: the confidence is in the *predicted* class."""
    return (F.when(pred.isNull() | conf.isNull(), F.lit(None).cast("double"))
             .when(pred == 1, F.lit(1.0) - conf).otherwise(conf))


def churn_probability(pred: Column, conf: Column) -> Column:
    return (F.when(pred.isNull() | conf.isNull(), F.lit(None).cast("double"))
             .when(pred == 1, conf).otherwise(F.lit(1.0) - conf))


def clv_factor(survival: Column, rate: float, horizon: int) -> Column:
    """``sum_{t=1..T} rho^t`` with ``rho = survival/(1+rate)``, in closed form;
    ``T`` when ``rho = 1`` (only possible at rate 0)."""
    rho = survival / F.lit(1.0 + rate)
    closed = rho * (F.lit(1.0) - F.pow(rho, F.lit(float(horizon)))) / (F.lit(1.0) - rho)
    return F.when(rho == 1.0, F.lit(float(horizon))).otherwise(closed)


def multi_year_clv(margin: Column, survival: Column, rate: float = 0.10, horizon: int = 5) -> Column:
    """Discounted multi-year value of a yearly margin (unrounded)."""
    return margin * clv_factor(survival, rate, horizon)


def value_columns(df: DataFrame, a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    """Enriched customers with ``predicted_value`` and ``confidence``, and their probabilities, margins and lifetime value.

    Revenue, FTP and PD enter rounded; survival and margin enter the value unrounded
    and are stored rounded."""
    surv = survival_probability(F.col("predicted_value"), F.col("confidence"))
    net = F.col("base_revenue") - F.col("ftp_cost") - F.col("allocated_cost")
    margin = net * (F.lit(1.0) - F.col("pd_risk"))
    return df.select(
        "*",
        round_half_even(surv, 4).alias("survival_probability"),
        (F.lit(1.0) - surv).alias("churn_probability"),
        net.alias("net_operating_margin"),
        round_half_even(margin, 2).alias("risk_adjusted_margin"),
        round_half_even(multi_year_clv(margin, surv, a.discount_rate, a.horizon), 2).alias("risk_adjusted_clv"),
    )


def score_clv(enriched: DataFrame, predictions: DataFrame, a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    """Join current customers with their latest prediction and score lifetime value."""
    conf_col = resolve_confidence(predictions, a.confidence_prefix)
    preds = predictions.select("customer_id", "predicted_value", F.col(conf_col).alias("confidence"))
    added = ["base_revenue", "ftp_cost", "allocated_cost", "pd_risk"]
    cols = [c for c in enriched.columns if c not in added] + ["predicted_value", "confidence"] + added
    return value_columns(enriched.join(preds, "customer_id", "inner").select(*cols), a)


def single_period_clv(enriched: DataFrame, predictions: DataFrame, a: ClvAssumptions = DEFAULT_CLV) -> DataFrame:
    """Earlier one-period value: unrounded margin times unrounded survival, 2 dp."""
    conf_col = resolve_confidence(predictions, a.confidence_prefix)
    df = enriched.join(predictions.select("customer_id", "predicted_value", F.col(conf_col).alias("confidence")),
                       "customer_id", "inner")
    surv = survival_probability(F.col("predicted_value"), F.col("confidence"))
    margin = (F.col("base_revenue") - F.col("ftp_cost") - F.col("allocated_cost")) * (F.lit(1.0) - F.col("pd_risk"))
    return df.select("customer_id", round_half_even(margin * surv, 2).alias("single_period_clv"))


def waterfall_columns(scored: DataFrame) -> DataFrame:
    """Negated FTP and allocated cost, the downward steps of a value waterfall."""
    return scored.select("customer_id",
                         (-F.col("ftp_cost") + F.lit(0.0)).alias("waterfall_ftp"),
                         (-F.col("allocated_cost") + F.lit(0.0)).alias("waterfall_allocated"))


def normalize_scored(scored: DataFrame) -> DataFrame:
    """Make scored rows safe for reports: default missing prediction fields, fill
    survival, and always derive churn probability and the margins."""
    pred = F.coalesce(F.col("predicted_value"), F.lit(0)).cast("int")
    conf = F.coalesce(F.col("confidence"), F.lit(0.0)).cast("double")
    churn = F.when(pred == 1, conf).otherwise(F.lit(1.0) - conf)
    surv = F.coalesce(F.col("survival_probability"), F.when(pred == 0, conf).otherwise(F.lit(1.0) - conf))
    net = F.col("base_revenue") - F.col("ftp_cost") - F.col("allocated_cost")
    ram = F.when(F.col("risk_adjusted_margin").isNull() | (F.col("risk_adjusted_margin") == 0),
                 net * (F.lit(1.0) - F.col("pd_risk"))).otherwise(F.col("risk_adjusted_margin"))
    return scored.withColumns({
        "predicted_value": pred, "confidence": conf, "churn_probability": churn,
        "survival_probability": surv, "net_operating_margin": net, "risk_adjusted_margin": ram,
    })
