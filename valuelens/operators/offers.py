"""Next-best offer: product values, eligibility, expected values, the winning offer,
total opportunity and a global rank, plus the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.config import DEFAULT_CATALOG, Catalog, Product
from valuelens.functions.bands import Band, band_label, band_order
from valuelens.functions.numeric import round_half_even
from valuelens.operators.common import attach_scalars
from valuelens.operators.ordering import with_global_position
from valuelens.operators.quantiles import approx_quantiles, exact_median

def product_value(p: Product) -> Column:
    """Unrounded value of selling ``p``: a base plus a share of the positive balance."""
    if p.balance_share:
        positive = F.when(F.col("balance") > 0, F.col("balance").cast("double")).otherwise(F.lit(0.0))
        return F.when(F.col("balance").isNull(), F.lit(None).cast("double")).otherwise(
            F.lit(p.base_value) + F.lit(p.balance_share) * positive)
    return F.lit(p.base_value)


def eligible(p: Product) -> Column:
    """Offerable: always, or only when the holding column is exactly the given text."""
    if p.eligible_when_column_is is None:
        return F.lit(True)
    return F.col(p.column).eqNullSafe(F.lit(p.eligible_when_column_is))


def _raw_ev(p: Product) -> Column:
    prop = F.col(f"propensity_{p.code}")
    v = product_value(p)
    return F.when(eligible(p) & prop.isNotNull() & v.isNotNull(), prop * v)


def _candidates(catalog: Catalog) -> Column:
    """Array of (ev, -catalogue position, name) for eligible products with a known ev."""
    arr = F.array(*[F.struct(_raw_ev(p).alias("ev"), F.lit(-i).alias("neg_pos"), F.lit(p.name).alias("name"))
                    for i, p in enumerate(catalog.products)])
    return F.filter(arr, lambda x: x["ev"].isNotNull())


def offer_columns(df: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Values, expected values, next-best offer and opportunity (all row-wise)."""
    cands = _candidates(catalog)
    best = F.array_max(cands)
    opp = None
    for p in catalog.products:
        term = F.coalesce(_raw_ev(p), F.lit(0.0))
        opp = term if opp is None else opp + term
    cols = {}
    for p in catalog.products:
        cols[f"value_{p.code}"] = round_half_even(product_value(p), 0)
    for p in catalog.products:
        cols[f"ev_{p.code}"] = round_half_even(_raw_ev(p), 2)
    cols["next_best_offer"] = best["name"]
    cols["nbo_expected_value"] = round_half_even(best["ev"], 2)
    cols["opportunity_value"] = round_half_even(opp, 2)
    return df.withColumns(cols)


def recommendation_columns(catalog: Catalog = DEFAULT_CATALOG) -> list[str]:
    return (["client_id", "age", "job", "balance"] + [f"propensity_{c}" for c in catalog.codes]
            + [f"value_{c}" for c in catalog.codes] + [f"ev_{c}" for c in catalog.codes]
            + ["next_best_offer", "nbo_expected_value", "opportunity_value", "opportunity_rank"])


def score_offers(propensities: DataFrame, profiles: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Recommendations for clients with both scores and a profile, not ranked, which needs no sort of the book."""
    joined = propensities.join(profiles.select("client_id", "age", "job", "balance", "housing", "loan", "y"),
                               "client_id", "inner")
    return offer_columns(joined, catalog).select(*recommendation_columns(catalog)[:-1])


def recommend_offers(propensities: DataFrame, profiles: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """``score_offers`` with every client's rank by opportunity."""
    return rank_by_opportunity(score_offers(propensities, profiles, catalog)).select(*recommendation_columns(catalog))


def rank_by_opportunity(df: DataFrame) -> DataFrame:
    """1-based gap-free rank by rounded opportunity descending, then client id."""
    ranked = with_global_position(df, [F.col("opportunity_value").desc(), F.col("client_id").asc()], "_pos")
    return ranked.withColumn("opportunity_rank", F.col("_pos") + 1).drop("_pos")


def rank_offers(propensities: DataFrame, profiles: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Every eligible product per client, ranked by expected value (ties: catalogue order)."""
    joined = propensities.join(profiles.select("client_id", "balance", "housing", "loan"), "client_id", "inner")
    ranked = F.sort_array(_candidates(catalog), asc=False)
    exploded = joined.select("client_id", F.posexplode(ranked).alias("_i", "_c"))
    return exploded.select("client_id", (F.col("_i") + 1).cast("int").alias("offer_rank"),
                           F.col("_c.name").alias("product"),
                           round_half_even(F.col("_c.ev"), 2).alias("expected_value"))


def opportunity_kpis(recs: DataFrame) -> DataFrame:
    """Clients, total/mean/median opportunity and the top decile's share of it."""
    head = recs.agg(F.count(F.lit(1)).alias("customers"),
                    F.sum(F.col("opportunity_value").cast("decimal(38,2)")).cast("double").alias("total_opportunity"),
                    F.avg("opportunity_value").alias("mean_opportunity"))
    n_col = F.col("customers")
    cut = recs.agg((F.count(F.lit(1)) / 10).cast("long").alias("_cut"))
    top_sum = attach_scalars(recs.select("opportunity_rank", "opportunity_value"), cut).agg(
        F.sum(F.when(F.col("opportunity_rank") <= F.col("_cut"), F.col("opportunity_value").cast("decimal(38,2)")))
        .cast("double").alias("_top"))
    med = exact_median(recs, "opportunity_value", ["client_id"]).withColumnRenamed("median", "median_opportunity")
    out = attach_scalars(attach_scalars(head, med), top_sum)
    share = (F.when(n_col == 0, F.lit(None).cast("double"))
              .when(F.col("total_opportunity") == 0, F.lit(None).cast("double"))
              .when(n_col < 10, F.lit(0.0))
              .otherwise(F.coalesce(F.col("_top"), F.lit(0.0)) / F.col("total_opportunity")))
    return out.select("customers", "total_opportunity", "mean_opportunity", "median_opportunity",
                      share.alias("top_decile_share"))


def offer_mix(recs: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Per product in catalogue order: clients it wins, their share, and the summed best-offer value."""
    grouped = recs.groupBy(F.col("next_best_offer").alias("product")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(F.col("nbo_expected_value").cast("decimal(38,2)")).cast("double").alias("_v"))
    n = recs.agg(F.count(F.lit(1)).alias("_n"))
    names = recs.sparkSession.createDataFrame([(i + 1, p.name) for i, p in enumerate(catalog.products)],
                                              "catalog_order int, product string")
    out = attach_scalars(names.join(grouped, "product", "left"), n)
    customers = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return out.select("catalog_order", "product", customers.alias("customers"),
                      F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(customers / F.col("_n")).alias("share"),
                      F.coalesce(F.col("_v"), F.lit(0.0)).alias("value"))


OPPORTUNITY_AGE_BANDS = (Band("18-30", 17, 30), Band("31-40", 30, 40), Band("41-50", 40, 50),
                         Band("51-60", 50, 60), Band("60+", 60, 120))


def opportunity_by_age(recs: DataFrame, bands=OPPORTUNITY_AGE_BANDS) -> DataFrame:
    """Mean opportunity per right-closed age band; rows outside every band are dropped."""
    age = F.col("age")
    banded = recs.select(band_order(age, bands).alias("band_order"), band_label(age, bands).alias("band"),
                         "opportunity_value").where(F.col("band_order").isNotNull())
    return banded.groupBy("band_order", "band").agg(F.count(F.lit(1)).alias("customers"),
                                                    F.avg("opportunity_value").alias("mean_opportunity"))


def opportunity_by_job(recs: DataFrame, min_size: int = 300) -> DataFrame:
    """Mean opportunity per job with at least ``min_size`` clients, highest first."""
    grouped = (recs.where(F.col("job").isNotNull()).groupBy("job")
               .agg(F.count(F.lit(1)).alias("customers"), F.avg("opportunity_value").alias("mean_opportunity"))
               .where(F.col("customers") >= min_size))
    # One row per job: ranking this small table in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("mean_opportunity").desc(), F.col("job").asc()))
    return grouped.select("job", "customers", "mean_opportunity", rank.cast("int").alias("rank"))


def uptake_by_job(profiles: DataFrame, min_size: int = 300) -> DataFrame:
    """Actual term-deposit uptake per job with at least ``min_size`` clients, with the overall base rate."""
    yes = F.col("y").eqNullSafe("yes").cast("double")
    base = profiles.agg(F.avg(yes).alias("base_rate"))
    grouped = (profiles.where(F.col("job").isNotNull()).groupBy("job")
               .agg(F.count(F.lit(1)).alias("customers"), F.avg(yes).alias("rate"))
               .where(F.col("customers") >= min_size))
    rank = F.row_number().over(Window.orderBy(F.col("rate").desc(), F.col("job").asc()))
    return attach_scalars(grouped.select("job", "customers", "rate", rank.cast("int").alias("rank")), base)


def target_list(recs: DataFrame, k: int = 500, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """The ``k`` best-ranked clients for the call list, propensities at 3 dp."""
    props = [round_half_even(F.col(f"propensity_{c}"), 3).alias(f"propensity_{c}") for c in catalog.codes]
    best = [F.col("opportunity_value").desc(), F.col("client_id").asc()]
    top = recs.drop("opportunity_rank").orderBy(*best).limit(k)
    return top.withColumn("opportunity_rank", F.row_number().over(Window.orderBy(*best)).cast("long")).select(
        "opportunity_rank", "client_id", "age", "job", "balance", *props, "next_best_offer", "nbo_expected_value",
        "opportunity_value")


def retention_adjusted(opportunity: Column, survival: Column) -> Column:
    """Opportunity weighted by the chance of staying; NULL if either is unknown."""
    return round_half_even(opportunity * survival, 2)


def retention_adjusted_opportunity(recs: DataFrame, scored: DataFrame) -> DataFrame:
    """Cross-sell opportunity weighted by the client's chance of staying (churn-book clients only)."""
    surv = scored.select(F.col("customer_id").alias("client_id"), "survival_probability")
    joined = recs.select("client_id", "opportunity_value").join(surv, "client_id", "inner")
    return joined.select("client_id", "opportunity_value", "survival_probability",
                         retention_adjusted(F.col("opportunity_value"), F.col("survival_probability"))
                         .alias("retention_adjusted_opportunity"))


def approx_opportunity_quantiles(recs: DataFrame, rank_error: float = 0.01) -> DataFrame:
    return approx_quantiles(recs, "opportunity_value", [0.1, 0.25, 0.5, 0.75, 0.9, 0.99], rank_error,
                            out="opportunity")
