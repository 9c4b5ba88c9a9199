"""Portfolio reports over the scored lifetime-value table.

All are hash aggregates that Spark splits into partial and final steps; fixed-shape
reports (tiers, outlook, bridge, bins) are left-joined from a small literal table so
empty groups still appear.  Money sums of 2-dp values go through DECIMAL so the
total does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.functions.numeric import round_half_even
from valuelens.operators.common import attach_scalars
from valuelens.operators.ordering import with_global_position
from valuelens.operators.quantiles import approx_quantiles, exact_median

CLV = "risk_adjusted_clv"
FILTER_DIMENSIONS = ("gender", "credit_tier", "product_segment", "age_group", "tenure_group", "active_member")


def _v(col: str = CLV) -> Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def money_sum(c: Column) -> Column:
    """Exact, order-independent sum of 2-dp money values."""
    return F.sum(c.cast("decimal(38,2)")).cast("double")


def _literal(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def clv_summary(scored: DataFrame) -> DataFrame:
    """Headline figures: size, total/mean/median value, negatives, churners, mean PD and confidence."""
    head = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.col(CLV)).alias("total_clv"),
        F.avg(CLV).alias("mean_clv"),
        F.count_if(F.col(CLV) < 0).alias("negative_clv_count"),
        F.count_if(F.col("predicted_value") == 1).alias("predicted_churners"),
        F.avg("pd_risk").alias("mean_pd_risk"),
        F.avg("confidence").alias("mean_confidence"),
    )
    med = exact_median(scored, CLV, ["customer_id"]).withColumnRenamed("median", "median_clv")
    out = attach_scalars(head, med)
    return out.select("customers", "total_clv", "mean_clv", "median_clv", "negative_clv_count",
                      "predicted_churners", "mean_pd_risk", "mean_confidence")


def selection_filter(df: DataFrame, selection: Mapping[str, object] | None) -> DataFrame:
    """Keep rows equal to every selected value; ``'ALL'`` (or absence) disables a filter."""
    cond = F.lit(True)
    for dim, value in (selection or {}).items():
        if value is None or value == "ALL":
            continue
        cond = cond & (F.col(dim).cast("string") == F.lit(str(value)))
    return df.where(cond)


def _kpi_aggs() -> list[Column]:
    v, cp = _v(), _v("churn_probability")
    return [
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(money_sum(v), F.lit(0.0)).alias("total_clv"),
        F.count_if(F.col("predicted_value") == 1).alias("_churners"),
        F.count_if(F.col(CLV) < 0).alias("negative_clv_count"),
        F.coalesce(F.sum(F.when(v > 0, v * cp)), F.lit(0.0)).alias("value_at_risk"),
    ]


def _kpi_ratios(df: DataFrame) -> DataFrame:
    n = F.col("customers")
    return df.withColumns({
        "mean_clv": F.col("total_clv") / F.greatest(n, F.lit(1)),
        "churn_rate": F.when(n == 0, F.lit(0.0)).otherwise(F.col("_churners") / n),
        "negative_share": F.col("negative_clv_count") / F.greatest(n, F.lit(1)),
        "var_share": F.col("value_at_risk") / F.greatest(F.col("total_clv"), F.lit(1.0)),
    })


def portfolio_kpis(scored_segments: DataFrame, selection: Mapping[str, object] | None = None) -> DataFrame:
    """KPIs of one filter selection; NULL value or churn chance counts as 0.  Value at
    risk is the survival-weighted value times the churn chance again (not a quantile)."""
    kept = selection_filter(scored_segments, selection)
    out = _kpi_ratios(kept.agg(*_kpi_aggs()))
    return out.select("customers", "total_clv", "mean_clv", "churn_rate", "negative_clv_count",
                      "negative_share", "value_at_risk", "var_share")


def segment_value_at_risk(scored_segments: DataFrame, key: str = "product_segment") -> DataFrame:
    """Per segment: size, value, churn rate and value exposed to churn."""
    out = _kpi_ratios(scored_segments.groupBy(key).agg(*_kpi_aggs()))
    return out.select(key, "customers", "total_clv", F.col("mean_clv"), "churn_rate", "value_at_risk", "var_share")


def portfolio_kpi_cube(scored_segments: DataFrame, dims: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """KPIs for every combination of filter values at once ('ALL' where a filter is off).

    Pre-aggregates to the finest combination first (a few thousand rows at most),
    then cubes that small table, so the 2^6 expansion never touches customer rows."""
    base = scored_segments.withColumn("active_member", F.col("active_member").cast("string"))
    v, cp = _v(), _v("churn_probability")
    fine = base.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(v.cast("decimal(38,2)")).alias("_total"),
        F.count_if(F.col("predicted_value") == 1).alias("_churners"),
        F.count_if(F.col(CLV) < 0).alias("_neg"),
        F.sum(F.when(v > 0, v * cp)).alias("_var"),
    )
    cube = fine.cube(*dims).agg(
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
        F.sum("_n").alias("customers"),
        F.coalesce(F.sum("_total").cast("double"), F.lit(0.0)).alias("total_clv"),
        F.sum("_churners").alias("_churners"),
        F.sum("_neg").alias("negative_clv_count"),
        F.coalesce(F.sum("_var"), F.lit(0.0)).alias("value_at_risk"),
    )
    labelled = cube.select(
        *[F.when(F.col(f"_g_{d}") == 1, F.lit("ALL")).otherwise(F.col(d)).alias(d) for d in dims],
        "customers", "total_clv", "_churners", "negative_clv_count", "value_at_risk")
    out = _kpi_ratios(labelled)
    return out.select(*dims, "customers", "total_clv", "mean_clv", "churn_rate", "negative_clv_count",
                      "value_at_risk")


def churn_outlook(scored: DataFrame) -> DataFrame:
    """Counts predicted to stay and to churn; both rows always present."""
    counts = scored.agg(F.count_if(F.col("predicted_value") == 0).alias("loyal"),
                        F.count_if(F.col("predicted_value") == 1).alias("churn"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("Predicted Loyal").alias("outlook"), F.col("loyal").alias("customers")),
        F.struct(F.lit("Predicted Churn").alias("outlook"), F.col("churn").alias("customers")),
    )).alias("s")).select("s.*")


def value_risk_quadrants(scored: DataFrame) -> DataFrame:
    """Quadrant of each customer, split at mean value and mean churn chance (on a mean is high)."""
    v, r = _v(), _v("churn_probability")
    means = scored.agg(F.avg(v).alias("_mv"), F.avg(r).alias("_mr"))
    df = attach_scalars(scored, means)
    high_v, high_r = v >= F.col("_mv"), r >= F.col("_mr")
    quadrant = (F.when(high_v & ~high_r, "Protect & Grow").when(high_v & high_r, "Intervene Now")
                 .when(~high_v & ~high_r, "Monitor").otherwise("Deprioritise"))
    return df.select("customer_id", CLV, "churn_probability", quadrant.alias("quadrant"))


TIERS = ((1, "Premium", 4000.0, None), (2, "Standard", 1000.0, 4000.0), (3, "Basic", 0.0, 1000.0),
         (4, "Negative", None, 0.0))


def _tier_order(tiers) -> Column:
    v = _v()
    tier = None
    for order, _, lo, hi in tiers:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= F.lit(lo))
        if hi is not None:
            cond = cond & (v < F.lit(hi))
        tier = F.when(cond, F.lit(order)) if tier is None else tier.when(cond, F.lit(order))
    return tier


def _positive_value() -> Column:
    return F.when(_v() > 0, _v()).otherwise(F.lit(0.0)).cast("decimal(38,2)")


def clv_tiers(scored: DataFrame, tiers=TIERS) -> DataFrame:
    """Customers and share of positive value per value tier, empty tiers kept."""
    pos = _positive_value()
    grouped = scored.groupBy(_tier_order(tiers).alias("tier_order")).agg(F.count(F.lit(1)).alias("customers"),
                                                           F.sum(pos).alias("_pos"))
    names = _literal(scored, [(o, n) for o, n, _, _ in tiers], "tier_order int, tier string")
    total = grouped.agg(F.sum("_pos").cast("double").alias("_total"))
    out = attach_scalars(names.join(grouped, "tier_order", "left"), total)
    share = F.when(F.coalesce(F.col("_total"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.coalesce(F.col("_pos").cast("double"), F.lit(0.0)) / F.col("_total"))
    return out.select("tier_order", "tier", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                      share.alias("clv_share_pct"))


def clv_by_tier_and_segment(scored_segments: DataFrame, tiers=TIERS) -> DataFrame:
    """Customers, positive value and its share per tier within each product segment, empty tiers kept.

    All tiers of a segment come from one aggregate, so a segment without a name (NULL) needs no join to keep its rows."""
    order = _tier_order(tiers)
    cells = F.array(*(F.struct(
        F.lit(o).alias("tier_order"), F.lit(name).alias("tier"), F.count(F.when(order == o, 1)).alias("customers"),
        F.coalesce(F.sum(F.when(order == o, _positive_value())).cast("double"), F.lit(0.0)).alias("positive_clv")) for o, name, _, _ in tiers))
    return (scored_segments.groupBy("product_segment").agg(cells.alias("cells"), F.sum(_positive_value()).cast("double").alias("total"))
            .select("product_segment", "total", F.inline("cells"))
            .select("product_segment", "tier_order", "tier", "customers", "positive_clv",
                    F.when(F.col("total") == 0, F.lit(0.0)).otherwise(100.0 * F.col("positive_clv") / F.col("total")).alias("clv_share_pct")))


def segment_average(scored_segments: DataFrame,
                    dims: Sequence[str] = ("age_group", "tenure_group", "credit_tier", "product_segment")) -> DataFrame:
    """Mean value by each segment dimension in one pass (rows expanded once per dimension)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                                for d in dims]))
    long = scored_segments.select(pairs.alias("p"), _v().alias("_v")).select("p.*", "_v")
    return long.groupBy("dimension", "segment").agg(F.count(F.lit(1)).alias("customers"),
                                                     F.avg("_v").alias("mean_clv"))


def segment_comparison(scored: DataFrame) -> DataFrame:
    """Mean value (0 dp) and predicted churn percent (1 dp): active vs inactive, male vs female."""
    member = F.explode(F.array(
        F.struct(F.lit("active").alias("dimension"),
                 F.when(F.col("active_member") == 1, "Active").when(F.col("active_member") == 0, "Inactive")
                 .alias("member")),
        F.struct(F.lit("gender").alias("dimension"),
                 F.when(F.col("gender") == "Male", "Male").when(F.col("gender") == "Female", "Female")
                 .alias("member"))))
    long = scored.select(member.alias("m"), _v().alias("_v"), F.col("predicted_value")).select("m.*", "_v",
                                                                                            "predicted_value")
    grouped = (long.where(F.col("member").isNotNull()).groupBy("dimension", "member")
                   .agg(F.count(F.lit(1)).alias("customers"), F.avg("_v").alias("_mean"),
                        F.avg((F.col("predicted_value") == 1).cast("double")).alias("_churn")))
    members = _literal(scored, [("active", "Active", 1), ("active", "Inactive", 2), ("gender", "Male", 3),
                                ("gender", "Female", 4)], "dimension string, member string, _o int")
    out = members.join(grouped, ["dimension", "member"], "left")
    return out.select("dimension", "member", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                      F.coalesce(round_half_even(F.col("_mean"), 0), F.lit(0.0)).alias("mean_clv"),
                      F.coalesce(round_half_even(F.lit(100.0) * F.col("_churn"), 1), F.lit(0.0)).alias("churn_pct"))


def segment_mix(scored_segments: DataFrame, key: str = "product_segment") -> DataFrame:
    """Absolute mean value per segment and its share of the sum, with customer counts."""
    grouped = scored_segments.groupBy(key).agg(F.count(F.lit(1)).alias("customers"),
                                               F.abs(F.avg(_v())).alias("abs_mean_clv"))
    totals = grouped.agg(F.sum("customers").alias("_n"), F.sum("abs_mean_clv").alias("_s"))
    out = attach_scalars(grouped, totals)
    return out.select(key, "customers", (F.col("customers") / F.col("_n")).alias("customer_share"),
                      "abs_mean_clv",
                      F.when(F.col("_s") == 0, F.lit(0.0)).otherwise(F.col("abs_mean_clv") / F.col("_s"))
                      .alias("value_share"))


def value_bridge(scored: DataFrame) -> DataFrame:
    """Six ordered mean steps from revenue to lifetime value; steps 1-5 sum to step 6."""
    n = F.greatest(F.count(F.lit(1)), F.lit(1))

    def mean(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0.0)) / n

    br, ftp, alc = _v("base_revenue"), _v("ftp_cost"), _v("allocated_cost")
    ram, net, clv = _v("risk_adjusted_margin"), _v("net_operating_margin"), _v()
    agg = scored.agg(mean(br).alias("s1"), (-mean(ftp)).alias("s2"), (-mean(alc)).alias("s3"),
                     mean(ram - net).alias("s4"), mean(clv - ram).alias("s5"), mean(clv).alias("s6"))
    steps = [(1, "Base Revenue"), (2, "FTP"), (3, "Allocated"), (4, "PD Impact"), (5, "Retention"), (6, "Final CLV")]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("step_order"), F.lit(s).alias("step"), (F.col(f"s{o}") + F.lit(0.0)).alias("amount"))
        for o, s in steps])).alias("x")).select("x.*")


def histogram(df: DataFrame, metric: str, bins: int = 8) -> DataFrame:
    """Equal-width bins from min to max (NULL counts as 0); the max lands in the last bin."""
    v = _v(metric)
    rng = df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    rng = rng.where(F.col("_n") > 0).withColumn(
        "_step", F.when((F.col("_hi") - F.col("_lo")) / bins == 0, F.lit(1.0))
                  .otherwise((F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    counts = attach_scalars(df.select(v.alias("_x")), rng).select(
        F.least(F.lit(bins - 1), F.floor((F.col("_x") - F.col("_lo")) / F.col("_step")).cast("int")).alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    frame = attach_scalars(df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")), rng)
    out = frame.join(counts, "bin", "left")
    lower = F.col("_lo") + F.col("bin") * F.col("_step")
    return out.select("bin", lower.alias("lower"), (lower + F.col("_step")).alias("upper"),
                      F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


DRIVERS = ((1, "Balance", "balance"), (2, "Products", "products_number"), (3, "Health", "health_score"),
           (4, "Credit", "credit_score"), (5, "Tenure", "tenure"))


def driver_correlations(scored: DataFrame, drivers=DRIVERS, target: str = CLV) -> DataFrame:
    """Population Pearson r of value with each driver; 0 when empty or constant."""
    y = _v(target)
    aggs = []
    for o, _, col in drivers:
        x = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs.append(F.coalesce(r, F.lit(0.0)).alias(f"r{o}"))
    agg = scored.agg(*aggs)
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("driver_order"), F.lit(name).alias("driver"),
                 F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"r{o}"))).alias("correlation"))
        for o, name, _ in drivers])).alias("x")).select("x.*")


def yearly_projection(scored: DataFrame, rate: float = 0.10, horizon: int = 5) -> DataFrame:
    """Mean discounted margin in each projection year, from the stored rounded columns."""
    m, s = _v("risk_adjusted_margin"), _v("survival_probability")
    n = F.greatest(F.count(F.lit(1)), F.lit(1))
    agg = scored.agg(*[(F.coalesce(F.sum(m * F.pow(s, F.lit(float(t))) / F.lit((1.0 + rate) ** t)), F.lit(0.0)) / n)
                       .alias(f"y{t}") for t in range(1, horizon + 1)])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(t).alias("year"), F.col(f"y{t}").alias("mean_value"))
                                           for t in range(1, horizon + 1)])).alias("x")).select("x.*")


def filter_options(scored_segments: DataFrame, dims: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """'ALL' then the sorted distinct values of each filter dimension (code-point order)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dims]))
    distinct = (scored_segments.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
                .distinct())
    # Distinct values per dimension are few; number them within each dimension.
    ranked = distinct.withColumn("position", F.row_number().over(
        Window.partitionBy("dimension").orderBy(F.col("value").asc())).cast("int"))
    alls = _literal(scored_segments, [(d, 0, "ALL") for d in dims], "dimension string, position int, value string")
    return alls.unionByName(ranked.select("dimension", "position", "value"))


def pareto_curve(scored: DataFrame, metric: str = CLV, points: int = 100) -> DataFrame:
    """Concentration curve of positive value, about ``points`` points, plus the top-20% share.

    Rows get exact global positions; each row is assigned to the emitted point that
    closes its stretch of the order, so one small aggregate gives every prefix sum."""
    pos_rows = scored.where(F.col(metric) > 0).select("customer_id", F.col(metric).alias("_v"))
    stats = pos_rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_v").cast("decimal(38,2)")).alias("t")).first()
    n = int(stats["n"])
    spark = scored.sparkSession
    schema = "point_index bigint, x_pct double, y_pct double, top_quintile_pct double"
    if n == 0:
        return spark.createDataFrame([], schema)
    total = float(stats["t"])
    stride = max(1, n // points)
    ranked = with_global_position(pos_rows, [F.col("_v").desc(), F.col("customer_id").asc()], "_i")
    # Row i belongs to the point at the next multiple of the stride (or the last row).
    i = F.col("_i")
    target = F.least(F.ceil(i / F.lit(stride)).cast("long") * F.lit(stride), F.lit(n - 1))
    grouped = ranked.groupBy(target.alias("point_index")).agg(F.sum(F.col("_v").cast("decimal(38,2)")).alias("_s"))
    # At most about 2*points rows: a running sum over this small table is cheap.
    run = Window.orderBy("point_index").rowsBetween(Window.unboundedPreceding, 0)
    curve = grouped.withColumn("_cum", F.sum("_s").over(run).cast("double")).select(
        "point_index",
        (F.lit(100.0) * (F.col("point_index") + 1) / F.lit(float(n))).alias("x_pct"),
        (F.lit(100.0) * F.col("_cum") / F.lit(total)).alias("y_pct"))
    top = curve.where(F.col("x_pct") <= 20).agg(F.max_by("y_pct", "point_index").alias("top_quintile_pct"))
    return attach_scalars(curve, top).select("point_index", "x_pct", "y_pct",
                                       F.coalesce("top_quintile_pct", F.lit(0.0)).alias("top_quintile_pct"))


def value_risk_sample(scored: DataFrame, max_rows: int = 2000) -> DataFrame:
    """At most ``max_rows`` evenly spaced customers (by id) for the value-risk scatter."""
    n = scored.count()
    spark = scored.sparkSession
    cols = ["customer_id", "churn_probability", CLV]
    ranked = with_global_position(scored.select(*cols), [F.col("customer_id").asc()], "_pos")
    if n <= max_rows:
        return ranked.select(F.col("_pos").alias("sample_index"), *cols)
    ratio = n / max_rows
    wanted = spark.range(max_rows).select(F.col("id").alias("sample_index"),
                                          F.floor(F.col("id").cast("double") * F.lit(ratio)).cast("long").alias("_pos"))
    # ``wanted`` has max_rows rows, a fixed bound, so it is safe to broadcast.
    return ranked.join(F.broadcast(wanted), "_pos").select("sample_index", *cols)


def top_risk_customers(scored_segments: DataFrame, k: int = 10, threshold: float = 0.5) -> DataFrame:
    """The ``k`` most valuable customers with churn chance at least ``threshold``."""
    top = (scored_segments.where(F.col("churn_probability") >= threshold)
           .orderBy(_v().desc(), F.col("customer_id").asc()).limit(k)
           .select("customer_id", CLV, "churn_probability", "credit_tier", "products_number", "active_member",
                   _v().alias("_v")))
    # At most k rows remain, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("_v").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", CLV, "churn_probability", "credit_tier",
                      "products_number", "active_member")


def value_risk_flags(scored: DataFrame, premium_at: float = 2000.0, risk_at: float = 0.5) -> DataFrame:
    """Value class (premium / positive / negative) and a high-churn flag per customer."""
    v = F.col(CLV)
    cls = (F.when(v.isNull(), F.lit(None)).when(v >= premium_at, "premium").when(v >= 0, "positive")
            .otherwise("negative"))
    return scored.select("customer_id", cls.cast("string").alias("value_class"),
                         F.coalesce(F.col("churn_probability") >= risk_at, F.lit(False)).alias("high_churn"))


def approx_clv_quantiles(scored: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate deciles of lifetime value from a mergeable sketch."""
    return approx_quantiles(scored, CLV, [i / 10 for i in range(1, 10)], rank_error, out="clv")
