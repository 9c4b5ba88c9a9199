"""Data profiling of the cleaned contact table, and campaign-level counts.

Per-column figures are computed in one pass by expanding each row into
(column, value) pairs, so the number of jobs does not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from valuelens.functions.bands import band_label, band_order, right_closed_bands
from valuelens.functions.numeric import round_half_even
from valuelens.operators.common import attach_scalars
from valuelens.operators.ordering import with_global_position
from valuelens.operators.quantiles import exact_quantiles

PRODUCT_SOURCES = (("term_deposit", "y"), ("housing_loan", "housing"), ("personal_loan", "loan"))
SUMMARY_COLUMNS = ("age", "balance", "duration", "campaign", "pdays", "previous")
SEGMENT_DIMENSIONS = ("job", "education", "marital", "housing", "loan", "poutcome")
UPTAKE_AGE_EDGES = (0, 30, 40, 50, 60, 120)


def _q(c: str):
    return F.col(f"`{c}`")


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.IntegralType, T.FractionalType))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, kind ('num' or 'cat') and exact distinct non-NULL count."""
    fields = df.schema.fields
    pairs = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), _q(f.name).cast("string").alias("v"))
                                for i, f in enumerate(fields)]))
    distinct = df.select(pairs.alias("p")).select("p.*").where(F.col("v").isNotNull()).distinct()
    counts = distinct.groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values"))
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, "num" if _is_numeric(f.dataType) else "cat") for i, f in enumerate(fields)],
        "column_name string, position int, kind string")
    rows = df.agg(F.count(F.lit(1)).alias("table_rows"))
    out = attach_scalars(meta.join(counts, "position", "left"), rows)
    return out.select("column_name", "position", "kind",
                      F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                      "table_rows", F.lit(len(fields)).alias("table_columns"))


def missing_counts(df: DataFrame) -> DataFrame:
    """NULLs (and NaN in floating columns) per column, only columns that have any."""
    aggs = []
    for f in df.schema.fields:
        miss = _q(f.name).isNull()
        if isinstance(f.dataType, T.FractionalType):
            miss = miss | F.isnan(_q(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    counts = df.agg(*aggs)
    long = counts.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                                      _q(f.name).alias("missing")) for f in df.schema.fields]))
                         .alias("x")).select("x.*")
    return long.where(F.col("missing") > 0)


def sentinel_counts(df: DataFrame, token: str = "unknown") -> DataFrame:
    """Occurrences and share of a placeholder value per text column, only where present."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(_q(c) == token).alias(c) for c in text])
    long = agg.select("_n", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).alias("occurrences"))
                                                for c in text])).alias("x")).select("_n", "x.*")
    return long.where(F.col("occurrences") > 0).select(
        "column_name", "occurrences", (F.col("occurrences") / F.col("_n")).alias("share"))


def product_rates(df: DataFrame, sources: Sequence[tuple[str, str]] = PRODUCT_SOURCES) -> DataFrame:
    """Share of all rows holding or taking each product ('yes'); NULL counts as no."""
    agg = df.agg(*[F.avg(_q(col).eqNullSafe("yes").cast("double")).alias(p) for p, col in sources])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(p).alias("product"), F.lit(col).alias("column"),
                                                   F.col(p).alias("rate")) for p, col in sources])).alias("x")
                      ).select("x.*")


def numeric_summary(df: DataFrame, cols: Sequence[str] = SUMMARY_COLUMNS, key: str = "contact_id") -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max, 1 dp."""
    long = df.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                       _q(c).cast("double").alias("v")) for c in cols])).alias("x")
                     ).select(key, "x.*")
    stats = long.groupBy("column_name").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                            F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                            F.max("v").alias("max"))
    qs = exact_quantiles(long, "v", [key, "column_name"], [0.25, 0.5, 0.75], group="column_name")
    wide = qs.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("v"))
    wide = wide.select("column_name", F.col("`0.25`").alias("p25"), F.col("`0.5`").alias("p50"),
                       F.col("`0.75`").alias("p75"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _o int")
    out = names.join(stats, "column_name", "left").join(wide, "column_name", "left")
    def r(c: str):
        return round_half_even(F.col(c), 1).alias(c)

    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      r("mean"), r("std"), r("min"), r("p25"), r("p50"), r("p75"), r("max"))


def uptake_by_segment(df: DataFrame, dims: Sequence[str] = SEGMENT_DIMENSIONS, target: str = "y") -> DataFrame:
    """Uptake rate and size per value of each dimension, best first within the dimension."""
    yes = _q(target).eqNullSafe("yes").cast("double")
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), _q(d).cast("string").alias("value"))
                                for d in dims]))
    long = df.select(pairs.alias("p"), yes.alias("_y")).select("p.*", "_y").where(F.col("value").isNotNull())
    grouped = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("size"), F.avg("_y").alias("rate"))
    # Values per dimension are a small domain, so a window per dimension is cheap.
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("rate").desc(), F.col("value").asc()))
    return grouped.select("dimension", "value", "size", "rate", rank.cast("int").alias("rank_in_dimension"))


def uptake_by_age_band(df: DataFrame, edges: Sequence[float] = UPTAKE_AGE_EDGES, target: str = "y") -> DataFrame:
    """Uptake rate and size per right-closed age band; observed bands only."""
    bands = right_closed_bands(list(edges))
    yes = _q(target).eqNullSafe("yes").cast("double")
    banded = df.select(band_order(F.col("age"), bands).alias("band_order"), band_label(F.col("age"), bands)
                       .alias("band"), yes.alias("_y")).where(F.col("band_order").isNotNull())
    return banded.groupBy("band_order", "band").agg(F.count(F.lit(1)).alias("size"), F.avg("_y").alias("rate"))


def co_holding(df: DataFrame, row: str = "housing", col: str = "loan") -> DataFrame:
    """Cross-tab of two holdings as percent of rows where both are known; absent cells are 0."""
    known = df.where(_q(row).isNotNull() & _q(col).isNotNull())
    # Pivot over the observed values of ``col`` (a validated yes/no column): one
    # output column per value, absent cells NULL, then back to long form.
    wide = known.groupBy(row).pivot(col).count()
    values = [c for c in wide.columns if c != row]
    total = known.agg(F.count(F.lit(1)).alias("_m"))
    if not values:
        return known.select(row, F.col(col), F.lit(0.0).alias("pct")).limit(0)
    long = wide.select(row, F.explode(F.array(*[F.struct(F.lit(v).alias(col), F.coalesce(_q(v), F.lit(0)).alias("_c"))
                                                for v in values])).alias("x")).select(row, "x.*")
    out = attach_scalars(long, total)
    return out.select(row, col, round_half_even(F.lit(100.0) * F.col("_c") / F.col("_m"), 1).alias("pct"))


def conditional_uptake(df: DataFrame, given: str = "housing", target: str = "y") -> DataFrame:
    """Uptake among holders ('yes') and non-holders ('no') of ``given``."""
    yes = _q(target).eqNullSafe("yes").cast("double")
    agg = df.agg(F.count_if(_q(given) == "yes").alias("n_yes"), F.avg(F.when(_q(given) == "yes", yes)).alias("r_yes"),
                 F.count_if(_q(given) == "no").alias("n_no"), F.avg(F.when(_q(given) == "no", yes)).alias("r_no"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("yes").alias(given), F.col("n_yes").alias("rows"), F.col("r_yes").alias("rate")),
        F.struct(F.lit("no").alias(given), F.col("n_no").alias("rows"), F.col("r_no").alias("rate")))).alias("x")
    ).select("x.*")


def campaign_counts(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign id: contacts, subscriptions and contacts outside the campaign's dates.

    Contacts are first counted per (campaign, UTC day), a partial aggregate that
    combines map-side however hot a campaign is, so the join with the campaign
    dimension sees at most campaigns x days rows; Spark picks the join strategy
    from the measured sizes."""
    dims = campaigns.select("campaign_id", "start_date", "end_date")
    # UTC calendar day, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("contacted_at")) / F.lit(86_400_000_000)).cast("int"))
    daily = (contacts.select("campaign_id", day.alias("_day"), "y")
             .groupBy("campaign_id", "_day")
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("y") == "yes").alias("_yes")))
    outside = (F.col("_day") < F.col("start_date")) | (F.col("end_date").isNotNull() & (F.col("_day") > F.col("end_date")))
    joined = daily.join(dims, "campaign_id", "inner")
    return joined.groupBy("campaign_id").agg(
        F.sum("_n").alias("contacts"), F.sum("_yes").alias("subscribed"),
        F.sum(F.when(F.coalesce(outside, F.lit(False)), F.col("_n")).otherwise(F.lit(0))).alias("outside_window"))


def campaign_uptake(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every campaign with its contacts, subscriptions, uptake and out-of-window contacts."""
    counts = campaign_counts(contacts, campaigns)
    return campaign_uptake_from_counts(campaigns, counts)


def campaign_uptake_from_counts(campaigns: DataFrame, counts: DataFrame) -> DataFrame:
    out = campaigns.join(counts, "campaign_id", "left")
    n = F.coalesce(F.col("contacts"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("subscribed"), F.lit(0)).cast("long")
    return out.select("campaign_id", "campaign_name", "product", "channel", n.alias("contacts"), s.alias("subscribed"),
                      F.when(n == 0, F.lit(None).cast("double")).otherwise(s / n).alias("uptake_rate"),
                      F.coalesce(F.col("outside_window"), F.lit(0)).cast("long").alias("outside_window"))


def campaign_channel_uptake(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaigns, contacts and uptake per channel and promoted product, whatever their case and outer blanks.

    Contacts are counted per campaign first, so the join has one row per campaign."""
    counts = contacts.groupBy("campaign_id").agg(F.count("*").alias("contacts"), F.count(F.when(F.col("y") == "yes", 1)).alias("subscribed"))
    total = campaigns.select("campaign_id", "channel", "product").join(counts, "campaign_id", "left").groupBy(
        F.lower(F.trim("channel")).alias("channel"), F.lower(F.trim("product")).alias("product")).agg(
        F.count("*").alias("campaigns"), F.coalesce(F.sum("contacts"), F.lit(0)).alias("contacts"),
        F.coalesce(F.sum("subscribed"), F.lit(0)).alias("subscribed"))
    return total.withColumn("uptake_rate", F.when(F.col("contacts") > 0, F.col("subscribed") / F.col("contacts")))


def approx_distinct_clients_by_campaign(contacts: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct clients per campaign from a HyperLogLog++ sketch (relative error ``rsd``).

    Campaigns whose estimate is at most ``exact_below`` are counted exactly instead,
    which makes small counts exact without giving up the sketch for large ones."""
    est = contacts.groupBy("campaign_id").agg(F.approx_count_distinct("client_id", rsd).alias("_est"))
    small = est.where(F.col("_est") <= exact_below).select("campaign_id")
    exact = (contacts.select("campaign_id", "client_id").join(small, "campaign_id", "left_semi").distinct()
             .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, "campaign_id", "left")
    return out.select("campaign_id", F.coalesce("_exact", "_est").cast("long").alias("clients"))


def assign_row_ids(contacts: DataFrame, prefix: str = "C", start: int = 100000) -> DataFrame:
    """Gap-free sequential ids in contact order (contacted_at, then contact_id)."""
    ranked = with_global_position(contacts.select("contact_id", "contacted_at"),
                                  [F.col("contacted_at").asc(), F.col("contact_id").asc()], "_pos")
    return ranked.select("contact_id",
                         F.concat(F.lit(prefix), (F.col("_pos") + F.lit(start)).cast("string")).alias("row_id"))
