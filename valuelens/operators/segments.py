"""Churn-model features and customer segment bands.

The segment edges and labels are parameters; the defaults below are this library's
choice (the four segment names come from the churn-model documentation, which does
not give their bands).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.bands import Band, band_label

# Default bands, lower edge inclusive, upper edge exclusive.
AGE_GROUPS = (Band("18-29", 18, 30, "left"), Band("30-44", 30, 45, "left"),
              Band("45-59", 45, 60, "left"), Band("60+", 60, None, "left"))
TENURE_GROUPS = (Band("0-2", 0, 3, "left"), Band("3-5", 3, 6, "left"), Band("6+", 6, None, "left"))
CREDIT_TIERS = (Band("Poor", None, 580, "left"), Band("Fair", 580, 670, "left"),
                Band("Good", 670, 740, "left"), Band("Very Good", 740, 800, "left"),
                Band("Excellent", 800, None, "left"))
PRODUCT_SEGMENTS = (Band("Single", 1, 2, "left"), Band("Dual", 2, 3, "left"), Band("Multi", 3, 5, "left"))

SEGMENT_COLUMNS = ("age_group", "tenure_group", "credit_tier", "product_segment")


def segment_columns(age_groups=AGE_GROUPS, tenure_groups=TENURE_GROUPS, credit_tiers=CREDIT_TIERS,
                    product_segments=PRODUCT_SEGMENTS) -> dict:
    return {
        "age_group": band_label(F.col("age"), age_groups),
        "tenure_group": band_label(F.col("tenure"), tenure_groups),
        "credit_tier": band_label(F.col("credit_score"), credit_tiers),
        "product_segment": band_label(F.col("products_number"), product_segments),
    }


def customer_segments(accounts: DataFrame, **bands) -> DataFrame:
    """customer_id with age group, tenure group, credit tier and product segment."""
    cols = segment_columns(**bands)
    return accounts.select("customer_id", *[c.alias(n) for n, c in cols.items()])


def with_segments(df: DataFrame, **bands) -> DataFrame:
    """Add the four segment columns to rows that carry age, tenure, score and products."""
    return df.withColumns(segment_columns(**bands))


def churn_features(accounts: DataFrame, zero_threshold: float = 0.0) -> DataFrame:
    """Squares, age-tenure interaction, balance-to-salary ratio and an empty-balance flag."""
    bal, sal = F.col("balance"), F.col("estimated_salary")
    return accounts.select(
        "customer_id",
        (F.col("age") * F.col("age")).cast("int").alias("age_sq"),
        (F.col("tenure") * F.col("tenure")).cast("int").alias("tenure_sq"),
        (F.col("age") * F.col("tenure")).cast("int").alias("age_tenure_interaction"),
        F.when(sal == 0, F.lit(None).cast("double")).otherwise(F.try_divide(bal, sal)).alias("balance_salary_ratio"),
        F.when(bal.isNull(), F.lit(None).cast("int"))
         .when(bal <= F.lit(zero_threshold), F.lit(1)).otherwise(F.lit(0)).alias("has_zero_balance"),
    )
