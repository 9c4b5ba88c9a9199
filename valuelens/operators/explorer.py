"""Search-and-sort views over customer rows: the explorer and the target-list search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from valuelens.functions.text import contains_text
from valuelens.operators.common import attach_scalars

EXPLORER_COLUMNS = ("customer_id", "risk_adjusted_clv", "churn_probability", "balance", "credit_tier", "tenure",
                    "products_number", "active_member")


def _sort_key(df: DataFrame, col: str, collation: str | None) -> Column:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType) and collation:
        c = F.collate(c, collation)
    return c


def customer_explorer(df: DataFrame, search: str = "", sort_col: str | None = None, descending: bool = False,
                      limit: int = 100) -> DataFrame:
    """First ``limit`` matches of an id search, sorted by one column, with the match count.

    Text sorts by Unicode root collation, numbers numerically, NULLs last, then id."""
    matches = df.where(contains_text(F.col("customer_id"), search)).select(*EXPLORER_COLUMNS)
    order = []
    if sort_col:
        key = _sort_key(matches, sort_col, "UNICODE")
        order.append(key.desc_nulls_last() if descending else key.asc_nulls_last())
    order.append(F.col("customer_id").asc())
    total = matches.agg(F.count(F.lit(1)).alias("total_matches"))
    top = matches.orderBy(*order).limit(limit)
    # At most ``limit`` rows: numbering them in one partition is cheap.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return attach_scalars(numbered, total).select("position", *EXPLORER_COLUMNS, "total_matches")


def search_target_list(targets: DataFrame, search: str = "", sort_col: str = "opportunity_rank",
                       descending: bool = False) -> DataFrame:
    """Search a (bounded) target list by client id or job and sort by one column.

    Text sorts by code point, numbers numerically, NULLs last, ties by rank."""
    if search:
        cond = contains_text(F.col("client_id"), search) | contains_text(F.col("job"), search)
    else:
        cond = F.lit(True)
    total = targets.agg(F.count(F.lit(1)).alias("total"))
    matches = targets.where(cond)
    shown = matches.agg(F.count(F.lit(1)).alias("shown"))
    key = F.col(sort_col)
    order = [key.desc_nulls_last() if descending else key.asc_nulls_last(), F.col("opportunity_rank").asc()]
    # The target list is bounded (its own top-k), so a single-partition numbering is fine.
    numbered = matches.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    out = attach_scalars(attach_scalars(numbered, shown), total)
    return out.select("position", "opportunity_rank", "client_id", "job", "next_best_offer", "opportunity_value",
                      "shown", "total")
