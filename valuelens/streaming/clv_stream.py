"""Keep the scored lifetime-value table current from account and prediction streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.config import DEFAULT_CLV, ClvAssumptions
from valuelens.operators.clv import enrich_customers, score_clv
from valuelens.operators.ingest import ACCOUNTS, PREDICTIONS
from valuelens.operators.latest import HI, LO
from valuelens.session import work_folder
from valuelens.sources.schemas import schema_of
from valuelens.sources.tables import table_files
from valuelens.sources.versioned import VersionedTable
from valuelens.streaming.common import commit_once, commit_source, merge_by_key, rejects_of, start, start_quarantine, table_stream

SCORED_STREAM_COLUMNS = ("customer_id", "predicted_value", "confidence", "base_revenue", "ftp_cost",
                         "allocated_cost", "pd_risk", "survival_probability", "churn_probability",
                         "net_operating_margin", "risk_adjusted_margin", "risk_adjusted_clv")


def _row_type(spec) -> T.StructType:
    schema = schema_of(spec.table)
    return T.StructType([schema[c] for c in spec.columns if c not in spec.keys])


def _envelope(valid: DataFrame, kind: str, spec) -> DataFrame:
    """Common shape for both streams: customer, kind, time and the row of either kind."""
    row = F.struct(*[F.col(f"`{c}`") for c in spec.columns if c not in spec.keys])
    acct = row if kind == "a" else F.lit(None).cast(_row_type(ACCOUNTS))
    pred = row if kind == "p" else F.lit(None).cast(_row_type(PREDICTIONS))
    return valid.select("customer_id", F.lit(kind).alias("kind"),
                        F.unix_micros(F.col(spec.time_col)).alias("t"), acct.alias("ra"), pred.alias("rp"))


def customer_state(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per customer, the latest-row state of both sources in one streaming aggregation."""
    a = _envelope(ACCOUNTS.valid(accounts), "a", ACCOUNTS)
    p = _envelope(PREDICTIONS.valid(predictions), "p", PREDICTIONS)
    both = a.unionByName(p)
    is_a, is_p = F.col("kind") == "a", F.col("kind") == "p"
    return both.groupBy("customer_id").agg(
        F.max(F.when(is_a, F.struct(F.col("t").alias("t"), F.col("ra").alias("r")))).alias("a_hi"),
        F.min(F.when(is_a, F.struct((-F.col("t")).alias("t"), F.col("ra").alias("r")))).alias("a_lo"),
        F.max(F.when(is_p, F.struct(F.col("t").alias("t"), F.col("rp").alias("r")))).alias("p_hi"),
        F.min(F.when(is_p, F.struct((-F.col("t")).alias("t"), F.col("rp").alias("r")))).alias("p_lo"))


def _side(changed: DataFrame, prefix: str, spec) -> DataFrame:
    state = changed.select("customer_id", F.col(f"{prefix}_hi").alias(HI), F.col(f"{prefix}_lo").alias(LO)) \
        .where(F.col(HI).isNotNull())
    return spec.publish(state)


class ScoredSink:
    """foreachBatch sink: rescore changed customers and merge them into the scored table."""

    def __init__(self, spark: SparkSession, root: str, a: ClvAssumptions = DEFAULT_CLV):
        self.table = VersionedTable(spark, f"{root}/scored")
        self.a = a

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.checkpoint(eager=True)
        accounts = _side(changed, "a", ACCOUNTS)
        predictions = _side(changed, "p", PREDICTIONS)
        rescored = score_clv(enrich_customers(accounts, self.a), predictions, self.a)
        keys = changed.select("customer_id")
        commit_once(self.table, commit_source(changed, "clv_stream"), batch_id,
                    lambda: merge_by_key(self.table.read(), keys, rescored, ["customer_id"]))


def run_clv_stream(spark: SparkSession, accounts_folder: str, predictions_folder: str, root: str,
                   accounts_glob: str | None = None, predictions_glob: str | None = None,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the scoring stream and its quarantine stream; returns both queries."""
    acc = table_stream(spark, accounts_folder, "churn_accounts", accounts_glob, max_files_per_trigger)
    pred = table_stream(spark, predictions_folder, "churn_predictions", predictions_glob, max_files_per_trigger)
    state = customer_state(acc, pred)
    q = start(state, f"{root}/_checkpoints/state", ScoredSink(spark, root), "clv_scoring", available_now)
    rejects = rejects_of(ACCOUNTS.prepare(acc), ["customer_id"], "snapshot_at", ACCOUNTS.columns).withColumn(
        "source", F.lit("churn_accounts")).drop("snapshot_at").unionByName(
        rejects_of(PREDICTIONS.prepare(pred), ["customer_id"], "scored_at", PREDICTIONS.columns).withColumn(
            "source", F.lit("churn_predictions")).drop("scored_at"))
    qq = start_quarantine(rejects, f"{root}/quarantine", f"{root}/_checkpoints/quarantine", available_now)
    return q, qq


def stream_clv_scoring(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the streams over the tables until caught up; return the maintained scored table."""
    root = root or work_folder(spark, tables_dir, "streams", "clv_scoring")
    for q in run_clv_stream(spark, table_files(tables_dir, "churn_accounts"), table_files(tables_dir, "churn_predictions"), root):
        q.awaitTermination()
    return VersionedTable(spark, f"{root}/scored").read().select(*SCORED_STREAM_COLUMNS)
