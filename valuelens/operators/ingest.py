"""Validation and current-snapshot rules for the raw bank tables.

Each raw table is described by a :class:`SnapshotSpec`: its key, its time column,
how text is normalised, and which checks make a row invalid.  The same spec drives
the batch ingest, later loads merged into the kept state, and the streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.text import clean_category
from valuelens.operators.latest import latest_state, merge_states, resolve_latest, tied_keys

# Category domains of the marketing contact data (after trimming and lower-casing).
JOBS = ("admin.", "unknown", "unemployed", "management", "housemaid", "entrepreneur",
        "student", "blue-collar", "self-employed", "retired", "technician", "services")
CONTACT_DOMAINS: dict[str, tuple[str, ...]] = {
    "job": JOBS,
    "marital": ("married", "divorced", "single"),
    "education": ("unknown", "secondary", "primary", "tertiary"),
    "default": ("yes", "no"),
    "housing": ("yes", "no"),
    "loan": ("yes", "no"),
    "contact": ("unknown", "telephone", "cellular"),
    "month": ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"),
    "poutcome": ("unknown", "other", "failure", "success"),
    "y": ("yes", "no"),
}

Check = tuple[str, Callable[[], Column]]


@dataclass(frozen=True)
class SnapshotSpec:
    """How one raw table becomes its current, one-row-per-key table."""
    table: str
    keys: tuple[str, ...]
    time_col: str
    columns: tuple[str, ...]
    normalize: Callable[[DataFrame], DataFrame]
    checks: tuple[Check, ...]
    tie_reason: str

    def prepare(self, raw: DataFrame) -> DataFrame:
        """Normalised rows with ``_reasons``: the failed checks (empty when valid)."""
        df = self.normalize(raw.select(*[F.col(f"`{c}`") for c in self.columns]))
        failed = [F.when(cond(), F.lit(name)) for name, cond in self.checks]
        reasons = F.filter(F.array(*failed), lambda x: x.isNotNull()) if failed else F.array().cast("array<string>")
        return df.withColumn("_reasons", reasons)

    def valid(self, raw: DataFrame) -> DataFrame:
        return self.prepare(raw).where(F.size("_reasons") == 0).drop("_reasons")

    def state(self, raw: DataFrame) -> DataFrame:
        """Mergeable latest-row state of the valid rows of one load."""
        value_cols = [c for c in self.columns if c not in self.keys]
        return latest_state(self.valid(raw), self.keys, self.time_col, value_cols)

    def merge(self, *states: DataFrame) -> DataFrame:
        return merge_states(self.keys, *states)

    def publish(self, state: DataFrame) -> DataFrame:
        """Current table: keys with a unique latest valid row, columns in table order."""
        return resolve_latest(state, self.keys).select(*[F.col(f"`{c}`") for c in self.columns])

    def current(self, raw: DataFrame) -> DataFrame:
        return self.publish(self.state(raw))

    def quarantine(self, raw: DataFrame, state: DataFrame) -> DataFrame:
        """Rejected rows with a reason: invalid rows, and keys tied at their latest time."""
        prepared = self.prepare(raw)
        invalid = (prepared.where(F.size("_reasons") > 0)
                   .select(*[F.col(k) for k in self.keys],
                           F.col(self.time_col),
                           F.array_join("_reasons", "; ").alias("reason"),
                           F.to_json(F.struct(*[F.col(f"`{c}`") for c in self.columns])).alias("row")))
        ties = (tied_keys(state, self.keys, self.time_col)
                .select(*self.keys, self.time_col, F.lit(self.tie_reason).alias("reason"),
                        F.lit(None).cast("string").alias("row")))
        return invalid.unionByName(ties)


def _outside(col: str, low: int, high: int) -> Callable[[], Column]:
    return lambda: F.coalesce(~F.col(col).between(low, high), F.lit(False))


def _not_flag(col: str) -> Callable[[], Column]:
    return lambda: F.coalesce(~F.col(col).isin(0, 1), F.lit(False))


def _normalize_accounts(df: DataFrame) -> DataFrame:
    g = F.lower(F.trim(F.col("gender")))
    gender = F.when(g == "male", F.lit("Male")).when(g == "female", F.lit("Female")).otherwise(F.lit(None))
    return df.withColumn("gender", gender.cast("string"))


ACCOUNTS = SnapshotSpec(
    table="churn_accounts",
    keys=("customer_id",),
    time_col="snapshot_at",
    columns=("customer_id", "gender", "age", "tenure", "credit_score", "balance", "estimated_salary",
             "products_number", "credit_card", "active_member", "health_score", "churn", "snapshot_at"),
    normalize=_normalize_accounts,
    checks=(
        ("credit_score outside 350..850", _outside("credit_score", 350, 850)),
        ("products_number outside 1..4", _outside("products_number", 1, 4)),
        ("credit_card not 0 or 1", _not_flag("credit_card")),
        ("active_member not 0 or 1", _not_flag("active_member")),
        ("churn not 0 or 1", _not_flag("churn")),
    ),
    tie_reason="different valid snapshots share the latest snapshot_at",
)

PREDICTIONS = SnapshotSpec(
    table="churn_predictions",
    keys=("customer_id",),
    time_col="scored_at",
    columns=("customer_id", "model_version", "scored_at", "predicted_value",
             "prediction_confidence_percentage", "prediction_group"),
    normalize=lambda df: df,
    checks=(
        ("predicted_value not 0 or 1",
         lambda: F.coalesce(~F.col("predicted_value").isin(0, 1), F.lit(True))),
        ("confidence outside [0, 1]",
         lambda: F.coalesce(~F.col("prediction_confidence_percentage").between(0.0, 1.0), F.lit(True))),
    ),
    tie_reason="different usable predictions share the latest scored_at",
)


def _normalize_contacts(df: DataFrame) -> DataFrame:
    return df.withColumns({c: clean_category(F.col(f"`{c}`")) for c in CONTACT_DOMAINS})


def _domain_check(col: str, domain: Sequence[str]) -> Check:
    return (f"{col} outside its domain",
            lambda: F.coalesce(~F.col(f"`{col}`").isin(*domain), F.lit(False)))


CONTACTS = SnapshotSpec(
    table="campaign_contacts",
    keys=("contact_id",),
    time_col="loaded_at",
    columns=("contact_id", "client_id", "campaign_id", "age", "job", "marital", "education", "default",
             "balance", "housing", "loan", "contact", "day", "month", "duration", "campaign", "pdays",
             "previous", "poutcome", "y", "contacted_at", "loaded_at", "agent_notes"),
    normalize=_normalize_contacts,
    checks=tuple(_domain_check(c, d) for c, d in CONTACT_DOMAINS.items()),
    tie_reason="different valid deliveries share the latest loaded_at",
)


def current_accounts(raw: DataFrame) -> DataFrame:
    """One row per customer: the latest valid snapshot, gender normalised."""
    return ACCOUNTS.current(raw)


def latest_predictions(raw: DataFrame) -> DataFrame:
    """One row per customer: the latest usable churn prediction."""
    return PREDICTIONS.current(raw)


def clean_contacts(raw: DataFrame) -> DataFrame:
    """One row per contact: the latest valid delivery, category text normalised."""
    return CONTACTS.current(raw)
