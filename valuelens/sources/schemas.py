"""Declared schemas of the bank tables.  Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T
from pyspark.sql.types import StructType

_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(), "DOUBLE": T.DoubleType(),
          "DATE": T.DateType(), "TIMESTAMP": T.TimestampType()}

_DDL = {
    "campaign_contacts": (
        "contact_id BIGINT, client_id STRING, campaign_id BIGINT, age INT, job STRING, "
        "marital STRING, education STRING, `default` STRING, balance BIGINT, housing STRING, "
        "loan STRING, contact STRING, day INT, month STRING, duration INT, campaign INT, "
        "pdays INT, previous INT, poutcome STRING, y STRING, contacted_at TIMESTAMP, "
        "loaded_at TIMESTAMP, agent_notes STRING"
    ),
    "campaigns": (
        "campaign_id BIGINT, campaign_name STRING, product STRING, channel STRING, "
        "start_date DATE, end_date DATE, budget_eur DOUBLE"
    ),
    "churn_accounts": (
        "customer_id STRING, gender STRING, age INT, tenure INT, credit_score INT, "
        "balance DOUBLE, estimated_salary DOUBLE, products_number INT, credit_card INT, "
        "active_member INT, health_score DOUBLE, churn INT, snapshot_at TIMESTAMP"
    ),
    "churn_predictions": (
        "customer_id STRING, model_version STRING, scored_at TIMESTAMP, predicted_value INT, "
        "prediction_confidence_percentage DOUBLE, prediction_group STRING"
    ),
    "propensity_scores": (
        "client_id STRING, product STRING, propensity DOUBLE, model_version STRING, "
        "scored_at TIMESTAMP"
    ),
    "product_openings": (
        "opening_id BIGINT, client_id STRING, product STRING, opened_at TIMESTAMP, sales_channel STRING, "
        "amount_eur DOUBLE"
    ),
}


def _struct(ddl: str) -> StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.strip().rsplit(" ", 1)
        fields.append(T.StructField(name.strip("`"), _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}


def schema_of(name: str) -> StructType:
    """Declared schema of a bank table."""
    return SCHEMAS[name]
