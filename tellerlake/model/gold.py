"""Schemas, keys and column defaults for the gold tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, DecimalType, StructType

from tellerlake.functions.parsing import MONEY_TYPE
from tellerlake.model.rules import NEW_ALERT_STATUS
from tellerlake.model.types import (
    BIGINT,
    BOOLEAN,
    DATE,
    TEXT,
    TEXT_ARRAY,
    TIMESTAMP,
    schema_of,
)

VOLUME = DecimalType(20, 2)
SCORE = DecimalType(5, 2)
FREQUENCY = DecimalType(10, 2)


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition. ``control_total`` names the amount column used to reconcile a refresh."""

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    control_total: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return schema_of(**self.columns, loaded_at=TIMESTAMP)


DAILY_ACCOUNT_SUMMARY = GoldTable(
    name="daily_account_summary",
    columns={
        "account_id": TEXT,
        "transaction_date": DATE,
        "account_type": TEXT,
        "total_transactions": BIGINT,
        "total_amount": MONEY_TYPE,
        "avg_amount": MONEY_TYPE,
        "max_amount": MONEY_TYPE,
        "suspicious_count": BIGINT,
        "high_value_count": BIGINT,
        "distinct_counterparties": BIGINT,
    },
    key=("account_id", "transaction_date"),
    control_total="total_amount",
)

CUSTOMER_RISK_PROFILE = GoldTable(
    name="customer_risk_profile",
    columns={
        "customer_id": TEXT,
        "full_name": TEXT,
        "risk_score": BIGINT,
        "total_txn_count": BIGINT,
        "total_volume": VOLUME,
        "avg_txn_amount": MONEY_TYPE,
        "suspicious_txn_count": BIGINT,
        "high_risk_txn_ratio": SCORE,
        "distinct_counterparties": BIGINT,
        "max_single_txn": MONEY_TYPE,
        "last_transaction_date": DATE,
        "risk_category": TEXT,
    },
    key=("customer_id",),
    control_total="total_volume",
)

MONTHLY_CUSTOMER_METRICS = GoldTable(
    name="monthly_customer_metrics",
    columns={
        "customer_id": TEXT,
        "year_month": TEXT,
        "total_transactions": BIGINT,
        "total_volume": VOLUME,
        "avg_transaction_amount": MONEY_TYPE,
        "max_transaction_amount": MONEY_TYPE,
        "distinct_counterparties": BIGINT,
        "suspicious_transactions": BIGINT,
        "high_value_transactions": BIGINT,
        "txn_frequency": FREQUENCY,
        "risk_score_avg": SCORE,
    },
    key=("customer_id", "year_month"),
    control_total="total_volume",
)

HIGH_RISK_ENTITIES = GoldTable(
    name="high_risk_entities",
    columns={
        "entity_id": TEXT,
        "entity_type": TEXT,
        "entity_name": TEXT,
        "risk_category": TEXT,
        "total_volume_30d": VOLUME,
        "suspicious_txn_count": BIGINT,
        "high_value_txn_count": BIGINT,
        "distinct_counterparties": BIGINT,
        "first_flagged_date": DATE,
        "last_flagged_date": DATE,
        "is_active": BOOLEAN,
        "notes": TEXT,
    },
    key=("entity_id", "entity_type"),
    control_total="total_volume_30d",
    defaults={"is_active": True, "notes": None},
)

TRANSACTION_MONITORING = GoldTable(
    name="transaction_monitoring",
    columns={
        "transaction_id": TEXT,
        "transaction_date": DATE,
        "account_from": TEXT,
        "account_to": TEXT,
        "customer_from": TEXT,
        "customer_to": TEXT,
        "amount": MONEY_TYPE,
        "transaction_type": TEXT,
        "is_suspicious": BOOLEAN,
        "risk_score": BIGINT,
        "rule_triggered": TEXT_ARRAY,
        "alert_generated": BOOLEAN,
    },
    key=("transaction_id",),
    control_total="amount",
    defaults={"alert_generated": False},
)

TRANSACTION_ALERTS = GoldTable(
    name="transaction_alerts",
    columns={
        "alert_id": TEXT,
        "transaction_id": TEXT,
        "customer_id": TEXT,
        "account_id": TEXT,
        "alert_type": TEXT,
        "severity": TEXT,
        "alert_date": DATE,
        "description": TEXT,
        "status": TEXT,
    },
    key=("alert_id",),
    defaults={"status": NEW_ALERT_STATUS},
)

GOLD_TABLES = (
    DAILY_ACCOUNT_SUMMARY,
    CUSTOMER_RISK_PROFILE,
    MONTHLY_CUSTOMER_METRICS,
    HIGH_RISK_ENTITIES,
    TRANSACTION_MONITORING,
    TRANSACTION_ALERTS,
)
