"""Data contracts for the published models, and checks that count their violations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.types import DateType, DecimalType, StructType

from adtally.models.graph import REPORT, ModelLookup
from adtally.operators.stacking import union_with_label
from adtally.sources.feeds import AD_PLATFORMS, CHARGE, INSTALL, PURCHASE, REFUND, TRIAL

_CAMPAIGN_IDS = ("campaign_id", "first_touch_campaign_id")
_DIRTY_ID_PATTERN = r"(?U)^\s|(\s|\.0)\z"
_ALLOWED_PLATFORM_VALUES = {"platform": AD_PLATFORMS}


@dataclass(frozen=True)
class ModelContract:
    """Contract for a model: it must have exactly these ``columns`` (DDL) and clean campaign ids.

    Date, decimal and ``key`` columns must be non-null, and columns in ``allowed`` must contain only
    the listed values.
    """

    columns: str
    key: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def violations(self, df: DataFrame) -> DataFrame:
        """Count violations per ``column_name`` and ``rule`` in a single pass.

        A column that is missing or has the wrong type is counted only under the 'schema' rule.
        """
        expected_schema = StructType.fromDDL(self.columns)
        expected_dtypes = {
            (column.name, column.dataType.simpleString()) for column in expected_schema
        }
        drifted = {name for name, _ in expected_dtypes.symmetric_difference(df.dtypes)}
        counts = [_violation_struct(None, "schema", lit(len(drifted)))]
        for (name, rule), condition in self._rules(expected_schema).items():
            counts.append(
                _violation_struct(
                    name, rule, lit(0) if name in drifted else count_if(condition)
                )
            )
        return df.agg(array(*counts).alias("counts")).select(inline("counts"))

    def _rules(self, expected_schema: StructType) -> dict[tuple[str, str], Column]:
        violation_conditions = {}
        for column in expected_schema:
            name, value = column.name, col(column.name)
            if name in self.key or isinstance(column.dataType, DateType | DecimalType):
                violation_conditions[name, "not_null"] = value.isNull()
            if name in self.allowed:
                violation_conditions[name, "allowed_values"] = ~value.isin(
                    *self.allowed[name]
                )
            if name in _CAMPAIGN_IDS:
                violation_conditions[name, "clean_id"] = value.rlike(_DIRTY_ID_PATTERN)
        return violation_conditions


def _violation_struct(
    column_name: str | None, rule: str, violation_count: Column
) -> Column:
    return struct(
        lit(column_name).cast("string").alias("column_name"),
        lit(rule).alias("rule"),
        violation_count.cast("long").alias("violations"),
    )


_MONEY = "decimal(24,9)"
_CAMPAIGN = "campaign_id string, campaign_name string"
_ACCOUNT_DAY = f"spend_date date, account_id string, {_CAMPAIGN}"
_LABELS = "channel string, platform string"
_FUNNEL = "installs bigint, trials bigint, purchases bigint"
_REVENUE = f"gross_revenue {_MONEY}, refund_amount {_MONEY}, net_revenue {_MONEY}"

MODEL_CONTRACTS = {
    "meta_spend_clean": ModelContract(
        f"{_ACCOUNT_DAY}, spend_usd {_MONEY}, exported_at timestamp, data_source string",
        key=("campaign_id",),
    ),
    "google_spend_clean": ModelContract(
        f"{_ACCOUNT_DAY}, spend_usd {_MONEY}, data_source string", key=("campaign_id",)
    ),
    "tiktok_spend_clean": ModelContract(
        f"stat_hour_utc timestamp, stat_hour_local timestamp_ntz, account_id string, {_CAMPAIGN},"
        f" currency string, spend_native {_MONEY}, data_source string",
        key=("stat_hour_utc", "campaign_id"),
    ),
    "tiktok_spend_daily": ModelContract(
        f"{_ACCOUNT_DAY}, currency string, spend_native {_MONEY}, data_source string",
        key=("account_id", "campaign_id", "currency"),
    ),
    "forex_rates_clean": ModelContract(
        "rate_date date, currency string, usd_rate decimal(13,9), data_source string",
        key=("currency",),
    ),
    "platform_totals_clean": ModelContract(
        f"spend_date date, platform string, account_id string, spend_usd {_MONEY},"
        " data_source string",
        key=("platform", "account_id"),
        allowed=_ALLOWED_PLATFORM_VALUES,
    ),
    "events_clean": ModelContract(
        "event_id string, user_id string, event_type string, platform string,"
        " event_at_utc timestamp, event_at_local timestamp_ntz, received_at_utc timestamp,"
        " campaign_id string, country string, data_source string",
        key=("event_id",),
        allowed={"event_type": (INSTALL, TRIAL, PURCHASE)},
    ),
    "billing_clean": ModelContract(
        f"transaction_id string, user_id string, type string, amount_usd {_MONEY},"
        " created_at_utc timestamp, created_at_local timestamp_ntz,"
        " original_transaction_id string, data_source string",
        key=("transaction_id",),
        allowed={"type": (CHARGE, REFUND)},
    ),
    "tiktok_spend_usd": ModelContract(
        f"{_ACCOUNT_DAY}, spend_usd {_MONEY}, data_source string"
    ),
    "spend_daily": ModelContract(
        f"spend_date date, {_LABELS}, {_CAMPAIGN}, spend_usd {_MONEY}, data_source string",
        allowed=_ALLOWED_PLATFORM_VALUES,
    ),
    "campaign_channel_map": ModelContract(
        f"{_CAMPAIGN}, {_LABELS}",
        key=("campaign_id",),
        allowed=_ALLOWED_PLATFORM_VALUES,
    ),
    "first_touch": ModelContract(
        "user_id string, first_touch_campaign_id string, first_touch_platform string,"
        " first_install_at_utc timestamp, first_install_at_local timestamp_ntz, data_source string",
        key=("user_id",),
    ),
    "events_daily": ModelContract(f"event_date date, campaign_id string, {_FUNNEL}"),
    "revenue_daily": ModelContract(
        f"transaction_date date, campaign_id string, {_REVENUE}"
    ),
    "spend_reconciliation": ModelContract(
        f"spend_date date, platform string, spend_ours {_MONEY}, spend_truth {_MONEY},"
        f" diff {_MONEY}, diff_pct double",
        allowed=_ALLOWED_PLATFORM_VALUES,
    ),
    REPORT: ModelContract(
        f"date date, {_LABELS}, {_CAMPAIGN}, spend_usd {_MONEY}, {_FUNNEL}, {_REVENUE},"
        " cac double, roas double",
        allowed=_ALLOWED_PLATFORM_VALUES,
    ),
}


def count_model_violations(
    models: ModelLookup, contracts: Mapping[str, ModelContract] = MODEL_CONTRACTS
) -> DataFrame:
    """Count violations per ``model``, ``column_name`` and ``rule``, including zero counts."""
    violations_by_model = {
        name: contract.violations(models[name]) for name, contract in contracts.items()
    }
    return union_with_label("model", violations_by_model)
