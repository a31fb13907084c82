"""Data contracts for each feed version, validated against landed files before they are loaded."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnull,
    lit,
    map_keys,
    struct,
    transform,
    when,
    zip_with,
)

from adtally.functions.columns import constant
from adtally.functions.spelling import has_type_mismatch
from adtally.operators.stacking import union_by_name
from adtally.sources import feeds
from adtally.sources.feeds import Feed
from adtally.sources.landing import extract_feed_name, is_in_version_folder
from adtally.sources.records import declared_structs, split_feed_lines
from adtally.storage.scratch import Scratch

_COLUMN_RULES_TYPE = (
    "map<string,struct<type:string,required:boolean,allowed:array<string>>>"
)


@dataclass(frozen=True)
class FeedContract:
    """Contract for a feed version: columns and types must match its schema, key columns must be
    non-null, and columns in ``allowed`` must contain only the listed values."""

    feed: Feed
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def terms(self) -> dict[str, dict]:
        """Return the validation rules for each column."""
        return {
            name: {
                "type": data_type.simpleString(),
                "required": name in self.feed.key,
                "allowed": self.allowed.get(name),
            }
            for name, data_type in self.feed.leaves.items()
        }


FEED_CONTRACTS = (
    FeedContract(
        feeds.EVENTS, {"event_type": (feeds.INSTALL, feeds.TRIAL, feeds.PURCHASE)}
    ),
    FeedContract(feeds.BILLING, {"type": (feeds.CHARGE, feeds.REFUND)}),
    FeedContract(feeds.META),
    FeedContract(feeds.GOOGLE),
    FeedContract(feeds.TIKTOK),
    FeedContract(feeds.FOREX),
    FeedContract(feeds.TOTALS, {"platform": feeds.AD_PLATFORMS}),
)


def find_contract_violations(
    lines: DataFrame,
    scratch: Scratch,
    contracts: Sequence[FeedContract] = FEED_CONTRACTS,
) -> DataFrame:
    """Count the records that violate each rule, per file and column.

    A file whose feed version has no contract is reported once and is not parsed.
    """
    versions = [contract.feed for contract in contracts]
    records = split_feed_lines(lines, versions, scratch).where("is_record")
    return union_by_name(
        [
            find_record_violations(records, contracts),
            find_unknown_versions(lines, versions),
        ]
    )


def find_record_violations(
    records: DataFrame, contracts: Sequence[FeedContract]
) -> DataFrame:
    """Count violations per file, column and rule in records already split into fields."""
    grouped = _find_rule_violations(records, contracts).groupBy(
        "file_path", "column_name", "rule"
    )
    return grouped.agg(count("*").alias("violations"))


def find_unknown_versions(lines: DataFrame, versions: Sequence[Feed]) -> DataFrame:
    """Return one violation per file that belongs to a known feed but matches none of ``versions``."""
    path = col("file_path")
    known_feed_lines = lines.where(extract_feed_name(path, versions).isNotNull())
    unknown_version_lines = known_feed_lines.where(
        ~is_in_version_folder(path, versions)
    )
    violation_exprs = [
        "string(NULL) AS column_name",
        "'unknown_version' AS rule",
        "1L AS violations",
    ]
    return (
        unknown_version_lines.select(path)
        .distinct()
        .selectExpr("file_path", *violation_exprs)
    )


def _find_rule_violations(
    records: DataFrame, contracts: Sequence[FeedContract]
) -> DataFrame:
    """Return one row per record and invalid column; malformed records get a null column name.

    A null struct is not a violation itself, but its nested fields are reported as missing.
    """
    rules_by_column = coalesce(
        *[
            when(
                is_in_version_folder(col("file_path"), [contract.feed]),
                constant(contract.terms(), _COLUMN_RULES_TYPE),
            )
            for contract in contracts
        ]
    )
    data_types = {
        data_type
        for contract in contracts
        for data_type in contract.feed.leaves.values()
    }
    struct_names = declared_structs([contract.feed for contract in contracts])

    def build_violation(name: Column, rule: Column) -> Column:
        return struct(name.alias("column_name"), rule.alias("rule"))

    def validate_field(name: Column, raw_value: Column) -> Column:
        column_rules = col("terms")[name]
        violated_rule = (
            when(raw_value.isNull() & array_contains(struct_names, name), None)
            .when(column_rules.isNull(), "unexpected_column")
            .when(raw_value.isNull(), when(column_rules["required"], "null_key"))
            .when(
                has_type_mismatch(raw_value, column_rules["type"], data_types),
                "bad_type",
            )
            .when(~array_contains(column_rules["allowed"], raw_value), "not_allowed")
        )
        return build_violation(name, violated_rule)

    missing_columns = F.filter(
        map_keys("terms"), lambda name: ~array_contains("names", name)
    )
    violations = concat(
        F.filter(
            zip_with("names", "values", validate_field),
            lambda result: result["rule"].isNotNull(),
        ),
        transform(
            missing_columns, lambda name: build_violation(name, lit("missing_column"))
        ),
    )
    malformed = array(build_violation(lit(None), lit("malformed")))
    return records.withColumn("terms", rules_by_column).select(
        "file_path", inline(when(isnull("values"), malformed).otherwise(violations))
    )
