"""Definitions of the seven feeds: landing paths, schemas and delivery intervals.

Each load lands at ``<folder>/v=<version>/load_date=<date>/load_epoch=<seconds>/<file>``.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from adtally.functions.clock import local_date
from adtally.functions.money import MONEY, RATE

TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
INTEGER = LongType()
CSV, NDJSON = "csv", "ndjson"
DAILY = timedelta(days=1)
HOURLY = timedelta(hours=1)

# The values that the feeds use for ad platforms, event types and transaction types.
AD_PLATFORMS = ("meta", "tiktok", "google")
INSTALL = "install"
TRIAL = "trial_start"
PURCHASE = "purchase"
CHARGE, REFUND = "charge", "refund"
# Placeholder user ID shared by all devices with limited ad tracking.
UNTRACKED_USER = "u-0000000000000000"


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LOAD_SCHEMA = struct_of(load_date=DATE, load_epoch=INTEGER, data_source=TEXT)
LOAD_COLUMNS = tuple(LOAD_SCHEMA.names)


@dataclass(frozen=True)
class Feed:
    """Definition of a feed at a specific schema version.

    Attributes:
        name: Name of the raw table.
        folder: Directory relative to the landing zone root.
        file_format: ``csv`` (with a header) or ``ndjson``.
        columns: Record schema.
        key: Business key. Not unique in the raw table, since every load is retained.
        occurred: Event time column that determines a record's reporting day.
        newest: Column used for freshness checks.
        period: Expected interval between deliveries.
        version: Schema version, matching the ``v=`` directory.
    """

    name: str
    folder: str
    file_format: str
    columns: StructType
    key: tuple[str, ...]
    occurred: str = "date"
    newest: str = "date"
    period: timedelta = DAILY
    version: int = 1

    @property
    def version_folder(self) -> str:
        """The base directory of this version, which contains only load partitions."""
        return f"{self.folder}/v={self.version}"

    @property
    def raw_schema(self) -> StructType:
        """The record schema followed by the load metadata columns."""
        return StructType(self.columns.fields + LOAD_SCHEMA.fields)

    @property
    def leaves(self) -> dict[str, DataType]:
        """The data type of each leaf field, keyed by dotted path."""
        return _get_leaf_fields(self.columns, "")

    @property
    def structs(self) -> list[str]:
        """The dotted paths of all struct columns."""
        paths = [name.split(".") for name in self.leaves]
        return sorted(
            {".".join(path[:depth]) for path in paths for depth in range(1, len(path))}
        )

    def reporting_day(self, time_zone: str) -> Column:
        """Return a raw row's reporting day: its date, or the local date of its timestamp."""
        if self.leaves[self.occurred] == DATE:
            return col(self.occurred)
        return local_date(self.occurred, time_zone)


def _get_leaf_fields(schema: StructType, prefix: str) -> dict[str, DataType]:
    leaf_fields = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaf_fields |= _get_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            leaf_fields[prefix + field.name] = field.dataType
    return leaf_fields


EVENTS = Feed(
    name="attribution_events",
    folder="source=measurement_partner/feed=events/type=event",
    file_format=CSV,
    columns=struct_of(
        event_id=TEXT,
        user_id=TEXT,
        event_type=TEXT,
        platform=TEXT,
        event_time_utc=INSTANT,
        received_at_utc=INSTANT,
        campaign_id=TEXT,
        country=TEXT,
    ),
    key=("event_id",),
    occurred="event_time_utc",
    newest="received_at_utc",
    period=HOURLY,
)
BILLING = Feed(
    name="billing_transactions",
    folder="source=billing_partner/feed=transactions/type=transaction",
    file_format=NDJSON,
    columns=struct_of(
        transaction_id=TEXT,
        user_id=TEXT,
        type=TEXT,
        amount_usd=MONEY,
        created_at_utc=INSTANT,
        original_transaction_id=TEXT,
    ),
    key=("transaction_id",),
    occurred="created_at_utc",
    newest="created_at_utc",
    period=HOURLY,
)
META = Feed(
    name="meta_spend_export",
    folder="source=meta/feed=spend/type=daily",
    file_format=NDJSON,
    columns=struct_of(
        date=DATE,
        account_id=TEXT,
        campaign=struct_of(id=TEXT, name=TEXT),
        metrics=struct_of(spend_usd=MONEY),
        export_ts=INSTANT,
    ),
    key=("date", "campaign.id"),
)
GOOGLE = Feed(
    name="google_ads_spend",
    folder="source=google/feed=spend/type=daily",
    file_format=CSV,
    columns=struct_of(
        date=DATE,
        customer_id=TEXT,
        campaign_id=TEXT,
        campaign_name=TEXT,
        cost_micros=INTEGER,
    ),
    key=("date", "campaign_id"),
)
TIKTOK = Feed(
    name="tiktok_spend_hourly",
    folder="source=tiktok/feed=spend/type=hourly",
    file_format=CSV,
    columns=struct_of(
        stat_hour_utc=INSTANT,
        account_id=TEXT,
        campaign_id=TEXT,
        campaign_name=TEXT,
        currency=TEXT,
        spend=MONEY,
    ),
    key=("stat_hour_utc", "campaign_id"),
    occurred="stat_hour_utc",
    newest="stat_hour_utc",
    period=HOURLY,
)
FOREX = Feed(
    name="forex_rates",
    folder="source=forex_partner/feed=rates/type=daily",
    file_format=CSV,
    columns=struct_of(date=DATE, currency=TEXT, usd_rate=RATE),
    key=("date", "currency"),
)
TOTALS = Feed(
    name="platform_daily_totals",
    folder="source=platform/feed=totals/type=daily",
    file_format=CSV,
    columns=struct_of(date=DATE, platform=TEXT, account_id=TEXT, spend_usd=MONEY),
    key=("date", "platform", "account_id"),
)

FEEDS = (EVENTS, BILLING, META, GOOGLE, TIKTOK, FOREX, TOTALS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
USER_FEEDS = (EVENTS, BILLING)
SPEND_FEEDS = {"meta": META, "google": GOOGLE, "tiktok": TIKTOK}

ACCOUNT_MAP = "account_channel_map"
ACCOUNT_MAP_SCHEMA = struct_of(account_id=TEXT, channel=TEXT, platform=TEXT)


def group_independent_feeds(feeds: Collection[Feed]) -> list[list[Feed]]:
    """Split feeds into groups that can be merged in parallel.

    User-level feeds share a group because merging events reads the stored billing table.
    """
    user_feeds = [feed for feed in feeds if feed in USER_FEEDS]
    return [user_feeds, *([feed] for feed in feeds if feed not in USER_FEEDS)]
