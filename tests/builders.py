"""Builders for test input rows. All ids, names and amounts in the tests are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.models.graph import Models
from adtally.settings import DEFAULTS, Settings
from adtally.sources import feeds
from adtally.sources.feeds import Feed
from adtally.sources.tables import SCHEMAS, Sources

FIRST_LOAD = datetime(2026, 4, 22, 6, tzinfo=UTC)

InputRow = tuple[str, tuple]


def at(text: str | None) -> datetime | None:
    """Parse text such as ``04-20 12:00`` as a UTC timestamp in 2026."""
    return text and datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


def day(text: str | None) -> date | None:
    """Parse text such as ``04-20`` as a date in 2026."""
    return text and date.fromisoformat(f"2026-{text}")


def usd(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_load_values(
    feed: Feed, loaded_at: datetime, file: str = "export"
) -> tuple[date, int, str]:
    epoch = int(loaded_at.timestamp())
    load_dir = f"{feed.version_folder}/load_date={loaded_at.date()}/load_epoch={epoch}"
    return loaded_at.date(), epoch, f"{load_dir}/{file}.{feed.file_format}"


def make_file_path(feed: Feed, load: int = 1, file: str = "export") -> str:
    """Return the path of a file in the feed's nth daily load."""
    return make_load_values(feed, FIRST_LOAD + timedelta(load - 1), file)[2]


def _make_raw_row(feed: Feed, load: int, *values) -> InputRow:
    return feed.name, (
        *values,
        *make_load_values(feed, FIRST_LOAD + timedelta(load - 1)),
    )


def event(
    event_id,
    user_id,
    event_type,
    time,
    campaign_id=None,
    *,
    received=None,
    device="ios",
    load=1,
):
    values = (
        event_id,
        user_id,
        event_type,
        device,
        at(time),
        at(received or time),
        campaign_id,
        "US",
    )
    return _make_raw_row(feeds.EVENTS, load, *values)


def transaction(
    transaction_id, user_id, transaction_type, amount, time, original_id=None, *, load=1
):
    return _make_raw_row(
        feeds.BILLING,
        load,
        transaction_id,
        user_id,
        transaction_type,
        usd(amount),
        at(time),
        original_id,
    )


def meta(
    spend_date, account_id, campaign_id, name, amount, exported="04-22 06:00", *, load=1
):
    return _make_raw_row(
        feeds.META,
        load,
        day(spend_date),
        account_id,
        (campaign_id, name),
        (usd(amount),),
        at(exported),
    )


def google(spend_date, account_id, campaign_id, name, micros, *, load=1):
    return _make_raw_row(
        feeds.GOOGLE, load, day(spend_date), account_id, campaign_id, name, micros
    )


def tiktok(hour, account_id, campaign_id, name, currency, amount, *, load=1):
    return _make_raw_row(
        feeds.TIKTOK,
        load,
        at(hour),
        account_id,
        campaign_id,
        name,
        currency,
        usd(amount),
    )


def rate(rate_date, currency, usd_rate, *, load=1):
    return _make_raw_row(feeds.FOREX, load, day(rate_date), currency, usd(usd_rate))


def platform_total(spend_date, platform, amount, account_id="all", *, load=1):
    return _make_raw_row(
        feeds.TOTALS, load, day(spend_date), platform, account_id, usd(amount)
    )


def account(account_id, channel, platform):
    return feeds.ACCOUNT_MAP, (account_id, channel, platform)


def snapshot(snapshot_date, account_id, channel, platform="meta"):
    return "account_map_snapshots", (day(snapshot_date), account_id, channel, platform)


def landed(path: str, *lines: str) -> list[InputRow]:
    return [
        ("landing_lines", (path, line_no, text))
        for line_no, text in enumerate(lines, 1)
    ]


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _get_table_rows(rows: list[InputRow], name: str) -> list[tuple]:
    return [values for table, values in rows if table == name]


def make_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct), struct)


def make_sources(spark: SparkSession, rows: list[InputRow]) -> Sources:
    """Build the source tables from the rows. Tables with no matching rows are empty."""
    return Sources(
        lambda name: make_df(spark, SCHEMAS[name], _get_table_rows(rows, name))
    )


def make_models(
    spark: SparkSession, rows: list[InputRow], settings: Settings = DEFAULTS
) -> Models:
    return Models(make_sources(spark, rows), settings)


def make_lines_df(spark: SparkSession, rows: list[InputRow]) -> DataFrame:
    lines_df = make_sources(spark, rows)["landing_lines"]
    return lines_df.selectExpr("file_path", "line_text", "line_no = 1 AS is_first")


def write_tables(data_dir: Path, rows: list[InputRow]) -> str:
    """Write the rows to a directory of Parquet input tables."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(_get_table_rows(rows, name), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_files(root: Path, rows: list[InputRow]) -> str:
    """Write the ``landing_lines`` rows as files in a landing zone."""
    for path, _, text in _get_table_rows(rows, "landing_lines"):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        with (root / path).open("a", encoding="utf-8", newline="") as file:
            file.write(f"{text}\n")
    return str(root)
