"""Random input tables, made up and deliberately corrupted for the tests.

Values come from small pools, so keys repeat, rankings tie and every column is null now and then.
The days include both clock changes and the cut-off dates that the queries use by default.
"""

import csv
import io
import json
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from adtally.sources import feeds
from adtally.sources.feeds import Feed
from tests.builders import InputRow, landed, make_load_values

DAYS = [
    date(2025, 11, 1),
    date(2025, 11, 2),
    *[date(2026, 2, 1) + timedelta(offset) for offset in range(24)],
    date(2026, 3, 8),
    date(2026, 3, 15),
]
CAMPAIGNS = ["1", "2", "3", "007", "(organic)", "é", "\U0001f680", "～"]
DIRTY_CAMPAIGNS = [
    "",
    " ",
    "meta_1",
    " 2.0\t",
    "google_3.0",
    "META_1",
    "meta_",
    "9",
    "1.00",
]
USERS = [feeds.UNTRACKED_USER] * 20 + [f"u{number}" for number in range(40)] + [""]
ACCOUNTS = ["01", "1", "a", "b", "c", "unlisted"]
NAMES = ["Spring", "spring ", 'Say "hi", 春', "back\\slash", ""]
CHANNELS = ["Search", "Social", "Video", "Organic"]
PLATFORMS = [*feeds.AD_PLATFORMS, *feeds.AD_PLATFORMS, "Meta"]
CURRENCIES = ["USD", "EUR", "EUR", "JPY", "eur"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "9.99", "9.99", "-9.99", "120.5", "-3", "0.000000005")
]
RATES = [Decimal(text) for text in ("1.1", "0.5", "0.006543219")]
BAD_VALUES = ["n/a", "12,50", "2026-02-30", "2026-03-01T24:00:00Z", " 1", "1e3"]


class _RandomDataGenerator(Random):
    def one_of(self, values, null_rate: float = 0.06):
        return None if self.random() < null_rate else self.choice(values)

    def instant(self, whole_hour: bool = False) -> datetime | None:
        day = self.one_of(DAYS + DAYS[:4] * 4)
        seconds = 0 if whole_hour else self.choice([0, 0, 0, 0.5, 1800, 3599.25])
        hour_start = day and datetime.combine(day, time(self.randint(3, 8)), UTC)
        return hour_start and hour_start + timedelta(seconds=seconds)

    def number_id(self, upper_bound: int, null_rate: float = 0.02) -> str | None:
        return self.one_of([str(self.randrange(upper_bound))], null_rate)

    def record(self, feed: Feed) -> tuple:
        pick = self.one_of
        if feed is feeds.EVENTS:
            record_type = pick(
                ["install", "install", "trial_start", "purchase", "purchase", "Install"]
            )
            base_fields = (
                self.number_id(500),
                pick(USERS),
                record_type,
                pick(["ios", "web"]),
            )
            attribution_fields = (pick(CAMPAIGNS + DIRTY_CAMPAIGNS), pick(["US", "NA"]))
            return *base_fields, self.instant(), self.instant(), *attribution_fields
        if feed is feeds.BILLING:
            record_type = pick(
                ["charge", "charge", "charge", "refund", "refund", "purchase"]
            )
            base_fields = (
                self.number_id(300),
                pick(USERS),
                record_type,
                pick(AMOUNTS, 0.15),
            )
            return *base_fields, self.instant(), self.number_id(300, 0.1)
        if feed is feeds.META:
            campaign = pick([(pick(CAMPAIGNS), pick(NAMES))])
            metrics = pick([(pick(AMOUNTS),)])
            exported_at = pick(
                [datetime(2026, 3, 16, hour, tzinfo=UTC) for hour in (1, 2)]
            )
            return pick(DAYS), pick(ACCOUNTS), campaign, metrics, exported_at
        if feed is feeds.FOREX:
            return pick(DAYS), pick(CURRENCIES), pick(RATES)
        if feed is feeds.TOTALS:
            return pick(DAYS), pick(PLATFORMS), pick(ACCOUNTS[:2]), pick(AMOUNTS)
        campaign_fields = (pick(ACCOUNTS), pick(CAMPAIGNS), pick(NAMES))
        if feed is feeds.GOOGLE:
            return (
                pick(DAYS),
                *campaign_fields,
                pick([0, 1, 9_990_000, -5, 123_456_789]),
            )
        return (
            self.instant(whole_hour=True),
            *campaign_fields,
            pick(CURRENCIES),
            pick(AMOUNTS),
        )

    def map_row(self) -> tuple:
        return (
            self.one_of(ACCOUNTS[:-1], 0.15),
            self.one_of(CHANNELS, 0.15),
            self.one_of(PLATFORMS),
        )


def generate_messy_tables(seed: int) -> list[InputRow]:
    """Generate random rows for every input table."""
    rng = _RandomDataGenerator(seed)
    record_counts = dict(zip(feeds.FEEDS_BY_NAME, (700, 500, 130, 130, 400, 90, 150)))
    rows = []
    for feed in feeds.FEEDS:
        for _ in range(record_counts[feed.name]):
            record = rng.record(feed)
            for _ in range(rng.choice([1, 1, 1, 2])):
                loaded_at = datetime.combine(
                    rng.choice(DAYS[::3]), time(rng.choice([5, 12])), UTC
                )
                rows.append(
                    (
                        feed.name,
                        record + make_load_values(feed, loaded_at, rng.choice("ab")),
                    )
                )
        rows += _generate_landed_files(rng, feed)
    rows += [(feeds.ACCOUNT_MAP, rng.map_row()) for _ in range(9)]
    account_mappings = [rng.map_row() for _ in range(9)]
    for snapshot_date in DAYS[1::3]:
        rows += [
            ("account_map_snapshots", (snapshot_date, *row))
            for row in rng.sample(account_mappings, 6)
        ]
    users_to_erase = ["u1", "u1", "u2", "u3", "u4", "nobody", None]
    return rows + [
        ("erasure_requests", (i, user, None)) for i, user in enumerate(users_to_erase)
    ]


def _generate_landed_files(rng: _RandomDataGenerator, feed: Feed) -> list[InputRow]:
    rows = []
    for file_index, load_date in enumerate(
        [DAYS[3], DAYS[-1], date(2026, 3, 17), date(2026, 3, 17)]
    ):
        field_names = rng.sample(
            [*feed.leaves, "extra"], len(feed.leaves) + rng.randrange(2)
        )
        lines = [",".join(field_names)] if feed.file_format == feeds.CSV else []
        for _ in range(20):
            line = _generate_line(rng, feed, field_names)
            lines.append(
                rng.choice([line] * 16 + ["", line[:8], f"{line},1", *lines[:1]])
            )
        path = make_load_values(
            feed, datetime.combine(load_date, time(12), UTC), f"new{file_index}"
        )[2]
        rows += landed(
            path.replace("/v=1/", "/v=2/") if file_index == 3 else path, *lines
        )
    return rows


def _generate_line(
    rng: _RandomDataGenerator, feed: Feed, field_names: list[str]
) -> str:
    flat_record = flatten_record(feed, rng.record(feed)) | {"extra": "7.0"}
    if rng.random() < 0.15:
        flat_record[rng.choice(field_names)] = rng.choice(BAD_VALUES)
    line = serialize_record(feed, {name: flat_record[name] for name in field_names})
    for number in rng.sample(["1", "7.0", "9.99", "-3", "0.000000005"], 3):
        line = line.replace(f': "{number}"', f": {number}")
    return line


def flatten_record(feed: Feed, record: tuple) -> dict[str, str | None]:
    """Return a record's values keyed by dotted field name, formatted as in landed files."""
    values = []
    for field, value in zip(feed.columns, record):
        is_nested = field.name not in feed.leaves
        values += (value or [None] * len(field.dataType)) if is_nested else [value]
    return dict(zip(feed.leaves, map(_format_value, values)))


def _format_value(value) -> str | None:
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%dT%H:%M:%SZ")
    if isinstance(value, Decimal):
        return f"{value:f}"
    return None if value is None else str(value)


def serialize_record(feed: Feed, flat_record: dict[str, str | None]) -> str:
    """Serialize a record keyed by dotted field name to one line in the feed's file format."""
    if feed.file_format == feeds.CSV:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(flat_record.values())
        return buffer.getvalue()
    record: dict = {}
    for name, value in flat_record.items():
        parent, _, leaf = name.rpartition(".")
        (record.setdefault(parent, {}) if parent else record)[leaf] = value
    return json.dumps(record)
