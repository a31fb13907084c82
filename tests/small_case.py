"""Two days of synthetic data for every feed, small enough to compute the expected report by hand."""

from itertools import groupby
from pathlib import Path

from adtally.sources import feeds
from tests.builders import (
    InputRow,
    account,
    day,
    event,
    google,
    landed,
    meta,
    platform_total,
    rate,
    tiktok,
    transaction,
)
from tests.messy import serialize_record, flatten_record

ROWS = [
    account("m1", "Meta A", "meta"),
    account("t1", "TikTok EU", "tiktok"),
    account("0071", "Google", "google"),
    # This row was loaded later but exported earlier, so deduplication drops it.
    meta("04-20", "m1", "101", "Broad", 90, exported="04-21 06:00", load=2),
    meta("04-20", "m1", "101", "Broad", 100),
    meta("04-21", "m1", "101", "Broad, v2", 50),
    # 03:00 UTC falls on the previous reporting day.
    tiktok("04-21 03:00", "t1", "201", "Video", "EUR", 10),
    tiktok("04-21 04:00", "t1", "201", "Video", "EUR", 15),
    tiktok("04-21 04:00", "t1", "201", "Video", "EUR", 20, load=2),
    google("04-20", "0071", "301", "Search", 30_000_000),
    rate("04-20", "EUR", 1.1),
    rate("04-21", "EUR", 1.2),
    platform_total("04-20", "meta", 100),
    platform_total("04-20", "tiktok", 11),
    platform_total("04-20", "google", 30),
    platform_total("04-21", "meta", 50),
    platform_total("04-21", "google", 40),
    event("e1", "u1", "install", "04-20 12:00", "meta_101"),
    event("e1", "u1", "install", "04-20 12:00", "meta_101"),
    event("e2", "u1", "install", "04-21 12:00", "201"),
    event("e3", "u1", "trial_start", "04-21 03:30", "201"),
    event("e4", "u1", "purchase", "04-21 15:00"),
    event("e5", "u2", "install", "04-20 13:00"),
    event("e6", "u3", "install", "04-20 14:00", "301.0 "),
    event("e7", "u3", "purchase", "04-21 16:00", "301"),
    event("e8", "u4", "purchase", "04-21 17:00", "101"),
    event("e9", "u5", "install", "04-21 18:00", "999"),
    transaction("b1", "u1", "charge", 80, "04-21 15:00"),
    transaction("b2", "u1", "refund", -20, "04-21 20:00", "b1"),
    transaction("b3", "u2", "charge", 10, "04-21 02:00"),
    transaction("b4", "u3", "charge", 25, "04-21 16:00"),
    transaction("b5", "u4", "charge", 99, "04-21 17:00"),
]

REPORT_ROWS = [
    (day("04-20"), "Google", "google", "301", "Search", 30, 1, 0, 0, 0, 0, 0, None, 0),
    (
        day("04-20"),
        "Meta A",
        "meta",
        "101",
        "Broad, v2",
        100,
        1,
        1,
        0,
        0,
        0,
        0,
        None,
        0,
    ),
    (day("04-20"), "Organic", None, None, None, 0, 1, 0, 0, 10, 0, 10, None, None),
    (
        day("04-20"),
        "TikTok EU",
        "tiktok",
        "201",
        "Video",
        11,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
        0,
    ),
    (day("04-21"), None, None, "999", None, 0, 1, 0, 0, 0, 0, 0, None, None),
    (day("04-21"), "Google", "google", "301", "Search", 0, 0, 0, 1, 25, 0, 25, 0, None),
    (
        day("04-21"),
        "Meta A",
        "meta",
        "101",
        "Broad, v2",
        50,
        0,
        0,
        1,
        80,
        20,
        60,
        50,
        1.2,
    ),
    (
        day("04-21"),
        "TikTok EU",
        "tiktok",
        "201",
        "Video",
        24,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
        0,
    ),
]


def to_landed_lines(rows: list[InputRow]) -> list[InputRow]:
    """Serialize feed rows to landed file lines, grouped by source file path."""
    lines = []
    for feed in feeds.FEEDS:
        records = sorted(
            (row for name, row in rows if name == feed.name), key=lambda row: row[-1]
        )
        header = [",".join(feed.leaves)] if feed.file_format == feeds.CSV else []
        for path, file_records in groupby(records, key=lambda row: row[-1]):
            lines += landed(
                path,
                *header,
                *[
                    serialize_record(feed, flatten_record(feed, r))
                    for r in file_records
                ],
            )
    return lines


def write_account_map(path: Path, rows: list[InputRow]) -> str:
    csv_lines = [",".join(row) for name, row in rows if name == feeds.ACCOUNT_MAP]
    path.write_text("\n".join(["account_id,channel,platform", *csv_lines]))
    return str(path)
