"""Test reading files from the landing zone. The malformed lines are synthetic test data."""

import pytest
from py4j.protocol import Py4JJavaError

from adtally.quality.feed_contracts import find_contract_violations
from adtally.sources.discovery import discover_columns
from adtally.sources.feeds import BILLING, FEEDS, FOREX, GOOGLE, META
from adtally.sources.landing import scan_feed, scan_undeclared
from adtally.sources.lines import read_line_table, read_lines
from adtally.sources.records import summarize_files, validate_lines, read_feed_lines
from tests import small_case
from tests.builders import (
    day,
    make_file_path,
    landed,
    make_lines_df,
    make_sources,
    usd,
    write_files,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.messy import generate_messy_tables

RATES = landed(
    make_file_path(FOREX),
    "usd_rate,note,date",
    '1.25,"a, b",2026-04-20',
    "",
    ",,",
    "usd_rate,note,date",
    "1.25,2026-04-20",
    "1.25,x,2026-04-31",
)


def test_csv_fields_are_mapped_by_header_and_invalid_lines_are_quarantined(
    spark, caplog
):
    records_df = read_feed_lines(make_lines_df(spark, RATES), FOREX)
    assert records_df.dtypes == make_sources(spark, [])[FOREX.name].dtypes
    assert collect_sorted_rows(records_df, *FOREX.leaves) == [
        (None, None, None),
        (day("04-20"), None, usd(1.25)),
    ]
    assert collect_sorted_rows(
        spark.table("quarantine_forex_rates"), "reason", "line_text"
    ) == [
        ("malformed", "1.25,2026-04-20"),
        ("mistyped", "1.25,x,2026-04-31"),
        ("mistyped", "usd_rate,note,date"),
    ]
    assert "3 landed lines of forex_rates were rejected" in caplog.text


def test_json_numbers_preserve_precision(spark):
    line = (
        '{"campaign": {"id": 7.0}, "metrics": {"spend_usd": 123456789012345.123456789}}'
    )
    records_df = read_feed_lines(
        make_lines_df(spark, landed(make_file_path(META), line, '{"campaign": 3}')),
        META,
    )
    assert collect_sorted_rows(records_df, "campaign.id", "metrics.spend_usd") == [
        (None, None),
        ("7.0", usd("123456789012345.123456789")),
    ]


def test_validation_rejects_non_scalar_amounts_and_accepts_null_structs(
    spark, scratch, tmp_path
):
    valid_fields = (
        '"date": "2026-04-20", "account_id": "m", "campaign": {"id": "1", "name": "n"}'
    )
    metrics_fragments = [
        f'"metrics": {{"spend_usd": {amount}}}'
        for amount in ('{"value": 9}', "{}", "[9]")
    ]
    metrics_fragments += ['"metrics": null', '"metrics": {"spend_usd": 9}, "extra": {}']
    rows = landed(
        make_file_path(META),
        *[
            f'{{{valid_fields}, "export_ts": null, {fragment}}}'
            for fragment in metrics_fragments
        ],
    )
    summaries_df = summarize_files(
        validate_lines(make_lines_df(spark, rows), FEEDS, scratch)
    )
    assert collect_sorted_rows(summaries_df, "accepted", "malformed", "mistyped") == [
        (2, 0, 3)
    ]
    violations_df = find_contract_violations(make_lines_df(spark, rows), scratch)
    assert collect_sorted_rows(violations_df, "rule", "column_name", "violations") == [
        ("bad_type", "metrics.spend_usd", 3),
        ("missing_column", "metrics.spend_usd", 1),
        ("unexpected_column", "extra", 1),
    ]
    assert_matches_sql(
        violations_df, "feed_contract_check", write_tables(tmp_path, rows)
    )


def test_summarize_files_includes_every_file_of_declared_version(spark, scratch):
    rows = RATES + landed(make_file_path(GOOGLE), "date,cost_micros")
    rows += landed(make_file_path(FOREX, file="headless"), "date", "2026-04-20")[1:]
    rows += landed(make_file_path(BILLING).replace("v=1", "v=10"), "{}")
    summaries_df = summarize_files(
        validate_lines(make_lines_df(spark, rows), FEEDS, scratch)
    )
    assert collect_sorted_rows(
        summaries_df, "data_source", "accepted", "malformed", "mistyped"
    ) == [
        (make_file_path(FOREX), 2, 1, 2),
        (make_file_path(FOREX, file="headless"), 0, 1, 0),
        (make_file_path(GOOGLE), 0, 0, 0),
    ]


def test_read_lines_matches_line_table_with_many_input_splits(
    spark, scratch, configure, either_join, messy_dir, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    landing_dir = write_files(tmp_path / "a + b", generate_messy_tables(seed=1))
    lines_df = read_lines(spark, [landing_dir], scratch)
    assert_same_rows(lines_df, read_line_table(spark, messy_dir))
    assert_matches_sql(
        summarize_files(validate_lines(lines_df, FEEDS, scratch)),
        "stage_raw_feeds",
        messy_dir,
    )


def test_discover_columns_widens_types_and_includes_all_null_columns(spark, scratch):
    rows = landed(
        "x.csv", "a,b,c,d,e", "1,1,2026-04-20,1,", "-2,2.0,2026-04-21, 2,", "cut,off"
    )
    rows += landed("y.ndjson", '{"a": {"b": "2026-04-20T01:02:03Z"}}', '{"a": null}')
    assert collect_sorted_rows(
        discover_columns(make_lines_df(spark, rows + landed("z.txt", "{}")), scratch)
    ) == [
        ("x.csv", "a", "integer", 2),
        ("x.csv", "b", "decimal", 2),
        ("x.csv", "c", "date", 2),
        ("x.csv", "d", "string", 2),
        ("x.csv", "e", "unknown", 0),
        ("y.ndjson", "a", "unknown", 0),
        ("y.ndjson", "a.b", "timestamp", 1),
    ]


def test_record_can_violate_multiple_feed_contract_rules(spark, scratch):
    violations_df = find_contract_violations(make_lines_df(spark, RATES), scratch)
    assert collect_sorted_rows(violations_df, "rule", "column_name", "violations") == [
        ("bad_type", "date", 2),
        ("bad_type", "usd_rate", 1),
        ("malformed", None, 1),
        ("missing_column", "currency", 4),
        ("null_key", "date", 1),
        ("unexpected_column", "note", 4),
    ]
    valid_lines_df = make_lines_df(spark, small_case.to_landed_lines(small_case.ROWS))
    assert find_contract_violations(valid_lines_df, scratch).isEmpty()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_scan_feed_returns_records_with_load_metadata_and_source_file(
    spark, tmp_path, feed
):
    landing_dir = write_files(
        tmp_path / "a + b", small_case.to_landed_lines(small_case.ROWS)
    )
    columns = [*feed.leaves, "load_date", "load_epoch", "data_source"]
    expected_df = make_sources(spark, small_case.ROWS)[feed.name]
    assert collect_sorted_rows(
        scan_feed(spark, landing_dir, feed), *columns
    ) == collect_sorted_rows(expected_df, *columns)


def test_scan_feed_preserves_empty_strings_whitespace_and_line_breaks(spark, tmp_path):
    lines = [",".join(GOOGLE.leaves), ',"", 7.0 ,"two\r\nlines ""\\",', ",0071,,NA,"]
    landing_dir = write_files(tmp_path, landed(make_file_path(GOOGLE), *lines))
    scanned_df = scan_feed(spark, landing_dir, GOOGLE, multi_line=True)
    assert collect_sorted_rows(scanned_df, *GOOGLE.leaves) == [
        (None, "", " 7.0 ", 'two\r\nlines "\\', None),
        (None, "0071", None, "NA", None),
    ]


@pytest.mark.parametrize(
    "lines",
    [
        ("currency,date,usd_rate", "EUR,2026-04-20,1"),
        ("date,currency,usd_rate", "x,EUR,1"),
    ],
)
def test_scan_feed_fails_on_schema_drift(spark, tmp_path, lines):
    with pytest.raises(Py4JJavaError):
        scan_feed(
            spark, write_files(tmp_path, landed(make_file_path(FOREX), *lines)), FOREX
        ).collect()


def test_scan_undeclared_reads_new_version_as_strings_without_schema(spark, tmp_path):
    path = make_file_path(BILLING).replace("v=1", "v=2")
    landing_dir = write_files(
        tmp_path, landed(path, '{"type": "charge", "amount": {"value": 7.10}}')
    )
    scanned_df = scan_undeclared(spark, landing_dir, BILLING, version=2)
    assert collect_sorted_rows(
        scanned_df, "type", "amount.value", "load_date", "data_source"
    ) == [("charge", "7.10", day("04-22"), path)]


def test_scan_feed_returns_no_rows_when_feed_has_no_files(spark, tmp_path):
    assert (
        collect_sorted_rows(scan_feed(spark, str(tmp_path), META), "campaign.id") == []
    )
