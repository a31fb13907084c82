"""Test the column expression helpers."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from adtally.functions import clock, money
from adtally.functions.campaign_ids import clean_campaign_id
from adtally.functions.spelling import is_parsable_as
from adtally.functions.text_records import parse_csv_fields, flatten_json
from adtally.sources.feeds import DATE, INSTANT, INTEGER
from tests.builders import at, make_df, usd
from tests.compare import collect_sorted_rows


def evaluate(spark, expression, inputs, input_type="string") -> dict:
    """Evaluate an expression over column ``x`` and map each input to its result."""
    result_df = make_df(
        spark, f"x {input_type}", [(value,) for value in inputs]
    ).select(expression)
    return dict(zip(inputs, result_df.toArrow().column(0).to_pylist()))


def test_clean_campaign_id_applies_each_rule_once(spark):
    expected = {
        "70": "70",
        "7.0": "7",
        "7.0.0": "7.0",
        "7.00": "7.00",
        " google_7.0 ": "7",
        "\t tiktok_7　\n": "7",
        "7 7": "7 7",
        "meta_ 7": " 7",
        "meta_meta_7": "meta_7",
        "META_7": "META_7",
        "​7": "​7",
        "meta_.0": None,
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, clean_campaign_id("x"), expected) == expected


def test_clean_campaign_id_handles_long_whitespace_runs_in_linear_time(spark):
    long_id = "a" + " " * 500_000 + "b"
    assert evaluate(spark, clean_campaign_id("x"), [f"{long_id} "]) == {
        f"{long_id} ": long_id
    }


def test_local_time_handles_both_dst_transitions(spark):
    expected = {
        at("03-08 06:59:59.999999"): datetime(2026, 3, 8, 1, 59, 59, 999999),
        at("03-08 07:00"): datetime(2026, 3, 8, 3),
        at("11-01 05:30"): datetime(2026, 11, 1, 1, 30),
        at("11-01 06:30"): datetime(2026, 11, 1, 1, 30),
        None: None,
    }
    local_time_expr = clock.local_time("x", "America/New_York")
    assert evaluate(spark, local_time_expr, expected, "timestamp") == expected


def test_utc_hour_truncates_to_start_of_hour(spark):
    expected = {
        at("04-20 12:59:59"): at("04-20 12:00"),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC): datetime(
            1969, 12, 31, 23, tzinfo=UTC
        ),
    }
    assert evaluate(spark, clock.utc_hour("x"), expected, "timestamp") == expected


def test_seconds_between_truncates_towards_zero(spark):
    expected = {at("04-20 12:00:01.9"): 1, at("04-20 11:59:58.1"): -1}
    seconds_expr = clock.seconds_between(lit(at("04-20 12:00")), "x")
    assert evaluate(spark, seconds_expr, expected, "timestamp") == expected


def test_weeks_start_on_monday(spark):
    expected = {
        date(2026, 1, 4): date(2025, 12, 29),
        date(2026, 1, 5): date(2026, 1, 5),
    }
    assert (
        evaluate(spark, clock.period_start("x", "week"), expected, "date") == expected
    )
    with pytest.raises(ValueError, match="fortnight"):
        clock.period_start("x", "fortnight")


def test_from_micros_preserves_precision(spark):
    expected = {
        2**63 - 1: Decimal("9223372036854.775807"),
        -1: Decimal("-0.000001"),
        None: None,
    }
    assert evaluate(spark, money.from_micros("x"), expected, "bigint") == expected


def test_currency_conversion_rounds_half_away_from_zero_and_requires_rate(spark):
    rows = [
        (1, usd("0.000000005"), "EUR", usd(0.5)),
        (2, usd("-0.000000005"), "EUR", usd(0.5)),
        (3, usd(7), "USD", None),
        (4, usd(7), "usd", None),
    ]
    spend_df = make_df(
        spark, "id int, amount decimal(24,9), currency string, rate decimal(13,9)", rows
    )
    converted_df = spend_df.select(
        "id", money.converted("amount", "currency", "rate", "USD")
    )
    assert collect_sorted_rows(converted_df) == [
        (1, usd("3e-9")),
        (2, usd("-3e-9")),
        (3, 7),
        (4, None),
    ]


def test_parse_csv_fields_round_trips_with_csv_writer(spark):
    rng, expected = Random(0), {}
    for _ in range(500):
        fields = ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(3)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        expected[buffer.getvalue()] = fields
    expected['"' + 'a""' * 100_000 + '"'] = ['a"' * 100_000]
    expected |= {'a,"cut, off': None, '5" disk,b': ['5" disk', "b"]}
    assert evaluate(spark, parse_csv_fields(col("x")), expected) == expected


def test_flatten_json_preserves_value_text_at_any_depth(spark):
    line = (
        '{"id": 123456789012345678901234567890123456789012, "x": 7.10, "e": -1E3, "no": null,'
        ' "a": {"b": {"c": {"d": true}}, "none": {}}, "text": "{\\"n\\": 1} \\u00e9"}'
    )
    entries = evaluate(spark, flatten_json(col("x")), [line])[line]
    assert {entry["key"]: entry["value"] for entry in entries} == {
        "id": "123456789012345678901234567890123456789012",
        "x": "7.10",
        "e": "-1E3",
        "no": None,
        "a.b.c.d": "true",
        "text": '{"n": 1} é',
    }


def test_flatten_json_returns_null_unless_input_is_single_valid_object(spark):
    # These inputs are intentionally invalid.
    lines = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{}',
        '{"a": 1}]',
        '{"a": 1},2]',
        "[{}]",
    ]
    lines += [
        "null",
        "7",
        " ",
        "{'a': 1}",
        "{1: 2}",
        '{"a": 07}',
        '{"a": NaN}',
        '{"a": "x}',
    ]
    assert set(evaluate(spark, flatten_json(col("x")), lines).values()) == {None}


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            DATE,
            ["2024-02-29"],
            ["2026-02-29", "2026-2-1", " 2026-02-01", "0000-01-01", "2026"],
        ),
        (
            INSTANT,
            ["2026-03-08T02:30:59Z"],
            ["2026-03-08T24:00:00Z", "2026-03-08 02:30:00"],
        ),
        (INTEGER, ["-007", "0"], ["1.0", "+1", "1\n", "٣", "9" * 19]),
        (
            money.MONEY,
            ["-12.50", "3"],
            ["12,50", "1e3", ".5", "5.", "NaN", "9" * 16, ""],
        ),
    ],
)
def test_is_parsable_as_requires_strict_format_and_valid_range(
    spark, data_type, good, bad
):
    results = evaluate(spark, is_parsable_as(col("x"), data_type), good + bad)
    assert [text for text, is_parsable in results.items() if is_parsable] == good
