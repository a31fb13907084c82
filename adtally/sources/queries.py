"""Queries over newly landed files, stored in a data directory's ``landing_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.discovery import discover_columns
from adtally.sources.feeds import BILLING, EVENTS
from adtally.sources.lines import read_line_table
from adtally.sources.records import read_feed_lines
from adtally.storage.scratch import Scratch


def landing_events_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed CSV events as typed raw rows with load metadata."""
    return read_feed_lines(read_line_table(spark, data_dir), EVENTS)


def landing_billing_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed NDJSON transactions as typed raw rows with load metadata."""
    return read_feed_lines(read_line_table(spark, data_dir), BILLING)


def feed_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of every landed file to surface new versions and schema drift."""
    return discover_columns(
        read_line_table(spark, data_dir), Scratch(spark, "discovery")
    )
