"""Data profiles of the raw feeds: duplicates, restatements, late arrivals and dirty campaign ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
)

from adtally.functions.campaign_ids import clean_campaign_id, detect_noise
from adtally.functions.columns import alias_columns
from adtally.functions.money import subtract_money
from adtally.models import prep
from adtally.operators.dedup import Precedence
from adtally.operators.stacking import union_by_name, union_with_label
from adtally.sources.feeds import (
    EVENTS,
    FEEDS,
    GOOGLE,
    META,
    SPEND_FEEDS,
    TIKTOK,
    USER_FEEDS,
    Feed,
)
from adtally.sources.tables import Sources


def _flatten_names(names: Sequence[str]) -> list[str]:
    return [name.replace(".", "_") for name in names]


def _flatten_record_columns(feed: Feed) -> list[Column]:
    """Return the feed's data columns, flattened so that a null struct equals a struct of nulls."""
    return [
        col(name).alias(flat_name)
        for name, flat_name in zip(feed.leaves, _flatten_names(feed.leaves))
    ]


def duplicate_profile(sources: Sources) -> DataFrame:
    """Count the distinct keys, exact duplicates and restatements in each raw feed."""

    def count_duplicates(feed: Feed) -> DataFrame:
        version_counts = (
            sources[feed.name].groupBy(*_flatten_record_columns(feed)).count()
        )
        grouped = version_counts.groupBy(*_flatten_names(feed.key))
        key_counts = grouped.agg(
            F.sum("count").alias("rows"), count("*").alias("versions")
        )
        return key_counts.selectExpr(
            "coalesce(sum(rows), 0) AS raw_rows",
            "count(*) AS distinct_keys",
            "coalesce(sum(rows - versions), 0) AS exact_copies",
            "coalesce(sum(versions - 1), 0) AS restatements",
            "count_if(versions > 1) AS restated_keys",
        )

    return union_with_label(
        "feed", {feed.name: count_duplicates(feed) for feed in FEEDS}
    )


def campaign_id_profile(sources: Sources) -> DataFrame:
    """Count raw events by campaign id noise, with their matches to spend before and after cleaning."""
    raw_id_counts = (
        sources[EVENTS.name].groupBy(col("campaign_id").alias("raw_id")).count()
    )
    spend_campaigns = union_by_name(
        [
            sources[META.name].selectExpr("campaign.id AS campaign_id"),
            sources[GOOGLE.name].select("campaign_id"),
            sources[TIKTOK.name].select("campaign_id"),
        ]
    ).distinct()
    noise_flags = {
        f"had_{noise_type}": flag for noise_type, flag in detect_noise("raw_id").items()
    }
    return (
        raw_id_counts.withColumn("clean_id", clean_campaign_id("raw_id"))
        .join(
            spend_campaigns.selectExpr("campaign_id AS raw_id", "true AS before"),
            "raw_id",
            "left",
        )
        .join(
            spend_campaigns.selectExpr("campaign_id AS clean_id", "true AS after"),
            "clean_id",
            "left",
        )
        .groupBy(*alias_columns(noise_flags), isnull("clean_id").alias("is_organic"))
        .agg(
            F.sum("count").alias("raw_rows"),
            expr("sum(if(before, count, 0))").alias("matched_before"),
            expr("sum(if(after, count, 0))").alias("matched_after"),
        )
    )


def campaign_renames(spend: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the name history of renamed campaigns, with the date range of each name."""
    name_history = (
        spend.dropna(subset=["campaign_id", "campaign_name"])
        .groupBy("campaign_id", "campaign_name")
        .agg(
            F.min("spend_date").alias("first_date"),
            F.max("spend_date").alias("last_date"),
            count_distinct("spend_date").alias("days_used"),
        )
    )
    current_names = campaigns.selectExpr("campaign_id", "campaign_name AS current_name")
    return (
        name_history.withColumn(
            "name_count", count("*").over(Window.partitionBy("campaign_id"))
        )
        .where("name_count > 1")
        .join(current_names, "campaign_id", "left")
        .selectExpr(
            *name_history.columns, "campaign_name <=> current_name AS is_current"
        )
    )


def spend_restatements(sources: Sources) -> DataFrame:
    """Return the Meta and Google campaign-days whose final spend differs from their first load."""

    def get_first_and_final_spend(
        versions: DataFrame, precedence: Precedence
    ) -> DataFrame:
        per_load_precedence = Precedence(
            (*precedence.key, "load_epoch"), precedence.recency
        )
        return (
            per_load_precedence.winners(versions)
            .groupBy(*precedence.key)
            .agg(
                min_by("spend_usd", "load_epoch").alias("first_usd"),
                max_by("spend_usd", struct(*precedence.recency)).alias("final_usd"),
                count("*").alias("loads"),
            )
        )

    spend_by_feed = {
        "meta": get_first_and_final_spend(
            prep.meta_versions(sources[META.name]), prep.META_PRECEDENCE
        ),
        "google": get_first_and_final_spend(
            prep.google_versions(sources[GOOGLE.name]), prep.GOOGLE_PRECEDENCE
        ),
    }
    restated = union_with_label("ad_feed", spend_by_feed).where(
        "NOT first_usd <=> final_usd"
    )
    change_usd = subtract_money("final_usd", "first_usd").alias("change_usd")
    return restated.select(*restated.drop("loads").columns, change_usd, "loads")


def profile_lateness(sources: Sources, zone: str) -> DataFrame:
    """Count new and restated records by the days between their reporting date and first load.

    Set the refresh lookback to the ``days_late`` at which ``cumulative_share`` is close enough to 1.
    """

    def compute_days_late(feed: Feed) -> DataFrame:
        by_version = (
            sources[feed.name]
            .where(isnotnull(feed.occurred))
            .groupBy(*_flatten_record_columns(feed))
        )
        first_seen = by_version.agg(F.min("load_date").alias("load_date"))
        return first_seen.select(
            datediff("load_date", feed.reporting_day(zone)).alias("days_late")
        )

    lateness_by_feed = {
        feed.name: compute_days_late(feed)
        for feed in (*SPEND_FEEDS.values(), *USER_FEEDS)
    }
    grouped = union_with_label("feed", lateness_by_feed).groupBy("feed", "days_late")
    feed_window = Window.partitionBy("feed")
    running_total = F.sum("records").over(feed_window.orderBy("days_late"))
    cumulative_share = running_total / F.sum("records").over(feed_window)
    return grouped.agg(count("*").alias("records")).withColumn(
        "cumulative_share", cumulative_share
    )
