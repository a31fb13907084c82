"""First-touch attribution: each user's earliest install, and incremental updates to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally.operators.changes import compute_changes
from adtally.operators.dedup import keep_first
from adtally.operators.joins import null_safe_semi_join
from adtally.operators.stacking import union_by_name
from adtally.sources.feeds import INSTALL


def first_touch(events: DataFrame) -> DataFrame:
    """Return each user's earliest install, paid or organic.

    Ties are broken by the lexicographically smallest event id.
    """
    return _earliest(all_touches(events))


def compute_first_touch_changes(
    valid_touches: DataFrame,
    stale_touches: DataFrame,
    new_events: DataFrame,
    other_events: DataFrame,
) -> DataFrame:
    """Compute the signed changes to stored first touches when clean events change.

    ``valid_touches`` belong to users with a new install and only need comparing with that install.
    For ``stale_touches`` the underlying install has changed, so ``other_events`` is also searched
    for a replacement.
    """
    candidates = null_safe_semi_join(
        all_touches(other_events), stale_touches, ["user_id"]
    )
    first_touches = _earliest(
        union_by_name([valid_touches, all_touches(new_events), candidates])
    )
    return compute_changes(union_by_name([valid_touches, stale_touches]), first_touches)


def all_touches(events: DataFrame) -> DataFrame:
    """Project every install event onto the first-touch schema."""
    return events.where(col("event_type") == INSTALL).selectExpr(
        "user_id",
        "campaign_id AS first_touch_campaign_id",
        "platform AS first_touch_platform",
        "event_at_utc AS first_install_at_utc",
        "event_at_local AS first_install_at_local",
        "data_source",
        "event_id AS install_event_id",
    )


def _earliest(installs: DataFrame) -> DataFrame:
    return keep_first(
        installs, ["user_id"], ["first_install_at_utc", "install_event_id"]
    )


def get_user_cohorts(first_touches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each non-null user with their cohort's ``campaign_id`` and ``install_date``."""
    return first_touches.where("user_id IS NOT NULL").selectExpr(
        "user_id",
        "first_touch_campaign_id AS campaign_id",
        "to_date(first_install_at_local) AS install_date",
        *extra_cols,
    )
