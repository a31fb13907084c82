"""Blocklist of users whose records must not be stored. Only digests of their ids are kept."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all, sha2

from adtally.operators.joins import LookupJoinType, fits_broadcast, lookup_join
from adtally.operators.shortlist import KeyHashFilter
from adtally.plans.warehouse import Warehouse
from adtally.sources.feeds import USER_FEEDS, Feed
from adtally.sources.tables import Sources

DIGEST = "user_digest"


def with_digest(df: DataFrame) -> DataFrame:
    """Add the SHA-256 digest of ``user_id``."""
    return df.withColumn(DIGEST, sha2("user_id", 256))


class UserBlocklist:
    """Blocked users and the filters that exclude their records. A null user is never blocked."""

    def __init__(self, digests: DataFrame):
        self._digests = digests

    @classmethod
    def requested(cls, requests: DataFrame) -> Self:
        """Build a blocklist from deletion requests."""
        return cls(with_digest(requests.dropna(subset="user_id")).select(DIGEST))

    @classmethod
    def of(cls, warehouse: Warehouse) -> Self | None:
        """Load the warehouse's erased users, or return None if it has never erased any."""
        table = warehouse.erased_users()
        return cls(table.read()) if table.exists() else None

    def remembered_in(self, warehouse: Warehouse) -> Self:
        """Merge these users into the warehouse's blocklist and return the full blocklist."""
        existing = self.of(warehouse)
        all_digests = (
            self._digests.union(existing._digests) if existing else self._digests
        )
        warehouse.erased_users().overwrite(all_digests.distinct())
        return self.of(warehouse)

    def rows_in(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Return the raw or clean feed rows that belong to blocked users."""
        return self._filter(df, "left_semi", feed.key[0])

    def rows_outside(self, df: DataFrame, feed: Feed | None = None) -> DataFrame:
        """Drop blocked users' rows. Without a ``feed``, ``df`` should have one row per user."""
        return self._filter(df, "left_anti", feed.key[0] if feed else "user_id")

    def removed_from(self, sources: Sources) -> Sources:
        """Return the sources with blocked users' rows removed."""
        filtered = {
            feed.name: self.rows_outside(sources[feed.name], feed)
            for feed in USER_FEEDS
        }
        return sources.replacing(filtered)

    def unnamed_in(self, lines: DataFrame) -> DataFrame:
        """Return the rejected lines in which no token matches a blocked user id."""
        tokens = explode(regexp_extract_all("line_text", lit(r'([^\s",:{}\[\]]+)')))
        tokenized = lines.select("line_text").distinct().withColumn("user_id", tokens)
        blocked_lines = self._filter(tokenized, "left_semi", "line_text")
        return lookup_join(
            lines, blocked_lines, "line_text", "left_anti", spread_by=["data_source"]
        )

    def _filter(self, df: DataFrame, how: LookupJoinType, spread_by: str) -> DataFrame:
        df, prefilter = with_digest(df), self._shortlist
        candidates = prefilter.listed(df)
        result = lookup_join(
            candidates, self._digests, DIGEST, how, spread_by=[spread_by]
        )
        if how == "left_anti":
            result = result.unionByName(prefilter.unlisted(df))
        return result.drop(DIGEST)

    @cached_property
    def _shortlist(self) -> KeyHashFilter:
        """Prefilter that avoids shuffling other users' rows when the digests can't be broadcast."""
        if fits_broadcast(self._digests):
            return KeyHashFilter([DIGEST])
        return KeyHashFilter.of(self._digests, [DIGEST])
