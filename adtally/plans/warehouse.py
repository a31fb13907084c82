"""Warehouse tables, stored at ``<root>/<layer>/<name>``."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from adtally.models.graph import MODELS, RANKING_COLUMNS
from adtally.settings import DEFAULTS, Settings
from adtally.sources.feeds import ACCOUNT_MAP, FEEDS_BY_NAME
from adtally.sources.tables import Sources
from adtally.storage.folders import Folder
from adtally.storage.scratch import Scratch
from adtally.storage.table import UNPARTITIONED, Days, Layout, Table

RAW = "raw"
DICTIONARY = "dictionary"
CHECKS = "checks"
LIVE = "live"
ALL_DAYS = "*"

_BUILD_METADATA_FILE = "build.json"
_CHANGED_DAYS_FILE = "changed-days.json"
_changed_days_lock = Lock()


class Warehouse:
    """A directory of Parquet tables. ``warehouse[name]`` reads a stored model or source.

    ``settings`` defaults to those of the last full build. Read-only jobs should disable
    ``recover``, which lets them run concurrently with the single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings | None = None,
        *,
        recover: bool = True,
    ):
        self.spark = spark
        self._recover = recover
        self.folder = Folder(spark, root.rstrip("/"))
        last_build = self.folder.read_note(_BUILD_METADATA_FILE)
        self.settings = settings or (
            Settings(**last_build["settings"]) if last_build else DEFAULTS
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty, application-scoped warehouse in the shared checkpoint directory."""
        return cls(spark, Scratch(spark, "warehouse").path)

    def is_fully_built(self) -> bool:
        """Check whether all models were built with these settings and no build was interrupted."""
        return self.folder.read_note(_BUILD_METADATA_FILE) == self._build_note(
            finished=True
        )

    @contextmanager
    def building(self, *, in_full: bool) -> Iterator[None]:
        """Track a build's status so that an interruption leaves the models marked inconsistent."""
        finished = in_full or self.is_fully_built()
        self.folder.write_note(_BUILD_METADATA_FILE, self._build_note(finished=False))
        yield
        if in_full:
            self.forget_changed_days()
        self.folder.write_note(_BUILD_METADATA_FILE, self._build_note(finished))

    def _build_note(self, finished: bool) -> dict:
        return {"settings": asdict(self.settings), "finished": finished}

    def note_changed_days(self, model: str, days: Days) -> None:
        """Mark days as changed before writing a model, so downstream refreshes survive a crash."""
        with _changed_days_lock:
            if (days_by_model := self.folder.read_note(_CHANGED_DAYS_FILE)) is not None:
                days_by_model[model] = list(
                    {*days_by_model.get(model, ()), *(day and str(day) for day in days)}
                )
                self.folder.write_note(_CHANGED_DAYS_FILE, days_by_model)

    def changed_days(self, model: str) -> set[str | None]:
        """Return a model's changed days, or ``{ALL_DAYS}`` if the markers were lost in a crash."""
        with _changed_days_lock:
            days_by_model = self.folder.read_note(_CHANGED_DAYS_FILE)
        return (
            {ALL_DAYS} if days_by_model is None else set(days_by_model.get(model, ()))
        )

    def forget_changed_days(self) -> None:
        """Clear the change markers to record that all stored models are consistent."""
        self.folder.write_note(_CHANGED_DAYS_FILE, {})

    def live_states(self) -> list[Self]:
        """Return the nested warehouses that hold the state of this warehouse's live tables."""
        live_folder = Folder(self.spark, f"{self.folder.path}/{LIVE}")
        roots = [f"{live_folder.path}/{name}" for name in live_folder.names()]
        return [type(self)(self.spark, root, self.settings) for root in roots]

    def table(self, layer: str, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return a handle to a warehouse table, whether or not it exists yet."""
        path = f"{self.folder.path}/{layer}/{name}"
        return Table(self.spark, path, layout, recover=self._recover)

    def model(self, name: str) -> Table:
        """Return the table for a model."""
        return self.table(MODELS[name].layer, name, MODELS[name].layout)

    def source(self, name: str) -> Table:
        """Return a feed's raw history table, partitioned by load date, or the account map table."""
        if name == ACCOUNT_MAP:
            return self.table(DICTIONARY, name)
        return self.table(
            RAW, FEEDS_BY_NAME[name].name, Layout("load_date", copied=True)
        )

    def table_of(self, name: str) -> Table:
        """Return the table for a model or source."""
        return self.model(name) if name in MODELS else self.source(name)

    def quarantine(self) -> Table:
        """Return the table of input lines that could not be parsed."""
        return self.table(RAW, "quarantine")

    def ingested_files(self) -> Table:
        """Return the table with one row per file fully ingested into the raw history."""
        return self.table(RAW, "ingested_files")

    def modelled_files(self) -> Table:
        """Return the table of files processed by the stored models and checks, with run numbers."""
        return self.table(RAW, "modelled_files")

    def withdrawn_files(self) -> Table:
        """Return the table of ingested files whose loads were rolled back."""
        return self.table(RAW, "withdrawn_files")

    def ignored_files(self) -> Table:
        """Return the table of landed files skipped because their version has no data contract."""
        return self.table(CHECKS, "ignored_files")

    def feed_violations(self) -> Table:
        """Return the table of data contract violation counts per ingested file and rule."""
        return self.table(CHECKS, "feed_violations")

    def erased_users(self) -> Table:
        """Return the table of hashed IDs of users whose records must never be stored again."""
        return self.table(DICTIONARY, "erased_users")

    def blocked_records(self) -> Table:
        """Return the table counting the records of erased users in each ingested file."""
        return self.table(CHECKS, "blocked_records")

    def sources(self) -> Sources:
        """Return the stored raw history and account map."""
        return Sources(lambda name: self.source(name).read())

    def __getitem__(self, name: str) -> DataFrame:
        df = self.table_of(name).read()
        return df.drop(*RANKING_COLUMNS) if name in MODELS else df
