"""A plain Parquet table, optionally partitioned by day, with crash-safe overwrites.

Spark overwrites data by deleting the old files and moving new ones in, so a crash in between would
lose rows. Rows that cannot be recomputed are therefore staged first and marked as pending.
The next job to open the table completes a pending write. Only one writer is supported at a time.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from adtally.concurrency import run_concurrently
from adtally.operators.changes import added, get_retracted_rows, apply_changes
from adtally.operators.joins import estimate_size_bytes, fits_broadcast
from adtally.operators.shortlist import KeyHashFilter
from adtally.operators.stacking import create_empty_df, union_by_name
from adtally.storage.folders import (
    Folder,
    ManagedFolder,
    limit_listing_parallelism,
    reading_in_small_splits,
    write_compact,
    maximize_write_parallelism,
)
from adtally.storage.scratch import Scratch

# Dates or ISO date strings; None selects the null partition.
Days = Collection[date | str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_FILE = "schema.json"
_PENDING_WRITE_MARKER = "pending.json"
_STAGING_DIR = "staged"

# Creating a file costs about as much as shuffling this many rows, or roughly this many bytes.
_ROWS_PER_FILE, _BYTES_PER_FILE = 2**12, 2**17
# Limits on small files per partition: from a single write, and accumulated across writes.
_SMALL_FILES_PER_WRITE = 6
MAX_SMALL_FILES = 16


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and clustering. The file count of a partition scales with its size.

    Attributes:
        partition_by: Date column to partition by; None leaves the table unpartitioned.
        day_of: Wall-clock column to derive the partition date from, if it is not a table column.
        cluster_by: Sort columns within each file. When rows are :meth:`clustered`, equal values
            are co-located across the whole partition.
        copied: Whether the rows are always copied directly from other files, as in a raw history.
    """

    partition_by: str | None = None
    day_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    copied: bool = False

    @property
    def day(self) -> str:
        """The SQL expression for a row's partition date."""
        return f"to_date({self.day_of})" if self.day_of else self.partition_by

    def arranged(self, df: DataFrame) -> DataFrame:
        """Distribute the rows across write tasks according to this layout."""
        return self.in_place(df) if self.copied else self.clustered(df)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition to co-locate rows by day, and by clustering key within each day."""
        if self.partition_by is None or not self.cluster_by:
            return self.by_day(df)
        # The hash acts as a salt, so a hot key can span several consecutive files.
        range_cols = self.partition_by, *self.cluster_by, F.hash(*df.columns)
        return self.with_day(df).repartitionByRange(*range_cols).select(*df.columns)

    def by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance the rows so that each day uses as few tasks as its size allows."""
        if self.partition_by is None:
            return df
        return (
            self.with_day(df).hint("rebalance", self.partition_by).select(*df.columns)
        )

    def in_place(self, scan_df: DataFrame, *shuffle_dfs: DataFrame) -> DataFrame:
        """Union the inputs for writing, avoiding a shuffle of ``scan_df`` where possible.

        Most records are loaded soon after their partition date, so each input file covers few days.
        Rows that would produce many small files are shuffled: late-arriving rows, or all rows if
        the input files are not grouped by date.
        """
        if self.partition_by is None or fits_broadcast(scan_df):
            return self.clustered(union_by_name([scan_df, *shuffle_dfs]))
        lag = lit(0)
        if "load_date" in scan_df.columns:
            lag = expr(f"coalesce(datediff(load_date, {self.day}), 0)")
        files_df = scan_df.select(
            spark_partition_id().alias("task"),
            expr(self.day).alias("day"),
            lag.alias("lag"),
        )
        files_df = files_df.groupBy("task", "day", "lag").count()
        lag_stats_df = files_df.groupBy("lag").agg(
            F.sum("count"), count("*"), count_distinct("day")
        )
        with reading_in_small_splits(scan_df.sparkSession):
            # Safe to collect: the number of distinct lags is bounded by the date range.
            lag_stats = lag_stats_df.collect()
        total_rows = sum(row_count for _, row_count, _, _ in lag_stats)
        in_place_lags = [
            days_late
            for days_late, row_count, file_count, day_count in lag_stats
            if row_count >= _ROWS_PER_FILE * file_count
            or (
                10 * row_count >= total_rows
                and file_count <= _SMALL_FILES_PER_WRITE * day_count
            )
        ]
        if not in_place_lags:
            return self.clustered(union_by_name([scan_df, *shuffle_dfs]))
        if len(in_place_lags) < len(lag_stats):
            skip_shuffle = lag.isin(in_place_lags)
            scan_df, shuffle_dfs = scan_df.where(skip_shuffle), (
                scan_df.where(~skip_shuffle),
                *shuffle_dfs,
            )
        return (
            union_by_name([scan_df, self.by_day(union_by_name(shuffle_dfs))])
            if shuffle_dfs
            else scan_df
        )

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is derived from another column."""
        return df.withColumn(self.partition_by, expr(self.day)) if self.day_of else df


UNPARTITIONED = Layout()


class Table:
    """The Parquet table at ``path``. Its schema and any pending write are in ``<path>.meta``.

    Read-only jobs should disable ``recover``, as the pending write may still be in progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = UNPARTITIONED,
        *,
        recover: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._recover = recover
        self._folder = Folder(spark, path)
        self._meta = Folder(spark, f"{path}.meta")
        self._staged = f"{self._meta.path}/{_STAGING_DIR}"

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        self._finish_pending()
        return self._meta.read_note(_SCHEMA_FILE) is not None

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing other partitions' files."""
        df = self._read_with_day(days)
        return df.drop(self.layout.partition_by) if self.layout.day_of else df

    def _read_with_day(self, days: Days | None) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(self._meta.read_note(_SCHEMA_FILE))
        if self.layout.day_of:
            schema.add(self.layout.partition_by, DateType())
        partition_dirs = [""] if days is None else self._day_folders(days)
        paths = [f"{self.path}/{name}" for name in partition_dirs]
        if not paths:
            return create_empty_df(self.spark, schema)
        with limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.selectExpr(*schema.names)

    def days(self) -> list[str | None]:
        """List the days that have a partition directory."""
        prefix = f"{self.layout.partition_by}="
        names = [name for name in self._folder.names() if name.startswith(prefix)]
        return [
            None if _NULL_PARTITION in name else name.removeprefix(prefix)
            for name in names
        ]

    def days_with(self, column: str, values_df: DataFrame) -> Days:
        """Return the days on which ``column`` has any of the given values, reading only that column.

        Values are joined on 64-bit hashes, so a collision may return an extra day.
        """
        day = self.layout.partition_by
        hash_col = xxhash64(column).alias("hash")
        lookup_df = values_df.select(hash_col).hint(
            "broadcast" if fits_broadcast(values_df) else "merge"
        )
        matched_df = (
            self._read_with_day(None)
            .select(hash_col, day)
            .join(lookup_df, "hash", "left_semi")
        )
        return _collect_distinct_days(matched_df, day)

    def days_of(self, df: DataFrame) -> Days:
        """Return the distinct partition dates of the rows in ``df``."""
        return _collect_distinct_days(df, self.layout.day)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        if self.exists():
            self._replace(df, days=None)
        else:
            self._create(self.layout.arranged(df))

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data. A crash may leave a partial append."""
        df = self.layout.arranged(df)
        if self.exists():
            self._write(df, "append")
        else:
            self._create(df)

    def settle_appends(self) -> None:
        """Commit a killed append's files now, as Spark would otherwise do on the next append."""
        if self.exists():
            self.append(self.read().limit(0))

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite the given days with their rows in ``df``, emptying days that have none."""
        df = df.where(_build_partition_predicate(self.layout.day, days))
        if not self.exists():
            self._create(self.layout.arranged(df))
        elif days:
            self._replace(df, days)

    def recompute(
        self, df: DataFrame, days: Days | None = None, *, arranged: bool = False
    ) -> None:
        """Overwrite the given days, or the whole table, with rows derived from other tables.

        The rows are written only once, and the old data stays readable until the new is complete.
        After a crash, partitions may be missing until the job is rerun. Set ``arranged`` to skip
        repartitioning when the layout has already been applied to ``df``.
        """
        if days is not None:
            df = df.where(_build_partition_predicate(self.layout.day, days))
        partitioned_df = df if arranged else self.layout.arranged(df)
        if not self.exists():
            self._create(partitioned_df)
        elif days is None and (
            self.layout.partition_by is None or self.has_leftovers()
        ):
            self._replace(df, days=None)
        elif days is None:
            self._write_partitions(partitioned_df, self.days())
            self._note_schema(df)
        elif days:
            self._write_partitions(partitioned_df, days)

    def apply(self, changes_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Merge signed changes into the affected partitions. The changes must not read this table.

        Rows with a new key are appended, so a partition is rewritten only if an existing key in it
        changes, if the rewrite is cheap, or to compact small files. Changes are atomic per key;
        after a crash, the remaining changes must be recomputed.
        """
        days = self.days_of(changes_df)
        existing_df = self.read(days)
        max_files = (
            MAX_SMALL_FILES * len(days)
            + estimate_size_bytes(existing_df) // _BYTES_PER_FILE
        )
        if (
            not days
            or (fits_broadcast(changes_df) and fits_broadcast(existing_df))
            or len(existing_df.inputFiles()) > max_files
            # Another append would also commit the files left by a killed append.
            or self._folder.holds("_temporary")
        ):
            self.replace_days(apply_changes(existing_df, changes_df, key_cols), days)
            return
        with Scratch(self.spark, "changes") as scratch:
            retracted_keys = KeyHashFilter.of(
                get_retracted_rows(changes_df), key_cols, scratch
            )
            updates_df = scratch.materialize(retracted_keys.listed(changes_df))
            if days := self.days_of(updates_df):
                existing_df = self.read(days)
                merged_df = self.layout.by_day(
                    apply_changes(
                        retracted_keys.listed(existing_df), updates_df, key_cols
                    )
                )
                self._replace(
                    union_by_name([retracted_keys.unlisted(existing_df), merged_df]),
                    days,
                    in_place=True,
                )
            self._write(
                self.layout.in_place(added(retracted_keys.unlisted(changes_df))),
                "append",
            )

    def has_leftovers(self) -> bool:
        """Return whether an interrupted write left orphan files. They remain until an overwrite."""
        temp_dir_glob = "{_temporary,.spark-staging-*}"
        return self._meta.holds(_STAGING_DIR) or self._folder.holds(temp_dir_glob)

    def _create(self, df: DataFrame) -> None:
        if not self._meta.exists():
            if self._folder.exists():
                raise FileExistsError(
                    f"{self.path} exists and is not a table of this library"
                )
            self._meta.create()
        self._write_whole(df)

    def _replace(
        self, df: DataFrame, days: Days | None, *, in_place: bool = False
    ) -> None:
        write_compact(df, self._staged, "overwrite")
        partitions = None if days is None else [_partition_value(day) for day in days]
        pending = {"schema": df.schema.jsonValue(), "partitions": partitions}
        self._meta.write_note(_PENDING_WRITE_MARKER, pending | {"in_place": in_place})
        self._finish_pending()
        ManagedFolder(self.spark, self._staged).remove()

    def _finish_pending(self) -> None:
        pending = self._meta.read_note(_PENDING_WRITE_MARKER)
        if pending is None:
            return
        if not self._recover:
            raise RuntimeError(
                f"{self.path} is being rewritten; wait for that job or run it again"
            )
        df = self.spark.read.schema(StructType.fromJson(pending["schema"])).parquet(
            self._staged
        )
        df = (
            self.layout.in_place(df)
            if pending.get("in_place")
            else self.layout.arranged(df)
        )
        if pending["partitions"] is None:
            self._write_whole(df)
        else:
            self._write_partitions(df, pending["partitions"])
        self._meta.write_note(_PENDING_WRITE_MARKER, None)

    def _write_whole(self, df: DataFrame) -> None:
        self._write(df, "overwrite", partitionOverwriteMode="static")
        self._note_schema(df)

    def _note_schema(self, df: DataFrame) -> None:
        if self._meta.read_note(_SCHEMA_FILE) != df.schema.jsonValue():
            self._meta.write_note(_SCHEMA_FILE, df.schema.jsonValue())

    def _write_partitions(self, df: DataFrame, days: Days) -> None:
        old_files = {
            name: self._folder.any_entry_of(name) for name in self._day_folders(days)
        }
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

        # Dynamic overwrite skips partitions that receive no rows, so truncate those individually.
        def truncate_partition(name: str) -> None:
            empty_df = create_empty_df(
                self.spark, df.drop(self.layout.partition_by).schema
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{name}")

        stale_partitions = [
            name
            for name, file in old_files.items()
            if file and self._folder.exists(file)
        ]
        run_concurrently(self.spark, truncate_partition, stale_partitions)

    def _day_folders(self, days: Days) -> list[str]:
        existing = set(map(_partition_value, days)).intersection(
            map(_partition_value, self.days())
        )
        return [f"{self.layout.partition_by}={value}" for value in sorted(existing)]

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        """Write a DataFrame that is already distributed according to the layout."""
        day = self.layout.partition_by
        if day is None:
            write_compact(df, self.path, mode, **options)
            return
        df = self.layout.with_day(df).sortWithinPartitions(day, *self.layout.cluster_by)
        with maximize_write_parallelism(self.spark), reading_in_small_splits(
            self.spark
        ):
            write_compact(df, self.path, mode, partitionBy=day, **options)


def _collect_distinct_days(df: DataFrame, day: str) -> Days:
    """Collect the distinct days. The result is bounded by the date range, not the row count."""
    return [row[0] for row in df.selectExpr(f"string({day})").distinct().collect()]


def _build_partition_predicate(day: str, days: Days) -> str:
    dates = (
        ", ".join(f"DATE '{value}'" for value in days if value is not None) or "NULL"
    )
    return f"{day} IN ({dates})" + (f" OR {day} IS NULL" if None in days else "")


def _partition_value(day: date | str | None) -> str:
    return _NULL_PARTITION if day is None else str(day)
