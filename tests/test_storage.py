"""Tests for tables and scratch directories, including recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from adtally.session import preferring
from adtally.storage.folders import Folder
from adtally.storage.scratch import Scratch, get_checkpoint_root
from adtally.storage.table import Layout, Table
from tests.builders import day, make_df
from tests.compare import collect_sorted_rows
from tests.stops import list_parquet_files, rewritten_folders, stopped_at

DATED_SCHEMA = "day date, key string"
MONDAY = day("04-20")
TUESDAY = day("04-21")
WEDNESDAY = day("04-22")
ROWS = [(None, "undated"), (MONDAY, "a"), (TUESDAY, "b"), (WEDNESDAY, "c")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    partitioned_table = Table(
        spark, str(tmp_path / "table"), Layout("day", cluster_by=("key",))
    )
    partitioned_table.overwrite(make_df(spark, DATED_SCHEMA, ROWS))
    return partitioned_table


def test_table_is_plain_parquet_and_preserves_column_order_and_null_dates(spark, table):
    assert collect_sorted_rows(table.read()) == ROWS
    assert collect_sorted_rows(spark.read.parquet(table.path), "day", "key") == ROWS


def test_read_by_date_prunes_other_partitions(table):
    for file in Path(table.path, f"day={TUESDAY}").glob("*.parquet"):
        file.write_text("corrupted for the test")
    assert collect_sorted_rows(table.read([MONDAY, None])) == ROWS[:2]


def test_rows_are_clustered_by_key_within_partition(spark, table):
    table.overwrite(
        make_df(
            spark, DATED_SCHEMA, [(MONDAY, key) for key in "cabbac" * 20]
        ).repartition(5)
    )
    files = sorted(Path(table.path).rglob("*.parquet"))
    keys = [
        key for file in files for key in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    assert keys == sorted("cabbac" * 20)


def test_replace_days_overwrites_or_clears_only_requested_partitions(spark, table):
    with rewritten_folders(table.path) as rewritten_partitions:
        new_df = make_df(spark, DATED_SCHEMA, [(MONDAY, "new"), (WEDNESDAY, "outside")])
        table.replace_days(new_df, [MONDAY, TUESDAY, day("05-01")])
    assert collect_sorted_rows(table.read()) == [
        (None, "undated"),
        (MONDAY, "new"),
        (WEDNESDAY, "c"),
    ]
    assert rewritten_partitions == {f"day={MONDAY}", f"day={TUESDAY}"}
    assert not table.has_leftovers()


def test_table_can_be_overwritten_from_itself_or_with_empty_input(table):
    table.overwrite(table.read().where("key = 'a'"))
    assert collect_sorted_rows(table.read()) == [(MONDAY, "a")]
    table.overwrite(table.read().where("false"))
    assert collect_sorted_rows(table.read()) == []


def test_failed_overwrite_preserves_existing_rows(table):
    with pytest.raises(Exception, match="no good"):
        table.overwrite(
            table.read().selectExpr("day", "string(raise_error('no good')) AS key")
        )
    assert collect_sorted_rows(table.read()) == ROWS


def test_next_read_recovers_rewrite_interrupted_after_deleting_old_files(spark, table):
    def delete_monday_files(*_) -> bool:
        for file in Path(table.path, f"day={MONDAY}").iterdir():
            file.unlink()
        return True

    with stopped_at(Table, "_write_partitions", when=delete_monday_files):
        table.replace_days(
            table.read().union(make_df(spark, DATED_SCHEMA, [(MONDAY, "z")])), [MONDAY]
        )
    with pytest.raises(RuntimeError, match="being rewritten"):
        Table(spark, table.path, table.layout, recover=False).read()
    assert collect_sorted_rows(table.read([MONDAY])) == [(MONDAY, "a"), (MONDAY, "z")]


def test_overwrite_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path / "theirs")).overwrite(spark.range(1))
    assert (tmp_path / "theirs" / "notes.txt").read_text() == "keep"


def test_truncated_metadata_file_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note").write_text('{"schema": ')
    assert Folder(spark, str(tmp_path)).read_note("note") is None


def test_recompute_preserves_existing_rows_until_write_succeeds(spark, table):
    new_df = make_df(spark, DATED_SCHEMA, [(MONDAY, "new"), (day("05-01"), "later")])
    with pytest.raises(Exception, match="no good"):
        table.recompute(
            new_df.selectExpr("day", "string(raise_error('no good')) AS key")
        )
    assert collect_sorted_rows(table.read()) == ROWS
    table.recompute(new_df, [MONDAY, None])
    assert collect_sorted_rows(table.read()) == [(MONDAY, "new"), *ROWS[2:]]
    table.recompute(new_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(new_df)


def test_preferred_config_is_scoped_and_does_not_override_session_config(spark):
    with preferring(spark, "made.up", 1), preferring(
        spark, "spark.sql.shuffle.partitions", 1
    ):
        with preferring(spark, "made.up", 1):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("made.up") == "1"
    assert spark.conf.get("made.up", None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert list_parquet_files(scratch.path)
    assert not Path(scratch.path).exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cluster_rejects_checkpoint_dir_unreadable_by_executors(
    spark, tmp_path, monkeypatch
):
    def raise_missing_file_error(*_):
        raise PySparkException("no such file")

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="all executors"
    ):
        patch.setattr(type(spark.range(1)), "collect", raise_missing_file_error)
        get_checkpoint_root(spark)
    assert get_checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
