"""Tests for binary fuse filters, snapshots and exact duplicate detection."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length

from adtally.llm import exact_dedup
from adtally.llm.exact_dedup import Snapshot, find_exact_duplicates
from adtally.llm.fuse import FuseFilter
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 1000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    members = np.arange(-size, 0)
    non_members = np.arange(100_000)
    fuse_filter = FuseFilter.build(np.tile(members, 2))
    assert fuse_filter == FuseFilter.build(members[::-1])
    assert fuse_filter.may_hold(members).all()
    assert fuse_filter.may_hold(non_members).mean() < 0.006
    assert len(fuse_filter.cells) < 1.2 * size + 600


def test_groups_batches_by_content_despite_hash_collisions(
    spark, monkeypatch, split_joins
):
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda text: length(text).cast("long")
    )
    rng = Random(1)
    texts = [
        rng.choice(["hot", "Hot", "hot ", str(rng.randrange(150))]) for _ in range(600)
    ]
    rows = list(enumerate(texts))
    last_ids = {text: doc_id for doc_id, text in rows}
    group_sizes = Counter(texts)
    result = find_exact_duplicates(
        [documents(spark, rows[offset::3]) for offset in range(3)]
    )
    assert collect_sorted_rows(result.drop("text_sha256")) == [
        (doc_id, last_ids[text], group_sizes[text], doc_id == last_ids[text])
        for doc_id, text in rows
    ]


def test_stored_snapshot_prefilters_new_batches_without_being_shuffled(
    spark, tmp_path, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = spark.range(9990).selectExpr("id AS doc_id", "string(id) AS text")
    old_docs = docs.where("doc_id < 5000")
    new_docs = docs.where("doc_id >= 4990")
    Snapshot.write(old_docs, str(tmp_path / "it's old"))
    stored = Snapshot(spark, str(tmp_path / "it's old"))
    batch = Snapshot.write(new_docs, str(tmp_path / "new"))
    assert 10 <= stored.screen(batch.texts()).count() < 60
    assert batch.shared_with(stored).count() == 10
    batch.shared_with(stored).explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any(
        "text#" in node or "stored#" in node for node in shuffles
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(Exception, match="already exists"):
        Snapshot.write(new_docs, str(tmp_path / "new"))


def test_opening_incomplete_snapshot_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, str(tmp_path))
