"""Test generic operators against brute-force versions on random rows with a hot key and nulls."""

from random import Random

import pytest
from pyspark.sql.functions import col

from adtally.operators import assertions
from adtally.operators.asof import asof_join, nearest_join
from adtally.operators.chains import find_roots
from adtally.operators.changes import compute_upsert_changes, apply_changes
from adtally.operators.dedup import Precedence
from adtally.operators.diff import changed_columns, diff_rows, outcome
from adtally.operators.joins import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows

KEYS = ["hot"] * 4 + ["a", "b", "c", "", None]
LATEST_VERSION_PRECEDENCE = Precedence(key=("key",), recency=("version",))
VERSIONED_SCHEMA = "key string, value string, version int"


def generate_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    times = [None] * 9 + list(range(-60, 120))
    return [(row_id, rng.choice(KEYS), rng.choice(times)) for row_id in range(count)]


def test_deduplication_is_independent_of_row_order_and_exact_duplicates(spark):
    rows = [("a", "old", 1), ("a", None, 2), ("a", "～", 2), ("a", "\U0001f680", 2)]
    rows += [(None, "dated", 0), (None, "undated", None)]
    for input_rows in (rows, rows[::-1] * 2):
        deduplicated_df = LATEST_VERSION_PRECEDENCE.winners(
            make_df(spark, VERSIONED_SCHEMA, input_rows).repartition(3)
        )
        assert collect_sorted_rows(deduplicated_df) == [
            (None, "dated", 0),
            ("a", "\U0001f680", 2),
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("share_facts", [False, True])
def test_lookup_join_matches_plain_join(spark, either_join, how, share_facts):
    facts_df = make_df(
        spark, "id int, key string, time int", generate_timestamped_rows(1, 200)
    )
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("a", 2), ("a", 3), (None, 4)]
    )
    joined_df = lookup_join(
        facts_df, lookup_df, "key", how, spread_by=["id"], share_facts=share_facts
    )
    assert_same_rows(
        joined_df, facts_df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_semi_and_anti_joins_are_exact_and_null_safe(spark, either_join):
    df = spark.range(3000).selectExpr("nullif(id, 0) AS id", "string(id % 3) AS part")
    keys_df = df.where("id IS NULL OR id % 3 = 1")
    assert_same_rows(
        null_safe_semi_join(df, keys_df.union(keys_df), df.columns), keys_df
    )
    assert_same_rows(
        null_safe_anti_join(df, keys_df, df.columns), df.exceptAll(keys_df)
    )


@pytest.mark.parametrize("slice_width", [None, 1, 7, 1000])
def test_asof_join_finds_latest_row_at_or_before_left_time(spark, slice_width):
    left_rows = generate_timestamped_rows(2, 300)
    right_rows = list(
        {row[1:]: row for row in generate_timestamped_rows(3, 60)}.values()
    )

    def find_latest_id(key, time):
        candidates = [
            (t, n)
            for n, k, t in right_rows
            if None not in (k, t, time) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(
        make_df(spark, "id int, key string, time int", left_rows),
        make_df(spark, "mark int, key string, since int", right_rows),
        "key",
        left_time=col("time"),
        right_time=col("since"),
        name="found",
        slice_width=slice_width,
    )
    assert collect_sorted_rows(joined_df, "id", "found.mark") == [
        (n, find_latest_id(k, t)) for n, k, t in left_rows
    ]


@pytest.mark.parametrize("tolerance", [0, 3, 500])
def test_nearest_join_finds_closest_row_within_tolerance(spark, tolerance):
    left_rows = generate_timestamped_rows(4, 400)
    right_rows = generate_timestamped_rows(5, 150)

    def find_nearest_id(key, time):
        candidates = [
            (abs(t - time), t, n)
            for n, k, t in right_rows
            if None not in (k, t, time) and k == key
        ]
        return (
            min(candidates)[2]
            if candidates and min(candidates)[0] <= tolerance
            else None
        )

    joined_df = nearest_join(
        make_df(spark, "id int, key string, time int", left_rows),
        make_df(spark, "mark int, key string, at int", right_rows),
        "key",
        left_time=col("time"),
        right_time=col("at"),
        values=["mark"],
        tolerance=tolerance,
        name="found",
    )
    assert collect_sorted_rows(joined_df, "id", "found.mark") == [
        (n, find_nearest_id(k, t)) for n, k, t in left_rows
    ]


def test_find_roots_handles_long_chains_high_fan_out_and_cycles(spark, either_join):
    rng = Random(6)
    parents = {node: rng.choice([None, node, -1, *range(150)]) for node in range(150)}
    parents |= {node: node + 1 for node in range(1000, 1129)}
    parents |= {node: 1000 for node in range(2000, 2200)}
    parents |= {3000 + offset: 3000 + (offset + 1) % 8 for offset in range(9)}

    def walk_to_root(node):
        visited = [node]
        while parents[node] in parents and parents[node] != node:
            node = parents[node]
            if node in visited:
                return None, None, None
            visited.append(node)
        return node, len(visited) - 1, parents[node] not in (None, node)

    edges_df = make_df(spark, "id int, parent int", list(parents.items()))
    assert collect_sorted_rows(find_roots(edges_df, "id", "parent")) == [
        (n, *walk_to_root(n)) for n in sorted(parents)
    ]


def test_upsert_changes_only_new_or_superseded_rows(spark):
    existing_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("a", "x", 2), ("b", "x", 2), ("c", "x", 2), (None, "x", 2)],
    )
    incoming_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("a", "y", 1), ("b", "x", 2), ("d", "y", 0), (None, "y", 2)],
    )
    changes_df = compute_upsert_changes(
        existing_df, incoming_df, LATEST_VERSION_PRECEDENCE
    )
    assert collect_sorted_rows(changes_df) == [
        (None, "x", 2, -1),
        (None, "y", 2, 1),
        ("d", "y", 0, 1),
    ]
    merged_df = apply_changes(existing_df, changes_df, ["key"])
    assert_same_rows(
        merged_df, LATEST_VERSION_PRECEDENCE.winners(existing_df.union(incoming_df))
    )


def test_diff_treats_nulls_as_equal_and_all_null_row_as_present(spark):
    before_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [(None, None, 1), ("gone", None, None), ("moved", None, 1)],
    )
    after_df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [(None, None, 1), ("new", None, None), ("moved", "x", 1)],
    )
    diff_df = diff_rows(before_df, after_df, ["key"]).select(
        "key",
        outcome(added="+", removed="-", changed="~"),
        changed_columns(["value", "version"]),
    )
    assert collect_sorted_rows(diff_df) == [
        ("gone", "-", None),
        ("moved", "~", "value"),
        ("new", "+", None),
    ]


def test_assertions_return_violations_and_only_null_check_flags_nulls(spark):
    df = make_df(
        spark,
        "id int, key string",
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)],
    )
    parents_df = make_df(spark, "key string", [("a",), (None,)])
    assert collect_sorted_rows(assertions.find_null_rows(df, "key"), "id") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(assertions.find_duplicate_keys(df, ["key"])) == [
        ("a", 2)
    ]
    assert collect_sorted_rows(assertions.find_unaccepted_rows(df, "key", ["a"])) == [
        (3, "b")
    ]
    assert collect_sorted_rows(
        assertions.find_orphan_rows(df, parents_df, "key", "id")
    ) == [(3, "b")]
    assertions.require_empty(assertions.find_duplicate_keys(df, ["id"]), "ids")
    with pytest.raises(assertions.CheckFailed, match="keys"):
        assertions.require_empty(assertions.find_duplicate_keys(df, ["key"]), "keys")
