"""Root resolution for parent-child hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, nullif, struct, when

from adtally.operators.joins import fits_broadcast, lookup_join, null_safe_semi_join
from adtally.operators.stacking import union_by_name
from adtally.storage.scratch import Scratch


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Find each node's root at any depth. ``edges`` must have one row per non-null node.

    A root's parent is null, itself or nonexistent. Returns each node with ``root``, ``depth`` (the
    number of edges traversed) and ``dangling`` (whether the root references a nonexistent parent).
    All three are null for a node that is part of a cycle or leads into one.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes, so chains
    of length n take about log2(n) iterations. Each iteration writes only those nodes to the shared
    checkpoint directory.
    """
    scratch = Scratch(edges.sparkSession, "chains")
    ancestor = nullif(col(parent_col), col(node_col))
    paths = edges.select(
        col(node_col).alias("node"),
        ancestor.alias("ancestor"),
        col(node_col).alias("root"),
        lit(0).alias("depth"),
        lit(False).alias("dangling"),
    )
    resolved: list[DataFrame] = []
    paths, num_unresolved = _checkpoint_paths(scratch, paths)
    while num_unresolved:
        all_paths = union_by_name([*resolved, paths])
        resolved.append(paths.where("ancestor IS NULL"))
        paths, num_remaining = _checkpoint_paths(
            scratch, _jump_pointers(paths.where("ancestor IS NOT NULL"), all_paths)
        )
        # Each iteration resolves at least one node that has a root, so a stall leaves only cycles.
        if num_remaining == num_unresolved:
            break
        num_unresolved = num_remaining

    is_resolved = isnull("ancestor")
    return union_by_name([*resolved, paths]).select(
        col("node").alias(node_col),
        *[
            when(is_resolved, col(name)).alias(name)
            for name in ("root", "depth", "dangling")
        ],
    )


def _jump_pointers(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path by appending the full path of its next ancestor.

    A path has reached ``root`` after ``depth`` edges; ``ancestor`` is that node's parent.
    """
    ancestor_paths = all_paths.select(
        col("node").alias("ancestor"),
        struct("ancestor", "root", "depth", "dangling").alias("onward"),
    )
    if fits_broadcast(paths.select("ancestor")) and not fits_broadcast(ancestor_paths):
        # Few paths remain in later iterations, so prefilter to avoid shuffling all nodes.
        ancestor_paths = null_safe_semi_join(
            ancestor_paths, broadcast(paths.select("ancestor")), ["ancestor"]
        )
    return lookup_join(
        paths, ancestor_paths, "ancestor", "left", spread_by=["node"]
    ).selectExpr(
        "node",
        "onward.ancestor AS ancestor",
        "coalesce(onward.root, root) AS root",
        "depth + coalesce(onward.depth + 1, 0) AS depth",
        "coalesce(onward.dangling, true) AS dangling",
    )


def _checkpoint_paths(scratch: Scratch, paths: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the paths to truncate lineage, and count those still unresolved."""
    checkpointed = scratch.materialize(paths)
    return checkpointed, checkpointed.where("ancestor IS NOT NULL").count()
