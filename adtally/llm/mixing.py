"""Weighted corpus sampling over a hierarchy such as domain, language and source.

Only token counts are shuffled: documents are filtered and replicated within their partitions,
unless the hierarchy has too many leaves to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from adtally.functions.columns import ColumnOrName, as_column, constant
from adtally.llm.corpus import ScratchSpace, unique_column_name
from adtally.llm.skew import skew_join
from adtally.operators.joins import lookup_join

# Sort key prefix lengths that successively narrow a leaf's cutoff; only the final bucket is sorted.
_NARROWING_BITS = (8, 16, 24)


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the hierarchy: the column that names its nodes, and their weights among siblings.

    A weight is looked up by the node's path, like ``"web/en"``, then by its name, and falls back
    to ``default``. Null is a valid node name and gets the default weight.
    """

    column: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the node at ``path``, an array of names."""
        weights = constant(self.weights, "map<string, double>")
        by_path = try_element_at(weights, array_join(path, "/", ""))
        by_name = try_element_at(weights, element_at(path, -1))
        return coalesce(by_path, by_name, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Sampling config. Targets ``budget`` tokens if set, else ``share`` of the corpus's tokens."""

    levels: Sequence[MixtureLevel]
    budget: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    tokens: ColumnOrName,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return one row for each time a document is sampled, with its zero-based ``epoch``.

    Each leaf contributes as many full epochs as its budget allows, plus the prefix of the next
    epoch's seeded order that best matches the remainder. That order is a hash of the ``identity``
    columns, so rows with equal values are sampled together or not at all. Null or negative
    ``tokens`` count as zero, and a leaf with no budget yields no rows. ``tokens`` is computed once.
    """
    scratch = ScratchSpace(docs.sparkSession, "mixture")
    path = array(*[as_column(level.column).cast("string") for level in mixture.levels])
    n_tokens = greatest(as_column(tokens).cast("long"), lit(0))
    doc_sizes = scratch.materialize(
        docs.select(
            path.alias("leaf"),
            n_tokens.alias("tokens"),
            xxhash64(*identity).alias("hash"),
        )
    )
    leaf_totals = scratch.materialize(
        doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    )
    epochs = scratch.materialize(
        allocate_leaf_budgets(leaf_totals, mixture)
        .where("budget > 0")
        .selectExpr(
            "leaf", "int(budget DIV supply) AS whole_epochs", "budget % supply AS rest"
        )
    )

    leaf_col = unique_column_name(docs, "_leaf")
    plan_col = unique_column_name(docs, "_plan")
    plans = epochs.join(
        _find_cutoffs(doc_sizes, epochs, mixture.seed, scratch), "leaf"
    ).select(
        col("leaf").alias(leaf_col), struct("whole_epochs", "cutoff").alias(plan_col)
    )
    docs_with_leaf = docs.withColumn(leaf_col, path)
    docs_with_plan = skew_join(
        docs_with_leaf, scratch.materialize(plans), [leaf_col], spread_by=identity
    )
    whole_epochs = col(plan_col)["whole_epochs"]
    cutoff = col(plan_col)["cutoff"]
    in_prefix = (
        _epoch_sort_key(mixture.seed, whole_epochs, xxhash64(*identity)) < cutoff
    )
    last_epoch = whole_epochs - 1 + in_prefix.cast("int")
    sampled_epochs = when(last_epoch >= 0, sequence(lit(0), last_epoch))
    return docs_with_plan.withColumn("epoch", explode(sampled_epochs)).drop(
        leaf_col, plan_col
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a token ``budget`` for each ``leaf`` (an array of names) from its token ``supply``.

    Each node splits its budget among its children by weight. Any excess that would take a child
    beyond ``max_epochs`` is redistributed to its siblings. A shortfall propagates to the level
    above only when all siblings are at capacity. Budgets are rounded down to whole tokens.
    """
    depth = len(mixture.levels)
    nodes = leaf_totals.select(
        col("leaf").alias("path"),
        (col("supply") * mixture.max_epochs).alias("capacity"),
    )
    tiers = []
    for level_index in reversed(range(depth)):
        weight = mixture.levels[level_index].weight_of(col("path"))
        tier = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, level_index)}
        )
        tiers.append(tier.where("weight > 0"))
        nodes = tiers[-1].groupBy(col("parent").alias("path"))
        nodes = nodes.agg(F.sum("capacity").alias("capacity"))

    total_budget = (
        F.sum("supply") * mixture.share
        if mixture.budget is None
        else lit(mixture.budget)
    )
    budgets = leaf_totals.groupBy(F.slice("leaf", 1, 0).alias("parent"))
    budgets = budgets.agg(total_budget.cast("double").alias("budget"))
    for tier in reversed(tiers):
        budgets = _allocate_by_water_filling(tier.join(budgets, "parent"))
    rounded_budget = floor(coalesce("budget", lit(0)) + 1e-6)
    budgets = leaf_totals.join(
        budgets.withColumnRenamed("parent", "leaf"), "leaf", "left"
    )
    return budgets.withColumn("budget", rounded_budget)


def _allocate_by_water_filling(children: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, level * weight)`` per child, at the level that uses up the budget."""
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    # Each candidate assumes only the preceding siblings are saturated. The true level is the maximum.
    candidate_level = (col("budget") - preceding_capacity) / F.sum("weight").over(
        desc_window
    )
    share = F.max("level").over(sibling_window) * col("weight")
    allocations = children.withColumn("level", candidate_level).select(
        "path", least("capacity", share)
    )
    return allocations.toDF("parent", "budget")


def _epoch_sort_key(seed: int, epoch: ColumnOrName, identity: ColumnOrName) -> Column:
    """Return a document's seeded sort key for the given epoch."""
    return xxhash64(lit(seed), epoch, identity)


def _find_cutoffs(
    doc_sizes: DataFrame, epochs: DataFrame, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the exclusive sort key cutoff for each leaf's last epoch.

    The key that overflows the remaining budget (``rest``) is included if over half its tokens fit.
    """
    sort_key = _epoch_sort_key(seed, "whole_epochs", "hash")
    candidates = lookup_join(
        doc_sizes, epochs, "leaf", "inner", spread_by=["hash"]
    ).withColumn("turn", sort_key)
    for bits in _NARROWING_BITS:
        candidates = scratch.materialize(
            candidates.withColumn("stretch", shiftright("turn", 64 - bits))
        )
        cutoff_buckets = scratch.materialize(
            _find_first_overflow(candidates, "stretch").drop("tokens")
        )
        candidates = candidates.drop("rest").join(cutoff_buckets, ["leaf", "stretch"])
    cutoff_expr = "coalesce(try_add(turn, int(2 * rest > tokens)), turn) AS cutoff"
    return _find_first_overflow(candidates, "turn").selectExpr("leaf", cutoff_expr)


def _find_first_overflow(candidates: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's first ``order_col`` value whose running token total exceeds ``rest``.

    In the result, ``rest`` is the budget remaining just before that value.
    """
    totals = candidates.groupBy("leaf", "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    remaining_budgets = totals.withColumn("rest", col("rest") - preceding_tokens)
    return remaining_budgets.where("rest >= 0 AND rest < tokens")
