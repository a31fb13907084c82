"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Texts are split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its
set of distinct ``width``-word shingles. A shorter document has a single shingle of all its words,
and a document without words has an empty set that matches nothing. Shingles are compared by 56-bit
hashes. Identical texts are deduplicated into one set before the join. Texts with too many unique
shingles to match any other text are filtered out first and are never shuffled.

The join uses prefix filtering: two similar sets must share a token in their prefixes, which hold
their rarest shingles. Each prefix token has a leader, the lowest-ranked set in its posting list.
Sets are compared in tiles of bounded size, in two passes:

1. Sets are grouped by their lowest leader (``home``). The leader is replicated to every tile of its
   group, so whole clusters of near-duplicates are connected in linear time.
2. For each token that still spans multiple components, the sets outside the leader's component are
   compared with all the token's other sets. No pair is missed or verified twice.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    signum,
    size,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from adtally.llm.batches import Batches, rebatch_by_group
from adtally.llm.components import connected_components
from adtally.llm.corpus import (
    ScratchSpace,
    literally,
    unique_column_name,
    text_or_empty,
)
from adtally.llm.prefix_join import TileJoin
from adtally.llm.screening import screen_texts
from adtally.llm.shingle_sets import ordered_sets
from adtally.llm.skew import skew_join_documents, skew_join
from adtally.operators.dedup import row_number_by_key
from adtally.operators.shortlist import KeyHashFilter

SETS_PER_BLOCK = 512

# Minimum token count charged to a set when sizing blocks.
_MIN_WEIGHT = 512
_TILE_BYTES = 2**22
# A shuffle has at most 2^24 partitions. With the 10 rank bits, these fill a long's 63 value bits.
_PARTITION_BITS, _ROW_BITS = 24, 29


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words and the minimum Jaccard similarity in ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Each connected component of the similarity graph is identified by its smallest non-null id. A
    row without words, such as one with null text, forms a singleton component.
    """
    candidates, singletons = _prefilter_candidates(docs, config)
    has_shingles = col("size") > 0
    components = _assign_components(
        _materialize_texts(candidates.listed(docs)), config
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_shingles, col("first.doc_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_shingles, col("rows")).otherwise(1).alias("component_size"),
    )
    return components.union(singletons.select("doc_id", "size", "doc_id", lit(1)))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per component. Rows without words are always kept.

    Ties on the id are broken by a hash of the whole row.
    """
    candidates, _ = _prefilter_candidates(docs, config)
    return _keep_first_per_component(candidates.listed(docs), config).union(
        candidates.unlisted(docs)
    )


def _keep_first_per_component(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    key_col, hash_col, rank_col = (
        unique_column_name(docs, name) for name in ("_key", "_draw", "_place")
    )
    row_key = struct("doc_id", "digest")
    first_key = struct("first.doc_id", "first.digest")
    scratch = ScratchSpace(docs.sparkSession, "keepers")
    keys_to_keep = scratch.materialize(
        _assign_components(_materialize_texts(docs), config)
        .where((col("size") == 0) | (row_key == first_key))
        .groupBy(row_key.alias(key_col))
        .agg((count_if(col("size") > 0) > 1).alias("tied"))
    )
    keyed = docs.withColumn(key_col, struct("doc_id", _text_digest().alias("digest")))
    # Only rows with the same id and text need a tie-break, and usually there are none.
    tied = skew_join_documents(
        keyed, scratch.materialize(keys_to_keep.where("tied").select(key_col)), key_col
    )
    non_text_cols = [literally(name) for name in docs.columns if name != "text"]
    tied = tied.withColumn(hash_col, xxhash64(to_json(struct(*non_text_cols))))
    deduplicated = tied.withColumn(
        rank_col, row_number_by_key([key_col], [hash_col])
    ).where(col(rank_col) == 1)
    untied = skew_join_documents(
        keyed, keys_to_keep.where("NOT tied").select(key_col), key_col
    )
    return untied.union(deduplicated.drop(hash_col, rank_col)).drop(key_col)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    The pairs have ``left_text`` < ``right_text``, ``overlap`` and ``jaccard``. The mapping has
    ``doc_id`` and ``text_id``, the text's SHA-256. A cluster of n near-duplicates produces about
    n^2/2 pairs, so prefer :func:`find_similarity_components` if only the clusters are needed.
    """
    candidates, _ = _prefilter_candidates(docs, config)
    join = _SetSimilarityJoin(
        _materialize_texts(candidates.listed(docs)), config, every_link=True
    )
    edges = join.work.materialize(
        join.links_at_home().union(join.links_elsewhere(roots=None))
    )
    for endpoint in ("one", "other"):
        node_metadata = join.sets.select(
            col("node").alias(endpoint), struct("digest", "size").alias("set")
        )
        edges = skew_join(edges, node_metadata, [endpoint], spread_by=["one", "other"])
        edges = edges.withColumn(endpoint, col("set")).drop("set")
    union_size = col("one.size") + col("other.size") - col("overlap")
    pairs = edges.select(
        lower(F.hex(least("one.digest", "other.digest"))).alias("left_text"),
        lower(F.hex(greatest("one.digest", "other.digest"))).alias("right_text"),
        "overlap",
        (col("overlap") / union_size).alias("jaccard"),
    )
    return pairs, docs.select("doc_id", lower(F.hex(_text_digest())).alias("text_id"))


def _prefilter_candidates(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[KeyHashFilter, DataFrame]:
    """Return a filter for candidate texts, and the ``doc_id`` and set ``size`` of all other rows."""
    scratch = ScratchSpace(docs.sparkSession, "screening")
    screened = screen_texts(docs, config.width, config.percent, scratch)
    candidates = KeyHashFilter.of_hashes(
        screened.where("NOT alone").select("hash"), ["text"], scratch
    )
    return candidates, screened.where(col("alone") & lit(candidates.hashes is not None))


def _materialize_texts(docs: DataFrame) -> DataFrame:
    return ScratchSpace(docs.sparkSession, "texts").materialize(
        docs.select("doc_id", "text")
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _row_number() -> Column:
    """Return a unique row id that uses fewer bits than ``monotonically_increasing_id``.

    On large datasets, the built-in id's partition bits would overlap the rank bits of the node id.
    """
    row_in_partition = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return shiftleft(spark_partition_id().cast("long"), _ROW_BITS) + row_in_partition


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row to a connected component.

    Return the row's id, digest and set ``size``, with its component's ``first`` row and row count
    (``rows``).
    """
    join = _SetSimilarityJoin(docs, config, every_link=False)
    roots = connected_components(join.links_at_home().drop("overlap"), join.work)
    cross_component_edges = join.links_elsewhere(roots).drop("overlap")
    roots = connected_components(roots.union(cross_component_edges), join.work)

    texts = join.sets.select("digest", "size", "node").join(roots, "node", "left")
    texts = texts.select("digest", "size", coalesce("root", "node").alias("root"))
    rows = skew_join(
        join.members.drop("bytes"), texts, ["digest"], spread_by=["doc_id"]
    )
    rows = join.work.materialize(rows)
    components = rows.groupBy("root").agg(
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias(
            "first"
        ),
        count("*").alias("rows"),
    )
    return skew_join(
        rows, join.work.materialize(components), ["root"], spread_by=["doc_id"]
    )


class _SetSimilarityJoin:
    """A two-pass similarity self-join over the materialized shingle sets of a corpus."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig, *, every_link: bool):
        self._percent = config.percent
        self._every_link = every_link
        self.work = ScratchSpace(docs.sparkSession, "jaccard")
        rows = docs.select(
            "doc_id", _text_digest().alias("digest"), text_or_empty().alias("text")
        )
        self.members = self.work.materialize(
            rows.select("doc_id", "digest", octet_length("text").alias("bytes"))
        )
        total_bytes = self.members.agg(F.sum("bytes")).first()[0] or 0
        sets = ordered_sets(
            rows.drop("doc_id"), total_bytes, config.width, config.percent
        )
        # Node ids are nondeterministic, so materialize them to keep retries from renumbering sets.
        # The results do not depend on which ids are assigned.
        node_id = shiftleft("rank", _PARTITION_BITS + _ROW_BITS) + _row_number()
        weight = greatest(octet_length("tokens") / 8, lit(_MIN_WEIGHT))
        self.sets = self.work.materialize(
            sets.withColumns({"node": node_id, "weight": weight})
        )
        self._postings = self.work.materialize(self._led_postings())
        min_leaders = self._postings.groupBy("node", "weight").agg(
            F.min("leader").alias("home")
        )
        self._homes = self.work.materialize(
            self._in_blocks(min_leaders, "home").drop("weight")
        )

    def _led_postings(self) -> DataFrame:
        """Return the prefix postings that could produce a match, each with its token's leader."""
        postings = self.sets.select(
            "node",
            "size",
            "weight",
            size("prefix").alias("listed"),
            posexplode("prefix").alias("place", "token"),
        )
        token_stats = postings.groupBy("token").agg(
            F.min("node").alias("leader"),
            F.max("node").alias("last"),
            F.min("size").alias("least"),
        )
        shared_tokens = self.work.materialize(
            token_stats.where("leader < last").drop("last")
        )
        # Apply the positional filter against the token's smallest set, which is the loosest bound.
        max_overlap = expr(
            f"listed - place + ({self._percent} * size + 99) DIV 100 - 1"
        )
        can_match = max_overlap * (100 + self._percent) >= self._percent * (
            col("size") + col("least")
        )
        candidates = skew_join(
            postings, shared_tokens, ["token"], spread_by=["node"]
        ).where(can_match)
        return candidates.select("token", "leader", "node", "weight", "place")

    def _in_blocks(self, members: DataFrame, *group_cols: str) -> DataFrame:
        """Hash-partition each group's nodes into blocks of bounded weight.

        Add the group's block count (``blocks``) and each node's ``block`` index.
        """
        members = self.work.materialize(members)
        num_blocks = ceil(F.sum("weight") / (SETS_PER_BLOCK * _MIN_WEIGHT)).alias(
            "blocks"
        )
        block_counts = self.work.materialize(
            members.groupBy(*group_cols).agg(num_blocks)
        )
        joined = skew_join(members, block_counts, group_cols, spread_by=["node"])
        return joined.withColumn("block", pmod(xxhash64("node"), "blocks"))

    def links_at_home(self) -> DataFrame:
        """Run the first pass: find edges within each block of a ``home`` group, plus its leader."""
        tile_id = xxhash64("home", "block").alias("tile")
        node_and_leader = explode(array("node", "home")).alias("node")
        assignments = self._homes.select(tile_id, node_and_leader).distinct()
        all_prefix_positions = sequence(lit(0), size("prefix") - 1)
        tile_rows = self._with_sets(assignments).withColumns(
            {
                "listed": all_prefix_positions,
                "side": lit(0),
                "root": col("node"),
                "home": lit(-1),
                "home_tile": col("node"),
            }
        )
        return self._meet(tile_rows)

    def links_elsewhere(self, roots: DataFrame | None) -> DataFrame:
        """Run the second pass. Sets with the same ``root`` are already known to be connected."""
        nodes = self._homes.select(
            "node", "home", xxhash64("home", "block").alias("home_tile")
        )
        if roots is None:
            nodes = nodes.withColumn("root", col("node"))
        else:
            with_roots = nodes.join(roots, "node", "left")
            nodes = self.work.materialize(
                with_roots.withColumn("root", coalesce("root", "node"))
            )
        postings = self._postings.join(nodes.select("node", "root"), "node")
        token_stats = postings.groupBy("token").agg(
            min_by("root", "node").alias("main"),
            (F.min("root") < F.max("root")).alias("open"),
        )
        cross_component_tokens = self.work.materialize(
            token_stats.where("open").drop("open")
        )

        members = (
            skew_join(
                self._postings, cross_component_tokens, ["token"], spread_by=["node"]
            )
            .groupBy(
                "node", "weight", xxhash64("leader", "main").alias("meeting"), "main"
            )
            .agg(collect_list("place").alias("listed"))
            .join(nodes, "node")
            .withColumn("inside", col("root") == col("main"))
        )
        members = self.work.materialize(members)
        return self._meet(self._with_sets(self._seats(members)))

    def _with_sets(self, assignments: DataFrame) -> DataFrame:
        """Join each tile assignment to its node's shingle set.

        The join key can be skewed, since one node may appear in every tile of a large cluster.
        """
        return skew_join(
            assignments, self.sets.drop("weight"), ["node"], spread_by=["tile"]
        )

    def _seats(self, members: DataFrame) -> DataFrame:
        """Assign the nodes of each comparison group (``meeting``) to tiles.

        Each block outside the leader's component is paired with itself and with every other block.
        """
        block_capacity = SETS_PER_BLOCK * _MIN_WEIGHT
        is_inside = col("inside")
        num_outer = col("outer_blocks")
        num_inner = col("inner_blocks")
        block_counts = members.groupBy("meeting").agg(
            ceil(F.sum(when(~is_inside, col("weight"))) / block_capacity).alias(
                "outer_blocks"
            ),
            ceil(F.sum(when(is_inside, col("weight"))) / block_capacity).alias(
                "inner_blocks"
            ),
        )
        node_hash = xxhash64("node")
        block = when(is_inside, num_outer + pmod(node_hash, num_inner)).otherwise(
            pmod(node_hash, num_outer)
        )
        paired_blocks = sequence(
            lit(0), when(is_inside, num_outer).otherwise(num_outer + num_inner) - 1
        )
        assignments = skew_join(
            members,
            self.work.materialize(block_counts),
            ["meeting"],
            spread_by=["node"],
        )
        assignments = assignments.withColumn("block", block)
        low = least("block", "partner")
        high = greatest("block", "partner")
        return assignments.withColumn("partner", explode(paired_blocks)).withColumns(
            {
                "tile": xxhash64("meeting", low, high),
                "side": signum(col("block") - col("partner")).cast("int"),
            }
        )

    def _meet(self, tile_rows: DataFrame) -> DataFrame:
        """Compare the sets within each tile and return edges as ``one``, ``other``, ``overlap``.

        ``overlap`` is null unless ``every_link`` is set.
        """
        columns = (
            "tile",
            "node",
            "size",
            "tokens",
            "listed",
            "side",
            "root",
            "home",
            "home_tile",
        )
        tiles = (
            tile_rows.select(*columns)
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
        )
        join_fn = partial(
            _join_tiles, percent=self._percent, every_link=self._every_link
        )
        return tiles.mapInArrow(join_fn, "one long, other long, overlap long")


def _join_tiles(batches: Batches, percent: int, every_link: bool) -> Batches:
    for batch in rebatch_by_group(batches, "tile", "tokens", _TILE_BYTES):
        join = TileJoin(batch, percent)
        if every_link:
            edges = join.links(skip_connected=False)
        else:
            left_idx, right_idx = join.connections()
            edges = [(left_idx, right_idx, pa.nulls(len(left_idx), pa.int64()))]
        for left_idx, right_idx, overlaps in edges:
            endpoints = {
                "one": batch["root"].take(left_idx),
                "other": batch["root"].take(right_idx),
            }
            yield pa.record_batch({**endpoints, "overlap": overlaps})
