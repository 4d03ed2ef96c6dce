"""Exact n-gram Jaccard similarity self-join, implemented as a blocked sparse matrix multiplication.

Multiplying the document-by-n-gram incidence matrix by its transpose gives all pairwise intersection sizes. The rows
are partitioned into bounded-size blocks, and each task multiplies a pair of blocks (a *tile*). It keeps the pairs that
meet the minimum overlap for their set sizes, and returns one row per document rather than one per pair. Most tiles
are pruned:

* Documents with identical n-gram sets are collapsed into one row.
* Prefix filtering: rows with no prefix n-gram in common cannot match (:mod:`holdfast.llm.shingles`). Rows that share
  one are assigned to the same blocks, which concentrates the product near the diagonal.
* Diagonal tiles are computed first. After that, a tile is only needed where rows from different components have
  compatible sizes and share a prefix n-gram, so a cluster of near-duplicates takes linear time.

The cost is still quadratic for a large group of documents that share most of their text but fall below the threshold.
Those tiles are distributed across all tasks.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from holdfast.llm.batches import select_texts
from holdfast.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    connected_components,
    summarise_edges,
)
from holdfast.llm.incidence import count_overlaps
from holdfast.llm.shingles import compute_shared_prefixes, build_shingle_sets
from holdfast.runtime import broadcast_if_small, checkpointed, create_small_df
from holdfast.skew import join_salted, with_group_aggregates

# The blocks of a multi-block group form a tree: about 1 in _VISITOR_ODDS rows is replicated to the parent block.
_VISITOR_ODDS = 16
_CHILD_BLOCKS = 4

# Components with at least this many rows get dedicated blocks, which need not be compared with each other.
_OWN_BLOCKS_FROM = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Finds near-duplicate documents by the Jaccard similarity of their word n-grams, compared as 64-bit hashes.

    Texts are tokenised on ASCII whitespace, and only A to Z are lowercased.

    Attributes:
        width: Number of words per n-gram. A shorter text is treated as a single n-gram.
        threshold: Minimum Jaccard similarity (intersection over union), checked with integer arithmetic.
        block_rows: Approximate maximum number of documents per block.
        block_ngrams: Approximate maximum number of n-grams per block. Neither block limit affects the result.
    """

    width: int = 5
    threshold: float = 0.75
    block_rows: int = 1024
    block_ngrams: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self._ratio <= 1
            or min(self.width, self.block_rows, self.block_ngrams) < 1
        ):
            raise ValueError(
                f"The threshold must be above 0 and at most 1, and the sizes positive: {self}"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, documents: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

        ``count_links`` adds ``n_links``, the number of other rows that match directly. This disables pruning of
        already connected tiles, so runtime is quadratic in the size of the largest near-duplicate cluster.

        Rows with a null text, no words or a null id never match. Rows with a duplicate id each produce an output row
        and share a component. Empty input returns an empty result. Other columns are ignored.
        """
        texts = select_texts(documents)
        prefixes = checkpointed(compute_shared_prefixes(texts, self.width, self._ratio))
        can_link = (col("size") > 0) & isnotnull("doc_id")
        digest_aggs = {"node": (F.min, "doc_id"), "copies": (F.sum, lit(1))}
        members = checkpointed(
            with_group_aggregates(
                prefixes.where(can_link), ["digest"], "doc_id", **digest_aggs
            )
        )

        entries = _shared_prefix_entries(members.where(col("doc_id") == col("node")))
        nodes = checkpointed(
            entries.groupBy("node", "size", "copies").agg(F.min("first").alias("group"))
        )
        candidate_ids = broadcast_if_small(nodes.select("node"))
        node_texts = checkpointed(
            texts.toDF("node", "text").join(candidate_ids, "node", "left_semi")
        )

        roots = create_small_df(documents.sparkSession, [], "node long, root long")
        if not count_links:
            roots = connected_components(
                self._multiply(self._diagonal_tiles(nodes), node_texts)
            )
        links = checkpointed(
            self._multiply(self._remaining_tiles(nodes, entries, roots), node_texts)
        )
        if not links.isEmpty():
            roots = connected_components(roots.union(links.select("node", "root")))
        if count_links:
            roots = (
                links.groupBy("node")
                .agg(F.sum("n_links").alias("n_links"))
                .join(roots, "node", "left")
            )

        labelled = join_salted(
            members.drop("prefix", "digest"), roots, ["node"], "doc_id", "left"
        )
        labelled = labelled.unionByName(
            prefixes.where(~can_link).select("doc_id", "size"), allowMissingColumns=True
        )
        n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
        return labelled.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "node", "doc_id").alias("component_id"),
            *([n_links.alias("n_links")] if count_links else []),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping each component's minimum id and all null ids. All columns are preserved.

        Among rows with the same id and the same text of at least one word, the one whose JSON sorts first is kept.
        """
        id_counts = (
            self.components(documents)
            .where("n_shingles > 0")
            .groupBy("doc_id", "component_id")
            .count()
        )
        is_canonical = col("doc_id") == col("component_id")
        duplicates = checkpointed(id_counts.where(~is_canonical | (col("count") > 1)))
        deduped = documents.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        if not (
            repeated_ids := duplicates.where(is_canonical).select("doc_id")
        ).isEmpty():
            repeated_rows = documents.join(
                broadcast_if_small(repeated_ids), "doc_id", "left_semi"
            )
            first_row = min_by(struct("*"), to_json(struct("*"))).alias("row")
            deduped = deduped.unionByName(
                repeated_rows.groupBy("doc_id", "text").agg(first_row).select("row.*")
            )
        return deduped.to(documents.schema.toNullable())

    def _in_parts(self, nodes: DataFrame) -> DataFrame:
        """Add a ``part`` column that hash-partitions each ``group`` into as many blocks as its size requires."""
        row_weight = greatest(
            col("size"), lit(-(-self.block_ngrams // self.block_rows))
        )
        sized = with_group_aggregates(
            nodes, ["group"], "node", load=(F.sum, row_weight)
        )
        return sized.withColumn(
            "part",
            pmod(xxhash64("node", "group"), ceil(col("load") / self.block_ngrams)),
        )

    def _diagonal_tiles(self, nodes: DataFrame) -> DataFrame:
        """Assign each row to its block's diagonal tile, and replicate a sample to the parent block's tile."""
        is_sampled = (col("part") > 0) & (pmod(F.hash("node"), lit(_VISITOR_ODDS)) == 0)
        parts = array_compact(
            array("part", when(is_sampled, floor(col("part") / _CHILD_BLOCKS)))
        )
        assigned = self._in_parts(nodes).select(
            "node", "copies", "group", explode(parts).alias("part")
        )
        block = xxhash64("group", "part")
        return assigned.select(
            "node", "copies", block.alias("block"), block.alias("other_block")
        )

    def _remaining_tiles(
        self, nodes: DataFrame, entries: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Pair each row with every block that may contain a match from a different component in ``roots``."""
        labelled = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        labelled = with_group_aggregates(
            labelled, ["root"], "node", n_rows=(F.sum, lit(1))
        )
        group = when(col("n_rows") >= _OWN_BLOCKS_FROM, xxhash64("root")).otherwise(
            col("group")
        )
        assigned = self._in_parts(checkpointed(labelled.withColumn("group", group)))
        assigned = assigned.select(
            "node", "root", "n_rows", xxhash64("group", "part").alias("block")
        )

        bounds = struct(
            *(
                f(name).alias(f"{f.__name__}_{name}")
                for name in ("root", "size")
                for f in (F.min, F.max)
            )
        )
        postings = sort_array(collect_set(struct("node", "copies"))).alias("holders")
        largest = F.max(struct("n_rows", "root")).alias("largest")
        cells = (
            entries.join(assigned, "node")
            .groupBy("column", "block")
            .agg(bounds.alias("own"), largest, postings)
        )
        num, denom = self._ratio.as_integer_ratio()
        candidates = _candidate_block_pairs(checkpointed(cells)).where(
            (
                least("own.min_root", "other.min_root")
                != greatest("own.max_root", "other.max_root")
            )
            & (col("own.max_size") * denom >= col("other.min_size") * num)
            & (col("other.max_size") * denom >= col("own.min_size") * num)
        )
        by_tile = candidates.groupBy("block", "other_block").agg(
            flatten(collect_set("holders")).alias("holders")
        )
        return by_tile.select(inline(array_distinct("holders")), "block", "other_block")

    def _multiply(
        self, tile_assignments: DataFrame, node_texts: DataFrame
    ) -> DataFrame:
        """Compute each tile's edge summary. Rows are shuffled as text, which is smaller than their n-grams."""
        tile_keys = {
            "low": least("block", "other_block"),
            "high": greatest("block", "other_block"),
        }
        tiles = (
            tile_assignments.join(node_texts, "node")
            .withColumns(tile_keys)
            .groupBy(*tile_keys)
        )
        settings = self.width, self._ratio
        return tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, *settings), EDGE_SUMMARY_SCHEMA
        )


def _find_tile_edges(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("block")
    texts = tile["text"].combine_chunks()
    n_left = pc.sum(pc.equal(tile["block"], tile["low"])).as_py()
    is_diagonal = tile["low"][0] == tile["high"][0]
    lhs = build_shingle_sets(texts[:n_left], width)
    rhs = lhs if is_diagonal else build_shingle_sets(texts[n_left:], width)
    num, denom = threshold.as_integer_ratio()
    is_match = (
        count_overlaps(lhs, rhs) * np.int64(num + denom)
        >= np.add.outer(lhs.sizes, rhs.sizes) * num
    )
    left, right = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
    right += 0 if is_diagonal else n_left
    return summarise_edges(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), left, right
    )


def _candidate_block_pairs(cells: DataFrame) -> DataFrame:
    """Self-join blocks on ``column``, skipping pairs where both sides contain only that column's largest component.

    Those pairs are never generated, since their number is quadratic in the block count of a near-duplicate cluster.
    """
    cells = with_group_aggregates(cells, ["column"], "block", leader=(F.max, "largest"))
    is_outside = (col("own.min_root") != col("leader.root")) | (
        col("own.max_root") != col("leader.root")
    )
    cells = checkpointed(
        cells.select(
            "column", "block", "own", "holders", is_outside.alias("is_outside")
        )
    )
    # Cells with rows outside the largest component join to all cells; cells entirely inside it only to outside ones.
    join_flag = explode(array_distinct(array(lit(True), ~col("is_outside")))).alias(
        "is_outside"
    )
    other_cells = cells.select(
        "column",
        col("block").alias("other_block"),
        col("own").alias("other"),
        join_flag,
    )
    return join_salted(cells, other_cells, ["column", "is_outside"], "block")


def _shared_prefix_entries(nodes: DataFrame) -> DataFrame:
    """Return a row per node and prefix ``column`` shared with another node, with its minimum node id as ``first``."""
    entries = nodes.select("node", "size", "copies", explode("prefix").alias("column"))
    with_bounds = with_group_aggregates(
        entries, ["column"], "node", first=(F.min, "node"), last=(F.max, "node")
    )
    return checkpointed(with_bounds.where(col("first") != col("last")).drop("last"))
