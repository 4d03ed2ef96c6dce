"""Near-duplicate detection for embeddings, using a pivot-permutation index.

Similar vectors rank a set of reference points, the *pivots*, in nearly the same order (Chávez, Figueroa and Navarro,
2008). A vector's *signature* is its nearest pivots in order, and it is added to the posting lists of the first few.
Two vectors in the same list are candidates if their signatures share enough pivots (Tellez, Chávez and Navarro,
2013). Candidates are verified by cosine similarity in double precision, and each match becomes an edge. There are no
false positives, though a few matches are missed.

Identical vectors are indexed once. Long posting lists are split into blocks, and each pair of blocks (a *tile*) is a
separate task that returns one row per vector rather than per pair. Postings carry vectors quantized to 16 bits, which
decides every pair whose similarity is further from the threshold than the quantization error. Full-precision vectors
are fetched for the remaining pairs.

Vectors within half the threshold angle of a pivot all match each other, by the triangle inequality. If there are enough
to fill a block, they form a *cluster* (the ``crowd`` column), whose internal edges are counted from its size without
comparing vectors. A tight group of near-duplicates therefore takes linear time. A looser group still needs all its
tiles, which are distributed across all tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.batches import Batches
from holdfast.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    connected_components,
    summarise_edges,
)
from holdfast.llm.incidence import IncidenceMatrix, count_overlaps
from holdfast.llm.ragged import lengths_to_offsets, lengths_to_row_indices, ranges
from holdfast.llm.samples import bounded_sample
from holdfast.llm.segments import to_binary_array, flatten_bytes
from holdfast.runtime import broadcast_if_small, checkpointed
from holdfast.skew import join_salted

_MAX_WORKING_CELLS = 2**21

# Safety margin that keeps clusters inside half the threshold angle, so rounding cannot cause a false positive.
_ROUNDING_TOLERANCE = 1e-9
_NO_CLUSTER = -1
_CLUSTER_KEYS = ["space", "crowd"]
_POSTING_LIST_KEYS = ["space", "pivot"]
_TILE_KEYS = [*_POSTING_LIST_KEYS, "low", "high"]

_QUANTIZATION_SCALE = 2**15 - 1
_TILE_ASSIGNMENT_COLUMNS = ["serial", "pivot", "low", "high", "block"]
_SCREENED_SCHEMA = ", ".join(
    [EDGE_SUMMARY_SCHEMA, *(f"{name} long" for name in _TILE_ASSIGNMENT_COLUMNS)]
)


@dataclass(frozen=True)
class PivotIndex:
    """Matches rows of ``vec_id``, ``embedding`` and ``label`` that have equal labels and high cosine similarity.

    Attributes:
        threshold: Minimum cosine similarity for a match.
        described_by: Number of nearest pivots in a vector's signature.
        posted_in: Number of those pivots it is indexed under. Higher values improve recall but shuffle more data.
        min_shared: Number of pivots two signatures must share before the vectors are compared.
        max_pivots: Maximum size of the sample that pivots are selected from. Up to this limit, the sample grows with
            the square root of the largest label's size, which balances computing signatures against searching lists.
        block_rows: Approximate maximum number of vectors per posting list block, and the minimum cluster size.
    """

    threshold: float = 0.93
    described_by: int = 16
    posted_in: int = 5
    min_shared: int = 4
    max_pivots: int = 16_384
    block_rows: int = 1024

    def __post_init__(self) -> None:
        pivot_counts = self.posted_in, self.min_shared
        if (
            not 0 < self.threshold <= 1
            or min(*pivot_counts, self.max_pivots, self.block_rows) < 1
        ):
            raise ValueError(
                f"The threshold must be above 0 and at most 1, and the sizes positive: {self}"
            )
        if max(pivot_counts) > self.described_by:
            raise ValueError(
                f"posted_in and min_shared cannot exceed described_by: {self}"
            )

    def near_duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

        A row has no matches, and is kept, if its id or label is null, or its vector is null, empty or zero or
        contains a null or non-finite value. Vectors of different lengths never match. Duplicate rows are preserved
        and match each other. Empty input returns an empty result. Other columns are ignored.
        """
        vectors = _prepare_vectors(embeddings)
        valid = vectors.where("is_usable")
        dedup_aggs = (
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        nodes = checkpointed(valid.groupBy("space", "digest").agg(*dedup_aggs))
        edges = checkpointed(self._search(nodes.drop("digest")))
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_stats = (
            nodes.drop("vector")
            .join(degrees, "node", "left")
            .join(connected_components(edges), "node", "left")
        )

        annotated = join_salted(
            valid.drop("vector"), node_stats, ["space", "digest"], "vec_id"
        )
        annotated = annotated.unionByName(
            vectors.where("NOT is_usable").select("vec_id"), allowMissingColumns=True
        )
        component_id = coalesce("root", "node", "vec_id")
        return annotated.select(
            "vec_id",
            (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def recall(
        self, embeddings: DataFrame, result: DataFrame, probes: int = 1000
    ) -> float:
        """Estimate the recall of ``result`` by brute-force comparison of up to ``probes`` vectors with all vectors."""
        vectors = (
            _prepare_vectors(embeddings)
            .where("is_usable")
            .select("vec_id", xxhash64("space").alias("space"), "vector")
        )
        degrees = result.groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
        sample = (
            bounded_sample(vectors, "vec_id", probes).join(degrees, "vec_id").toArrow()
        )
        spaces = sample["space"].to_numpy()
        queries = _normalise_vectors(sample["vector"])
        threshold = self.threshold

        def count_matches(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in _row_slices(len(batch), len(queries)):
                    is_similar = (
                        _normalise_vectors(batch["vector"][chunk], queries.shape[1])
                        @ queries.T
                        >= threshold
                    )
                    yield pa.record_batch(
                        {
                            "n": [
                                np.sum(
                                    is_similar
                                    & np.equal.outer(batch["space"][chunk], spaces)
                                )
                            ]
                        }
                    )

        n_true_matches = (
            vectors.mapInArrow(count_matches, "n long").agg(F.sum("n")).first()[0] or 0
        ) - len(sample)
        return (
            sample["n_links"].to_numpy().sum() / n_true_matches
            if n_true_matches > 0
            else 1.0
        )

    def _pivots(self, nodes: DataFrame) -> np.ndarray:
        """Sample pivots at least twice the threshold angle apart. Closer ones would split near-duplicate groups."""
        max_space_size = (
            nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 1
        )
        sample_size = min(
            self.max_pivots, math.ceil(self.posted_in * math.sqrt(max_space_size))
        )
        pivots = _normalise_vectors(
            bounded_sample(nodes, "node", sample_size)
            .select("vector")
            .toArrow()["vector"]
        )
        n_selected = 0
        for candidate in pivots:
            if not np.any(pivots[:n_selected] @ candidate > 2 * self.threshold**2 - 1):
                pivots[n_selected], n_selected = candidate, n_selected + 1
        return pivots[:n_selected]

    def _search(self, nodes: DataFrame) -> DataFrame:
        index_columns = {
            "own": self._description(self._pivots(nodes)),
            "serial": monotonically_increasing_id(),
        }
        indexed = checkpointed(nodes.withColumns(index_columns)).select(
            *nodes.columns, "serial", "own.*"
        )
        cluster_aggs = (
            count("*").alias("n_nodes"),
            F.sum("copies").alias("n_rows"),
            F.min("node").alias("root"),
        )
        clusters = (
            indexed.where(col("crowd") != _NO_CLUSTER)
            .groupBy(*_CLUSTER_KEYS)
            .agg(*cluster_aggs)
        )
        with_clusters = indexed.join(
            broadcast_if_small(clusters.where(col("n_nodes") >= self.block_rows)),
            _CLUSTER_KEYS,
            "left",
        )
        in_cluster = isnotnull("root")
        intra_cluster_edges = with_clusters.where(in_cluster).select(
            "node", "root", col("n_rows") - col("copies")
        )

        cluster_id = (
            when(in_cluster, col("crowd")).otherwise(_NO_CLUSTER).alias("crowd")
        )
        pivot = explode(F.slice("pivots", 1, self.posted_in)).alias("pivot")
        postings = with_clusters.select(
            "space", "node", "copies", "serial", "pivots", "code", cluster_id, pivot
        )
        return self._verify(self._in_tiles(postings), indexed).union(
            intra_cluster_edges
        )

    def _verify(self, tiled_postings: DataFrame, indexed: DataFrame) -> DataFrame:
        """Find the edges in all tiles: screen with quantized vectors, then verify uncertain pairs at full precision."""
        settings = self.posted_in, self.min_shared, self.threshold
        screened = checkpointed(
            tiled_postings.groupBy(*_TILE_KEYS).applyInArrow(
                lambda tile: _screen_tile(tile, *settings), _SCREENED_SCHEMA
            )
        )
        is_uncertain = isnotnull("serial")
        uncertain = indexed.join(
            broadcast_if_small(
                screened.where(is_uncertain).select(*_TILE_ASSIGNMENT_COLUMNS)
            ),
            "serial",
        )
        verified = uncertain.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: _verify_uncertain_pairs(tile, *settings), EDGE_SUMMARY_SCHEMA
        )
        return (
            screened.where(~is_uncertain)
            .drop(*_TILE_ASSIGNMENT_COLUMNS)
            .union(verified)
        )

    def _description(self, pivots: np.ndarray) -> Column:
        """Return a struct of each vector's quantized ``code``, nearest ``pivots`` in order, and cluster id.

        The cluster id, ``crowd``, is the nearest pivot if that is within half the threshold angle.
        """
        signature_length = min(self.described_by, len(pivots))
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2)

        def encode_vectors(vectors: pa.Array) -> pa.Array:
            nearest = np.empty((len(vectors), signature_length), np.int32)
            is_near_pivot = np.empty(len(vectors), bool)
            chunks = _row_slices(len(vectors), max(pivots.shape))
            for chunk in chunks:
                distances = (
                    -_normalise_vectors(vectors[chunk], pivots.shape[1]) @ pivots.T
                )
                top_k = np.sort(
                    np.argpartition(distances, signature_length - 1)[
                        :, :signature_length
                    ]
                )
                order = np.argsort(
                    np.take_along_axis(distances, top_k, 1), kind="stable"
                )
                nearest[chunk] = np.take_along_axis(top_k, order, 1)
                is_near_pivot[chunk] = (
                    -distances.min(axis=1) >= half_angle_cosine + _ROUNDING_TOLERANCE
                )
            signatures = pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * signature_length, nearest.ravel()
            )
            cluster_ids = np.where(is_near_pivot, nearest[:, 0], _NO_CLUSTER)
            codes = pa.chunked_array(
                [_quantize_vectors(vectors[chunk]) for chunk in chunks], pa.binary()
            ).combine_chunks()
            return pa.StructArray.from_arrays(
                [signatures, cluster_ids, codes], ["pivots", "crowd", "code"]
            )

        return arrow_udf(encode_vectors, "pivots array<int>, crowd int, code binary")(
            "vector"
        )

    def _in_tiles(self, postings: DataFrame) -> DataFrame:
        """Assign each posting a ``block`` and replicate it to every tile (``low``, ``high``) that needs it.

        Blocks are numbered consecutively within a posting list, ordered by cluster. Cluster members skip the blocks
        of their own cluster.
        """
        block_ranges = postings.groupBy(*_POSTING_LIST_KEYS, "crowd").agg(
            ceil(count("*") / self.block_rows).alias("blocks")
        )
        list_window = W.partitionBy(*_POSTING_LIST_KEYS)
        block_offset = F.sum("blocks").over(list_window.orderBy("crowd")) - col(
            "blocks"
        )
        block_ranges = block_ranges.withColumns(
            {"first": block_offset, "total": F.sum("blocks").over(list_window)}
        )
        with_ranges = postings.join(
            broadcast_if_small(block_ranges.where("total > 1")),
            [*_POSTING_LIST_KEYS, "crowd"],
            "left",
        )
        with_ranges = with_ranges.fillna({"blocks": 1, "first": 0, "total": 1})

        first_block, step = col("first"), col("step")
        n_skipped = when(col("crowd") == _NO_CLUSTER, 0).otherwise(col("blocks"))
        n_tiles = col("total") - n_skipped
        replicated = with_ranges.withColumn(
            "step", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1)))
        )
        block = first_block + pmod(xxhash64("node"), "blocks")
        other_block = step + when(step >= first_block, n_skipped).otherwise(0)
        tile_columns = {
            "block": block,
            "low": least(block, other_block),
            "high": greatest(block, other_block),
        }
        return replicated.withColumns(tile_columns).drop(
            "crowd", "blocks", "first", "total", "step"
        )


def _screen_tile(
    tile: pa.Table, lists_per_vector: int, min_shared: int, threshold: float
) -> pa.Table:
    """Return the edges confirmed by quantized vectors, then the tile assignment of each row in an uncertain pair."""
    tile = tile.sort_by("block")
    confirmed, uncertain = _classify_quantized_pairs(
        tile, _candidates(tile, lists_per_vector, min_shared), threshold
    )
    assignments = (
        tile.select(_TILE_ASSIGNMENT_COLUMNS)
        .take(np.unique(uncertain))
        .cast(pa.schema(dict.fromkeys(_TILE_ASSIGNMENT_COLUMNS, pa.int64())))
    )
    return pa.concat_tables(
        [_summarise_tile_edges(tile, confirmed), assignments], promote_options="default"
    )


def _verify_uncertain_pairs(
    tile: pa.Table, lists_per_vector: int, min_shared: int, threshold: float
) -> pa.Table:
    """Return the edges among pairs that :func:`_screen_tile` left uncertain, by double-precision cosine similarity."""
    tile = tile.sort_by("block")
    _, uncertain = _classify_quantized_pairs(
        tile, _candidates(tile, lists_per_vector, min_shared), threshold
    )
    return _summarise_tile_edges(
        tile,
        uncertain[
            :,
            _pair_dot_products(_normalise_vectors(tile["vector"]), uncertain)
            >= threshold,
        ],
    )


def _summarise_tile_edges(tile: pa.Table, pairs: np.ndarray) -> pa.Table:
    return summarise_edges(tile["node"].to_numpy(), tile["copies"].to_numpy(), *pairs)


def _candidates(tile: pa.Table, lists_per_vector: int, min_shared: int) -> np.ndarray:
    """Return the row index pairs that share enough pivots, one pair per column.

    A pair that occurs in several posting lists is only returned for the list with the lowest pivot id.
    """
    n_left_rows = pc.sum(pc.equal(tile["block"], tile["low"])).as_py()
    is_diagonal = tile["low"][0] == tile["high"][0]
    sides = slice(0, n_left_rows), slice(0 if is_diagonal else n_left_rows, len(tile))
    pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)

    def count_shared(mask: np.ndarray) -> np.ndarray:
        return count_overlaps(
            *(
                IncidenceMatrix(pivots[side][mask[side]], mask[side].sum(axis=1))
                for side in sides
            )
        )

    in_lower_list = (pivots < tile["pivot"][0].as_py()) & (
        np.arange(pivots.shape[1]) < lists_per_vector
    )
    is_candidate = (count_shared(pivots >= 0) >= min(min_shared, pivots.shape[1])) & (
        count_shared(in_lower_list) == 0
    )
    left, right = np.nonzero(np.triu(is_candidate, 1) if is_diagonal else is_candidate)
    return np.stack([left, right + sides[1].start])


def _classify_quantized_pairs(
    tile: pa.Table, pairs: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that match regardless of quantization error, and those within that error of the threshold.

    Quantized vectors are integers with exact dot products, so both passes over a tile find the same uncertain pairs.
    """
    codes = (
        flatten_bytes(tile["code"].combine_chunks())[0]
        .view("<i2")
        .reshape(len(tile), -1)
        .astype(float)
    )
    max_vector_error = math.sqrt(codes.shape[1]) / (2 * _QUANTIZATION_SCALE)
    margin = _pair_dot_products(codes, pairs) / _QUANTIZATION_SCALE**2 - threshold
    error_bound = 2 * max_vector_error + max_vector_error**2 + _ROUNDING_TOLERANCE
    return pairs[:, margin > error_bound], pairs[:, np.abs(margin) <= error_bound]


def _pair_dot_products(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    products = np.empty(pairs.shape[1])
    for chunk in _row_slices(len(products), vectors.shape[1]):
        products[chunk] = np.einsum("ij,ij->i", *vectors[pairs[:, chunk]])
    return products


def _quantize_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalise the vectors and quantize each component to a 16-bit integer."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = _normalise_vectors(vectors)[
        lengths_to_row_indices(lengths), ranges(0, lengths)
    ]
    return to_binary_array(
        np.rint(components * _QUANTIZATION_SCALE).astype("<i2"),
        lengths_to_offsets(lengths),
    ).cast(pa.binary())


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each ``vector`` with its blocking key (``space``), a 128-bit ``digest`` and an ``is_usable`` flag."""
    vector = col("embedding")
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_usable = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )
    return embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        struct("label", size(vector).alias("length")).alias("space"),
        struct(
            xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
        ).alias("digest"),
        coalesce(
            is_usable & isnotnull("vec_id") & isnotnull("label"), lit(False)
        ).alias("is_usable"),
    )


def _normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """L2-normalise the vectors in double precision, then zero-pad or truncate them to a common ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 0)))
    matrix[lengths_to_row_indices(lengths), ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _row_slices(n_rows: int, width: int) -> list[slice]:
    chunk_size = max(1, _MAX_WORKING_CELLS // max(width, 1))
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]
