"""Groups near-duplicate vectors using an exact cosine similarity join over low-dimensional subspaces.

Unit vectors with cosine similarity t have a squared distance of 2 - 2t. For any partition of the coordinates into
blocks, the per-block squared distances sum to that total, so a similar pair is within its proportional share (the
distance budget) in at least one block. Vectors are first randomly rotated to spread their variance across blocks.
Each block is range-joined using a k-d tree, and the candidate pairs are verified against the original vectors.

A range query overlaps many leaves, so vectors are not shuffled by leaf. Instead they are stored once, in chunks keyed
by `slab`, and each pair of chunks (a tile) is joined in a task that traverses the trees locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import union_components
from wardlight.llm.corpus import map_batches, map_groups, settle, with_component_ids
from wardlight.plans.joins import (
    partitioned_cross_join,
    salted_lookup_join,
    get_shuffle_partitions,
)

# Tolerances added to every distance budget, so rounding errors can add candidates but never drop them.
_ROUNDING, _SINGLE_ROUNDING = 1e-9, 1e-4
_PAIRS_PER_BATCH = 1 << 19
_SAMPLES_PER_LEAF = 16


@dataclass(frozen=True)
class SubspaceConfig:
    """Tuning parameters for the similarity join. They affect performance but never the result.

    Each block has about `block_size` coordinates. The trees are fitted on at most `sample_rows` vectors, and a task
    holds two chunks at a time, each with up to about twice `tile_rows` vectors.
    """

    block_size: int = 8
    tile_rows: int = 8192
    sample_rows: int = 16_384
    seed: int = 0


class _Split(NamedTuple):
    """An internal k-d tree node whose cell spans `low` to `high` on the split axis. Leaves are None."""

    axis: int
    low: float
    middle: float
    high: float
    lower: "_Split | None"
    upper: "_Split | None"


@dataclass(frozen=True)
class _SubspaceBlock:
    """A subset of the rotated axes, with its squared-distance budget and the k-d tree that partitions it."""

    axes: np.ndarray
    budget: float
    tree: _Split | None


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _serialize_chunk(slab: pa.Table) -> pa.Table:
    """Serialize a chunk to one binary row. Spark copies binary in bulk but converts arrays element by element."""
    arrays = {
        "nodes": slab["node"].to_numpy(),
        "copies": slab["copies"].to_numpy(),
        "vectors": _to_matrix(slab["vector"]),
    }
    return pa.table(
        {
            "slab": slab["slab"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _deserialize_chunks(
    chunks: list[pa.StructScalar], dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, copies, vectors = (
        b"".join(chunk[name].as_py() for chunk in chunks)
        for name in ("nodes", "copies", "vectors")
    )
    nodes = np.frombuffer(nodes, np.int64)
    copies = np.frombuffer(copies, np.int64)
    return (
        nodes,
        copies,
        np.frombuffer(vectors, f"f{len(vectors) // (len(nodes) * dim)}").reshape(
            -1, dim
        ),
    )


def _rescale_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and norms. Doubles are scaled by an exact power of two to keep their squares in range."""
    if matrix.dtype == np.float64:
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
    values = matrix.astype(np.float64, copy=False)
    return values, np.sqrt(np.einsum("ij,ij->i", values, values))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    values, norms = _rescale_vectors(matrix)
    return values / norms[:, None]


def _build_kd_tree(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
) -> _Split | None:
    """Build a k-d tree of up to `depth` levels, splitting each cell at the median of its highest-variance axis."""
    if depth <= 0 or len(points) < 2 * _SAMPLES_PER_LEAF:
        return None
    axis = points.var(axis=0).argmax()
    median = np.median(points[:, axis])
    is_split_axis = np.arange(len(low)) == axis
    is_below = points[:, axis] < median
    lower = _build_kd_tree(
        points[is_below], low, np.where(is_split_axis, median, high), depth - 1
    )
    upper = _build_kd_tree(
        points[~is_below], np.where(is_split_axis, median, low), high, depth - 1
    )
    return _Split(axis, low[axis], median, high[axis], lower, upper)


def _fit_blocks(
    nodes: DataFrame, dim: int, count: int, min_cosine: float, layout: SubspaceConfig
) -> list[_SubspaceBlock]:
    """Fit blocks for `count` distinct vectors of dimension `dim`, with about sqrt(chunk size) leaves per tree."""
    sample_df = nodes.filter(
        F.pmod("digest.one", F.lit(count)) < layout.sample_rows
    ).limit(layout.sample_rows)
    sample = sample_df.select("vector").toArrow()["vector"]
    unit_vectors = (
        _l2_normalize(_to_matrix(sample)) if len(sample) else np.empty((0, dim))
    )
    rotation = np.linalg.qr(
        np.random.default_rng(layout.seed).standard_normal((dim, dim))
    )[0]
    blocks = []
    depth = int(math.log2(count / _choose_num_chunks(nodes, count, layout)) / 2 + 0.5)
    for axes in np.array_split(rotation, math.ceil(dim / layout.block_size), axis=1):
        infinite_bounds = np.full(axes.shape[1], np.inf)
        tree = _build_kd_tree(
            unit_vectors @ axes, -infinite_bounds, infinite_bounds, depth
        )
        blocks.append(
            _SubspaceBlock(
                axes.copy(),
                (2 - 2 * min_cosine) * axes.shape[1] / dim + _ROUNDING,
                tree,
            )
        )
    return blocks


def _choose_num_chunks(nodes: DataFrame, count: int, layout: SubspaceConfig) -> int:
    """Choose enough chunks to respect the chunk size limit and provide about one tile or more per shuffle partition."""
    return max(
        math.ceil(count / (2 * layout.tile_rows)),
        math.isqrt(2 * get_shuffle_partitions(nodes)),
    )


def _route_queries(
    tree: _Split | None,
    coordinates: np.ndarray,
    targets: np.ndarray,
    queries: np.ndarray,
    slack: np.ndarray | float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's target points with the queries whose range overlaps it, in bounded batches of pairs.

    `slack` is the distance budget minus each query's squared distance to the current cell.
    """
    if not len(targets) or not len(queries):
        return
    if tree is None:
        batch_size = max(1, _PAIRS_PER_BATCH // len(targets))
        yield from (
            (targets, queries[start : start + batch_size])
            for start in range(0, len(queries), batch_size)
        )
        return
    query_coords = coordinates[tree.axis][queries]
    is_below = coordinates[tree.axis][targets] < tree.middle
    slack = slack + np.square(query_coords - query_coords.clip(tree.low, tree.high))
    children = (tree.lower, is_below, tree.low, tree.middle), (
        tree.upper,
        ~is_below,
        tree.middle,
        tree.high,
    )
    for child, in_child, low, high in children:
        child_slack = slack - np.square(query_coords - query_coords.clip(low, high))
        in_range = np.flatnonzero(child_slack >= 0)
        yield from _route_queries(
            child,
            coordinates,
            targets[in_child],
            queries[in_range],
            child_slack[in_range],
        )


def _dot_products(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, using one matrix product when the pairs are dense (e.g. near-duplicates)."""
    masks = np.zeros((2, len(points)), bool)
    masks[0, left] = masks[1, right] = True
    if np.count_nonzero(masks[0]) * np.count_nonzero(masks[1]) > 16 * len(left):
        return np.einsum(
            "ij,ij->i", points.take(left, axis=0), points.take(right, axis=0)
        )
    return (points[masks[0]] @ points[masks[1]].T)[
        masks[0].cumsum()[left] - 1, masks[1].cumsum()[right] - 1
    ]


def _find_candidate_pairs(
    block: _SubspaceBlock,
    points: np.ndarray,
    sq_norms: np.ndarray,
    targets: np.ndarray,
    queries: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, target) index pairs, with query > target, that may be within the block's distance budget."""
    # Augment the points so that a dot product equals (budget - squared distance) / 2. Single precision is enough
    # for candidate generation, because verified pairs are rechecked against the exact budget.
    budget = block.budget + _SINGLE_ROUNDING
    ones = np.ones(len(points))
    target_matrix = np.column_stack([points, ones, -sq_norms / 2]).astype(np.float32)
    query_matrix = np.column_stack([points, (budget - sq_norms) / 2, ones]).astype(
        np.float32
    )
    for target_idx, query_idx in _route_queries(
        block.tree, points.T.copy(), targets, queries, block.budget + _ROUNDING
    ):
        left, right = np.divmod(
            np.flatnonzero(
                query_matrix.take(query_idx, axis=0) @ target_matrix[target_idx].T >= 0
            ),
            len(target_idx),
        )
        left, right = query_idx[left], target_idx[right]
        yield left[left > right], right[left > right]


def _join_tile(
    target_chunk: pa.StructScalar,
    query_chunk: pa.StructScalar,
    blocks: list[_SubspaceBlock],
    min_cosine: float,
) -> pa.RecordBatch:
    """Range-join two chunks, or self-join one. Return each linked node's `links` count and `root`, not the pairs.

    A pair is counted only in the first block where it is within budget, so link counts can safely be summed.
    """
    is_self_join = target_chunk["slab"] == query_chunk["slab"]
    nodes, copies, matrix = _deserialize_chunks(
        [target_chunk] if is_self_join else [target_chunk, query_chunk],
        len(blocks[0].axes),
    )
    targets = np.arange(target_chunk["nodes"].as_buffer().size // nodes.itemsize)
    queries = targets if is_self_join else np.arange(len(targets), len(nodes))
    values, norms = _rescale_vectors(matrix)
    projected = [values @ block.axes / norms[:, None] for block in blocks]
    sq_norms = [np.einsum("ij,ij->i", points, points) for points in projected]

    def is_within_budget(idx: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sq_distances = (
            sq_norms[idx][left]
            + sq_norms[idx][right]
            - 2 * _dot_products(projected[idx], left, right)
        )
        return sq_distances <= blocks[idx].budget

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for block_idx, block in enumerate(blocks):
        for left, right in _find_candidate_pairs(
            block, projected[block_idx], sq_norms[block_idx], targets, queries
        ):
            is_match = (
                _dot_products(values, left, right) / (norms[left] * norms[right])
                >= min_cosine
            )
            for check_idx in range(block_idx + 1):
                if not is_match.any():
                    break
                left, right = left[is_match], right[is_match]
                is_match = is_within_budget(check_idx, left, right) == (
                    check_idx == block_idx
                )
            if is_match.any():
                left, right = left[is_match], right[is_match]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots = union_components(roots, left, right)
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _join_same_dimension(
    nodes: DataFrame, dim: int, count: int, min_cosine: float, layout: SubspaceConfig
) -> DataFrame:
    """Self-join the `count` distinct vectors of dimension `dim`, one tile at a time."""
    same_dim_nodes = nodes.filter(F.size("vector") == dim)
    blocks = nodes.sparkSession.sparkContext.broadcast(
        _fit_blocks(same_dim_nodes, dim, count, min_cosine, layout)
    )
    num_chunks = _choose_num_chunks(same_dim_nodes, count, layout)
    partitioned = same_dim_nodes.select(
        "node",
        "copies",
        "vector",
        F.pmod(F.xxhash64("node"), F.lit(num_chunks)).alias("slab"),
    )
    schema = "slab bigint, nodes binary, copies binary, vectors binary"
    chunks = settle(
        map_groups(partitioned, ["slab"], num_chunks, _serialize_chunk, schema), "slabs"
    )
    tiles = partitioned_cross_join(
        *(chunks.select(F.struct("*").alias(side)) for side in ("one", "other"))
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _join_tile(*tile, blocks.value, min_cosine)
                for tile in zip(batch["one"], batch["other"])
            )

    # Keep each pair of chunks once, alternating which is on the left to balance the tiles across chunks.
    id_diff = F.col("one.slab") - F.col("other.slab")
    return map_batches(
        tiles.filter((id_diff >= 0) == (id_diff % 2 == 0)),
        join_tiles,
        "node bigint, root bigint, links bigint",
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    layout: SubspaceConfig = SubspaceConfig(),
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows by similarity, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`; no link is missed. Each
    connected component is identified by its lowest id, which is the one marked `kept`. Vectors that are null, all zero
    or contain a null or non-finite value have no links, and vectors of different dimensions are never linked.
    Duplicate rows are linked to each other. A row with a null id is never kept. Identical vectors are deduplicated
    before the join, but every input row appears in the output.
    """
    vector = F.col("embedding")
    digest = F.struct(
        F.xxhash64(vector).alias("one"), F.xxhash64(F.size(vector), vector).alias("two")
    )
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        vector if is_float32 else vector.cast("array<double>"),
    )
    deduplicated = (
        rows.filter(_is_valid_vector(vector))
        .groupBy("embedding")
        .agg(F.count("*"), F.min("vec_id"))
    )
    with_ids = deduplicated.select("*", digest, F.monotonically_increasing_id())
    nodes = settle(
        with_ids.toDF("vector", "copies", "first", "digest", "node"), "distinct_vectors"
    )

    dim_counts = (
        nodes.groupBy(F.size("vector")).count().filter(F.col("count") > 1).collect()
    )
    duplicate_links = nodes.select(
        "node", F.col("node").alias("root"), (F.col("copies") - 1).alias("links")
    )
    similarity_links = (
        _join_same_dimension(nodes, dim, count, min_cosine, layout)
        for dim, count in dim_counts
    )
    links = settle(
        reduce(DataFrame.union, similarity_links, duplicate_links), "vector_links"
    )
    components = with_component_ids(
        nodes.select("node", "first", "digest"), links.select("node", "root")
    )
    node_stats = components.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )

    row_digests = rows.select(
        "vec_id", F.when(_is_valid_vector(vector), digest).alias("digest")
    )
    joined = salted_lookup_join(
        row_digests,
        settle(node_stats, "vector_groups"),
        ["digest"],
        spread_by=["vec_id"],
        how="left",
    )
    component_id = F.coalesce("leader", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
