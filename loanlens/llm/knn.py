"""An exact top-k join by inner product, using Voronoi partitioning (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all data vectors onto a sphere, where the highest inner product is the smallest distance.
Queries and data are partitioned by nearest pivot. Compact cell summaries bound the distance from a cell's pivot to the
neighbours of its queries, and a data vector is replicated only to the query groups whose search radius covers it.
Tasks then compare a group of queries with a block of data in exact integer arithmetic. Skewed cells are split by hash.

Pruning depends on how clustered the data is. With uniformly distributed vectors, every query group needs all the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from loanlens.llm.staging import store, materialise_and_count
from loanlens.llm.texts import mix64

PIVOTS = 256
SAMPLE_PER_PIVOT = 16
REFINEMENTS = 4
QUERIES_PER_GROUP = 2048
VECTORS_PER_BLOCK = 8192
MAX_SCORES_PER_BATCH = 1 << 20
# Distances on the unit sphere are computed in doubles; this tolerance stops rounding errors from pruning a neighbour.
ROUNDING_TOLERANCE = 1e-5

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: str, scale: int) -> Column:
    """Convert each component x to the integer floor(scale * x); null if the vector is null or not entirely finite."""
    doubles = col(vector).cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors of up to ``width`` components to points where a smaller distance means a higher inner product."""

    width: int
    max_norm: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_padded_matrix(vectors, self.width) / max(self.max_norm, 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _prepare_vectors(
    rows: DataFrame, key: str, vector: str
) -> tuple[DataFrame, int, _SphereTransform]:
    """Return the valid vectors deduplicated by ``id``, their count, and a transform with their maximum width and norm."""
    projected_df = rows.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    valid_df = projected_df.filter(col("id").isNotNull() & forall("vector", isnotnull))
    deduplicated_df, count = materialise_and_count(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        deduplicated_df,
        count,
        _SphereTransform(
            *deduplicated_df.agg(F.max(size("vector")), F.max(norm)).first()
        ),
    )


def _choose_pivots(data: DataFrame, sphere: _SphereTransform, count: int) -> np.ndarray:
    """Return the centroids from a few k-means iterations on a bounded sample."""
    sample = data.orderBy(xxhash64("id")).limit(count * SAMPLE_PER_PIVOT).toArrow()
    points = sphere.data_points(sample["vector"])
    pivots = points[::SAMPLE_PER_PIVOT]
    for _ in range(REFINEMENTS):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(rows: DataFrame, to_points, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` from that cell's pivot."""

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(to_points(vectors), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    assignment = arrow_udf(find_nearest_pivot, "cell long, distance double")("vector")
    return rows.withColumns(
        {"cell": assignment["cell"], "distance": assignment["distance"]}
    )


def _summarise_cells(assigned_df: DataFrame, num_rings: int = 256) -> list[np.ndarray]:
    """Bin each cell's vectors into rings by pivot distance, and return arrays of cell, count and maximum distance."""
    by_ring = assigned_df.groupBy(
        "cell", floor(col("distance") * num_rings / 2).alias("ring")
    )
    summary = by_ring.agg(F.count("*"), F.max("distance")).drop("ring").toArrow()
    return [column.to_numpy() for column in summary.columns]


@dataclass(frozen=True)
class _Region:
    """Neighbouring query cells that share replicated data. Queries are split into ``groups`` and data into ``blocks``."""

    cells: list[int]
    groups: int
    blocks: int


def _plan_search(
    pivots: np.ndarray,
    data: list[np.ndarray],
    queries: list[np.ndarray],
    needed: int,
    group_size: int,
):
    """Return each pivot's search radius, which covers the ``needed`` nearest neighbours of its queries, and the regions."""
    (ring_cell, ring_count, ring_radius), pivot_distances = data, _pairwise_distances(
        pivots, pivots
    )
    query_counts = np.bincount(queries[0], queries[1], len(pivots))
    query_radius = np.zeros(len(pivots))
    np.maximum.at(query_radius, queries[0], queries[2])
    pending_cells = np.flatnonzero(query_counts).tolist()
    search_radius = np.zeros(len(pivots))
    for cell in pending_cells:
        upper_bounds = pivot_distances[cell, ring_cell] + ring_radius
        order = np.argsort(upper_bounds)
        cutoff_ring = order[
            min(np.searchsorted(ring_count[order].cumsum(), needed), len(order) - 1)
        ]
        search_radius[cell] = (
            upper_bounds[cutoff_ring] + 2 * query_radius[cell] + ROUNDING_TOLERANCE
        )

    regions = []
    while pending_cells:
        pending_cells.sort(key=pivot_distances[pending_cells[0]].item)
        num_cells = max(
            1,
            np.searchsorted(
                query_counts[pending_cells].cumsum(), group_size, side="right"
            ),
        )
        cells = pending_cells[:num_cells]
        pending_cells = pending_cells[num_cells:]
        min_ring_radius = (pivot_distances[cells] - search_radius[cells, None]).min(
            axis=0
        )
        estimated_vectors = ring_count[ring_radius >= min_ring_radius[ring_cell]].sum()
        num_groups, num_blocks = np.ceil(
            [
                query_counts[cells].sum() / group_size,
                estimated_vectors / VECTORS_PER_BLOCK,
            ]
        )
        regions.append(_Region(cells, int(num_groups), int(num_blocks)))
    return search_radius, regions


def _replicate_to_tiles(
    batch: pa.RecordBatch, region_id: int, region: _Region, queries: bool
) -> Iterator[pa.RecordBatch]:
    """Replicate a region's queries across all its data blocks, or its data across all its query groups."""
    num_buckets, num_replicas = (
        (region.groups, region.blocks) if queries else (region.blocks, region.groups)
    )
    bucket = (mix64(batch["id"].to_numpy().view(np.uint64)) % num_buckets).view(
        np.int64
    )
    region_ids = np.full(len(batch), region_id)
    for replica in range(num_replicas if len(batch) else 0):
        tile = (
            bucket * region.blocks + replica
            if queries
            else replica * region.blocks + bucket
        )
        yield pa.record_batch(
            {
                "region": region_ids,
                "tile": tile,
                "id": batch["id"],
                "vector": batch["vector"],
            }
        )


def _tiled(
    queries: DataFrame,
    data: DataFrame,
    sphere: _SphereTransform,
    needed: int,
    pivot_count: int,
    group_size: int,
):
    """Return the replicated queries and data with their cogroup keys, ``region`` and ``tile``."""
    pivots = _choose_pivots(data, sphere, pivot_count)
    assigned_queries = store(
        _assign_cells(queries, sphere.query_points, pivots), "queries"
    )
    summaries = _summarise_cells(
        _assign_cells(data, sphere.data_points, pivots)
    ), _summarise_cells(assigned_queries)
    search_radius, regions = _plan_search(pivots, *summaries, needed, group_size)

    def replicate_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region_id, region in enumerate(regions):
                yield from _replicate_to_tiles(
                    batch.filter(np.isin(batch["cell"], region.cells)),
                    region_id,
                    region,
                    queries=True,
                )

    def replicate_data(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            within_radius = (
                _pairwise_distances(sphere.data_points(batch["vector"]), pivots)
                <= search_radius
            )
            for region_id, region in enumerate(regions):
                yield from _replicate_to_tiles(
                    batch.filter(within_radius[:, region.cells].any(axis=1)),
                    region_id,
                    region,
                    queries=False,
                )

    schema = "region long, tile long, id long, vector array<long>"
    return assigned_queries.mapInArrow(replicate_queries, schema), data.mapInArrow(
        replicate_data, schema
    )


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, k: int, width: int, dtype: type, skip_own: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        sentinel_score = np.iinfo(np.int64).min
        ids = data["id"].to_numpy()
        vectors = _to_padded_matrix(data["vector"], width).astype(dtype)
        for batch in queries.to_batches(max(1, MAX_SCORES_PER_BATCH // len(data))):
            query_ids = batch["id"].to_numpy()
            row_indices = np.arange(len(batch))
            scores = (
                _to_padded_matrix(batch["vector"], width).astype(dtype) @ vectors.T
            ).astype(np.int64)
            if skip_own:
                scores[query_ids[:, None] == ids] = sentinel_score
            for _ in range(min(k, len(ids))):
                top_indices = scores.argmax(axis=1)
                top_hits = np.array(
                    [query_ids, ids[top_indices], scores[row_indices, top_indices]]
                )
                hits.append(top_hits[:, top_hits[2] != sentinel_score])
                scores[row_indices, top_indices] = sentinel_score
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own: bool = False,
    key: str = "vec_id",
    vector: str = "embedding",
    pivots: int = PIVOTS,
    queries_per_group: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return each query's top ``k`` inner products, or all if fewer: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have integer keys and integer vectors (see ``quantize``). Ties are broken by the smaller ``vec_id``.
    ``skip_own`` excludes the row with the query's own key. Rows with a null key, vector or component are dropped;
    duplicate keys keep their smallest vector; shorter vectors are zero-padded; other columns are ignored. If either
    input is empty, so is the result. Raises ``ValueError`` if scores might overflow 63 bits.

    The pivots come from a sample of ``pivots * SAMPLE_PER_PIVOT`` vectors. They affect performance, never the result.
    """
    queries, query_count, query_bounds = _prepare_vectors(queries, key, vector)
    data, data_count, data_bounds = _prepare_vectors(data, key, vector)
    if query_count and data_count:
        max_score = query_bounds.max_norm * data_bounds.max_norm
        if max_score >= 2**62:
            raise ValueError(
                "the vectors are too long for 64-bit scores; quantize them more coarsely"
            )
        dtype = np.float64 if max_score < 2**52 else np.int64
        sphere = _SphereTransform(
            max(query_bounds.width, data_bounds.width), data_bounds.max_norm
        )

        def search_tile(query_group: pa.Table, data_block: pa.Table) -> pa.Table:
            return _top_k_in_tile(
                query_group, data_block, k, sphere.width, dtype, skip_own
            )

        query_groups, data_blocks = _tiled(
            queries, data, sphere, k + skip_own, pivots, queries_per_group
        )
        hits = (
            query_groups.groupBy("region", "tile")
            .cogroup(data_blocks.groupBy("region", "tile"))
            .applyInArrow(search_tile, _HITS_SCHEMA)
        )
    else:
        hits = data.sparkSession.createDataFrame([], _HITS_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
