import numpy as np
import pytest
from pyspark.sql.functions import lit

from loanlens.llm import knn
from loanlens.llm.knn import quantize, top_k_join
from tests.building import values


def table(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(np.asarray(vectors).tolist())),
        "vec_id long, embedding array<long>",
    )


def brute_force_knn(vectors, query_ids, k):
    neighbors = []
    for query_id in query_ids:
        scores = (vectors.astype(object) @ vectors[query_id].astype(object)).tolist()
        ranked_ids = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )
        neighbors += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return neighbors


def clustered(draw, count=1200):
    centroids = np.vstack([np.eye(8), -np.eye(8)]).astype(int) * 1000
    return centroids[draw.integers(16, size=count)] + draw.integers(-20, 21, (count, 8))


def with_copies(draw):
    vectors = draw.integers(-2, 3, (900, 4))
    vectors[::3], vectors[7] = vectors[0], 0
    return vectors


VECTOR_GENERATORS = {
    "clustered": clustered,
    "uneven lengths": lambda draw: draw.integers(-99, 100, (700, 12))
    * draw.integers(1, 30, (700, 1)),
    "ties, copies and zero": with_copies,
    "beyond doubles": lambda draw: 2**29 + draw.integers(0, 3, (100, 3)),
    "fewer than k": lambda draw: draw.integers(-9, 9, (3, 2)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_top_k_join_matches_brute_force(crowded_spark, monkeypatch, shape):
    monkeypatch.setattr(knn, "VECTORS_PER_BLOCK", 200)
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(0))
    vectors_df = table(crowded_spark, vectors)
    neighbors_df = top_k_join(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        5,
        skip_own=True,
        pivots=64,
        queries_per_group=20,
    )
    assert sorted(values(neighbors_df)) == brute_force_knn(
        vectors, range(0, len(vectors), 7), 5
    )


def test_clustered_vectors_are_replicated_only_to_nearby_groups(spark, monkeypatch):
    original_tiled, captured = knn._tiled, []
    monkeypatch.setattr(
        knn,
        "_tiled",
        lambda *args: captured.append(original_tiled(*args)) or captured[0],
    )
    vectors_df = table(spark, clustered(np.random.default_rng(1), 3000))
    top_k_join(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, queries_per_group=20
    )
    num_groups = captured[0][0].select("region", "tile").distinct().count()
    num_replicas = captured[0][1].count()
    assert num_groups >= 15 and num_replicas < 3000 * num_groups / 4


def test_handles_edge_case_vectors_and_empty_input(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [nan, 1.0]),
        (3, [inf, 1.0]),
        (4, [None, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(5, [0.5]), (5, [0.5]), (6, []), (7, [0.5, 0.0, 3.0])]
    floats_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = floats_df.withColumns(
        {"embedding": quantize("embedding", 256), "id": lit(1), "score": lit("mine")}
    )
    queries_df = vectors_df.filter("vec_id < 5")
    neighbors = sorted(values(top_k_join(queries_df, vectors_df, 9)))
    assert neighbors == [
        (0, 1, 0, 65537),
        (0, 2, 5, 32768),
        (0, 3, 7, 32768),
        (0, 4, 6, 0),
    ]
    for empty_df in (
        top_k_join(queries_df.limit(0), vectors_df, 5),
        top_k_join(queries_df, vectors_df.limit(0), 5),
    ):
        assert empty_df.isEmpty() and empty_df.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]


def test_raises_when_scores_would_overflow(spark):
    vectors_df = table(spark, [[2**40]])
    with pytest.raises(ValueError, match="64-bit"):
        top_k_join(vectors_df, vectors_df, 1)
