"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from loanlens.llm.staging import store, materialise_and_count
from loanlens.operators.joins import lookup_join

MAX_LINKS_IN_TASK = 1_000_000


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.array([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((root_pairs := roots[endpoints])[0] != root_pairs[1]).any():
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"id": nodes, "component": nodes[roots]})


def relabel(
    df: DataFrame, id_col: str, labels: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Replace each id in ``id_col`` with its component, keeping ids missing from ``labels``. Hot keys are salted."""
    label_lookup = labels.select(
        col("id").alias(id_col), col("component").alias("_label")
    )
    salt_col = next(column for column in df.columns if column != id_col)
    labelled = lookup_join(df, label_lookup, id_col, "left", origin, spread_by=salt_col)
    return labelled.withColumn(id_col, coalesce("_label", id_col)).select(*df.columns)


def connected_components(
    edges: DataFrame, max_links_in_task: int = MAX_LINKS_IN_TASK
) -> DataFrame:
    """Label each ``id`` in the materialised edges (``a``, ``b``) with its ``component``, the smallest reachable id.

    Each round rehashes the ids and contracts every node into its minimum-hash neighbour, which shrinks any graph
    geometrically and a star immediately. Once at most ``max_links_in_task`` edges remain, a single task labels them.
    """
    edge_count, contractions = edges.count(), []
    while edge_count > max_links_in_task:
        neighbours = edges.select(
            explode(array("a", "b")).alias("id"),
            explode(array("a", "b")).alias("other"),
        )
        leader = min_by("other", xxhash64(lit(len(contractions)), "other"))
        contractions.append(
            store(neighbours.groupBy("id").agg(leader.alias("component")), "merges")
        )
        contracted = relabel(
            relabel(edges, "a", contractions[-1]), "b", contractions[-1], origin=edges
        ).filter("a != b")
        edges, edge_count = materialise_and_count(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "links",
        )
    labels = store(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "id long, component long"
        ),
        "components",
    )
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = store(relabel(contraction, "component", labels), "components")
    min_ids = store(
        labels.groupBy("component").agg(F.min("id")).toDF("id", "component"), "smallest"
    )
    return store(relabel(labels, "component", min_ids), "components")
