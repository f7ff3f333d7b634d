"""An exact n-gram Jaccard self-join on parity sketches, returned as connected components of similar documents.

1. Documents with equal shingle sets are represented by the one with the smallest id.
2. Within each size band, the cells of all sketches are joined. A set with too many unique cells cannot have a match.
   The others are bucketed by their rarest cells only, which stops boilerplate from generating candidate pairs.
3. Each of them is compared with the most central member of its buckets, which connects a large component in linear time.
4. Bucket members that are still in different components are compared by Hamming distance, in tiles of bounded size.
   The nearest candidates are verified and components merged, repeating with a higher limit until none are truncated.

Every edge is verified against the actual words, and no edge that would merge two components is missed. A large component
turns its digest, its cells and its central member into hot keys, so the joins on those are salted.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from loanlens.llm.components import connected_components, relabel
from loanlens.llm.parity_sketches import BAND_BITS, Similarity, fold_to_common_width
from loanlens.llm.staging import store, materialise_and_count
from loanlens.llm.texts import (
    map_texts,
    mix64,
    pack_runs,
    get_bytes_and_offsets,
    slice_batches,
    sanitise_text,
)
from loanlens.operators.joins import lookup_join
from loanlens.operators.skew import get_shuffle_partitions
from loanlens.storage import scratch

SHINGLES_PER_PARTITION = 1 << 20
MIN_TILE_SIDE, MAX_TILE_SIDE = 256, 4096
TILE_SIDE_BYTES = 8 << 20
BUCKET_MERGE_SIZE_RATIO = 32
FIRST_PARTNERS = 4
PARTNER_GROWTH_FACTOR = 16


def _band_of_key() -> Column:
    return col("key").bitwiseAND((1 << BAND_BITS) - 1).cast("int")


def _summarise_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the deduplicated ``id``, ``size``, ``digest`` and ``spare`` of each text's shingle set."""
    summary = map_texts(
        similarity.describe, "size long, digest binary, spare map<int, int>", "text"
    )
    shingle_sets = texts.select("id", summary.alias("set")).select("id", "set.*")
    return store(shingle_sets.dropDuplicates(["id", "digest"]), "sets")


def _shared_cells(
    texts: DataFrame, total_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return the (``key``, ``id``) of the cells that occur more than once.

    Cells are hash-partitioned by key into partitions of bounded size, and shuffled as packed runs because most are
    unique. Two rows are enough to show that a key is shared, so each batch sends its overflow rows to a separate
    partition, which stops hot keys from causing skew.
    """
    num_partitions = max(
        total_shingles // SHINGLES_PER_PARTITION + 1, get_shuffle_partitions(texts)
    )

    def partition_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys = empty = np.empty(0, np.int64)
        for batch_index, batch in enumerate(slice_batches(batches)):
            sketches = (
                similarity.cell_keys(shingle_set)
                for shingle_set in similarity.sets(batch["text"].cast(pa.string()))
            )
            keys_by_text = [
                np.concatenate([empty, *(keys for _, keys, _ in bands)])
                for bands in sketches
            ]
            keys, ids = np.concatenate(keys_by_text), np.repeat(
                batch["id"].to_numpy(), list(map(len, keys_by_text))
            )
            order = np.argsort(keys)
            is_overflow = pc.is_in(keys, pa.array(hot_keys)).to_numpy(
                zero_copy_only=False
            )
            is_overflow[order[2:]] |= keys[order[2:]] == keys[order[:-2]]
            hot_keys = keys[is_overflow]
            assignments = np.where(
                is_overflow,
                num_partitions,
                mix64(keys.view(np.uint64)) % num_partitions,
            ).astype(np.min_scalar_type(num_partitions))
            order = np.argsort(assignments, kind="stable")
            partition_ids = np.where(
                is_overflow,
                ~(TaskContext.get().partitionId() << 32 | batch_index),
                assignments.astype(np.int64),
            )[order]
            bounds = (
                np.flatnonzero(
                    np.diff(
                        partition_ids, prepend=num_partitions, append=num_partitions
                    )
                )
                if len(partition_ids)
                else np.zeros(1, np.int64)
            )
            runs = {
                "keys": pack_runs(keys[order], bounds),
                "ids": pack_runs(ids[order], bounds),
            }
            yield pa.record_batch({"part": partition_ids[bounds[:-1]], **runs})

    def filter_shared_cells(runs: pa.Table) -> pa.Table:
        keys, ids = (
            get_bytes_and_offsets(runs[name].combine_chunks().cast("binary"))[0].view(
                "<i8"
            )
            for name in ("keys", "ids")
        )
        cells = pa.table({"key": keys, "id": ids})
        if runs["part"][0].as_py() < 0:
            return cells
        order = np.argsort(keys)
        equals_next = np.diff(keys[order]) == 0
        return cells.take(
            order[np.append(equals_next, False) | np.append(False, equals_next)]
        )

    packed_cells = texts.mapInArrow(
        partition_cells, "part long, keys binary, ids binary"
    )
    return packed_cells.groupBy("part").applyInArrow(
        filter_shared_cells, "key long, id long"
    )


def _rarest_cells(shared_cells: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the rarest shared cells that each sketch must keep, with its document's centrality score (``central``)."""
    sketch_window = Window.partitionBy("id", _band_of_key())
    representative_cells = shared_cells.join(representatives, "id").withColumn(
        "spare", col("spare")[_band_of_key()]
    )
    with_counts = (
        representative_cells.select("key", "id", "size", "spare")
        .distinct()
        .withColumn("shared", F.count("*").over(sketch_window))
    )
    cells = store(with_counts.filter("shared > spare").drop("shared"), "cells")
    frequencies = store(cells.groupBy("key").count().filter("count > 1"), "frequencies")
    frequency_window = sketch_window.orderBy(desc("count"), "key")
    ranked = lookup_join(cells, frequencies, "key", spread_by="id").withColumns(
        {
            "rank": F.row_number().over(frequency_window),
            "central": F.sum("count").over(sketch_window) / col("size"),
        }
    )
    return store(ranked.filter("rank > spare").select("key", "id", "central"), "rarest")


def _build_buckets(cells: DataFrame) -> DataFrame:
    """Return each bucket's ``key``, member ``id`` and ``hub`` (most central member), deduplicating identical buckets."""
    buckets = cells.groupBy("key").agg(
        F.count("*").alias("members"),
        bit_xor(xxhash64("id")).alias("roster"),
        F.max(struct("central", "id")).alias("hub"),
    )
    distinct_buckets = (
        buckets.filter("members > 1")
        .groupBy("members", "roster", "hub")
        .agg(F.min("key").alias("key"))
    )
    return store(
        lookup_join(
            cells, store(distinct_buckets, "hubs"), "key", spread_by="id"
        ).select("key", "id", "hub"),
        "buckets",
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose texts meet the similarity threshold."""

    def is_similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.holds(a.as_py(), b.as_py()) for a, b in zip(texts_a, texts_b)],
            pa.bool_(),
        )

    pairs = id_pairs = store(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "pairs"
    )
    # AQE would miss this skew: it sees only the few bytes of a hub's id pairs, not the text the join adds to each.
    for side, other_side in ("ab", "ba"):
        texts = candidates.selectExpr(f"id AS {side}", f"binary(text) AS text_{side}")
        pairs = lookup_join(pairs, texts, side, origin=id_pairs, spread_by=other_side)
    return pairs.filter(arrow_udf(is_similar, "boolean")("text_a", "text_b")).select(
        "a", "b"
    )


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Find multi-component buckets: size (``members``), largest component (``main``) and remainder (``outsiders``)."""
    component_counts = members.groupBy("key", "component").count()
    buckets = component_counts.groupBy("key").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(struct("count", "component"))["component"].alias("main"),
    )
    return buckets.filter("outsiders > 0")


def _find_unresolved_buckets(
    buckets: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the bucket members with their ``component``, the mixed buckets, and the mixed bucket count.

    A large component fills many overlapping buckets. Those within ``BUCKET_MERGE_SIZE_RATIO`` of its largest are merged,
    so that a document outside the component is compared with it only once.
    """
    members = store(
        relabel(
            buckets.selectExpr("key", "id", "id AS component"), "component", labels
        ),
        "members",
    )
    mixed_buckets, mixed_count = materialise_and_count(
        _find_mixed_buckets(members), "mixed"
    )
    bucket_stats = mixed_buckets.withColumns(
        {"insiders": col("members") - col("outsiders"), "band": _band_of_key()}
    )
    dominated_buckets = bucket_stats.filter("4 * insiders > members")
    by_component = dominated_buckets.filter(col("insiders") > MIN_TILE_SIDE).groupBy(
        "main", "band"
    )
    largest_buckets, large_component_count = materialise_and_count(
        by_component.agg(F.max(struct("insiders", "key")).alias("largest")), "largest"
    )
    if not large_component_count:
        return members, mixed_buckets, mixed_count
    mergeable_buckets = dominated_buckets.join(
        largest_buckets, ["main", "band"]
    ).filter(f"insiders * {BUCKET_MERGE_SIZE_RATIO} > largest.insiders")
    key_mapping = store(
        mergeable_buckets.selectExpr("key AS id", "largest.key AS component"), "united"
    )
    members = store(relabel(members, "key", key_mapping).distinct(), "members")
    return members, *materialise_and_count(_find_mixed_buckets(members), "mixed")


def _build_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket into bounded tiles of probes (members outside its main component) and targets (all members)."""
    balanced_side = sqrt(
        col("outsiders") / get_shuffle_partitions(members) * col("members")
    )
    max_side = expr(
        f"least({MAX_TILE_SIDE}, greatest(shiftright({TILE_SIDE_BYTES}, band), 1))"
    )
    tile_side = least(greatest(balanced_side, lit(MIN_TILE_SIDE)), max_side)
    num_rows = ceil(col("outsiders") / tile_side)
    num_columns = ceil(col("members") / tile_side)
    row = pmod(xxhash64("id"), num_rows)
    column = pmod(xxhash64("id"), num_columns)
    is_outside_main = col("component") != col("main")
    target_tiles = sequence(column, num_rows * num_columns - 1, num_columns)
    probe_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    tiles = when(is_outside_main, array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    replicated = members.withColumn("band", _band_of_key()).withColumn(
        "tile", explode(tiles)
    )
    return replicated.select(
        *("key", "tile", "id", "component", "size", "sketch"),
        (is_outside_main & (floor(col("tile") / num_columns) == row)).alias("probe"),
        (col("tile") % num_columns == column).alias("target"),
    )


def _find_cross_component_candidates(
    tiles: DataFrame, similarity: Similarity, max_candidates: int
) -> DataFrame:
    """Pair each probe ``a`` with up to ``max_candidates`` sketch-filtered targets ``b``; ``more`` flags truncation."""

    def compare_sketches(tile: pa.Table) -> pa.Table:
        ids, components, sizes, is_target = (
            tile[name].to_numpy() for name in ("id", "component", "size", "target")
        )
        sketches = fold_to_common_width(tile["sketch"].to_pylist())
        pairs = []
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            slack = similarity.slack(sketches, sizes, probe)
            candidates = np.flatnonzero(
                is_target & (components != components[probe]) & (slack >= 0)
            )
            nearest = candidates[
                np.lexsort((ids[candidates], -slack[candidates]))[:max_candidates]
            ]
            pairs += [
                (ids[probe], target_id, len(candidates) > max_candidates)
                for target_id in ids[nearest]
            ]
        a, b, has_more = np.array(pairs, np.int64).reshape(-1, 3).T
        return pa.table(
            {
                "key": np.full(len(a), tile["key"][0].as_py()),
                "a": a,
                "b": b,
                "more": has_more > 0,
            }
        )

    return tiles.groupBy("key", "tile").applyInArrow(
        compare_sketches, "key long, a long, b long, more boolean"
    )


def _find_components(
    texts: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` of each shingle set representative (``id = first``) that has at least one edge."""
    representatives = shingle_sets.filter("id = first")
    total_shingles = shingle_sets.agg(F.sum("size")).first()[0] or 0
    buckets = _build_buckets(
        _rarest_cells(_shared_cells(texts, total_shingles, similarity), representatives)
    )
    sizes = store(
        representatives.join(buckets.select("id").distinct(), "id").select(
            "id", "size"
        ),
        "sizes",
    )
    sketch = map_texts(similarity.filter_sketches, "binary", "text")
    candidates = store(
        texts.join(sizes, "id").dropDuplicates(["id"]).withColumn("sketch", sketch),
        "candidates",
    )

    hub_pairs = (
        buckets.filter("id != hub.id")
        .groupBy(col("id").alias("a"))
        .agg(F.max("hub")["id"].alias("b"))
    )
    labels = connected_components(
        store(_verify_pairs(hub_pairs, candidates, similarity), "links")
    )
    max_candidates = FIRST_PARTNERS
    while True:
        members, mixed_buckets, count = _find_unresolved_buckets(buckets, labels)
        if not count:
            return labels
        tiles = _build_tiles(
            lookup_join(members, mixed_buckets, "key", spread_by="id").join(
                candidates.drop("text"), "id"
            )
        )
        candidate_pairs, count = materialise_and_count(
            _find_cross_component_candidates(tiles, similarity, max_candidates),
            "nearest",
        )
        if not count:
            return labels
        edges, count = materialise_and_count(
            _verify_pairs(candidate_pairs, candidates, similarity), "links"
        )
        if count:
            labels = connected_components(edges.union(labels.select("id", "component")))
        truncated_keys = candidate_pairs.filter("more").select("key")
        if truncated_keys.isEmpty():
            return labels
        buckets = members.join(truncated_keys.distinct(), "key", "semi")
        max_candidates = max_candidates * PARTNER_GROWTH_FACTOR


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_size`` words, or its whole text if that is shorter. Two documents share an edge if the Jaccard index of
    their sets is at least ``threshold``, compared exactly. A null or blank text has an empty set and no edges.

    Keys are integers, and rows with a null key are dropped. Rows with the same key count as one document, using the
    greatest text in code point order. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = Similarity(shingle_size, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitise_text(text).alias("text")
    ).filter("id IS NOT NULL")
    with scratch(docs.sparkSession) as persist_result:
        shingle_sets = _summarise_shingle_sets(texts, similarity)
        if shingle_sets.agg(F.count("*") > count_distinct("id")).first()[0]:
            texts = store(texts.groupBy("id").agg(F.max("text").alias("text")), "texts")
            shingle_sets = _summarise_shingle_sets(texts, similarity)
        representative_ids = store(
            shingle_sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("first")),
            "firsts",
        )
        with_representatives = store(
            lookup_join(
                shingle_sets, representative_ids, "digest", "left", spread_by="id"
            ).drop("digest"),
            "represented",
        )
        labels = _find_components(texts, with_representatives, similarity)
        documents = with_representatives.selectExpr(
            "id AS doc_id", "size AS n_shingles", "coalesce(first, id) AS component_id"
        )
        return persist_result(relabel(documents, "component_id", labels), "groups")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per ``jaccard_components`` component: the document with the smallest key, its columns unchanged."""
    components = jaccard_components(docs, threshold, shingle_size, key, text)
    canonical_ids = components.filter("doc_id = component_id").select(
        col("doc_id").alias("id")
    )
    keyed_docs = docs.select(
        col(key).cast("long").alias("id"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(col("row")[text].desc())
    )
    return (
        keyed_docs.join(canonical_ids, "id")
        .withColumn("turn", row_number)
        .filter("turn = 1")
        .select("row.*")
    )
