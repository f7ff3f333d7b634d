import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import jaccard
from loanlens.llm.components import connected_components
from loanlens.llm.jaccard import drop_near_duplicates, jaccard_components
from loanlens.llm.parity_sketches import Similarity, fold_to_common_width
from tests.building import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)


def get_shingles(text, n):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, percent=80, n=5):
    shingle_sets = [get_shingles(text, n) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = (
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    )
    return {
        node: (len(shingle_sets[node]), component_id)
        for node, component_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.choice([0, len(words) - 1, rng.randrange(len(words) + 1)])
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate texts near the similarity threshold and the band boundaries.

    Includes star- and chain-shaped clusters, exact duplicates, and texts that share a passage.
    """
    rng, texts = random.Random(seed), []
    for size in (3, 8, 9, 14, 40, 120, 131, 140, 260, 300, 1030):
        variants = [generate_text(rng, size)]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice([variants[0], variants[-1]]),
                    rng.randint(0, 1 + size // 18),
                )
            )
        texts += variants
    shared_passage = generate_text(rng, 100)
    base_text = generate_text(rng, 80)
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(80)
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(120)
    ] + [texts[70].upper()] * 100
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("seed", "percent", "n"), [(0, 80, 5), (1, 50, 2)])
def test_clusters_match_brute_force(crowded_spark, seed, percent, n):
    texts = generate_near_duplicates(seed)
    components_df = jaccard_components(
        create_documents_df(crowded_spark, texts), percent / 100, n
    )
    assert index_by_doc_id(
        components_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts, percent, n)


def test_clusters_match_brute_force_with_small_tiles_and_few_initial_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "MIN_TILE_SIDE", 4)
    monkeypatch.setattr(jaccard, "MAX_TILE_SIDE", 16)
    monkeypatch.setattr(jaccard, "FIRST_PARTNERS", 1)
    texts = generate_near_duplicates(2)
    assert index_by_doc_id(
        jaccard_components(create_documents_df(spark, texts)),
        "n_shingles",
        "component_id",
    ) == brute_force_clusters(texts)


def test_threshold_is_inclusive_within_and_across_bands(spark):
    size_pairs = [(4, 5), (3, 4), (104, 130), (103, 130), (1020, 1275), (1019, 1275)]
    texts = [
        " ".join(f"w{pair_id}x{n}" for n in range(size + 4))
        for pair_id, sizes in enumerate(size_pairs)
        for size in sizes
    ]
    component_ids = index_by_doc_id(
        jaccard_components(create_documents_df(spark, texts)), "component_id"
    )
    assert [
        component_ids[2 * pair_id] == component_ids[2 * pair_id + 1]
        for pair_id in range(6)
    ] == [True, False] * 3


def test_sketch_filters_have_no_false_negatives():
    similarity = Similarity()
    texts = generate_near_duplicates(3)
    shingle_sets = list(similarity.sets(pa.array(texts)))
    sketches = similarity.filter_sketches(pa.array(texts)).to_pylist()
    sizes = np.array(list(map(len, shingle_sets)))
    blocking_keys = [
        {
            key
            for _, keys, num_skipped in similarity.cell_keys(shingles)
            for key in sorted(keys)[num_skipped:]
        }
        for shingles in shingle_sets
    ]
    reference_sets = [get_shingles(text, 5) for text in texts]
    pairs = combinations(enumerate(reference_sets), 2)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a != b and 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert len(similar_pairs) > 300
    for i, j in similar_pairs:
        assert blocking_keys[i] & blocking_keys[j]
        assert (
            similarity.slack(
                fold_to_common_width([sketches[i], sketches[j]]), sizes[[i, j]], 0
            )[1]
            >= 0
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark)
    assert index_by_doc_id(
        jaccard_components(docs_df), "n_shingles", "component_id"
    ) == brute_force_clusters(EDGE_CASE_TEXTS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(values(deduplicated_df, "doc_id", "component_id")) == [
        (doc_id, "mine") for doc_id in (*range(8), 9)
    ]
    assert jaccard_components(docs_df.limit(0)).isEmpty()


def test_normalizes_only_ascii_and_uses_last_text_for_duplicate_id(spark):
    docs_df = create_documents_df(
        spark, ["É b", "é b", "é\x0bB ", "é\xa0b", "a", "é b"], [0, 1, 2, 3, 4, 4]
    )
    assert sorted(values(jaccard_components(docs_df))) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
        (4, 1, 1),
    ]


def test_connected_components_handles_graph_too_large_for_one_task(crowded_spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 500)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    components_df = connected_components(
        crowded_spark.createDataFrame(edges, "a long, b long"), max_links_in_task=30
    )
    assert dict(values(components_df)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
