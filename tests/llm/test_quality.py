import math
import random

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import quality
from loanlens.llm.quality import (
    FeatureHasher,
    Ftrl,
    filter_by_quality,
    train_quality_model,
    with_quality_score,
)
from tests.building import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)


def generate_low_quality_text(rng):
    """Generate synthetic low-quality text: either repeated words or a pipe-delimited word list."""
    words = generate_text(rng, 40).split()
    return (
        " ".join(word for word in words[:4] for _ in range(10))
        if rng.random() < 0.5
        else " | ".join(words)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 40) if doc_id % 4 else generate_low_quality_text(rng)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    return create_documents_df(spark, texts), spark.createDataFrame(
        labels, "doc_id long, quality int"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(*corpus)


def test_classifies_unlabelled_documents_correctly(corpus, model):
    predictions = index_by_doc_id(
        with_quality_score(corpus[0].filter("doc_id >= 200"), model), "predicted"
    )
    assert predictions == {doc_id: int(doc_id % 4 > 0) for doc_id in range(200, 400)}


def test_sharded_training_on_sample_is_independent_of_partitioning_and_duplicates(
    corpus, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 40)
    docs_df, labels_df = corpus
    invalid_labels_df = labels_df.sparkSession.createDataFrame(
        [(None, 1), (300, None), (301, 7), (999, 0)], labels_df.schema
    )
    first_model = train_quality_model(docs_df, labels_df, max_examples=150)
    second_model = train_quality_model(
        docs_df.union(docs_df).repartition(7),
        labels_df.union(labels_df).union(invalid_labels_df),
        max_examples=150,
    )
    assert np.array_equal(first_model.index, second_model.index) and np.array_equal(
        first_model.weights, second_model.weights
    )
    assert set(index_by_doc_id(filter_by_quality(docs_df, first_model), "text")) == {
        doc_id for doc_id in range(400) if doc_id % 4
    }


def test_ftrl_update_matches_published_formulas():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=1)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert state.tolist() == [[-0.5, 0, -0.05], [0.25, 0, pytest.approx(0.0025)]]
    assert ftrl.weights(*state).tolist() == [0.4 / (1.5 / 0.5 + 1), 0, 0]

    ftrl.learn(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.1))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (math.sqrt(0.25 + gradient**2) - 0.5) / 0.5 * 0.1
    )


def test_features_do_not_cross_document_boundaries():
    texts = ["a b a", "a", "", "a c"]
    row_ids, batch_indices, batch_values = FeatureHasher().of(pa.array(texts))
    for row_id, text in enumerate(texts):
        _, expected_indices, expected_values = FeatureHasher().of(pa.array([text]))
        assert np.array_equal(
            batch_indices[row_ids == row_id], expected_indices
        ) and np.array_equal(batch_values[row_ids == row_id], expected_values)


def test_long_texts_are_scored_without_truncation(spark, model):
    clean_text = generate_text(random.Random(1), 3000)
    scores = index_by_doc_id(
        with_quality_score(
            create_documents_df(spark, [clean_text, clean_text + " spam" * 100_000]),
            model,
        ),
        "score",
    )
    assert scores[0] > 0.5 > scores[1]


def test_scores_all_edge_case_rows(spark, model):
    docs_df = create_edge_case_documents_df(spark)
    scored_df = with_quality_score(docs_df, model)
    scores = index_by_doc_id(scored_df, "score")
    assert scored_df.count() == docs_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[EDGE_CASE_TEXTS.index(None)] == scores[EDGE_CASE_TEXTS.index("")]
    assert (
        filter_by_quality(docs_df, model, min_score=0).filter("score = 'mine'").count()
        == docs_df.count()
    )


def test_untrained_model_accepts_all_documents(corpus):
    docs_df, labels_df = corpus
    untrained_model = train_quality_model(docs_df.limit(0), labels_df)
    assert set(
        values(with_quality_score(docs_df, untrained_model), "score", "predicted")
    ) == {(0.5, 1)}
    assert with_quality_score(docs_df.limit(0), untrained_model).isEmpty()
