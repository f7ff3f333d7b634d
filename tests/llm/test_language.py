import random

import pytest

from loanlens.llm.language import (
    filter_identified_language,
    train_language_model,
    with_language,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

SYLLABLES = {
    "ka": "ka lo mi ne su ta ri vo",
    "br": "br ung sch ei en ta ich ge",
    "ру": "ра но ми ст ов ка ли да",
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    languages = ["ka", "ka", "ka", "br", "ру"] * 60
    texts = [
        generate_text(rng, rng.choice([8, 60, 900]), SYLLABLES[lang])
        for lang in languages
    ]
    return create_documents_df(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter("doc_id < 200"), dictionary_bytes=16_000)


def test_predicts_language_of_held_out_texts(corpus, model):
    held_out_df = corpus.filter("doc_id >= 200")
    assert index_by_doc_id(
        with_language(held_out_df.drop("lang"), model), "lang_pred"
    ) == index_by_doc_id(held_out_df, "lang")
    assert filter_identified_language(held_out_df, model).count() == 100


def test_dictionaries_are_bounded_and_independent_of_ids_and_partitioning(
    corpus, model
):
    assert {
        lang: len(dictionary) for lang, dictionary in model.dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 16_000)
    assert (
        train_language_model(
            corpus.filter("doc_id < 200").drop("doc_id").repartition(7), 16_000
        )
        == model
    )


def test_rejects_low_margin_predictions_and_scores_full_text(spark, model):
    rng = random.Random(1)
    mixed_language_text = (
        generate_text(rng, 1000, SYLLABLES["ka"])
        + " "
        + generate_text(rng, 20_000, SYLLABLES["br"])
    )
    docs_df = create_documents_df(
        spark,
        [
            "言語 判定 不可能",
            mixed_language_text,
            generate_text(rng, 50, SYLLABLES["br"]).upper().replace(" ", "!! "),
        ],
    )
    assert index_by_doc_id(with_language(docs_df, model), "rejected") == {
        0: True,
        1: False,
        2: False,
    }
    assert index_by_doc_id(
        with_language(filter_identified_language(docs_df, model), model), "lang_pred"
    ) == {1: "br", 2: "br"}


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = create_edge_case_documents_df(spark)
    identified_df = with_language(docs_df, model)
    predictions = index_by_doc_id(identified_df, "lang_pred", "score", "rejected")
    assert identified_df.count() == docs_df.count()
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id][0] in SYLLABLES and 0 <= predictions[doc_id][1] <= 1
            )
        else:
            assert predictions[doc_id] == ("und", 0, True)


def test_single_language_and_untrained_models(spark):
    docs_df = create_documents_df(
        spark, ["one text", None, "no tag", "123"], lang=["xx", "yy", None, "zz"]
    )
    assert index_by_doc_id(
        with_language(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    )[2] == ("xx", 1)
    untrained_model = train_language_model(docs_df.limit(0))
    assert set(
        index_by_doc_id(with_language(docs_df, untrained_model), "lang_pred").values()
    ) == {"und"}
    assert set(
        index_by_doc_id(filter_identified_language(docs_df, untrained_model), "text")
    ) == {0, 2}
    assert with_language(docs_df.limit(0), untrained_model).isEmpty()
