import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from loanlens.llm.piece_model import (
    MAX_WORD_BYTES,
    PieceModel,
    WordCutter,
    load_piece_model,
    piece_table,
)
from loanlens.llm.sentence_pieces import BROADCAST_BYTES, decode_pieces, encode_pieces
from loanlens.llm.tokens import tokenizer_file
from tests.building import values
from tests.llm.corpora import (
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def generate_edge_case_texts(processor):
    """Generate randomly concatenated pieces, single-character runs and special-character texts.

    Concatenating pieces exercises BPE merges across piece boundaries.
    """
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, processor.vocab_size())
    ]
    concatenated = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=20))
        for _ in range(600)
    ]
    char_runs = [
        f"{prefix}{char * length}x"
        for char in " -=*a."
        for length in range(1, 50)
        for prefix in ("", "b")
    ]
    special_cases = [
        "<s> </s> <unk> <0x41>",
        "tab\tand\r\nlines\n\n",
        "ﬁ \U0001f9a9 \ufffd 语言模型 ▁mark",
        "trailing  ",
    ]
    return [
        *concatenated,
        *(text.replace(" ", "") for text in concatenated),
        *char_runs,
        *special_cases,
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 20_000, 0])
def test_encoding_matches_sentencepiece(crowded_spark, model, library, broadcast_bytes):
    texts = generate_edge_case_texts(library)
    docs_df = create_edge_case_documents_df(crowded_spark).unionByName(
        create_documents_df(crowded_spark, texts), allowMissingColumns=True
    )
    encoded = values(encode_pieces(docs_df, model, broadcast_bytes=broadcast_bytes))
    input_rows = [
        (doc_id, text or "") for doc_id, text in values(docs_df, "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, tuple(library.encode(text)), "▁" not in text)
        for doc_id, text in input_rows
    )
    assert (
        Counter((doc_id, tuple(ids), round_trip) for doc_id, ids, round_trip in encoded)
        == expected
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, model):
    rng = random.Random(0)
    pieces = [
        " ",
        " a",
        *(
            "".join(letters)
            for length in (1, 2, 3)
            for letters in product("an", repeat=length)
        ),
    ]
    ids = {piece: 300 + i for i, piece in enumerate(pieces)}
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    char_ids = {char: ids[char] for char in " an"}
    table = piece_table(ids, scores)
    unigram_model = PieceModel(table, char_ids, WordCutter.of(table), model.decoder)

    def compute_best_score(text):
        suffix_scores = {len(text): 0}
        for start in reversed(range(len(text))):
            suffix_scores[start] = max(
                scores[piece] + suffix_scores[start + len(piece)]
                for piece in pieces
                if text.startswith(piece, start)
            )
        return suffix_scores[0]

    texts = [
        "".join(rng.choices("an", k=length))
        for length in [9] * 40 + [3 * MAX_WORD_BYTES] * 3
    ]
    encoded = index_by_doc_id(
        encode_pieces(create_documents_df(spark, texts), unigram_model), "ids"
    )
    for doc_id, text in enumerate(texts):
        segmentation = [pieces[piece_id - 300] for piece_id in encoded[doc_id]]
        assert "".join(segmentation) == f" {text}" and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(compute_best_score(f" {text}"))


def test_long_unbroken_runs_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(0)
    texts = [
        "ä" * MAX_WORD_BYTES,
        "x" + "ни" * MAX_WORD_BYTES,
        "ab" * 20_000,
        " " * 5000,
        " lead",
        "",
    ]
    texts += [
        prefix + unit * 1500
        for unit in ("a", "-", "=", "the", "ст")
        for prefix in ("", "b", "so ")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=6000))
        for alphabet in ("acgt", "etaoins", "онтаес", ascii_lowercase)
    ]
    encoded = index_by_doc_id(
        encode_pieces(create_documents_df(spark, texts), model),
        "ids",
        decode_pieces("ids", model),
    )
    assert encoded == {
        doc_id: (library.encode(text), text) for doc_id, text in enumerate(texts)
    }
    words = model.cutter.words(pa.array(texts)).vocabulary.to_pylist()
    assert max(len(word.encode()) for word in words) < MAX_WORD_BYTES + 64


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    id_lists = [
        [rng.choice([0, 1, 2, 35, 28705, rng.randrange(259, 32_000)]) for _ in range(4)]
        for _ in range(300)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], None, [None, -1, 32_000], [258]]],
        "ids array<int>",
    )
    expected = [
        *map(library.decode, id_lists),
        "",
        None,
        library.decode([0] * 3),
        "\ufffd",
    ]
    assert values(ids_df.select(decode_pieces("ids", model))) == [
        (text,) for text in expected
    ]


def test_handles_empty_input_and_null_text(spark, model):
    assert encode_pieces(create_documents_df(spark, []), model).isEmpty()
    assert values(encode_pieces(create_documents_df(spark, [None]), model)) == [
        (0, [], True)
    ]
