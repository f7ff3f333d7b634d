import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from loanlens.llm import packing, tokens
from loanlens.llm.packing import concat_sequences, pack_best_fit
from loanlens.llm.staging import store
from loanlens.llm.tokens import tokenize_into_pieces, tokenizer_file
from tests.building import values
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

EDGE_CASE_TEXT = "It's ÉTÉ's  1234\u00a0ΟΔΟΣ e\u0301 \u0301x\x0bİ <|endoftext|>a\x1cb\u2003\U0001f600 'll\r\n"


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_get_lengths(packed_df, capacity):
    """Assert that pieces are contiguous and within capacity, then return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        values(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return sorted(map(sorted, sequences.values()))


def pack_and_get_lengths(spark, lengths, capacity):
    pieces_df = spark.createDataFrame([(length,) for length in lengths], "length int")
    sequences = validate_and_get_lengths(pack_best_fit(pieces_df, capacity), capacity)
    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        lengths
    )
    return sequences


def test_assigns_each_piece_to_best_fitting_sequence(spark):
    assert pack_and_get_lengths(spark, [70, 60, 55, 45, 40, 30], 100) == [
        [30, 70],
        [40, 60],
        [45, 55],
    ]


@pytest.mark.parametrize(
    "lengths",
    [
        [
            min(int(random.Random(seed).lognormvariate(3, 1)) + 1, 128)
            for seed in range(3000)
        ],
        [43] * 2000 + [21] * 1000,
        [1] * 3000 + [128, 127],
    ],
    ids=["skewed", "hot sizes", "tiny"],
)
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(
    crowded_spark, lengths
):
    assert len(
        pack_and_get_lengths(crowded_spark, lengths, 128)
    ) <= 1.01 * sequential_best_fit(lengths, 128)


def test_query_plan_size_does_not_grow_with_capacity(spark, monkeypatch):
    def get_max_plan_length(scale):
        plans = []

        def capture_plan_and_store(df, name):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return store(df, name)

        monkeypatch.setattr(packing, "store", capture_plan_and_store)
        assert (
            pack_and_get_lengths(spark, [5 * scale, 3 * scale] * 2, 8 * scale)
            == [[3 * scale, 5 * scale]] * 2
        )
        return max(map(len, plans))

    assert get_max_plan_length(512) < 1.2 * get_max_plan_length(1)


def test_leaves_null_and_zero_lengths_unassigned_and_preserves_other_columns(spark):
    pieces_df = spark.createDataFrame(
        [(None, "a"), (0, "b"), (4, "c"), (4, "c")], "length int, item string"
    )
    packed_df = pack_best_fit(
        pieces_df.withColumns({"offset": lit("old"), "row": lit("mine")}), 8
    )
    assert packed_df.columns == ["length", "item", "row", "sequence_id", "offset"]
    assert Counter(values(packed_df, "item", "offset")) == Counter(
        [("a", None), ("b", None), ("c", 0), ("c", 4)]
    )
    assert pack_best_fit(pieces_df.limit(0), 8).isEmpty()
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_best_fit(pieces_df, 3)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    monkeypatch.setattr(tokens, "WORD_SLICE_BYTES", 1000)
    texts = [
        EDGE_CASE_TEXT,
        "a " * 63,
        "a " * 64,
        *(generate_text(random.Random(seed), 90) for seed in range(30)),
    ]
    docs_df = create_edge_case_documents_df(spark).unionByName(
        create_documents_df(spark, texts, range(100, 133)), allowMissingColumns=True
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in values(docs_df, "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = ((start, ids[start : start + 64]) for start in range(0, len(ids), 64))
        expected += [
            (doc_id, start // 64, start, len(piece), piece.tobytes())
            for start, piece in pieces
        ]
    assert Counter(
        values(tokenize_into_pieces(docs_df, tokenizer_file(name), 1, 64, by_word))
    ) == Counter(expected)


def test_concatenates_pieces_in_offset_order(spark):
    pieces_df = spark.createDataFrame(
        [(3, b"aaa"), (2, b"bb"), (4, b"cccc")], "length int, ids binary"
    )
    sequences_df = concat_sequences(pack_best_fit(pieces_df, 5))
    assert sorted(values(sequences_df, "ids", "offsets")) == [
        (b"aaabb", [0, 3]),
        (b"cccc", [0]),
    ]
