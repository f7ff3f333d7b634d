"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
from itertools import product

import pytest

from loanlens.llm.automaton import LANE_BYTES, compile_patterns
from loanlens.llm.secret_scan import DEFAULT_RULES, Rule, with_secrets
from tests.building import values
from tests.llm.corpora import (
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)

FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "toKen",
        "=",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
    ),
    *(
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "abcde",
        "f",
        "-",
        "é",
        "\U0001f600",
        "eyJ",
        ".eyJ",
        ".",
        "://",
        "@",
        "ghp_",
    ),
]


def by_regular_expressions(text, rules=DEFAULT_RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_secret_spans(spark, texts, rules=DEFAULT_RULES):
    spans = index_by_doc_id(
        with_secrets(create_documents_df(spark, texts), rules), "secrets"
    )
    return [list(map(tuple, spans[doc_id])) for doc_id in range(len(texts))]


def test_automaton_matches_regex_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(rng.sample(FRAGMENTS, 6), k=rng.choice([5, 40, 400])))
        for _ in range(3000)
    ]
    expected = list(map(by_regular_expressions, texts))
    assert {kind for spans in expected for kind, *_ in spans} >= {
        "assign",
        "access",
        "hex",
        "jwt",
        "service_token",
    }
    assert scan_secret_spans(spark, texts) == expected


def test_returns_expected_spans_for_known_cases(spark):
    cases = {
        "é token = 'abcdef'": [("assign", 2, 17)],
        "token=abcde": [],
        "token=token = abcdefgh": [],
        "secret:" + "a" * 24: [("assign", 0, 31), ("hex", 7, 31)],
        "AKIA" + "A" * 15: [],
        "xAKIAKIA" + "7" * 13: [("access", 1, 21)],
        "-----BEGIN RSA PRIVATE KEY----- x://me:pw@host": [
            ("private_key", 0, 31),
            ("url_password", 33, 42),
        ],
        "ü" * 50_000
        + " passwd"
        + " " * 3 * LANE_BYTES
        + "="
        + "z" * 50_000: [("assign", 50_001, 101_544)],
    }
    assert scan_secret_spans(spark, list(cases)) == list(cases.values())


def test_matches_do_not_cross_document_boundaries(spark):
    texts = ["0123456789abcdef"] * 30 + ["<", ">"] * 9
    assert (
        scan_secret_spans(spark, texts, [*DEFAULT_RULES, Rule("tag", "<[^x]*>")])
        == [[]] * 48
    )


@pytest.mark.parametrize(
    "pattern", ["a(b|ca)*", "(a?b){2,3}", "[^a]c{2,}", "(?i)A.b?", "(a|b|)c+"]
)
def test_compiled_pattern_accepts_same_strings_as_regex(pattern):
    forward, backward = (
        compile_patterns([pattern], anywhere=False, backwards=backwards)
        for backwards in (False, True)
    )
    for text in (
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abc", repeat=length)
    ):
        expected = bool(re.fullmatch(pattern, text))
        assert forward.accepts[forward.run(text.encode())[-1]] == expected
        assert backward.accepts[backward.run(text.encode()[::-1])[-1]] == expected


def test_automata_are_minimal():
    assert len(compile_patterns(["abb"], anywhere=True).transitions) == 4
    assert len(compile_patterns(["ax+|bxx*|cx*x"], anywhere=False).transitions) == 4


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a*", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], anywhere=True)


def test_edge_case_rows_have_no_secrets(spark):
    docs_df = create_edge_case_documents_df(spark)
    assert values(with_secrets(docs_df), "secrets") == [([],)] * docs_df.count()
    assert with_secrets(docs_df.limit(0)).isEmpty()
