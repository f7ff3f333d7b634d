"""Tests for PII replacement. All names, addresses and numbers are synthetic."""

import ipaddress
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import spark_partition_id

from loanlens.llm.person_names import FEMALE, GIVEN_NAMES, MALE
from loanlens.llm.pii import with_surrogates
from tests.building import values
from tests.llm.corpora import (
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)

PII_SAMPLES = [
    "ana.test42@mail.example.com",
    "ANA.TEST42@MAIL.EXAMPLE.COM",
    "bo@mail.example.com",
    "иван@пример.рф",
    "+1 (555) 010-4477",
    "555-010-4477",
    "+44 20 7946 0958",
    "4111 1111 1111 1111",
    "4111111111111111",
    "078-05-1120",
    "192.0.2.17",
    "GB82 WEST 1234 5698 7654 32",
]
PERSON_NAME_TEXTS = [
    "Maria Testwell met Robert Testwell. Mrs. Testwell left, and Maria waved.",
    "Ask Mrs. Zorba Quill or Dr. O'Test.",
    "Ольга Пробова и Иван Пробов",
    "Ελένη Δοκιμάκη και Νίκος Δοκιμάκης",
    "Maria Otherwise",
]
PII_FREE_TEXTS = [
    "Version 2.0 of 2021-03-04 costs 1234.56, or 3.1415926535897932 (see 1.2.3.4.5) @home.",
    "The Apache License",
]


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *(f"<{mention}>." for mention in PII_SAMPLES),
        *PERSON_NAME_TEXTS,
        *PII_FREE_TEXTS,
        " ".join(PII_SAMPLES),
    ]
    replaced_by_id = index_by_doc_id(
        with_surrogates(create_documents_df(spark, texts), "secret"), "text"
    )
    return {text: replaced_by_id[doc_id] for doc_id, text in enumerate(texts)}


@pytest.fixture(scope="module")
def surrogates(replaced):
    return [
        re.fullmatch(r"<(.*)>\.", replaced[f"<{mention}>."])[1]
        for mention in PII_SAMPLES
    ]


def layout(text):
    for pattern, placeholder in (
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        (r"\d", "9"),
        (r"\p{Cyrillic}", "я"),
    ):
        text = regex.sub(pattern, placeholder, text)
    return text


def test_surrogates_change_value_but_preserve_format_and_script(surrogates):
    assert list(map(layout, surrogates)) == list(map(layout, PII_SAMPLES))
    assert not set(surrogates) & set(PII_SAMPLES)


def test_surrogates_are_consistent_across_formats_and_documents(replaced, surrogates):
    (
        email,
        uppercase_email,
        same_domain_email,
        _,
        phone,
        national_phone,
        _,
        spaced_card,
        card,
        *_,
    ) = surrogates
    assert (
        uppercase_email == email.upper()
        and same_domain_email.split("@")[1] == email.split("@")[1]
    )
    assert (
        re.sub(r"\D", "", phone) == "1" + national_phone.replace("-", "")
        and spaced_card.replace(" ", "") == card
    )
    assert replaced[" ".join(PII_SAMPLES)] == " ".join(surrogates)


def test_card_ip_and_iban_surrogates_are_valid(surrogates):
    *_, card, _, ip_address, iban = surrogates
    luhn_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(card))
    )
    assert card[0] == "4" and sum(map(int, luhn_digits)) % 10 == 0
    assert ipaddress.ip_address(ip_address)
    compact_iban = iban.replace(" ", "")
    assert (
        compact_iban[:2] == "GB"
        and int(
            "".join(str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4])
        )
        % 97
        == 1
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    latin_match = re.fullmatch(
        r"(\S+) (\S+) met (\S+) \2\. Mrs\. \2 left, and \1 waved\.",
        replaced[PERSON_NAME_TEXTS[0]],
    )
    honorific_match = re.fullmatch(
        r"Ask Mrs\. (\S+) (\w+) or Dr\. (\w+)\.", replaced[PERSON_NAME_TEXTS[1]]
    )
    cyrillic_match = re.fullmatch(
        r"(\S+) \w+ова и (\S+) \w+ов", replaced[PERSON_NAME_TEXTS[2]]
    )
    greek_match = re.fullmatch(
        r"(\S+) \w+άκη και (\S+) \w+άκης", replaced[PERSON_NAME_TEXTS[3]]
    )
    names_by_script = {
        "Latin": (latin_match[1], latin_match[3]),
        "Cyrillic": cyrillic_match.groups(),
        "Greek": greek_match.groups(),
    }
    for script, names in names_by_script.items():
        for gender, name in zip((FEMALE, MALE), names):
            assert set(name.split("-")) <= set(GIVEN_NAMES[script, gender])
    assert honorific_match[1] in GIVEN_NAMES["Latin", FEMALE]
    assert replaced[PERSON_NAME_TEXTS[4]].split()[0] == latin_match[1]
    assert not re.search(
        r"Maria\b|Robert|Test|Zorba|Quill|Проб|Δοκιμ",
        " ".join(replaced[text] for text in PERSON_NAME_TEXTS),
    )


def test_texts_without_pii_are_unchanged(replaced):
    assert [replaced[text] for text in PII_FREE_TEXTS] == PII_FREE_TEXTS


def test_surrogates_do_not_collide_in_small_value_spaces(crowded_spark):
    originals = [f"{digit}@example.org" for digit in range(10)]
    originals += [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    originals += [f"{name} Δοκιμάκη" for name in GIVEN_NAMES["Greek", FEMALE]]
    replaced_by_id = index_by_doc_id(
        with_surrogates(create_documents_df(crowded_spark, originals * 2), "secret"),
        "text",
    )
    first_copy, second_copy = (
        [replaced_by_id[start + i] for i in range(len(originals))]
        for start in (0, len(originals))
    )
    assert first_copy == second_copy and len(set(first_copy)) == len(originals)
    assert not set(" ".join(first_copy).split()) & set(" ".join(originals).split())


def test_surrogates_depend_on_secret_but_not_partitioning(spark, surrogates):
    docs_df = create_documents_df(spark, PII_SAMPLES).coalesce(1)
    assert index_by_doc_id(with_surrogates(docs_df, "secret"), "text") == dict(
        enumerate(surrogates)
    )
    assert not set(
        index_by_doc_id(with_surrogates(docs_df, "another"), "text").values()
    ) & set(surrogates)


def test_duplicate_texts_are_replaced_consistently_and_spread_across_partitions(
    crowded_spark,
):
    texts = ["write to bo@example.org"] * 16_000 + [
        f"note {i:x}x from bo@example.org" for i in range(6000)
    ]
    result_df = with_surrogates(
        create_documents_df(crowded_spark, texts).coalesce(1), "secret"
    )
    rows = values(result_df, "text", spark_partition_id())
    (surrogate_email,) = {text.split()[-1] for text, _ in rows}
    assert surrogate_email != "bo@example.org"
    assert Counter(
        text.replace(surrogate_email, "bo@example.org") for text, _ in rows
    ) == Counter(texts)
    assert (
        max(
            Counter(
                partition_id for text, partition_id in rows if text.startswith("write")
            ).values()
        )
        < 12_000
    )


def test_handles_edge_case_rows_and_long_texts_without_python_udfs(spark):
    long_text = "word bo@example.org " * 20_000
    long_docs_df = create_documents_df(spark, [long_text] * 2, [None] * 2)
    docs_df = create_edge_case_documents_df(spark).unionByName(
        long_docs_df, allowMissingColumns=True
    )
    result_df = with_surrogates(docs_df, "secret")
    assert result_df.columns == [*docs_df.columns, "n_replaced"]
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = values(result_df)
    assert Counter(row[:-1] for row in rows if not row[-1]) == Counter(
        values(create_edge_case_documents_df(spark))
    )
    changed_row_stats = [
        (len(row[1]), len(set(row[1].split())), "bo@example" in row[1], row[-1])
        for row in rows
        if row[-1]
    ]
    assert changed_row_stats == [(len(long_text), 2, False, 20_000)] * 2
    assert with_surrogates(docs_df.limit(0), "secret").isEmpty()
