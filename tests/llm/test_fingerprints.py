import random
from itertools import combinations

import numpy as np

from loanlens.llm import fingerprints
from loanlens.llm.fingerprints import (
    MAX_BODY_COST,
    MAX_DIFFERENCE,
    fingerprint_distance,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.building import values
from tests.llm.corpora import (
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)


def extract_quartile_codes(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[3:]
        for shift in (6, 4, 2, 0)
    ]


def codes_by_hand(text):
    data, counts = bytes(4) + text.encode(), [0] * 256
    for start in range(len(data) - 4):
        for (multiplier,), prior_offsets in zip(
            fingerprints._MULTIPLIERS.tolist(), combinations(range(4), 2), strict=True
        ):
            triplet = sum(
                data[start + offset] << 8 * offset for offset in (*prior_offsets, 4)
            )
            counts[triplet * multiplier % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    return [sum(count > quartile for quartile in quartiles) for count in counts]


def reference_digest_distance(left, right):
    body_cost = sum(
        [0, 1, 2, 6][abs(a - b)]
        for a, b in zip(extract_quartile_codes(left), extract_quartile_codes(right))
    )
    header_fields = zip(
        bytes.fromhex(left), bytes.fromhex(right), fingerprints.HEADER_COSTS
    )
    return min(body_cost, MAX_BODY_COST) + sum(
        min(step * abs(a - b), limit) for a, b, (step, limit) in header_fields
    )


def test_digest_encodes_triplet_count_quartiles(spark):
    texts = ["a", "naïve café", generate_text(random.Random(0), 4000)]
    digests = index_by_doc_id(
        with_fingerprint(create_documents_df(spark, texts)), "fingerprint"
    )
    assert [extract_quartile_codes(digests[doc_id]) for doc_id in range(3)] == list(
        map(codes_by_hand, texts)
    )


def test_distance_is_bounded_and_matches_reference(spark):
    rng = random.Random(0)
    digests = [rng.randbytes(67).hex() for _ in range(8)] + ["00" * 67, "ff" * 67]
    pairs = [(a, a[:80] + b[80:]) for a in digests for b in digests] + [
        ("00" * 67, "ff" * 67)
    ]
    pairs_df = spark.createDataFrame([*pairs, (None, digests[0])], "a string, b string")
    expected = [reference_digest_distance(*pair) for pair in pairs]
    assert values(pairs_df.select(fingerprint_distance("a", "b"))) == [
        (value,) for value in [*expected, None]
    ]
    assert (min(expected), max(expected)) == (0, MAX_DIFFERENCE)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng = random.Random(1)
    originals, replacements = (
        [generate_text(rng, 400) for _ in range(10)] for _ in range(2)
    )
    texts = [
        replacement[:n] + text[n:]
        for text, replacement in zip(originals, replacements)
        for n in (0, 30, 700, len(text))
    ]
    digests = index_by_doc_id(
        with_fingerprint(create_documents_df(spark, texts)), "fingerprint"
    )
    pairs_df = spark.createDataFrame(
        [(digests[n - n % 4], digests[n]) for n in range(40)], "a string, b string"
    )
    scores = np.reshape(
        values(pairs_df.select(fingerprint_similarity("a", "b"))), (10, 4)
    )
    assert (scores[:, 0] == 1).all() and (np.diff(scores) < 0).all()


def test_fingerprints_all_edge_case_rows(spark):
    docs_df = create_edge_case_documents_df(spark)
    rows = values(with_fingerprint(docs_df), "text", "fingerprint")
    assert len(rows) == docs_df.count() and len(set(rows)) == len(dict(rows))
    assert dict(rows)[None] == dict(rows)[""] == "0" * 134
    assert with_fingerprint(docs_df.limit(0)).isEmpty()
