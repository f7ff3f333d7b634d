import random
from collections import Counter

import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from loanlens.llm import sharding
from loanlens.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    row_bytes,
    write_shards,
)
from tests.building import values
from tests.llm.corpora import (
    index_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)


def reference_shard_assignments(rows, max_bytes, shard_id=1):
    """Map each document ID to its shard by recursively splitting oversized buckets of (id, hash, bytes) rows."""
    if (
        sum(size for *_, size in rows) <= max_bytes
        or len({key_hash for _, key_hash, _ in rows}) == 1
    ):
        return {doc_id: shard_id for doc_id, *_ in rows}
    shift = HASH_BITS - shard_id.bit_length()
    low_rows, high_rows = (
        [row for row in rows if row[1] >> shift & 1 == bit] for bit in (0, 1)
    )
    return reference_shard_assignments(
        low_rows, max_bytes, 2 * shard_id
    ) | reference_shard_assignments(high_rows, max_bytes, 2 * shard_id + 1)


@pytest.fixture(scope="module")
def docs(crowded_spark):
    rng = random.Random(0)
    return create_documents_df(
        crowded_spark, ["é" * rng.choice([0, 5, 40, 300, 900]) for _ in range(600)]
    )


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(1500, 0), (20_000, 10**6), (10**9, 10**6)]
)
def test_splits_only_oversized_buckets(docs, monkeypatch, limit, broadcast):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SHARDS", broadcast)
    hash_col = shiftrightunsigned(xxhash64("doc_id"), 64 - HASH_BITS)
    rows = [
        (doc_id, key_hash, 8 + len(text.encode()))
        for doc_id, key_hash, text in values(docs, "doc_id", hash_col, "text")
    ]
    expected = reference_shard_assignments(rows, limit)
    directory_df = build_directory(docs, max_bytes=limit)
    assert index_by_doc_id(assign_shards(docs, directory_df), "shard_id") == expected

    shard_sizes = Counter()
    for doc_id, _, size in rows:
        shard_sizes[expected[doc_id]] += size
    directory_entries = values(directory_df, "shard_id", "bytes", "oversized")
    assert sorted(directory_entries) == sorted(
        (shard_id, size, size > limit) for shard_id, size in shard_sizes.items()
    )
    assert directory_df.filter("oversized AND rows > 1").isEmpty()


def test_adding_rows_only_splits_existing_shards(docs):
    before, after = (
        index_by_doc_id(
            assign_shards(df, build_directory(df, max_bytes=20_000)), "shard_id"
        )
        for df in (docs.filter("doc_id < 400"), docs)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )
    assert (
        0
        < sum(after[doc_id] == shard_id for doc_id, shard_id in before.items())
        < len(before)
    )


def test_preserves_edge_case_rows_and_writes_one_file_per_shard(spark, tmp_path):
    docs_df = create_edge_case_documents_df(spark).drop("odd name.1")
    sharded_df = write_shards(docs_df, str(tmp_path), max_bytes=400)
    assert Counter(values(sharded_df.drop("shard_id"))) == Counter(
        values(docs_df.drop("shard_id"))
    )
    directory_df = spark.read.parquet(str(tmp_path / "directory"))
    file_counts = Counter(path.parent.name for path in tmp_path.glob("shards/*/part-*"))
    assert file_counts == {
        f"shard_id={shard_id}": 1 for (shard_id,) in values(directory_df, "shard_id")
    }
    assert values(directory_df.filter("oversized"), "rows") == [(1,)]


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_splits_skewed_keys_into_overflow_shards_within_size_limit(
    crowded_spark, tmp_path, monkeypatch, broadcast
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SHARDS", broadcast)
    texts = (
        ["copy " * 20] * 200
        + [f"no id {i} " * 9 for i in range(100)]
        + ["x" * 90] * 300
    )
    docs_df = create_documents_df(
        crowded_spark,
        texts,
        [-1] * 200 + [None] * 100 + list(range(300)),
        row=["mine"] * 600,
    )
    sharded_df = write_shards(docs_df, str(tmp_path), max_bytes=4000)
    assert Counter(values(sharded_df.drop("shard_id"))) == Counter(values(docs_df))

    shard_sizes, doc_ids_by_shard = Counter(), {}
    for doc_id, text, extra_value, shard_id in values(sharded_df):
        shard_sizes[shard_id] += 8 + len(text) + len(extra_value)
        doc_ids_by_shard.setdefault(shard_id, set()).add(doc_id)
    directory_entries = values(
        crowded_spark.read.parquet(str(tmp_path / "directory")),
        "shard_id",
        "bytes",
        "oversized",
    )
    assert max(shard_sizes.values()) <= 4000 and sorted(directory_entries) == sorted(
        (*entry, False) for entry in shard_sizes.items()
    )
    assert all(
        doc_ids in ({-1}, {None}) if shard_id < 0 else not doc_ids & {-1, None}
        for shard_id, doc_ids in doc_ids_by_shard.items()
    )
    assert len(list(tmp_path.glob("shards/*/part-*"))) == len(shard_sizes)


def test_row_bytes_counts_string_numeric_and_nested_columns(spark):
    df = spark.sql(
        "SELECT 'né' AS `a.b`, 1 AS number, array(1, 2) AS list, cast(NULL AS string) AS nothing"
    )
    assert values(df.select(row_bytes(df))) == [(3 + 8 + len("[[1,2]]"),)]


def test_empty_table_has_no_shards(spark, tmp_path):
    assert write_shards(create_documents_df(spark, []), str(tmp_path)).isEmpty()
    assert spark.read.parquet(str(tmp_path / "directory")).isEmpty()
