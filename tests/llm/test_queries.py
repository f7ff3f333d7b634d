"""Integration tests for the corpus jobs and pipeline, run against the sample tables."""

import hashlib
import re
import zlib
from pathlib import Path
from runpy import run_module

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

import corpus_pipeline
from loanlens.catalog import read_job_sql
from loanlens.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.corpora import index_by_doc_id, create_edge_case_documents_df
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_packing import validate_and_get_lengths
from tests.stopping import list_data_files, stopping_at

BASE_SECRETS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
PII_PATTERN = (
    r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
)


def read_column_by_doc_id(path, column="text"):
    table = pq.read_table(path)
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(medium_dir):
    return read_column_by_doc_id(Path(medium_dir, "documents.parquet"))


def assert_only_pii_changed(before, after):
    assert before.keys() == after.keys()
    originals, surrogates = (
        {
            match
            for text in texts_by_id.values()
            for match in re.findall(PII_PATTERN, text)
        }
        for texts_by_id in (before, after)
    )
    assert (
        originals and len(surrogates) == len(originals) and not surrogates & originals
    )
    assert all(
        re.sub(PII_PATTERN, "", after[doc_id]) == re.sub(PII_PATTERN, "", text)
        for doc_id, text in before.items()
    )


@pytest.mark.parametrize(
    "job", [queries.nearest_embeddings, queries.near_duplicate_groups]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), read_job_sql(job), medium_dir)


@pytest.mark.parametrize(
    ("job", "prediction", "table", "truth", "folds", "fold"),
    [
        (queries.score_quality, "predicted", "labels", "quality", 3, 1),
        (queries.identify_languages, "lang_pred", "documents", "lang", 4, 2),
    ],
)
def test_held_out_accuracy(
    spark, medium_dir, texts, job, prediction, table, truth, folds, fold
):
    result = index_by_doc_id(job(spark, medium_dir), "held_out", prediction)
    expected_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in texts
    }
    assert {doc_id: row[0] for doc_id, row in result.items()} == expected_held_out
    labels = read_column_by_doc_id(Path(medium_dir, f"{table}.parquet"), truth)
    is_correct = [
        result[doc_id][1] == label
        for doc_id, label in labels.items()
        if result[doc_id][0]
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)


def test_secret_counts_and_digests_match_regex_reference(spark, medium_dir, texts):
    def compute_counts_and_digest(text):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                BASE_SECRETS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = (sum(rule_index == i for _, rule_index, _ in spans) for i in range(3))
        return (
            *counts,
            hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
        )

    actual = index_by_doc_id(
        queries.find_secrets(spark, medium_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == {
        doc_id: compute_counts_and_digest(text) for doc_id, text in texts.items()
    } and any(row[0] for row in actual.values())


def test_replaces_all_pii_and_preserves_other_text(spark, medium_dir, texts):
    assert_only_pii_changed(
        texts, index_by_doc_id(queries.replace_personal_data(spark, medium_dir), "text")
    )


def test_every_document_is_sharded_and_encoding_round_trips(spark, sample_dir):
    doc_ids = read_column_by_doc_id(Path(sample_dir, "documents.parquet")).keys()
    assert (
        index_by_doc_id(queries.shard_documents(spark, sample_dir), "shard_id").keys()
        == doc_ids
    )
    assert index_by_doc_id(
        queries.encode_documents(spark, sample_dir), "round_trip"
    ) == dict.fromkeys(doc_ids, True)


def test_job_runs_from_command_line(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "run", "find_secrets", "--data", sample_dir, "--out", str(tmp_path)],
    )
    run_module("loanlens.llm", run_name="__main__")
    assert (
        read_column_by_doc_id(tmp_path / "find_secrets", "spans").keys()
        == read_column_by_doc_id(Path(sample_dir, "documents.parquet")).keys()
    )


def test_pipeline_resumes_after_interruption_and_applies_every_stage(
    spark, medium_dir, texts, tmp_path
):
    run_dir = tmp_path / "v000000"
    with stopping_at("personal_data"):
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    completed_files = list_data_files(run_dir / "near_duplicates")
    packed_df = corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    assert list_data_files(run_dir / "near_duplicates") == completed_files

    quality_filtered, language_filtered, deduplicated, pseudonymized = (
        read_column_by_doc_id(run_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    labels = read_column_by_doc_id(Path(medium_dir, "labels.parquet"), "quality")
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert (
        language_filtered.items() <= quality_filtered.items() <= texts.items()
        and len(language_filtered) >= 0.99 * len(quality_filtered)
    )
    doc_ids = sorted(language_filtered)
    clusters = brute_force_clusters([language_filtered[doc_id] for doc_id in doc_ids])
    assert (
        deduplicated.keys()
        == {doc_ids[component_id] for _, component_id in clusters.values()}
        != language_filtered.keys()
    )
    assert_only_pii_changed(deduplicated, pseudonymized)
    assert index_by_doc_id(packed_df, "piece").keys() == pseudonymized.keys()
    sequences = validate_and_get_lengths(packed_df, queries.SEQUENCE_TOKENS)
    assert sum(map(sum, sequences)) > 0.98 * len(sequences) * queries.SEQUENCE_TOKENS


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, name, stage):
    docs_df = create_edge_case_documents_df(spark).withColumns(
        {"lang": when(col("doc_id") > 3, "xx"), "n_chars": expr("0L")}
    )
    for input_df in (docs_df, docs_df.limit(0)):
        result_df = stage(spark, input_df, sample_dir)
        assert bool(result_df.collect()) == (input_df is docs_df)
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
