"""Test sample data generation and the end-to-end CLI workflow from sample data to reports."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.catalog import discover_jobs
from loanlens.cli import main
from loanlens.operators.intake import profiling, quality
from loanlens.schemas import EXTRACT_SCHEMA
from loanlens.sources.synthetic import build_sample_products, synthesize_loans
from tests.building import values


def test_synthetic_loans_pass_quality_rules_and_match_expected_distribution(spark):
    loans_df = synthesize_loans(spark, 20_000)
    assert loans_df.schema.simpleString() == EXTRACT_SCHEMA.simpleString()
    report_df = quality.build_rule_report(loans_df, build_sample_products(spark))
    assert values(quality.quality_summary(report_df)) == [(20_000, 8, 0, True)]
    assert profiling.find_customer_conflicts(loans_df).isEmpty()
    for actual, target in values(
        quality.bucket_distribution(loans_df), "actual_pct", "target_pct"
    ):
        assert actual == pytest.approx(target, abs=1)
    bounded_columns = ("age", "interest_rate", "tenure_months", "dpd")
    min_max_df = loans_df.agg(
        *(agg_fn(column) for column in bounded_columns for agg_fn in (F.min, F.max))
    )
    assert values(min_max_df) == [(22, 65, 8.0, 24.0, 12, 60, 0, 180)]


def test_synthetic_loans_depend_on_seed_not_partitioning(spark):
    single_partition_spark = spark.newSession()
    single_partition_spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    loans = values(synthesize_loans(spark, 100))
    assert (
        values(synthesize_loans(single_partition_spark, 100))
        == loans
        != values(synthesize_loans(spark, 100, seed=1))
    )


def test_builds_reports_from_sample_data_end_to_end(spark, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    main(["sample", "--data", data_dir, "--loans", "500"])
    main(["run", "refresh_end_to_end", "--data", data_dir, "--out", str(output_dir)])
    assert "SMA-2" in capsys.readouterr().out
    row_counts = dict(
        values(spark.read.parquet(str(output_dir / "v000000/stages/warehouse")))
    )
    assert (
        row_counts["fact_loan_payments"],
        row_counts["rejected_loans"],
        row_counts["dim_date"],
    ) == (500, 0, 1096)
    main(["run", "region_performance", "--data", str(output_dir / "v000000/warehouse")])
    assert "South" in capsys.readouterr().out


def test_report_is_written_under_job_name(spark, sample_dir, tmp_path):
    main(["run", "top_agents", "--data", sample_dir, "--out", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "top_agents")).count() == 5


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^### (\w+)$", job_docs, re.MULTILINE)) == sorted(
        discover_jobs()
    )
