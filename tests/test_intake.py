"""Tests for CSV ingestion, CSV export and the outputs of the data quality jobs."""

import csv
import shutil
from collections import Counter
from datetime import date

import pytest

from loanlens.operators.intake import quality
from loanlens.plans.intake import deliveries, extract
from loanlens.schemas import EXTRACT_SCHEMA
from loanlens.sources.csv_files import (
    read_csv_inferred,
    read_csv_lines,
    read_loans_csv,
    write_loans_csv,
)
from loanlens.sources.staging import read_line_counts, read_quarantine, read_staging
from loanlens.sources.tables import read_table
from tests.building import (
    CSV_HEADER,
    PRODUCTS,
    make_csv_rows,
    make_csv_line,
    write_input_tables,
    create_input_df,
    append_input_file,
    make_extract_row,
    values,
)
from tests.stopping import work_done

# Synthetic malformed lines, each mapped to its expected quarantine reason.
MALFORMED_LINES = {
    make_csv_line(city='Al"by'): "misplaced quote",
    make_csv_line() + ",more": "22 fields instead of 21",
    make_csv_line(age="forty"): "age is not a valid int",
    make_csv_line(dpd="2147483648"): "dpd is not a valid int",
    make_csv_line(loan_amount="1e3"): "loan_amount is not a valid double",
    make_csv_line(due_date="2023-02-29"): "due_date is not a valid date",
    CSV_HEADER: "age is not a valid int",
}


def test_staging_accounts_for_every_line_and_overwrites_previous_run(
    spark, tmp_path, sample_dir
):
    lines = [
        CSV_HEADER,
        make_csv_line(customer_name='" Test, ""Ana"""', city="NA", payment_date='""'),
        "",
        *MALFORMED_LINES,
    ]
    data_dir = write_input_tables(
        tmp_path / "in", loan_csv_lines=make_csv_rows("a.csv", lines)
    )
    output_dir = str(tmp_path / "out")
    deliveries.stage_loan_csv(spark, sample_dir, output_dir)
    deliveries.stage_loan_csv(spark, data_dir, output_dir)

    expected = {"file_name": "a.csv", "line_no": 2} | make_extract_row(
        customer_name=' Test, "Ana"', city="NA", payment_date=None
    )
    assert [row.asDict() for row in read_staging(spark, output_dir).collect()] == [
        expected
    ]
    assert values(read_quarantine(spark, output_dir).orderBy("line_no")) == [
        ("a.csv", line_no, line, reason)
        for line_no, (line, reason) in enumerate(MALFORMED_LINES.items(), start=4)
    ]
    assert values(read_line_counts(spark, output_dir)) == [
        ("a.csv", 2, 1, len(MALFORMED_LINES), 100_000)
    ]


def test_line_numbers_are_continuous_across_file_splits(crowded_spark, tmp_path):
    large_file_lines = [f"{i},{'x' * (i % 90)}" if i % 7 else "" for i in range(6000)]
    files = {
        "large.csv": large_file_lines,
        "a b+c%20.csv": ["é", "", "z"],
        f"day=2/{tmp_path.name}/large.csv": ["same name"],
    }
    (tmp_path / "day=2" / tmp_path.name).mkdir(parents=True)
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    assert (
        crowded_spark.read.text(str(tmp_path / "large.csv")).rdd.getNumPartitions() > 5
    )
    expected = [
        tuple(row.values())
        for name, lines in files.items()
        for row in make_csv_rows(name, lines)
    ]
    assert sorted(values(read_csv_lines(crowded_spark, str(tmp_path)))) == sorted(
        expected
    )


def test_export_preserves_special_characters_and_avoids_scientific_notation(
    spark, tmp_path
):
    texts = ['"', '""', "a,b", "two\nlines", "cr\r\nlf", "\r", '\\"']
    texts += [" padded ", "back\\", "#1", "NA", "\0", "ü" * 3000]
    rows = [
        make_extract_row(text, loan_status=text, loan_amount=184_920_000.0)
        for text in texts
    ] * 2 + [{}]
    data_dir = write_input_tables(tmp_path / "in", files=2, loan_staging=rows)
    output_dir = tmp_path / "out"
    deliveries.export_loans_csv(spark, data_dir, str(output_dir))
    result = deliveries.export_loans_csv(spark, data_dir, str(output_dir))
    assert Counter(values(result)) == Counter(
        values(read_table(spark, data_dir, "loan_staging"))
    )

    exported_rows = []
    for path in (output_dir / "exported_csv").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            exported_rows += csv.DictReader(file, strict=True)
    assert all(list(row) == EXTRACT_SCHEMA.names for row in exported_rows)
    assert Counter(row["loan_id"] for row in exported_rows) == Counter(
        [*texts, *texts, ""]
    )
    assert {(row["loan_amount"], row["due_date"]) for row in exported_rows} == {
        ("184920000.0", "2022-02-09"),
        ("", ""),
    }


def test_exported_csv_round_trips_through_staging(spark, sample_dir, tmp_path):
    exported_df = deliveries.export_loans_csv(spark, sample_dir, str(tmp_path))
    shutil.copytree(tmp_path / "exported_csv", tmp_path / "loan_csv")
    assert Counter(
        values(deliveries.stage_loan_csv(spark, str(tmp_path)), *EXTRACT_SCHEMA.names)
    ) == Counter(values(exported_df))


def test_csv_reads_with_explicit_or_inferred_schema_and_is_not_overwritten_by_default(
    spark, tmp_path
):
    loans = create_input_df(spark, "loan_staging", [make_extract_row()])
    path = str(tmp_path / "loans")
    write_loans_csv(loans, path)
    assert values(read_loans_csv(spark, path)) == values(loans)
    assert read_csv_inferred(spark, path).schema == EXTRACT_SCHEMA
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_loans_csv(loans, path)


def test_read_loans_csv_fails_fast_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{make_csv_line(age='forty')}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_loans_csv(spark, str(tmp_path)).collect()


def test_each_file_is_validated_independently(spark, tmp_path):
    files = {
        "clean.csv": [make_csv_line()],
        "same_id_as_clean.csv": [make_csv_line()],
        "empty.csv": [],
        "faulty.csv": [make_csv_line(dpd="-1"), make_csv_line(dpd="-2")],
        "unreadable.csv": [make_csv_line(), "cut,off"],
    }
    lines = [
        row
        for name, lines in files.items()
        for row in make_csv_rows(name, [CSV_HEADER, *lines])
    ]
    summary = deliveries.validate_csv_files(
        spark, write_input_tables(tmp_path, loan_csv_lines=lines), str(tmp_path / "out")
    )
    assert sorted(values(summary)) == [
        ("clean.csv", 1, 0, 8, 0, True),
        ("empty.csv", 0, 0, 8, 0, True),
        ("faulty.csv", 2, 0, 8, 2, False),
        ("same_id_as_clean.csv", 1, 0, 8, 0, True),
        ("unreadable.csv", 1, 1, 8, 0, False),
    ]
    results = spark.read.parquet(str(tmp_path / "out/rule_results"))
    assert dict(values(results.groupBy("file_name").count())) == dict.fromkeys(
        files, 29 + len(PRODUCTS)
    )
    failed_rules = results.filter("NOT passed")
    assert sorted(values(failed_rules, "file_name", "rule", "violations")) == [
        ("faulty.csv", "dpd_negative", 2),
        ("faulty.csv", "duplicate_loan_id", 1),
    ]


def test_full_quality_report_is_written_when_rules_fail(spark, tmp_path):
    rows = [make_extract_row("L1")] * 3 + [
        make_extract_row("L2", dpd=366, disbursement_date=date(2024, 1, 1))
    ]
    rule_results = extract.validate_loan_extract(
        spark, write_input_tables(tmp_path, loan_staging=rows), str(tmp_path / "out")
    )

    def read_output(name):
        return values(spark.read.parquet(str(tmp_path / "out" / name)))

    violations_by_rule = dict(
        values(rule_results.filter("NOT passed"), "rule", "violations")
    )
    assert violations_by_rule == {
        "duplicate_loan_id": 2,
        "disbursement_range": 1,
        "dpd_extreme": 1,
    }
    assert read_output("summary") == [(4, 8, 3, False)]
    assert read_output("disbursement_dates") == [(date(2022, 1, 10), date(2024, 1, 1))]
    assert read_output("bucket_mix")[::4] == [
        ("Current", 3, 75.0, 55.0),
        ("NPA", 1, 25.0, 5.0),
    ]


def test_union_of_flagged_and_clean_rows_equals_extract(spark, odd_dir, tmp_path):
    extract.flag_invalid_loans(spark, odd_dir, str(tmp_path))
    flagged_df, clean_df = (
        spark.read.parquet(str(tmp_path / f"loans/verdict={name}"))
        for name in ("flagged", "clean")
    )
    assert all(map(any, values(flagged_df, *quality.QUALITY_FLAGS))) and not any(
        map(any, values(clean_df, *quality.QUALITY_FLAGS))
    )
    output_rows = values(flagged_df.union(clean_df), *EXTRACT_SCHEMA.names)
    assert Counter(output_rows) == Counter(
        values(read_table(spark, odd_dir, "loan_staging"))
    )


def test_raw_csv_files_are_staged_without_copying_or_shuffling_lines(
    crowded_spark, tmp_path
):
    line_numbers = range(2, 3002)
    (tmp_path / "loan_csv").mkdir()
    (tmp_path / "loan_csv/a.csv").write_text(
        "\n".join(make_csv_line(dpd=str(line_no)) for line_no in [1, *line_numbers])
    )
    with work_done(crowded_spark) as metrics:
        staging_df = deliveries.stage_loan_csv(crowded_spark, str(tmp_path))
    assert metrics["shuffled"] < 100 and metrics["written"] < 3100
    assert sorted(values(staging_df, "line_no", "dpd")) == [
        (line_no, line_no) for line_no in line_numbers
    ]
    append_input_file(tmp_path, "loan_products", PRODUCTS)
    with work_done(crowded_spark) as metrics:
        deliveries.validate_csv_files(crowded_spark, str(tmp_path))
    assert metrics["written"] < 100


def test_read_csv_lines_fails_if_file_splits_change(crowded_spark, tmp_path):
    session = crowded_spark.newSession()
    (tmp_path / "a.csv").write_text("line\n" * 30_000)
    lines = read_csv_lines(session, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    with pytest.raises(Exception, match="a.csv was cut or changed"):
        lines.collect()


def test_quality_report_scans_extract_twice(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, loan_staging=[make_extract_row(f"L{i}") for i in range(2000)]
    )
    with work_done(spark) as metrics:
        extract.validate_loan_extract(spark, data_dir)
    assert 4000 <= metrics["read"] < 4200


def test_validation_resolves_columns_by_header_name(spark, tmp_path):
    # The invalid values and the truncated line are synthetic test data.
    files = {
        "reversed.csv": [
            ",".join(reversed(line.split(",")))
            for line in (CSV_HEADER, make_csv_line())
        ],
        "other.csv": [
            "dpd,note,loan_status,dpd",
            "-1,,NPA,5",
            "400.5,x,Closed,",
            "forty,NA,NPA,1",
            "NULL,x,,1",
            "1,2",
        ],
        "headless.csv": ['a"b', "1"],
    }
    (tmp_path / "loan_csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "loan_csv" / name).write_text("\n".join(lines))
    append_input_file(tmp_path, "loan_products", PRODUCTS)
    report = deliveries.validate_csv_by_header(
        spark, str(tmp_path), str(tmp_path / "out")
    )

    def read_output(name, file_name):
        df = spark.read.parquet(str(tmp_path / "out" / name))
        return values(df.filter(df.file_name == file_name).drop("file_name"))

    evaluated_rules = report.filter(
        "file_name = 'other.csv' AND rows_checked IS NOT NULL"
    )
    assert {
        rule: tuple(counts)
        for rule, *counts in values(
            evaluated_rules, "rule", "rows_checked", "violations"
        )
    } == {
        "unreadable_lines": (5, 1),
        "unreadable_values": (4, 1),
        "null_dpd": (4, 1),
        "null_note": (4, 2),
        "null_loan_status": (4, 1),
        "npa_dpd": (2, 1),
        "written_off_dpd": (0, 0),
        "closed_dpd": (1, 1),
        "dpd_negative": (4, 1),
        "dpd_extreme": (4, 1),
    }
    assert read_output("summary", "reversed.csv") == [(1, 8, 0, True)]
    assert read_output("summary", "headless.csv") == [(0, 8, 30 + len(PRODUCTS), False)]
    assert read_output("disbursement_dates", "reversed.csv") == [
        (date(2022, 1, 10),) * 2
    ]
    assert ("NPA", 1, 25.0, 5.0) in read_output("bucket_mix", "other.csv")
    columns = set(read_output("columns", "other.csv"))
    assert {
        (2, "note", "extra"),
        (4, "dpd", "repeated"),
        (None, "age", "absent"),
    } < columns


def test_nan_amount_paid_is_treated_as_null_and_unpaid(spark):
    loans = create_input_df(
        spark,
        "loan_staging",
        [make_extract_row(amount_paid=float("nan"), payment_date=None)],
    )
    assert values(quality.check_nulls(loans).filter("NOT passed"), "rule") == [
        ("null_amount_paid",)
    ]
    assert quality.check_payment_consistency(loans).filter("NOT passed").isEmpty()


def test_quality_thresholds_are_configurable(spark):
    loans = create_input_df(
        spark,
        "loan_staging",
        [make_extract_row(dpd=dpd, city=None) for dpd in (-1, 0, 100, 101)],
    )
    assert values(quality.check_dpd_range(loans, max_dpd=100), "violations") == [
        (1,),
        (1,),
    ]
    assert values(
        quality.check_date_range(loans, start=date(2022, 1, 11)), "violations"
    ) == [(4,)]
    assert quality.check_nulls(loans, allowed=["city"]).filter("NOT passed").isEmpty()
    assert (
        values(quality.bucket_distribution(loans, [20] * 5), "target_pct")
        == [(20.0,)] * 5
    )
