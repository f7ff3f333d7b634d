"""Tests for the on-disk output of load and publish jobs, including reruns and recovery from interruptions."""

import shutil
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from loanlens.catalog import discover_jobs, read_job_sql
from loanlens.operators import skew
from loanlens.operators.warehouse.integrity import find_integrity_violations
from loanlens.operators.warehouse.screening import (
    CONFLICT_REASON,
    DUPLICATE_REASON,
    validate_loans,
)
from loanlens.operators.warehouse.tables import build_star
from loanlens.plans.book import pack, reports
from loanlens.plans.history import analyses
from loanlens.plans.warehouse import loads, refresh
from loanlens.schemas import FACT_SCHEMA
from loanlens.sources import merged_table, monthly_history
from loanlens.sources.monthly_history import merge_delivery, read_months, read_reports
from loanlens.sources.tables import read_star, read_table
from loanlens.sources.versions import VersionStore
from loanlens.sources.warehouse import IntegrityError, write_star
from tests.building import (
    BRANCHES,
    PRODUCTS,
    make_book_row,
    customer,
    write_input_tables,
    create_input_df,
    append_input_file,
    make_history_row,
    make_extract_row,
    make_loan_history,
    values,
)
from tests.comparing import assert_matches_sql
from tests.stopping import list_data_files, stopping_at, count_stored_rows, work_done


def test_validate_loans_assigns_rejection_reasons(spark):
    cases = [
        (
            make_extract_row(
                "odd but loadable", dpd=-5, loan_amount=0, interest_rate=None
            ),
            None,
        ),
        (make_extract_row("copied"), None),
        (make_extract_row("copied"), DUPLICATE_REASON),
        (make_extract_row("conflicting"), CONFLICT_REASON),
        (make_extract_row("conflicting"), CONFLICT_REASON),
        (make_extract_row("conflicting", branch_name=None), CONFLICT_REASON),
        (make_extract_row("half valid"), None),
        (make_extract_row("half valid", age=None), "missing age"),
        (
            make_extract_row("no number", amount_paid=float("nan")),
            "missing amount_paid",
        ),
        (make_extract_row("long", gender="x" * 11), "gender too long"),
        (make_extract_row("product", product_type="cash"), "unknown product_type"),
        (make_extract_row("branch", branch_id="B99"), "unknown branch_id"),
        (
            make_extract_row("late", due_date=date(2025, 1, 1)),
            "due_date not in calendar",
        ),
    ]
    extract_df = create_input_df(spark, "loan_staging", [row for row, _ in cases])
    validated_df = validate_loans(
        extract_df,
        create_input_df(spark, "loan_products", PRODUCTS),
        create_input_df(spark, "branches", BRANCHES),
    )
    assert Counter(values(validated_df, "loan_id", "reason")) == Counter(
        (row["loan_id"], reason) for row, reason in cases
    )


def test_write_star_raises_on_integrity_violations(spark, tmp_path):
    extract_df = create_input_df(
        spark,
        "loan_staging",
        [make_extract_row(), make_extract_row(branch_id="B99", agent_name=None)],
    )
    tables = build_star(
        extract_df,
        create_input_df(spark, "loan_products", PRODUCTS),
        create_input_df(spark, "branches", BRANCHES),
    )
    error_pattern = (
        "agent_name not_null: 1.*branch_id foreign_key: 1.*loan_id primary_key: 1"
    )
    with pytest.raises(IntegrityError, match=error_pattern):
        write_star(tables, str(tmp_path))


def test_integrity_checks_scan_fact_table_three_times(spark, tmp_path):
    extract_df = create_input_df(
        spark, "loan_staging", [make_extract_row(f"L{n}") for n in range(20_000)]
    )
    tables = build_star(
        extract_df,
        create_input_df(spark, "loan_products", PRODUCTS),
        create_input_df(spark, "branches", BRANCHES),
    )
    written_tables = write_star(tables, str(tmp_path))
    with work_done(spark) as metrics:
        assert not find_integrity_violations(written_tables).collect()
    assert metrics["read"] // 20_000 == 3


def test_star_schema_load_accepts_long_branch_values(spark, tmp_path):
    branch = {
        "branch_id": "B" * 11,
        "branch_name": "Far",
        "region": "North Eastern Frontier",
    }
    data_dir = write_input_tables(
        tmp_path, branches=[branch], loan_staging=[make_extract_row(branch_id="B" * 11)]
    )
    assert (
        dict(values(loads.load_star_schema(spark, data_dir)))["fact_loan_payments"] == 1
    )


def test_interrupted_load_leaves_warehouse_unchanged_and_can_be_rerun(spark, tmp_path):
    first_dir = write_input_tables(
        tmp_path / "first", loan_staging=[make_extract_row("L0")]
    )
    rows = [
        make_extract_row("L1", city="Rejected", dpd=None),
        make_extract_row("L2", city="Lowest"),
        make_extract_row("L3", city="Higher"),
    ]
    second_dir = write_input_tables(tmp_path / "second", loan_staging=rows)
    warehouse = VersionStore(spark, str(tmp_path / "warehouse"))

    loads.load_star_schema(spark, first_dir, warehouse.root)
    with stopping_at("dim_customer"):
        loads.load_star_schema(spark, second_dir, warehouse.root)
    assert values(read_star(spark, warehouse.latest()).fact, "loan_id") == [("L0",)]

    loads.load_star_schema(spark, second_dir, warehouse.root)
    star = read_star(spark, warehouse.latest())
    assert sorted(values(star.fact)) == values(
        create_input_df(spark, "loan_book", [make_book_row("L2"), make_book_row("L3")])
    )
    assert (
        spark.read.parquet(f"{warehouse.latest()}/fact_loan_payments").schema
        == FACT_SCHEMA
    )
    assert values(star.customers, "customer_id", "city") == [("C1", "Lowest")]


@pytest.mark.parametrize(
    ("job", "table"),
    [(loads.upsert_loan_book, "loan_book"), (loads.upsert_borrowers, "borrowers")],
)
def test_upsert_is_idempotent(spark, odd_dir, tmp_path, job, table):
    merged_rows = sorted(values(job(spark, odd_dir, str(tmp_path)).drop("change_type")))
    with stopping_at("delta"):
        job(spark, odd_dir, str(tmp_path))
    assert sorted(values(read_table(spark, str(tmp_path), table))) == merged_rows

    rerun_df = job(spark, odd_dir, str(tmp_path))
    assert sorted(values(read_table(spark, str(tmp_path), table))) == merged_rows
    assert sorted(values(rerun_df.drop("change_type"))) == merged_rows
    assert set(values(rerun_df, "change_type")) == {("kept",), ("unchanged",)}
    assert (
        count_stored_rows(f"{VersionStore(spark, str(tmp_path)).latest()}/delta") == 0
    )


@pytest.mark.parametrize("job", [loads.upsert_loan_book, loads.upsert_borrowers])
def test_upsert_write_and_shuffle_volume_scales_with_extract_size(
    crowded_spark, tmp_path, job
):
    initial_tables = {
        "loan_book": [make_book_row(f"L{n}") for n in range(5000)],
        "borrowers": [customer(f"C{n}") for n in range(5000)],
    }
    job(
        crowded_spark,
        write_input_tables(tmp_path / "first", **initial_tables),
        str(tmp_path / "out"),
    )
    second_dir = write_input_tables(
        tmp_path / "second", loan_staging=[make_extract_row("L1", dpd=5, city="Moved")]
    )
    with work_done(crowded_spark) as metrics:
        change_types = values(
            job(crowded_spark, second_dir, str(tmp_path / "out")), "change_type"
        )
    assert Counter(change_types) == {("kept",): 4999, ("updated",): 1}
    assert metrics["written"] < 10 and metrics["shuffled"] < 50


def test_merge_rejects_output_dir_of_another_table(spark, empty_dir, tmp_path):
    loads.upsert_borrowers(spark, empty_dir, str(tmp_path))
    for job in (loads.upsert_loan_book, loads.merge_loan_history):
        with pytest.raises(FileExistsError, match="something other than"):
            job(spark, empty_dir, str(tmp_path))


def test_deltas_are_compacted_into_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "MAX_DELTAS", 3)
    monkeypatch.setattr(merged_table, "MAX_DELTA_SHARE", 100)
    table = merged_table.MergedTable(spark, str(tmp_path), "borrowers")
    expected_ages = {"C0": 30, "C1": 30}
    table.start_from(
        lambda: create_input_df(spark, "borrowers", map(customer, expected_ages))
    )
    for age, customer_id in enumerate(["C1", "C2", "C1", "C2"]):
        table.merge(
            create_input_df(spark, "borrowers", [customer(customer_id, age=age)])
        )
        expected_ages[customer_id] = age
        assert sorted(values(table.rows(), "customer_id", "age")) == sorted(
            expected_ages.items()
        )
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.rows().inputFiles()
    }
    assert input_dirs == {"v000004/snapshot", "v000005/delta"}


def test_merge_delivery_writes_only_affected_month_partitions(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    merge_delivery(
        store,
        create_input_df(
            spark,
            "loan_history",
            [make_history_row(5, "L1", 0, 10), make_history_row(6, "L1", 1, 40)],
        ),
        "first",
    )
    late_df = create_input_df(
        spark,
        "loan_history",
        [make_history_row(2, "L1", 1, 99), make_history_row(7, "L2", 1, None)],
    )
    for delivery_id in ("late/12:00", "late/12:00", "late*"):
        merge_delivery(store, late_df, delivery_id)

    assert sorted(values(read_months(store), "loan_id", "year_month", "dpd")) == [
        ("L1", "2022-01", 10),
        ("L1", "2022-02", 40),
        ("L2", "2022-02", None),
    ]
    assert [
        (version, partition[-7:])
        for version, partition in store.holding("reports/year_month=*")
    ] == [
        (0, "2022-01"),
        (0, "2022-02"),
        (1, "2022-02"),
        (2, "2022-02"),
    ]


def test_history_merge_with_custom_cutoffs_resumes_from_incomplete_delivery(
    spark, odd_dir, tmp_path
):
    cutoffs = [datetime(2022, 4, 1, tzinfo=UTC), datetime(2023, 12, 24, tzinfo=UTC)]
    with stopping_at("v000001/reports"):
        loads.merge_loan_history(spark, odd_dir, str(tmp_path), cutoffs)
    committed_files = list_data_files(tmp_path / "v000000")

    merged_df = loads.merge_loan_history(spark, odd_dir, str(tmp_path), cutoffs)
    assert_matches_sql(merged_df, read_job_sql(loads.merge_loan_history), odd_dir)
    assert list_data_files(tmp_path / "v000000") == committed_files
    assert VersionStore(spark, str(tmp_path)).complete() == [0, 1, 2]


def test_history_merge_reads_only_new_files(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", loan_history=make_loan_history("L1", [0, 30, 60])
    )
    store = VersionStore(spark, str(tmp_path / "out"))
    loads.merge_loan_history(spark, data_dir, store.root)
    append_input_file(data_dir, "loan_history", [make_history_row(9, "L1", 2, 0)])
    for _ in range(2):
        merged_df = loads.merge_loan_history(spark, data_dir, store.root)
        assert dict(values(merged_df, "year_month", "dpd")) == {
            "2022-01": 0,
            "2022-02": 30,
            "2022-03": 0,
        }
        assert store.holding("reports/year_month=*")[3:] == [
            (1, "reports/year_month=2022-03")
        ]


def test_history_merge_handles_partition_dirs_and_special_characters_in_file_names(
    spark, tmp_path
):
    source_dir = tmp_path / "loan_history.parquet"
    create_input_df(spark, "loan_history", make_loan_history("L1", [0])).write.parquet(
        str(source_dir), partitionBy="branch_id"
    )
    shutil.copy(
        next(source_dir.glob("*/part-*")), source_dir / "branch_id=B1/copy [1].parquet"
    )
    assert values(
        loads.merge_loan_history(spark, str(tmp_path)), "loan_id", "branch_id"
    ) == [("L1", "B1")]


def test_late_report_appends_one_row_until_month_partition_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monthly_history, "MAX_PARTS", 2)
    history_rows = [
        make_history_row(record_id, f"L{record_id}", 0, 0) for record_id in range(500)
    ]
    data_dir = write_input_tables(tmp_path / "in", loan_history=history_rows)
    out_dir = tmp_path / "out"
    with work_done(spark) as metrics:
        loads.merge_loan_history(spark, data_dir, str(out_dir))
    assert 500 <= metrics["shuffled"] < 550
    for late_record_id in (900, 800):
        append_input_file(
            data_dir,
            "loan_history",
            [make_history_row(late_record_id, "L7", 0, late_record_id)],
        )
        merged_df = loads.merge_loan_history(spark, data_dir, str(out_dir))
        assert (merged_df.count(), values(merged_df.filter("dpd > 0"), "dpd")) == (
            500,
            [(900,)],
        )
    assert [
        count_stored_rows(out_dir / f"v00000{version}") for version in range(3)
    ] == [500, 1, 500]
    assert all("v000002" in path for path in merged_df.inputFiles())


def test_history_merge_scans_each_delivery_once_and_balances_output_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", 2000, raising=False)
    timestamps = datetime(2023, 6, 1, tzinfo=UTC), datetime(2024, 6, 1, tzinfo=UTC)
    history_rows = [
        make_history_row(
            record_id,
            f"L{record_id % 9000}",
            max(record_id % 8 - 5, 0),
            record_id % 120,
            recorded_at=timestamps[record_id % 2],
        )
        for record_id in range(20_000)
    ]
    data_dir = write_input_tables(tmp_path / "in", loan_history=history_rows)
    out_dir = tmp_path / "out"
    with work_done(spark) as metrics:
        merged_df = loads.merge_loan_history(spark, data_dir, str(out_dir))

    assert metrics["read"] < 4 * len(history_rows) and metrics["shuffled"] < 1.1 * len(
        history_rows
    )
    rows_per_file_df = (
        read_table(spark, str(out_dir), "loan_history")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file_df.filter("count > 4000").isEmpty()
    assert_matches_sql(merged_df, read_job_sql(loads.merge_loan_history), data_dir)


def test_history_merge_skips_scans_for_empty_periods(spark, tmp_path):
    history_rows = [
        make_history_row(record_id, f"L{record_id}", 0, 0) for record_id in range(5000)
    ]
    data_dir = write_input_tables(tmp_path / "in", loan_history=history_rows)
    out_dir = str(tmp_path / "out")
    cutoffs = [
        datetime(year, 1, 1, microsecond=1, tzinfo=UTC)
        for year in (2021, 2023, 2023, 2024)
    ]
    with work_done(spark) as metrics:
        merged_df = loads.merge_loan_history(spark, data_dir, out_dir, cutoffs)

    assert_matches_sql(merged_df, read_job_sql(loads.merge_loan_history), data_dir)
    assert VersionStore(spark, out_dir).complete() == [0]
    assert metrics["read"] < 2.1 * len(history_rows)


def test_history_merge_handles_nulls_and_duplicates_in_deliveries_too_small_to_sample(
    spark, tmp_path
):
    late_row = make_history_row(
        4, "L1", 0, None, recorded_at=datetime(2024, 1, 1, tzinfo=UTC)
    )
    null_timestamp_row = make_history_row(5, "L1", 0, 99, recorded_at=None)
    early_rows = [
        make_history_row(1, "L1", 0, 10),
        make_history_row(2, None, 0, 20),
        make_history_row(3, "L2", 0, 30, due_date=None),
    ]
    merged_df = loads.merge_loan_history(
        spark,
        write_input_tables(
            tmp_path, loan_history=[*early_rows, late_row, late_row, null_timestamp_row]
        ),
    )
    expected = [
        (2, None, "2022-01", 20),
        (3, "L2", None, 30),
        (4, "L1", "2022-01", None),
    ]
    assert (
        sorted(values(merged_df, "record_id", "loan_id", "year_month", "dpd"))
        == expected
    )


def test_refresh_writes_loan_book_snapshot_after_large_merge(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "MIN_BULK_ROWS", 1, raising=False)
    monkeypatch.setattr(merged_table, "MAX_DELTA_SHARE", 0)
    reconciliation_df = refresh.refresh_from_merges(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        reconciliation_df, read_job_sql(refresh.refresh_from_merges), odd_dir
    )
    assert all(
        "v000001/snapshot" in path
        for path in read_table(spark, str(tmp_path), "loan_book").inputFiles()
    )


def test_small_merge_writes_delta_without_publishing_incomplete_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "MIN_BULK_ROWS", 2)
    table = merged_table.MergedTable(spark, str(tmp_path), "borrowers", read_often=True)
    table.start_from(
        lambda: create_input_df(
            spark, "borrowers", [customer("C0", age=30), customer("C1", age=30)]
        )
    )
    with stopping_at("v000001/snapshot"):
        table.merge(
            create_input_df(spark, "borrowers", [customer("C8"), customer("C9")])
        )
    for customer_id in ("C1", "C2"):
        table.merge(
            create_input_df(spark, "borrowers", [customer(customer_id, age=40)])
        )
    assert sorted(values(table.rows(), "customer_id", "age")) == [
        ("C0", 30),
        ("C1", 40),
        ("C2", 40),
    ]
    assert count_stored_rows(tmp_path / "v000002/delta") == 1


def test_reports_read_merged_tables(spark, odd_dir, tmp_path):
    loads.merge_loan_history(spark, odd_dir, str(tmp_path / "history"))
    matrix_df = analyses.roll_rate_matrix(spark, str(tmp_path / "history"))
    assert_matches_sql(matrix_df, read_job_sql(analyses.roll_rate_matrix), odd_dir)

    loan_book_df = loads.upsert_loan_book(spark, odd_dir, str(tmp_path / "book"))
    reference_dir = write_input_tables(
        tmp_path / "plain", loan_book=[row.asDict() for row in loan_book_df.collect()]
    )
    summary_df = reports.dpd_bucket_summary(spark, str(tmp_path / "book"))
    assert_matches_sql(
        summary_df, read_job_sql(reports.dpd_bucket_summary), reference_dir
    )


def test_refresh_resumes_after_interruption_and_next_run_is_incremental(
    spark, tmp_path
):
    initial_tables = {
        "loan_book": [make_book_row("L1"), make_book_row("L2")],
        "borrowers": [customer()],
        "loan_history": make_loan_history("L1", [0]),
    }
    first_dir = write_input_tables(
        tmp_path / "first",
        loan_staging=[
            make_extract_row("L2", dpd=70),
            make_extract_row("L3", loan_amount=5),
        ],
        **initial_tables,
    )
    out_dir = tmp_path / "out"
    with stopping_at("stages/loan_book"):
        refresh.refresh_from_merges(spark, first_dir, str(out_dir))
    committed_files = list_data_files(out_dir / "loan_book")
    assert not VersionStore(spark, str(out_dir / "runs")).complete()
    reconciliation_df = refresh.refresh_from_merges(spark, first_dir, str(out_dir))
    assert values(reconciliation_df) == [
        ("Current", 2, 1, 0, 1, 2, 200_000, 100_005),
        ("SMA-2", 0, 0, 1, 0, 1, 0, 100_000),
    ]
    assert list_data_files(out_dir / "loan_book") == committed_files

    extract_rows = [
        make_extract_row("L4", dpd=80, customer_id="C9", customer_name="New Test"),
        make_extract_row("L5", age=None),
    ]
    second_dir = write_input_tables(
        tmp_path / "second",
        loan_staging=extract_rows,
        loan_history=[make_history_row(9, "L1", 1, 95)],
    )
    reconciliation_df = refresh.refresh_from_merges(spark, second_dir, str(out_dir))
    assert values(reconciliation_df) == [
        ("Current", 2, 0, 0, 0, 2, 100_005, 100_005),
        ("SMA-2", 1, 1, 0, 0, 2, 100_000, 200_000),
    ]

    def read_published_report(name, *columns):
        return sorted(
            values(
                spark.read.parquet(str(out_dir / "runs/v000001/reports" / name)),
                *columns,
            )
        )

    assert len(list(out_dir.glob("runs/v000001/reports/*/_SUCCESS"))) == 21
    assert read_published_report("npa_early_warning", "loan_id", "customer_name") == [
        ("L2", "Ana Test"),
        ("L4", "New Test"),
    ]
    assert read_published_report("roll_rate_matrix") == [("Current", "NPA", 1, 100.0)]
    assert ("total", 4) in read_published_report(
        "measures", "slice_level", "loan_count"
    )
    rejected_df = spark.read.parquet(
        f"{VersionStore(spark, str(out_dir / 'loan_book')).latest()}/rejected_loans"
    )
    assert values(rejected_df, "loan_id", "reason") == [("L5", "missing age")]


def read_stage_counts(spark, run_dir):
    return {
        path.name: dict(values(spark.read.parquet(str(path))))
        for path in (run_dir / "stages").iterdir()
    }


def test_resumed_refresh_reconciles_only_its_own_merge(spark, tmp_path):
    first_dir = write_input_tables(
        tmp_path / "first",
        loan_book=[make_book_row("L1")],
        loan_staging=[make_extract_row("L2")],
    )
    out_dir = tmp_path / "out"
    with stopping_at("stages/loan_book"):
        refresh.refresh_from_merges(spark, first_dir, str(out_dir))
    loads.upsert_loan_book(
        spark,
        write_input_tables(tmp_path / "second", loan_staging=[make_extract_row("L3")]),
        str(out_dir / "loan_book"),
    )
    assert values(refresh.refresh_from_merges(spark, first_dir, str(out_dir))) == [
        ("Current", 1, 1, 0, 0, 2, 100_000, 200_000)
    ]
    stage_counts = read_stage_counts(spark, out_dir / "runs/v000000")
    assert (stage_counts["loan_book"], stage_counts["loan_history"]) == (
        {"changes": 1},
        {"reports": 0},
    )


def test_count_reports_is_correct_across_runs_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monthly_history, "MAX_PARTS", 2)
    store = VersionStore(spark, str(tmp_path))
    written_counts = {}
    merge_delivery(
        store,
        create_input_df(spark, "loan_history", make_loan_history("L1", [0, 30])),
        "earlier run",
    )
    for record_id, expected_count in ((7, 3), (8, 2)):
        correction_df = create_input_df(
            spark, "loan_history", [make_history_row(record_id, "L1", 1, 5)]
        )
        written_counts |= merge_delivery(
            store, correction_df, f"correction {record_id}"
        )
        assert (
            monthly_history.count_reports(store, written_counts)
            == read_reports(store).count()
            == expected_count
        )


def test_report_pack_can_be_published_from_loaded_warehouse(spark, tmp_path):
    warehouse = VersionStore(spark, str(tmp_path / "warehouse"))
    loads.load_star_schema(
        spark,
        write_input_tables(tmp_path / "in", loan_staging=[make_extract_row(dpd=70)]),
        warehouse.root,
    )
    append_input_file(
        warehouse.latest(), "loan_history", make_loan_history("L1", [40, 70])
    )
    manifest = dict(values(pack.publish_report_pack(spark, warehouse.latest())))
    assert (manifest["npa_early_warning"], manifest["roll_rate_matrix"]) == (1, 1)


def test_report_pack_is_rebuilt_if_loan_book_changed_after_interruption(
    spark, tmp_path
):
    data_dir = write_input_tables(tmp_path / "in", loan_book=[make_book_row("L1")])
    out_dir = str(tmp_path / "out")
    with stopping_at("worst_months"):
        pack.publish_report_pack(spark, data_dir, out_dir)
    append_input_file(data_dir, "loan_book", [make_book_row("L2", dpd=100)])
    manifest = dict(values(pack.publish_report_pack(spark, data_dir, out_dir)))
    assert (
        manifest["dpd_bucket_summary"],
        manifest["roll_rate_matrix"],
        len(manifest),
    ) == (2, 0, 20)


def test_split_loan_segments_clears_stale_partitions(spark, sample_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    reports.split_loan_segments(session, sample_dir, str(tmp_path / "out"))
    data_dir = write_input_tables(tmp_path / "in", loan_book=[make_book_row("L1")])
    segments_df = reports.split_loan_segments(session, data_dir, str(tmp_path / "out"))
    assert values(segments_df, "segment", "loan_id") == [("collected", "L1")]
    npa_df = spark.read.parquet(str(tmp_path / "out/loans/segment=npa"))
    assert npa_df.isEmpty() and npa_df.columns == segments_df.columns[1:]
