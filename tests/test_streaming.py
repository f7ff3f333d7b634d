"""Tests that streaming results match batch results regardless of input file boundaries or job interruptions."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from loanlens.catalog import read_job_sql
from loanlens.sources.versions import VersionStore
from loanlens.storage import find, get_checkpoint_dir
from loanlens.streaming import ingest, loans, monitoring, totals
from loanlens.streaming.job import read_feed, read_landing
from loanlens.streaming.state import BatchLog, RunningTotals
from tests.building import (
    CSV_HEADER,
    make_csv_rows,
    make_csv_line,
    customer,
    write_input_tables,
    create_input_df,
    append_input_file,
    make_history_row,
    make_loan_history,
    values,
)
from tests.comparing import assert_matches_sql
from tests.stopping import stopping_at, count_stored_rows, work_done

# (job function, job class, source table)
STREAMS = [
    (ingest.stream_csv_ingest, ingest.CsvIngest, "loan_csv_lines"),
    (loans.stream_loan_state, loans.LoanState, "loan_history"),
    (loans.stream_bucket_movements, loans.BucketMovements, "loan_history"),
    (totals.stream_monthly_delinquency, totals.MonthlyDelinquency, "loan_history"),
    (totals.stream_branch_collections, totals.BranchCollections, "loan_history"),
    (monitoring.stream_npa_alerts, monitoring.NpaAlerts, "loan_history"),
    (monitoring.stream_feed_monitor, monitoring.FeedMonitor, "loan_history"),
]
JOBS_WITH_DIMENSIONS = (
    totals.BranchCollections,
    monitoring.NpaAlerts,
    monitoring.FeedMonitor,
)


def test_correction_survives_failure_between_log_and_totals_writes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_input_tables(
        tmp_path / "in", loan_history=[make_history_row(1, "L1", 0, 95)]
    )
    out_dir = str(tmp_path / "out")
    rows_before = values(totals.stream_monthly_delinquency(spark, data_dir, out_dir))
    append_input_file(
        data_dir, "loan_history", [make_history_row(2, "L1", 0, 0, loan_amount=None)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(RunningTotals, "add")
        totals.stream_monthly_delinquency(spark, data_dir, out_dir)

    assert (
        values(totals.MonthlyDelinquency(spark, out_dir).result())
        == rows_before
        == [("2022-01", 1, 1, 1, 1e5, 100.0, 100.0)]
    )
    assert values(totals.stream_monthly_delinquency(spark, data_dir, out_dir)) == [
        ("2022-01", 1, 0, 0, 0.0, 0.0, None)
    ]


def test_branch_collections_drops_periods_emptied_by_correction(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", loan_history=[make_history_row(1, "L1", 0, 0)]
    )
    job = totals.BranchCollections(spark, data_dir, str(tmp_path / "out"))
    query = job.start(
        read_feed(spark, data_dir, "loan_history"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(job.result(), "branch_id", "reports") == [("B1", 1)] * 7
        append_input_file(
            data_dir, "loan_history", [make_history_row(2, "L1", 0, 0, branch_id="B2")]
        )
        query.processAllAvailable()
        assert values(job.result(), "branch_id", "reports") == [("B2", 1)] * 7
    finally:
        query.stop()


def test_late_report_updates_only_its_month_and_next_month(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in",
        loan_history=make_loan_history("L1", [0, ..., 40, 40])
        + make_loan_history("L2", [0], 10),
    )
    job = loans.BucketMovements(spark, str(tmp_path / "out"))
    job.catch_up(read_feed(spark, data_dir, "loan_history"))
    append_input_file(
        data_dir,
        "loan_history",
        [make_history_row(1, "L1", 1, 95), *make_loan_history("L2", [0], 10)],
    )
    movements_df = (
        job.catch_up(read_feed(spark, data_dir, "loan_history"))
        .filter("loan_id = 'L1'")
        .orderBy("year_month")
    )

    assert values(movements_df, "movement_type") == [
        ("New Entry",),
        ("New NPA",),
        ("Cured",),
        ("Stable",),
    ]
    assert sorted(
        values(job.log.rows().filter("revision = 1"), "loan_id", "record_id")
    ) == [("L1", 1), ("L1", 2)]


def test_batch_log_reads_compacted_segments_instead_of_source_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "BATCHES_PER_SEGMENT", 2)
    log = BatchLog(spark, str(tmp_path), "month bigint")
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 6]:
        log.append(spark.range(batch_id, batch_id + 1).toDF("month"), batch_id)
        assert sorted(values(log.rows())) == [(month,) for month in range(batch_id + 1)]
    input_dirs = {"/".join(path.split("/")[-3:-1]) for path in log.rows().inputFiles()}
    assert input_dirs == {"segments/v000001", "segments/v000002", "batches/v000006"}


def test_compaction_drops_superseded_rows_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "BATCHES_PER_SEGMENT", 3)
    data_dir = write_input_tables(
        tmp_path / "in",
        files=3,
        loan_history=[make_history_row(n, "L1", 0, 40 * n) for n in range(3)],
    )
    job = loans.BucketMovements(spark, str(tmp_path / "out"))
    with stopping_at("segments/v000000"):
        job.catch_up(read_feed(spark, data_dir, "loan_history", files_per_batch=1))
    assert values(job.result(), "current_bucket") == [("SMA-2",)]
    assert values(
        job.catch_up(read_feed(spark, data_dir, "loan_history")), "current_bucket"
    ) == [("SMA-2",)]
    assert (
        count_stored_rows(tmp_path / "out/movements/segments")
        == job.log.rows().count()
        == 1
    )


def test_small_batch_avoids_full_scan_of_movements(spark, tmp_path):
    history_rows = [
        make_history_row(record_id, f"L{record_id // 10}", record_id % 10, 0)
        for record_id in range(40_000)
    ]
    data_dir = write_input_tables(tmp_path / "in", loan_history=history_rows)
    out_dir = str(tmp_path / "out")
    loans.stream_bucket_movements(spark, data_dir, out_dir)
    append_input_file(
        data_dir, "loan_history", [make_history_row(50_000, "L77", 10, 95)]
    )
    with work_done(spark) as metrics:
        movements_df = loans.stream_bucket_movements(spark, data_dir, out_dir)
    assert metrics["read"] < len(history_rows) / 10
    assert values(
        movements_df.filter("record_id = 50000"), "prior_bucket", "movement_type"
    ) == [("Current", "New NPA")]


def test_movement_reverted_to_original_value_is_rewritten(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", loan_history=make_loan_history("L1", [0, 40])
    )
    out_dir = str(tmp_path / "out")
    loans.stream_bucket_movements(spark, data_dir, out_dir)
    for record_id, dpd, expected in [
        (7, 95, "Cured"),
        (8, 0, "Rolled"),
        (6, 40, "Rolled"),
    ]:
        append_input_file(
            data_dir, "loan_history", [make_history_row(record_id, "L1", 0, dpd)]
        )
        movements_df = loans.stream_bucket_movements(spark, data_dir, out_dir)
        assert values(movements_df.orderBy("year_month"), "movement_type") == [
            ("New Entry",),
            (expected,),
        ]


def test_csv_ingest_avoids_listing_past_batches_and_cleans_up_intermediates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(VersionStore, "holding")
    (tmp_path / "loan_csv").mkdir()
    paths_before = set(find(spark, f"{get_checkpoint_dir(spark)}/loanlens/*"))
    for file_index in range(2):
        (tmp_path / f"loan_csv/{file_index}.csv").write_text(
            f"{CSV_HEADER}\n{make_csv_line()}"
        )
        assert (
            ingest.stream_csv_ingest(
                spark, str(tmp_path), str(tmp_path / "out")
            ).count()
            == file_index + 1
        )
    assert set(find(spark, f"{get_checkpoint_dir(spark)}/loanlens/*")) == paths_before


def test_loan_state_is_compacted_into_snapshots(spark, odd_rows, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", files=6, loan_history=odd_rows["loan_history"]
    )
    job = loans.LoanState(spark, str(tmp_path / "out"), batches_per_snapshot=2)
    state_df = job.catch_up(
        read_feed(spark, data_dir, "loan_history", files_per_batch=1)
    )
    assert (job.snapshots.complete(), job.updates.complete()) == ([0, 2, 4], [1, 3, 5])
    assert_matches_sql(state_df, read_job_sql(loans.stream_loan_state), data_dir)


def test_stream_rejects_existing_output_without_checkpoint(spark, sample_dir, tmp_path):
    (tmp_path / "snapshots/v000000").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        loans.stream_loan_state(spark, sample_dir, str(tmp_path))


def test_stream_rejects_output_dir_of_another_job(spark, sample_dir, tmp_path):
    loans.stream_loan_state(spark, sample_dir, str(tmp_path))
    with pytest.raises(FileExistsError, match="no checkpoint of this job"):
        totals.stream_monthly_delinquency(spark, sample_dir, str(tmp_path))


def test_stream_processes_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, loan_history=[make_history_row(1, "L1", 0, 0)]
    )
    out_dir = str(tmp_path / "out")
    loans.stream_loan_state(spark, data_dir, out_dir)
    os.utime(
        append_input_file(data_dir, "loan_history", [make_history_row(2, "L2", 0, 0)]),
        (10**9, 10**9),
    )
    assert sorted(
        values(loans.stream_loan_state(spark, data_dir, out_dir), "loan_id")
    ) == [("L1",), ("L2",)]


def test_alerts_are_enriched_with_customers_added_after_job_start(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, loan_history=[make_history_row(1, "L1", 0, 70)]
    )
    job = monitoring.NpaAlerts(spark, data_dir)
    job.catch_up(read_feed(spark, data_dir, "loan_history"))
    append_input_file(data_dir, "borrowers", [customer()])
    append_input_file(data_dir, "loan_history", [make_history_row(2, "L1", 1, 80)])
    alerts_df = job.catch_up(read_feed(spark, data_dir, "loan_history"))
    assert dict(values(alerts_df, "record_id", "customer_name")) == {
        1: None,
        2: "Ana Test",
    }


def test_stream_fails_on_missing_source_and_reads_partitioned_source(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        loans.stream_loan_state(spark, str(tmp_path))
    source_df = create_input_df(
        spark, "loan_history", make_loan_history("L1", [0])
    ).selectExpr("*", "5 AS day")
    source_df.write.parquet(
        str(tmp_path / "loan_history.parquet"), partitionBy=["day", "branch_id"]
    )
    assert values(
        loans.stream_loan_state(spark, str(tmp_path)), "loan_id", "branch_id"
    ) == [("L1", "B1")]


def test_csv_ingest_handles_extremely_large_amount(spark, tmp_path):
    csv_rows = make_csv_rows(
        "a.csv",
        [CSV_HEADER, make_csv_line(loan_amount="1" + "0" * 30), make_csv_line()],
    )
    summary_df = ingest.stream_csv_ingest(
        spark, write_input_tables(tmp_path, loan_csv_lines=csv_rows)
    )
    assert values(summary_df) == [("a.csv", 1, 2, 0, 1e30)]


def test_csv_ingest_preserves_line_numbers_in_multi_block_file(crowded_spark, tmp_path):
    line_numbers = range(2, 2000)
    (tmp_path / "loan_csv").mkdir()
    (tmp_path / "loan_csv/a.csv").write_text(
        "\n".join(
            [CSV_HEADER, *(make_csv_line(dpd=str(line_no)) for line_no in line_numbers)]
        )
    )
    job = ingest.CsvIngest(crowded_spark)
    job.catch_up(read_landing(crowded_spark, str(tmp_path)))
    assert sorted(values(job.staging(), "line_no", "dpd")) == [
        (line_no, line_no) for line_no in line_numbers
    ]


def test_csv_ingest_processes_each_new_file_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "loan_csv"
    landing_dir.mkdir()
    job = ingest.CsvIngest(spark, str(tmp_path / "out"))
    assert job.catch_up(read_landing(spark, str(tmp_path))).isEmpty()
    # The truncated line is synthetic test data.
    for file_name, lines in {
        "a.csv": [CSV_HEADER, "cut,off"],
        "b.csv": [CSV_HEADER, "", make_csv_line()],
    }.items():
        (landing_dir / file_name).write_text("\n".join(lines))
        summary_df = job.catch_up(read_landing(spark, str(tmp_path)))

    assert sorted(values(summary_df)) == [
        ("a.csv", 1, 0, 1, 0),
        ("b.csv", 2, 1, 0, 100_000),
    ]
    assert values(job.staging(), "file_name", "line_no", "loan_id") == [
        ("b.csv", 3, "L1")
    ]
    assert values(job.quarantine()) == [
        ("a.csv", 2, "cut,off", "2 fields instead of 21")
    ]
