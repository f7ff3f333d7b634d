"""Tests for operators that handle large or skewed data, and for the jobs' physical plans."""

import inspect
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    add_months,
    col,
    desc_nulls_last,
    explode,
    lit,
    make_date,
    md5,
    ntile,
    rank,
    sequence,
    spark_partition_id,
    when,
)

from loanlens.catalog import discover_jobs
from loanlens.operators.history.observations import deduplicate_reports
from loanlens.operators.history.timelines import cross_default_watch
from loanlens.operators.intake.csv_lines import parse_lines
from loanlens.operators.joins import lookup_join, materialize_for_size_estimate
from loanlens.operators.pricing import amortization_schedule, effective_interest_rate
from loanlens.operators.ranking import ntile_from_position, with_rank_and_tile
from loanlens.operators.skew import find_hot_keys
from loanlens.operators.warehouse.merging import detect_changes, upsert_rows
from loanlens.operators.warehouse.screening import (
    CONFLICT_REASON,
    COPIES_PER_CHUNK,
    DUPLICATE_REASON,
    validate_loans,
)
from loanlens.sources.tables import read_table
from loanlens.storage import (
    exists,
    materialize,
    run_concurrently,
    scratch,
    get_checkpoint_dir,
)
from tests.building import (
    BRANCHES,
    PRODUCTS,
    create_input_df,
    make_history_row,
    make_extract_row,
    values,
)
from tests.stopping import work_done


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    sizes = [
        size for (size,) in values(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    return spark.range(120_000, numPartitions=40).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(crowded_spark, how):
    df = create_skewed_df(crowded_spark, 7)
    lookup_df = crowded_spark.range(4000).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("value")
    )
    assert sorted(values(lookup_join(df, lookup_df, "key", how))) == sorted(
        values(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(crowded_spark, hot_key):
    df = create_skewed_df(crowded_spark, hot_key)
    lookup_df = crowded_spark.range(4000).select(col("id").alias("key"))
    assert get_max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.45
    assert get_max_partition_fraction(lookup_join(df, lookup_df, "key", "left")) < 0.3


def test_lookup_join_distributes_hot_key_from_single_input_partition(crowded_spark):
    df = (
        create_skewed_df(crowded_spark, 7)
        .withColumnRenamed("id", "loan_id")
        .coalesce(1)
    )
    assert (
        get_max_partition_fraction(
            lookup_join(df, crowded_spark.range(4000).toDF("key"), "key", "left")
        )
        < 0.3
    )


def test_salted_join_is_deterministic_after_partial_shuffle_loss(crowded_spark):
    joined_df = lookup_join(
        create_skewed_df(crowded_spark, 7), crowded_spark.range(4000).toDF("key"), "key"
    )
    rows_before = sorted(values(joined_df))

    tracker = crowded_spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_statuses = tracker.shuffleStatuses()
    for shuffle_id in sorted(
        map(int, shuffle_statuses.keys().mkString(",").split(","))
    )[-2:]:
        for map_index, map_status in list(
            enumerate(shuffle_statuses.apply(shuffle_id).mapStatuses())
        )[::2]:
            tracker.unregisterMapOutput(shuffle_id, map_index, map_status.location())
    assert sorted(values(joined_df)) == rows_before


def test_lookup_join_broadcasts_only_when_estimated_size_is_small(spark):
    df = spark.range(10**7)
    large_df = spark.range(10**7)
    filtered_df = large_df.where(col("id") < 5)
    assert "Broadcast" not in get_executed_plan(lookup_join(df, large_df, "id"))
    assert "Broadcast" not in get_executed_plan(lookup_join(df, filtered_df, "id"))
    assert "Broadcast" in get_executed_plan(
        lookup_join(df, materialize_for_size_estimate(filtered_df), "id")
    )


def test_lookup_join_prefilters_large_table_with_broadcast_semi_join(spark):
    lookup_df = spark.range(3 * 10**6).withColumn("value", -col("id"))
    joined_df = lookup_join(spark.range(-1, 2), lookup_df, "id", "left")
    assert re.search("BroadcastHashJoin.*LeftSemi", get_executed_plan(joined_df))
    assert sorted(values(joined_df)) == [(-1, None), (0, 0), (1, -1)]


def test_upsert_does_not_shuffle_target_table(crowded_spark):
    target_df = crowded_spark.range(2 * 10**6).withColumn("value", lit(0))
    extract_df = crowded_spark.range(-1, 2).withColumn("value", col("id").cast("int"))
    changes_df = detect_changes(target_df, extract_df, "id").drop("previous")
    merged_df = upsert_rows(
        target_df.withColumn("change_type", lit("kept")), changes_df, "id"
    )
    with work_done(crowded_spark) as metrics:
        assert merged_df.count() == 2 * 10**6 + 1
    assert metrics["shuffled"] < 100
    assert sorted(values(merged_df.where("id < 4"))) == [
        (-1, -1, "inserted"),
        (0, 0, "unchanged"),
        (1, 1, "updated"),
        (2, 0, "kept"),
        (3, 0, "kept"),
    ]


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    assert find_hot_keys(session.range(1500 * 6000), col("id") % 1500).count() == 1500


def test_scratch_deletes_intermediate_tables_on_exit(spark):
    with scratch(spark):
        with scratch(spark) as retain:
            temp_df, *_ = run_concurrently(
                spark, [lambda: materialize(spark.range(3), "passing")]
            )
            retained_df = retain(temp_df, "kept")
        assert not exists(spark, temp_df.inputFiles()[0]) and retained_df.count() == 3
    assert not exists(spark, retained_df.inputFiles()[0])


def test_lookup_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner or a left join"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_ntile_from_position_matches_ntile_for_small_groups(spark, tiles):
    df = spark.range(1, 40).select(
        col("id").alias("rows"), explode(sequence(lit(1), "id")).alias("position")
    )
    builtin_ntile = ntile(tiles).over(Window.partitionBy("rows").orderBy("position"))
    assert all(
        actual == expected
        for actual, expected in values(
            df.select(ntile_from_position("position", "rows", tiles), builtin_ntile)
        )
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_rank_and_tile_match_window_functions_when_ties_span_partitions(
    crowded_spark, within
):
    score = when(col("id") % 2 == 0, 20).when(col("id") % 7 != 0, col("id") % 41)
    df = crowded_spark.range(3000).select(
        "id", score.alias("score"), when(col("id") % 5 > 0, 1).alias("group")
    )
    window = Window.partitionBy(*within)
    score_desc = desc_nulls_last("score")
    expected_df = df.select(
        "id",
        rank().over(window.orderBy(score_desc)),
        ntile(4).over(window.orderBy(score_desc, "id")),
    )
    ranked_df = with_rank_and_tile(df, "score", ["id"], 4, within)
    assert sorted(values(ranked_df, "id", "rank", "tile")) == sorted(
        values(expected_df)
    )


@pytest.mark.parametrize("identical", [True, False])
def test_validate_loans_distributes_hot_loan_id_across_partitions(spark, identical):
    row_count = 30 * COPIES_PER_CHUNK + 1
    loan_columns = {
        name: lit(value)
        for name, value in make_extract_row(
            dpd=0 if identical else col("id").cast("int")
        ).items()
    }
    extract_df = spark.range(row_count, numPartitions=8).withColumns(loan_columns)
    validated_df = validate_loans(
        extract_df,
        create_input_df(spark, "loan_products", PRODUCTS),
        create_input_df(spark, "branches", BRANCHES),
    )
    expected = (
        {None: 1, DUPLICATE_REASON: row_count - 1}
        if identical
        else {CONFLICT_REASON: row_count}
    )
    assert dict(values(validated_df.groupBy("reason").count())) == expected
    assert get_max_partition_fraction(validated_df) < 0.3


def test_deduplicate_reports_preaggregates_hot_key_before_shuffle(spark):
    is_hot_key = col("id") % 3 == 0
    history_df = spark.range(90_000).select(
        col("id").alias("record_id"),
        when(is_hot_key, "HOT").otherwise(col("id").cast("string")).alias("loan_id"),
        make_date(lit(2022), col("id") % 2 + 1, lit(1)).alias("due_date"),
    )
    deduplicated_df = deduplicate_reports(history_df)
    assert "partial_max" in get_executed_plan(
        deduplicated_df
    ) and "partial_max" not in get_executed_plan(
        deduplicate_reports(history_df.where(~is_hot_key))
    )
    assert deduplicated_df.count() == 60_002
    assert sorted(values(deduplicated_df.where("loan_id = 'HOT'"), "record_id")) == [
        (89_994,),
        (89_997,),
    ]


def test_cross_default_watch_shuffles_history_once_and_distributes_hot_customer(
    crowded_spark,
):
    loan_index = col("id") % 10_000
    month_offset = (col("id") / 10_000).cast("int")
    history_df = crowded_spark.range(10_000 * 24).select(
        col("id").alias("record_id"),
        md5(loan_index.cast("string")).alias("loan_id"),
        when(loan_index % 5 == 0, "HOT")
        .otherwise(md5((-loan_index).cast("string")))
        .alias("customer_id"),
        add_months(lit("2022-01-10"), month_offset).alias("due_date"),
        when(loan_index == 0, 120).otherwise(0).alias("dpd"),
        (loan_index * 100.0).alias("loan_amount"),
    )
    with work_done(crowded_spark) as dedup_metrics:
        deduplicate_reports(history_df).write.format("noop").mode("overwrite").save()
    with work_done(crowded_spark) as metrics:
        watchlist_df = cross_default_watch(history_df)
        assert len(watchlist_df.collect()) == 1999 * 24
    assert metrics["fetched"] <= metrics["sent"] < 1.3 * dedup_metrics["sent"]
    assert get_max_partition_fraction(watchlist_df) < 0.5


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_cross_default_watch_applies_corrections_and_ignores_null_join_keys(
    request, session
):
    reports = [
        ("performing", 0, 90, {}),
        ("performing", 1, 0, {}),
        ("bad", 0, 91, {"loan_amount": None}),
        ("worse", 0, 200, {}),
        ("worse too", 0, 200, {}),
        ("withdrawn", 1, 150, {}),
        ("withdrawn", 1, None, {}),
        ("negative", 0, -1, {}),
        ("moved away", 0, 5, {}),
        ("moved away", 0, 5, {"customer_id": None}),
        ("moved here", 0, 300, {"customer_id": "C2"}),
        ("moved here", 0, 7, {}),
        ("left behind", 0, 0, {"customer_id": "C2"}),
        ("nobody's", 0, 100, {"customer_id": None}),
        ("undated", 0, 0, {"due_date": None}),
        ("undated and bad", 0, 100, {"due_date": None}),
        (None, 0, 3, {}),
    ]
    rows = [
        make_history_row(record_id, *report, **overrides)
        for record_id, (*report, overrides) in enumerate(reports)
    ]
    watchlist_df = cross_default_watch(
        create_input_df(request.getfixturevalue(session), "loan_history", rows + rows)
    )
    assert values(watchlist_df.orderBy("dpd")) == [
        (loan_id, "2022-01", "C1", dpd, 100_000, 3, 200_000, "worse")
        for loan_id, dpd in [(None, 3), ("moved here", 7), ("performing", 90)]
    ]


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (parse_lines, "loan_csv_lines"),
        (effective_interest_rate, "loan_staging"),
        (amortization_schedule, "new_loans"),
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, capsys, operator, table
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    operator(read_table(session, sample_dir, table)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "name",
    [
        n
        for n, job in discover_jobs().items()
        if "out_dir" not in inspect.signature(job).parameters
    ],
)
def test_report_plans_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow",
        get_executed_plan(discover_jobs()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("dpd_bucket_summary", "ReadSchema: struct<loan_amount:double,dpd:int>"),
        (
            "roll_rate_matrix",
            "ReadSchema: struct<record_id:bigint,loan_id:string,due_date:date,dpd:int>",
        ),
        ("npa_by_branch_product", "GreaterThanOrEqual(dpd,91)"),
        ("npa_early_warning", "GreaterThanOrEqual(dpd,61), LessThanOrEqual(dpd,90)"),
        ("top_agents", "TakeOrderedAndProject(limit=5"),
        ("agent_call_lists", "row_number(), 25, Partial"),
        ("audit_sample", "row_number(), 20, Partial"),
    ],
)
def test_plans_push_down_projections_filters_and_limits(
    spark, sample_dir, name, expected
):
    assert expected in get_executed_plan(discover_jobs()[name](spark, sample_dir))


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"
