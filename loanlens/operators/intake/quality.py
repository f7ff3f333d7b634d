"""The eight data quality checks for a loan extract.

A rule report has one row per rule: ``check_id``, ``rule``, ``rows_checked``, ``violations`` and ``passed``. Checks only
report counts; they never abort a run or modify data. String comparisons are exact, and NaN is treated as null.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    nanvl,
    struct,
    transform,
    try_element_at,
    when,
)

from loanlens.functions.ageing import in_bucket
from loanlens.functions.columns import any_of, holds, record
from loanlens.functions.ratios import percent
from loanlens.operators.intake import rules
from loanlens.operators.joins import lookup_join, materialize_for_size_estimate
from loanlens.policy import BUCKETS, DISBURSEMENT_SPAN, MAX_PLAUSIBLE_DPD
from loanlens.schemas import EXTRACT_SCHEMA

DUPLICATES_RULE = "duplicate_loan_id"
QUALITY_FLAGS = (
    "has_null",
    "repeated_id",
    "bad_status",
    "bad_payment",
    "bad_date",
    "bad_dpd",
    "bad_amount",
)


def nan_as_null(loans: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark treats NaN as greater than any other number."""
    double_cols = [name for name, type_name in loans.dtypes if type_name == "double"]
    return loans.withColumns({name: nanvl(name, lit(None)) for name in double_cols})


def _with_passed(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", col("violations") == 0)


def evaluate_rules(
    loans: DataFrame,
    row_rules: Sequence[rules.Rule],
    group_cols: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Evaluate row-level rules and any extra aggregates in a single scan, optionally grouped by ``group_cols``."""
    results = (
        record(
            check_id=rule.check_id,
            rule=rule.name,
            rows_checked=count("*") if rule.scope is None else count_if(rule.scope),
            violations=count_if(rule.violation()),
        )
        for rule in row_rules
    )
    extra_cols = (expr.alias(name) for name, expr in extra_aggs.items())
    totals = (
        nan_as_null(loans)
        .groupBy(*group_cols)
        .agg(array(*results).alias("results"), *extra_cols)
    )
    return _with_passed(totals.select(*group_cols, inline("results"), *extra_aggs))


def check_nulls(
    loans: DataFrame, allowed: Sequence[str] = rules.NULLABLE_COLUMNS
) -> DataFrame:
    """Check 1: count nulls in every column not listed in ``allowed``."""
    return evaluate_rules(loans, rules.null_rules(loans.columns, allowed))


def check_unique_ids(loans: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Check 2: count duplicate rows beyond the first for each loan id. All null ids are treated as one id."""
    id_counts = loans.groupBy(*group_cols, "loan_id").count()
    totals = id_counts.groupBy(*group_cols).agg(
        coalesce(F.sum("count"), lit(0)).alias("rows_checked"), count("*").alias("ids")
    )
    return _with_passed(
        totals.select(
            *group_cols,
            lit(rules.DUPLICATES_CHECK).alias("check_id"),
            lit(DUPLICATES_RULE).alias("rule"),
            "rows_checked",
            (col("rows_checked") - col("ids")).alias("violations"),
        )
    )


def check_status_dpd(loans: DataFrame) -> DataFrame:
    """Check 3: count loans whose status is inconsistent with their days past due."""
    return evaluate_rules(loans, rules.status_rules())


def check_payment_consistency(loans: DataFrame) -> DataFrame:
    """Check 4: count payments without a date, and payment dates with a zero amount."""
    return evaluate_rules(loans, rules.payment_rules())


def check_date_range(
    loans: DataFrame,
    start: date = DISBURSEMENT_SPAN[0],
    end: date = DISBURSEMENT_SPAN[1],
) -> DataFrame:
    """Check 5: count disbursements outside the date range, and report the earliest and latest disbursement dates."""
    return evaluate_rules(
        loans,
        rules.date_rules((start, end)),
        earliest_date=F.min("disbursement_date"),
        latest_date=F.max("disbursement_date"),
    )


def check_dpd_range(loans: DataFrame, max_dpd: int = MAX_PLAUSIBLE_DPD) -> DataFrame:
    """Check 6: count loans with days past due below zero or above ``max_dpd``."""
    return evaluate_rules(loans, rules.dpd_rules(max_dpd))


def _bucket_counts() -> list[Column]:
    return [
        count_if(in_bucket(bucket)).alias(f"in_bucket_{bucket.rank}")
        for bucket in BUCKETS
    ]


def _sum_or_zero(column_name: str) -> Column:
    return coalesce(F.sum(column_name), lit(0))


def bucket_mix(
    metrics: DataFrame,
    group_cols: Sequence[str] = (),
    targets: Sequence[float] | None = None,
) -> DataFrame:
    """Compute check 7 from the output of ``compute_quality_metrics``, optionally grouped by ``group_cols``."""
    target_pcts = targets or [bucket.target_pct for bucket in BUCKETS]
    bucket_structs = (
        record(
            dpd_bucket=bucket.name,
            loan_count=_sum_or_zero(f"in_bucket_{bucket.rank}"),
            target_pct=float(target),
        )
        for bucket, target in zip(BUCKETS, target_pcts, strict=True)
    )
    return (
        metrics.groupBy(*group_cols)
        .agg(F.sum("rows").alias("rows"), array(*bucket_structs).alias("buckets"))
        .select(*group_cols, "rows", inline("buckets"))
        .select(
            *group_cols,
            "dpd_bucket",
            "loan_count",
            percent("loan_count", "rows", 1).alias("actual_pct"),
            "target_pct",
        )
    )


def bucket_distribution(
    loans: DataFrame, targets: Sequence[float] | None = None
) -> DataFrame:
    """Check 7 (informational only): report each bucket's actual and target percentage of all rows."""
    return bucket_mix(
        loans.agg(count("*").alias("rows"), *_bucket_counts()), targets=targets
    )


def check_amount_ranges(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Check 8: validate loan amounts against each product's allowed range. Loans of unknown products are skipped."""
    amount_stats = (
        lookup_join(nan_as_null(loans), products, "product_type")
        .groupBy("product_type")
        .agg(
            count("*").alias("loan_count"),
            F.min("loan_amount").alias("smallest_loan"),
            F.max("loan_amount").alias("largest_loan"),
            count_if(rules.amount_out_of_range()).alias("violations"),
        )
    )
    results = products.select("product_type").join(amount_stats, "product_type", "left")
    return _with_passed(results.fillna(0, ["loan_count", "violations"]))


def compute_quality_metrics(
    loans: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str] = (),
    row_rules: Sequence[rules.Rule] | None = None,
) -> DataFrame:
    """Compute the metrics for all row-level checks in a single scan, with one row per group and ``product_id``."""
    row_rules = row_rules or rules.row_rules()
    return (
        lookup_join(nan_as_null(loans), products, "product_type", "left")
        .groupBy(*group_cols, "product_id")
        .agg(
            count("*").alias("rows"),
            *(
                count_if(rule.scope).alias(f"rows_for_{rule.name}")
                for rule in row_rules
                if rule.scope is not None
            ),
            *(count_if(rule.violation()).alias(rule.name) for rule in row_rules),
            count_if(rules.amount_out_of_range()).alias("out_of_range"),
            *_bucket_counts(),
            F.min("disbursement_date").alias("earliest_date"),
            F.max("disbursement_date").alias("latest_date"),
        )
    )


def disbursement_dates(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the earliest and latest disbursement dates in the metrics, optionally grouped by ``group_cols``."""
    date_bounds = F.min("earliest_date").alias("earliest_date"), F.max(
        "latest_date"
    ).alias("latest_date")
    return metrics.groupBy(*group_cols).agg(*date_bounds)


def _rule_results_from_metrics(
    metrics: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str],
    row_rules: Sequence[rules.Rule] | None,
) -> DataFrame:
    """Return per-group results for every rule except the duplicate id check (check 2)."""
    row_results = (
        record(
            check_id=rule.check_id,
            rule=rule.name,
            rows_checked=_sum_or_zero(
                "rows" if rule.scope is None else f"rows_for_{rule.name}"
            ),
            violations=_sum_or_zero(rule.name),
        )
        for rule in row_rules or rules.row_rules()
    )
    amount_entry = when(
        isnotnull("product_id"), struct("product_id", struct("rows", "out_of_range"))
    )
    group_results = metrics.groupBy(*group_cols).agg(
        array(*row_results).alias("results"),
        map_from_entries(collect_list(amount_entry)).alias("amounts"),
    )

    def build_amount_result(product: Column) -> Column:
        product_counts = try_element_at("amounts", product["product_id"])
        return record(
            check_id=rules.AMOUNTS_CHECK,
            rule=concat(lit("amount_"), product["product_type"]),
            rows_checked=coalesce(product_counts["rows"], lit(0)),
            violations=coalesce(product_counts["out_of_range"], lit(0)),
        )

    with_products = group_results.withColumn(
        "listed",
        products.agg(collect_list(struct("product_id", "product_type"))).scalar(),
    )
    return _with_passed(
        with_products.select(
            *group_cols,
            inline(concat("results", transform("listed", build_amount_result))),
        )
    )


def build_rule_report(
    loans: DataFrame, products: DataFrame, metrics: DataFrame | None = None
) -> DataFrame:
    """Build the full rule report from the quality metrics and one additional scan of the loan ids."""
    metrics = compute_quality_metrics(loans, products) if metrics is None else metrics
    return _rule_results_from_metrics(metrics, products, (), None).unionByName(
        check_unique_ids(loans)
    )


def quality_summary(report: DataFrame) -> DataFrame:
    """Summarise a full rule report as one validation result. ``issues_found`` counts failed rules, not failing rows."""
    issue_count = count_if(~col("passed"))
    return report.agg(
        F.max("rows_checked").alias("rows_validated"),
        lit(rules.NUM_CHECKS).alias("checks_run"),
        issue_count.cast("int").alias("issues_found"),
        (issue_count == 0).alias("ready_to_load"),
    )


def fill_missing_files(metrics: DataFrame, files: DataFrame) -> DataFrame:
    """Left join ``files`` to ``metrics`` on ``file_name``, so that each file without metrics gets a row of nulls."""
    return files.select("file_name").join(metrics, "file_name", "left")


def build_file_rule_report(
    metrics: DataFrame,
    loans: DataFrame,
    files: DataFrame,
    products: DataFrame,
    row_rules: Sequence[rules.Rule] | None = None,
) -> DataFrame:
    """Build the rule report for each file from its own rows and metrics. A rule with no rows to check passes."""
    id_results = fill_missing_files(check_unique_ids(loans, ["file_name"]), files)
    fill_values = {
        "check_id": rules.DUPLICATES_CHECK,
        "rule": DUPLICATES_RULE,
        "rows_checked": 0,
        "violations": 0,
    }
    row_results = _rule_results_from_metrics(
        fill_missing_files(metrics, files), products, ["file_name"], row_rules
    )
    return row_results.unionByName(_with_passed(id_results.fillna(fill_values)))


def build_file_verdicts(line_counts: DataFrame, report: DataFrame) -> DataFrame:
    """Build a validation result per file. A file is ready to load if it has no failed rules and no rejected lines."""
    issue_counts = report.groupBy("file_name").agg(
        count_if(~col("passed")).cast("int").alias("issues_found")
    )
    return line_counts.join(issue_counts, "file_name").select(
        "file_name",
        col("staged_lines").alias("rows_validated"),
        "rejected_lines",
        lit(rules.NUM_CHECKS).alias("checks_run"),
        "issues_found",
        (col("issues_found") + col("rejected_lines") == 0).alias("ready_to_load"),
    )


def flag_duplicate_ids(loans: DataFrame, key: str = "loan_id") -> DataFrame:
    """Add a ``repeated_id`` flag marking rows that share a key. Null keys are treated as equal.

    Only the keys are shuffled to find duplicates. As long as there are few, the full rows are never shuffled.
    """
    keyed_loans = loans.withColumn("_id", struct(key))
    duplicate_keys = materialize_for_size_estimate(
        keyed_loans.groupBy("_id")
        .agg((count("*") > 1).alias("repeated_id"))
        .filter("repeated_id")
    )
    return (
        lookup_join(keyed_loans, duplicate_keys, "_id", "left")
        .drop("_id")
        .fillna(False, ["repeated_id"])
    )


def check_duplicate_ids(loans: DataFrame, key: str = "loan_id") -> DataFrame:
    """Count the extra rows and distinct versions for each duplicate key. A single version means exact duplicates."""
    versions = (
        flag_duplicate_ids(loans, key)
        .filter("repeated_id")
        .groupBy(*loans.columns)
        .count()
    )
    return versions.groupBy(key).agg(
        (F.sum("count") - 1).alias("extra_rows"), count("*").alias("distinct_versions")
    )


def with_quality_flags(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Add one flag per type of rule violation, and a ``verdict`` of ``flagged`` or ``clean``."""
    flags = {
        "has_null": rules.violates_any(rules.null_rules(EXTRACT_SCHEMA.names)),
        "bad_status": rules.violates_any(rules.status_rules()),
        "bad_payment": rules.violates_any(rules.payment_rules()),
        "bad_date": rules.violates_any(rules.date_rules()),
        "bad_dpd": rules.violates_any(rules.dpd_rules()),
        "bad_amount": holds(rules.amount_out_of_range()),
    }
    verdict = when(any_of(map(col, QUALITY_FLAGS)), "flagged").otherwise("clean")
    return (
        lookup_join(
            flag_duplicate_ids(nan_as_null(loans)),
            products,
            "product_type",
            "left",
            origin=loans,
        )
        .withColumns(flags)
        .select(*loans.columns, *QUALITY_FLAGS, verdict.alias("verdict"))
    )
