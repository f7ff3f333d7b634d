"""Row-level data quality rules, grouped by check.

Check 2 (duplicate ids) and check 8 (amount ranges) need other rows or tables; check 7 (bucket mix) never fails.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull, lit

from loanlens.functions.ageing import is_collected, is_delinquent, is_npa
from loanlens.functions.columns import any_of, first_match, holds
from loanlens.policy import (
    CLOSED,
    DISBURSEMENT_SPAN,
    MAX_PLAUSIBLE_DPD,
    NON_PERFORMING,
    WRITTEN_OFF,
)
from loanlens.schemas import EXTRACT_SCHEMA

NUM_CHECKS = 8
NULLS_CHECK = 1
DUPLICATES_CHECK = 2
STATUS_CHECK = 3
PAYMENT_CHECK = 4
DATES_CHECK = 5
DPD_CHECK = 6
AMOUNTS_CHECK = 8

# An unpaid loan has no payment date.
NULLABLE_COLUMNS = ("payment_date",)


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level rule, violated by rows that match both ``scope`` (all rows by default) and ``broken``."""

    check_id: int
    name: str
    columns: tuple[str, ...]
    broken: Column
    scope: Column | None = None

    def violation(self) -> Column:
        """Return a condition that is true for rows violating the rule, and false or null otherwise."""
        return self.broken if self.scope is None else self.scope & self.broken


def violates_any(rules: Iterable[Rule]) -> Column:
    """Return a non-null boolean column indicating whether the row violates any of the rules."""
    return holds(any_of(rule.violation() for rule in rules))


def null_rules(
    columns: Sequence[str],
    allowed: Sequence[str] = NULLABLE_COLUMNS,
    missing: Mapping[str, Column] | None = None,
) -> list[Rule]:
    """Build a not-null rule for each column not in ``allowed``. ``missing`` overrides the null condition per column."""
    conditions = {name: isnull(name) for name in columns} | dict(missing or {})
    return [
        Rule(NULLS_CHECK, f"null_{name}", (name,), condition)
        for name, condition in conditions.items()
        if name not in allowed
    ]


def status_rules() -> list[Rule]:
    """Build the rules requiring the loan status to be consistent with days past due."""
    status = col("loan_status")
    columns = ("loan_status", "dpd")
    return [
        Rule(STATUS_CHECK, "npa_dpd", columns, ~is_npa(), status == NON_PERFORMING),
        Rule(
            STATUS_CHECK, "written_off_dpd", columns, ~is_npa(), status == WRITTEN_OFF
        ),
        Rule(STATUS_CHECK, "closed_dpd", columns, is_delinquent(), status == CLOSED),
    ]


def payment_rules() -> list[Rule]:
    """Build the rules requiring the payment date and amount paid to be consistent."""
    columns = ("payment_date", "amount_paid")
    return [
        Rule(
            PAYMENT_CHECK,
            "unpaid_amount",
            columns,
            is_collected(),
            isnull("payment_date"),
        ),
        Rule(
            PAYMENT_CHECK,
            "paid_amount",
            columns,
            col("amount_paid") == 0,
            isnotnull("payment_date"),
        ),
    ]


def date_rules(date_range: tuple[date, date] = DISBURSEMENT_SPAN) -> list[Rule]:
    """Build the rule requiring the disbursement date to fall within ``date_range``, inclusive."""
    return [
        Rule(
            DATES_CHECK,
            "disbursement_range",
            ("disbursement_date",),
            ~col("disbursement_date").between(*date_range),
        )
    ]


def dpd_rules(max_dpd: int = MAX_PLAUSIBLE_DPD) -> list[Rule]:
    """Build the rules requiring days past due to be between 0 and ``max_dpd``, inclusive."""
    dpd = col("dpd")
    return [
        Rule(DPD_CHECK, "dpd_negative", ("dpd",), dpd < 0),
        Rule(DPD_CHECK, "dpd_extreme", ("dpd",), dpd > max_dpd),
    ]


def row_rules(missing: Mapping[str, Column] | None = None) -> list[Rule]:
    """Return all row-level rules for an extract, using the default thresholds."""
    return [
        *null_rules(EXTRACT_SCHEMA.names, missing=missing),
        *status_rules(),
        *payment_rules(),
        *date_rules(),
        *dpd_rules(),
    ]


def required_columns(
    check_id: Column, rule_name: Column, rules: Iterable[Rule]
) -> Column:
    """Return the columns required by a report row's rule, covering ``rules`` as well as checks 2 and 8."""
    columns_by_check = {
        DUPLICATES_CHECK: ["loan_id"],
        AMOUNTS_CHECK: ["product_type", "loan_amount"],
    }
    return first_match(
        [
            *(
                (check_id == check, lit(columns))
                for check, columns in columns_by_check.items()
            ),
            *((rule_name == rule.name, lit(list(rule.columns))) for rule in rules),
        ]
    )


def amount_out_of_range() -> Column:
    """Return a condition for a loan amount outside its product's range. Requires loans joined to their products."""
    return ~col("loan_amount").between(col("min_amount"), col("max_amount"))
