"""Small helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    rint,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", column(dividend), lit(divisor))


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Unmatched rows are null unless ``otherwise`` is chained."""
    first_case, *other_cases = cases
    return reduce(lambda expr, case: expr.when(*case), other_cases, when(*first_case))


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating the value once instead of inlining its expression at every reference."""
    return transform(array(value), lambda item: func(item))[0]


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def round_to_multiple(value: ColumnOrName, step: float) -> Column:
    """Round a value to the nearest multiple of ``step``."""
    return rint(column(value) / step) * step
