"""Markov chain model of transitions between delinquency buckets.

A vector is an array with one double per bucket, ordered by rank; a matrix is an array of row vectors.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    collect_list,
    element_at,
    isnotnull,
    lit,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from loanlens.functions.columns import ColumnOrName, column, record
from loanlens.policy import BUCKETS

# 2**48 months is long enough to converge for the rarest observable transition, yet keeps rounding error small.
_SQUARINGS = 48


def _map_buckets(func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(1), lit(len(BUCKETS))), func)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def transition_matrix(
    from_rank: ColumnOrName, to_rank: ColumnOrName, transition_count: ColumnOrName
) -> Column:
    """Aggregate transition counts per bucket pair into a transition probability matrix.

    Each group has at most 25 counts; rows with a null ``to_rank`` are ignored. A bucket with no observed transitions
    is treated as an absorbing state.
    """
    transition = record(
        source=column(from_rank), target=column(to_rank), moves=column(transition_count)
    )
    transitions = collect_list(when(isnotnull(to_rank), transition))

    def count_transitions(predicate):
        return _array_sum(F.filter(transitions, predicate)["moves"])

    def estimate_probability(source, target):
        source_count = count_transitions(lambda pair: pair["source"] == source)
        pair_count = count_transitions(
            lambda pair: (pair["source"] == source) & (pair["target"] == target)
        )
        return coalesce(
            try_divide(pair_count, source_count), (source == target).cast("double")
        )

    return _map_buckets(
        lambda source: _map_buckets(lambda target: estimate_probability(source, target))
    )


def step(vector: Column, matrix: Column) -> Column:
    """Advance the state vector one month by multiplying it by the transition matrix."""

    def sum_inflows(rank):
        return _array_sum(
            zip_with(vector, matrix, lambda weight, row: weight * element_at(row, rank))
        )

    return _map_buckets(sum_inflows)


def project_state_vector(
    vector: ColumnOrName, matrix: ColumnOrName, months: ColumnOrName
) -> Column:
    """Project the state vector forward by the given number of months."""
    return aggregate(array_repeat(column(matrix), column(months)), column(vector), step)


def limiting_matrix(matrix: ColumnOrName) -> Column:
    """Approximate the long-run transition matrix by repeated squaring."""
    return aggregate(
        sequence(lit(1), lit(_SQUARINGS)),
        column(matrix),
        lambda power, _: transform(power, lambda row: step(row, power)),
    )
