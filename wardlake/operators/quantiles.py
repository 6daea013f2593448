"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module counts each value first, then computes cumulative counts with `Sequences`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum


def rank_distinct_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, including null, as input for `quantile`.

    ``copies`` is the value's frequency, ``reached`` is the cumulative count of non-null values up to
    and including it, and ``value_count`` is the group's total non-null count.
    """
    counts = aggregate(df, [*keys, "value"], copies="count(*)")
    non_null_count = "IF(value IS NULL, 0, copies)"
    ordered_counts = Sequences.of(counts, keys, ["value"])
    return ordered_counts.scan(
        reached=scan_sum(non_null_count, ScanFrame.THROUGH),
        value_count=scan_sum(non_null_count, ScanFrame.WHOLE),
    ).rows


def quantile(probability: float) -> str:
    """Return a SQL aggregate for a linearly interpolated quantile over `rank_distinct_values` output."""
    position = f"double({probability}) * (value_count - 1)"
    lower = f"min(IF(reached > floor({position}), value, NULL))"
    upper = f"min(IF(reached > ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` of ``value`` for each group with at least one non-null value."""
    return aggregate(
        rank_distinct_values(df.where("value IS NOT NULL"), keys),
        keys,
        median=quantile(0.5),
    )
