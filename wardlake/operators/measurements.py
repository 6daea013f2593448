"""Statistics for vitals, labs and scores: profiling, drift, correlations, percentiles and reference ranges."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from wardlake.functions.numbers import finite, is_finite
from wardlake.functions.sql import (
    aggregate,
    derive,
    null_safe_join,
    aliased_columns,
    unpivot,
)
from wardlake.functions.times import utc_date
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum
from wardlake.schema import MEASUREMENTS, VITALS
from wardlake.session import create_local_dataframe
from wardlake.workspace import materialize, materialize_with_count

_RANGE_KEYS = ("department", "vital")


def _unpivot_finite_values(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    variable_column: str,
) -> DataFrame:
    return unpivot(df, id_columns, value_columns, variable_column).where(
        is_finite("value")
    )


def profile_measurements(observations: DataFrame) -> DataFrame:
    """Profile the completeness, range and spread of each measurement per feed."""
    unpivoted = unpivot(observations, ["source_dataset"], MEASUREMENTS, "measurement")
    return aggregate(
        derive(unpivoted, usable=finite("value")),
        ["source_dataset", "measurement"],
        null_values="count(*) - count(value)",
        non_finite_values="count(value) - count(usable)",
        finite_values="count(usable)",
        distinct_values="count(DISTINCT usable)",
        min_value="min(usable)",
        max_value="max(usable)",
        mean_value="avg(usable)",
        stddev_value="IF(count(usable) > 1 AND min(usable) = max(usable), 0, stddev_samp(usable))",
    )


def compute_weekly_drift(
    observations: DataFrame, columns: Sequence[str] = (*VITALS, "sepsis_risk_score")
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each week's values and the previous week's."""
    event_date = utc_date("event_timestamp")
    with_week = derive(
        observations.where("event_timestamp IS NOT NULL"),
        week=f"date_sub({event_date}, weekday({event_date}))",
    )
    values = _unpivot_finite_values(
        with_week, ["department", "week"], columns, "measurement"
    )
    counts = aggregate(
        values, ["department", "measurement", "week", "value"], copies="count(*)"
    )

    # Each week's value counts are used twice: as the current sample and as the next week's baseline.
    keys = ["department", "measurement", "week_start"]
    exploded_counts = counts.select(
        "*", *aliased_columns(week_start="explode(array(week, date_add(week, 7)))")
    )
    paired_counts = aggregate(
        exploded_counts,
        [*keys, "value"],
        current="sum(IF(week = week_start, copies, 0))",
        previous="sum(IF(week = week_start, 0, copies))",
    )
    cumulative = Sequences.of(paired_counts, keys, ["value"]).scan(
        current_reached=scan_sum("current", ScanFrame.THROUGH),
        previous_reached=scan_sum("previous", ScanFrame.THROUGH),
        value_count=scan_sum("current", ScanFrame.WHOLE),
        previous_count=scan_sum("previous", ScanFrame.WHOLE),
    )
    return aggregate(
        cumulative.rows.where("value_count > 0 AND previous_count > 0"),
        [*keys, "value_count", "previous_count"],
        ks_distance="max(abs(current_reached / value_count - previous_reached / previous_count))",
    )


def compute_correlations(
    observations: DataFrame,
    columns: Sequence[str] = (*MEASUREMENTS, "deterioration_next_12h"),
) -> DataFrame:
    """Compute the Pearson correlation for each pair of ``columns``, using rows where both values are finite.

    Rows are exploded into value pairs during the scan and aggregated into one small hash table. This
    stays within whole-stage codegen, which a hundred separate aggregates would not.
    """
    column_pairs = list(combinations(sorted(columns), 2))
    value_exprs = ", ".join(finite(f"double({name})") for name in sorted(columns))
    left_values = derive(observations, cells=f"array({value_exprs})").selectExpr(
        "cells", "posexplode(cells) AS (i, a)"
    )
    value_pairs = left_values.where("a IS NOT NULL").selectExpr(
        "i", "a", f"posexplode(slice(cells, i + 2, {len(columns)})) AS (step, b)"
    )
    # Computed explicitly because `corr` raises an error on constant input in ANSI mode.
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    correlations = aggregate(
        value_pairs.where("b IS NOT NULL"),
        aliased_columns(pair=f"int(i * ({2 * len(columns) - 1} - i) div 2) + step"),
        pair_count="count(*)",
        correlation=f"IF(min(a) < max(a) AND min(b) < max(b), greatest(-1, least(1, {pearson})), NULL)",
    )
    pair_lookup = create_local_dataframe(
        observations.sparkSession,
        [(index, *pair) for index, pair in enumerate(column_pairs)],
        "pair int, variable_a string, variable_b string",
    )
    return derive(
        pair_lookup.join(correlations, "pair", "left"),
        pair_count="coalesce(pair_count, 0)",
    ).drop("pair")


def compute_daily_percentiles(
    observations: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each vital per day and department using mergeable sketches."""
    accuracy = round(1 / rank_error)
    summaries = aggregate(
        observations,
        [*aliased_columns(event_date=utc_date("event_timestamp")), "department"],
        **{
            vital: f"struct(count({finite(vital)}) AS value_count, "
            f"percentile_approx({finite(vital)}, array(0.05, 0.5, 0.95), {accuracy}) AS points)"
            for vital in VITALS
        },
    )
    by_vital = unpivot(
        summaries,
        ["event_date", "department"],
        {vital: vital for vital in VITALS},
        "vital",
    )
    return by_vital.where("value.value_count > 0").select(
        "event_date",
        "department",
        "vital",
        "value.value_count",
        *aliased_columns(
            p05="value.points[0]", p50="value.points[1]", p95="value.points[2]"
        ),
    )


def compute_reference_ranges(observations: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute a reference range per department and vital by sigma clipping until no outliers remain.

    Observations are read once and reduced to counts per distinct value. The retained values always
    form an interval, so only one row per group is carried between iterations. Groups that have
    converged are excluded from later iterations.
    """
    values = _unpivot_finite_values(observations, ["department"], VITALS, "vital")
    counts = materialize(aggregate(values, [*_RANGE_KEYS, "value"], copies="count(*)"))
    ranges = aggregate(
        counts,
        _RANGE_KEYS,
        value_count="sum(copies)",
        kept_count="0L",
        kept_min="min(value)",
        kept_max="max(value)",
        kept_mean="max_by(value, struct(copies, value))",
        kept_stddev="double('Infinity')",
    )
    is_inlier = f"value BETWEEN kept_min AND kept_max AND abs(value - kept_mean) <= {sigmas} * coalesce(kept_stddev, 0)"
    # Compute moments about the previous centre to avoid catastrophic cancellation in the variance.
    sample_size = "sum(copies)"
    mean_shift = f"sum(copies * (value - kept_mean)) / {sample_size}"
    sum_of_squares = f"greatest(0, sum(copies * pow(value - kept_mean, 2)) - {sample_size} * pow({mean_shift}, 2))"
    is_constant = "min(value) = max(value)"
    converged_ranges, changed_count = [], 1
    while changed_count:
        clipped_ranges = aggregate(
            null_safe_join(counts, ranges, _RANGE_KEYS).where(is_inlier),
            [*_RANGE_KEYS, "value_count"],
            kept_count=sample_size,
            kept_min="min(value)",
            kept_max="max(value)",
            kept_mean=f"IF({is_constant}, min(value), max(kept_mean) + {mean_shift})",
            kept_stddev=f"sqrt(try_divide(IF({is_constant}, 0, {sum_of_squares}), {sample_size} - 1))",
            changed=f"{sample_size} <> max(kept_count)",
        )
        clipped_ranges, changed_count = materialize_with_count(
            clipped_ranges, "changed"
        )
        converged_ranges.append(clipped_ranges.where("NOT changed").drop("changed"))
        ranges = clipped_ranges.where("changed")
    return reduce(DataFrame.union, converged_ranges)
