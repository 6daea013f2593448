"""Summaries over all dates by department, admission type and sepsis risk band."""

from pyspark.sql import DataFrame

from wardlake.functions.numbers import finite, rounded_mean
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.operators.gold import (
    COUNT_COLUMNS,
    FLAGS,
    CORE_MEASUREMENTS,
    RATE_COLUMNS,
    count_aggregates,
    with_gold_inputs,
)
from wardlake.schema import DASHBOARD_KEYS


def get_decimal_places(measurement: str) -> int:
    """Return the decimal places used in reports: two for vitals, four for the risk score, which ranges from 0 to 1."""
    return 4 if measurement == "sepsis_risk_score" else 2


def dashboard_metrics(gold: DataFrame) -> DataFrame:
    """Sum the daily counts and average the daily rates and means.

    Days are weighted equally, so daily rates of 1/1 and 0/3 average to 0.5. Use `weighted_rollup`
    to weight records equally instead.
    """
    totals = {name: f"sum({name})" for name in COUNT_COLUMNS}
    rates = {rate: rounded_mean(rate, 4) for rate in RATE_COLUMNS}
    means = {
        f"avg_{name}": rounded_mean(f"avg_{name}", get_decimal_places(name))
        for name in CORE_MEASUREMENTS
    }
    missing_means = {name: "double(NULL)" for name in means if name not in gold.columns}
    return aggregate(
        derive(gold, **missing_means), DASHBOARD_KEYS, **totals, **rates, **means
    )


def weighted_rollup(silver: DataFrame) -> DataFrame:
    """Compute unrounded, record-weighted metrics with subtotals; ``detail_level`` is the number of grouping keys.

    Pre-aggregating at the finest grain avoids replicating each silver row for all four rollup levels.
    """
    pre_aggregated = aggregate(
        with_gold_inputs(silver),
        DASHBOARD_KEYS,
        **count_aggregates(),
        **{f"sum_{name}": f"sum({finite(name)})" for name in CORE_MEASUREMENTS},
        **{f"count_{name}": f"count({finite(name)})" for name in CORE_MEASUREMENTS},
    )
    measures = {
        **{name: f"sum({name})" for name in COUNT_COLUMNS},
        **{f"{flag}_rate": f"sum({flag}_count) / sum(total_records)" for flag in FLAGS},
        **{
            f"avg_{name}": f"try_divide(sum(sum_{name}), sum(count_{name}))"
            for name in CORE_MEASUREMENTS
        },
    }
    level_expr = f"{len(DASHBOARD_KEYS)} - bit_count(grouping_id())"
    rolled_up = pre_aggregated.rollup(*DASHBOARD_KEYS).agg(
        *aliased_columns(detail_level=level_expr, **measures)
    )
    return rolled_up.select("detail_level", *DASHBOARD_KEYS, *measures)
