"""Tests that approximate aggregates stay within their error bounds and all other columns are exact."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import assert_same_rows, query_duckdb
from wardlake.operators.gold import to_gold
from wardlake.operators.sketches import build_daily_sketches, estimate_distinct_counts
from wardlake.queries import lake, reports
from wardlake.queries.expected import expected_sql
from wardlake.queries.inputs import load_observations
from wardlake.schema import DASHBOARD_KEYS, GOLD_KEYS


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_keys(table, keys):
    return {tuple(row[key] for key in keys): row for row in table.to_pylist()}


def assert_close(estimated, exact, keys, column_mapping):
    """Assert that at least 99% of estimates are within 15% or 3 of the exact count, and that zero counts match."""
    estimated, exact = index_by_keys(estimated.toArrow(), keys), index_by_keys(
        exact, keys
    )
    assert estimated.keys() == exact.keys()
    for estimate_column, exact_column in column_mapping.items():
        pairs = [
            (estimated[key][estimate_column], exact[key][exact_column]) for key in exact
        ]
        assert all((estimate == 0) == (count == 0) for estimate, count in pairs)
        assert sum(
            abs(estimate - count) <= max(3, 0.15 * count) for estimate, count in pairs
        ) >= 0.99 * len(pairs)


def test_gold_matches_reference_within_error_bounds(spark, data_dir):
    gold_df = lake.silver_to_gold(spark, data_dir)
    column_mapping = {
        "estimated_unique_patients": "unique_source_rows",
        "estimated_unique_devices": "unique_devices",
    }
    assert_same_rows(
        gold_df.drop(*column_mapping),
        query_duckdb(data_dir, expected_sql("gold_without_estimates")),
    )
    assert_close(
        gold_df,
        query_duckdb(data_dir, expected_sql("daily_distinct_exact")),
        GOLD_KEYS,
        column_mapping,
    )


def test_gold_supports_exact_distinct_counts(spark, odd_dir):
    gold_df = to_gold(load_observations(spark, odd_dir), exact=True)
    exact = query_duckdb(odd_dir, expected_sql("daily_distinct_exact")).select(
        [*GOLD_KEYS, "unique_devices"]
    )
    assert_same_rows(
        gold_df.selectExpr(*GOLD_KEYS, "estimated_unique_devices AS unique_devices"),
        exact,
    )


def test_dashboard_estimates(spark, data_dir):
    estimated = reports.dashboard_unique_estimates(spark, data_dir)
    exact = query_duckdb(data_dir, expected_sql("dashboard_distinct_counts"))
    exact_columns = [*DASHBOARD_KEYS, "total_records"]
    assert_same_rows(estimated.select(exact_columns), exact.select(exact_columns))
    names = ("source_rows", "patients", "devices")
    assert_close(
        estimated, exact, DASHBOARD_KEYS, {f"estimated_{name}": name for name in names}
    )


def test_rolling_estimates(spark, data_dir):
    estimated = reports.rolling_unique_patients(spark, data_dir)
    exact = query_duckdb(data_dir, expected_sql("rolling_distinct_patients"))
    keys = ["department", "event_date"]
    assert_same_rows(
        estimated.select(*keys, "window_records"),
        exact.select([*keys, "window_records"]),
    )
    assert_close(
        estimated,
        exact,
        keys,
        {f"estimated_{name}_7d": name for name in ("patients", "high_risk_patients")},
    )


def test_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS sim_patient_id",
        "id % 50001 AS patient_id",
        "'' AS sim_device_id",
        "date_from_unix_date(int(id % 5)) AS event_date",
    )
    baseline = estimate_distinct_counts(build_daily_sketches(df)).first()
    with_duplicates = estimate_distinct_counts(
        build_daily_sketches(df.union(df).repartition(7))
    ).first()
    assert (
        baseline[-3:]
        == with_duplicates[-3:]
        == pytest.approx((200_000, 50_001, 1), rel=0.1)
    )
    assert (
        build_daily_sketches(df)
        .selectExpr("max(length(source_rows_sketch))")
        .first()[0]
        < 17_000
    )


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    keys = ["event_date", "department", "vital"]
    estimated = index_by_keys(
        reports.vital_percentiles(spark, data_dir).toArrow(), keys
    )
    exact = index_by_keys(
        query_duckdb(data_dir, expected_sql("sorted_daily_vitals")), keys
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        values = exact[key]["sorted_values"]
        assert (
            row["value_count"] == len(values) and row["p05"] <= row["p50"] <= row["p95"]
        )
        for quantile, estimate in (
            (0.05, row["p05"]),
            (0.5, row["p50"]),
            (0.95, row["p95"]),
        ):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1
