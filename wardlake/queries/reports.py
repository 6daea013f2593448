"""Dashboard queries and reports on departments and measurements."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import dashboard, departments, measurements, sketches
from wardlake.plans import lake, maintenance
from wardlake.queries.inputs import RUN_TIME, load_observations, scratch_database
from wardlake.sources import catalog
from wardlake.sources.datasets import table_path
from wardlake.sources.partitioned import daily_table
from wardlake.workspace import scratch_path


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the gold table, publish the dashboard CSV from it and return the published rows."""
    lake_paths = lake.LakePaths(scratch_path(spark, "lake"))
    lake.build_gold(
        spark, table_path(data_dir, "observations"), lake_paths.gold, RUN_TIME
    )
    with scratch_database(spark) as database:
        table = catalog.table_name(database, lake.GOLD_TABLE)
        catalog.create_database(spark, database, f"{lake_paths.root}/database")
        catalog.register_parquet_table(table, daily_table(spark, lake_paths.gold))
        return lake.publish_dashboard(spark, table, lake_paths.dashboard)


def dashboard_weighted_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record-weighted dashboard metrics with subtotals and a grand total."""
    return dashboard.weighted_rollup(load_observations(spark, data_dir))


def dashboard_unique_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct row, patient and device counts across all dates."""
    sketches_df = maintenance.store_daily_sketches(
        load_observations(spark, data_dir), scratch_path(spark, "sketches")
    )
    return sketches.estimate_distinct_counts(sketches_df)


def rolling_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seven-day rolling distinct patient count per department and day."""
    return sketches.estimate_rolling_patient_counts(load_observations(spark, data_dir))


def department_rolling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's seven-day rolling rates and daily rank."""
    return departments.rolling_rates(load_observations(spark, data_dir))


def abnormal_vitals_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's abnormal readings by the combination of vital thresholds breached."""
    return departments.abnormal_breakdown(load_observations(spark, data_dir))


def department_census_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored and high-risk patients per department at the start of each hour."""
    return departments.compute_hourly_census(load_observations(spark, data_dir))


def top_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients by sepsis score per department and day."""
    return departments.highest_risk_patients(load_observations(spark, data_dir))


def measurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and range of each measurement per feed."""
    return measurements.profile_measurements(load_observations(spark, data_dir))


def measurement_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week distribution drift for each vital and the risk score."""
    return measurements.compute_weekly_drift(load_observations(spark, data_dir))


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the measurements and the deterioration label."""
    return measurements.compute_correlations(load_observations(spark, data_dir))


def vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the five vitals per department."""
    return measurements.compute_daily_percentiles(load_observations(spark, data_dir))


def vital_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reference range of each vital per department, excluding outliers."""
    return measurements.compute_reference_ranges(load_observations(spark, data_dir))
