"""Reports on patients and early warning signals of deterioration."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import contacts, patients, signals
from wardlake.queries.inputs import load_observations


def patient_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per patient stay."""
    return patients.summarize_stays(load_observations(spark, data_dir))


def abnormal_vitals_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's episodes of abnormal vitals, with their alerts and resolution."""
    return patients.find_abnormal_episodes(load_observations(spark, data_dir))


def patient_vital_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the patient's six-hour rolling means and heart rate change."""
    return patients.compute_vital_trends(load_observations(spark, data_dir))


def labs_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill lab results across each patient's readings for up to 24 hours."""
    return patients.forward_fill_labs(load_observations(spark, data_dir))


def risk_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transitions between sepsis risk bands per department."""
    return patients.count_band_transitions(load_observations(spark, data_dir))


def device_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each patient's monitoring."""
    return patients.find_monitoring_gaps(load_observations(spark, data_dir))


def device_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of patients connected through monitors shared on the same day."""
    return contacts.find_contact_groups(load_observations(spark, data_dir))


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in hours from each warning signal to each deterioration event."""
    return signals.compute_lead_times(load_observations(spark, data_dir))


def warning_signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity, specificity and precision of the warning signals per department."""
    return signals.compute_signal_accuracy(load_observations(spark, data_dir))


def sepsis_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the sepsis score per department."""
    return signals.compute_roc_curve(load_observations(spark, data_dir))


def deterioration_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose 12-hour deterioration label is missing or incorrect."""
    return signals.find_label_mismatches(load_observations(spark, data_dir))


def time_to_deterioration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterioration-free survival curves per admission type, by hour since admission."""
    return patients.compute_survival_curves(load_observations(spark, data_dir))
