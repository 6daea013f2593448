"""Evaluate warning signals, the sepsis score and the delivered label against patient deterioration."""

from pyspark.sql import DataFrame

from wardlake.functions.clinical import ONSET_HOUR, in_pre_onset_window, warning_signals
from wardlake.functions.numbers import is_finite
from wardlake.functions.sql import aggregate, derive, aliased_columns, unpivot
from wardlake.operators.sequences import ScanFrame, Sequences, scan_min, scan_sum
from wardlake.operators.versions import get_latest_versions

_LABELLED = "deterioration_next_12h IN (0, 1)"
_POSITIVE = "deterioration_next_12h = 1"


def _get_latest_patient_readings(
    observations: DataFrame, **derived_exprs: str
) -> DataFrame:
    """Return each reading's latest version, if it has a patient id, with its hour columns and ``derived_exprs``."""
    columns = [
        "patient_id",
        "hour_from_admission",
        "deterioration_hour",
        *derived_exprs,
    ]
    return get_latest_versions(derive(observations, **derived_exprs), columns).where(
        "patient_id IS NOT NULL"
    )


def compute_lead_times(observations: DataFrame) -> DataFrame:
    """Compute how many hours before onset each signal first fired for each deteriorating patient."""
    signals = warning_signals()
    # Pre-aggregate to one row per stay hour so the window below stays small even for a shared patient id.
    hourly_counts = aggregate(
        _get_latest_patient_readings(observations, **signals),
        ["patient_id", "hour_from_admission"],
        onset=f"min({ONSET_HOUR})",
        readings="count(*)",
        **{name: f"count_if({name})" for name in signals},
    )
    with_onset = derive(
        hourly_counts, onset_hour="min(onset) OVER (PARTITION BY patient_id)"
    ).where("onset_hour IS NOT NULL")
    signal_counts = unpivot(
        with_onset,
        ["patient_id", "onset_hour", "hour_from_admission", "readings"],
        list(signals),
        "signal_name",
    )
    is_pre_onset = in_pre_onset_window("hour_from_admission", "onset_hour")
    return aggregate(
        signal_counts,
        ["patient_id", "signal_name", "onset_hour"],
        run_up_readings=f"sum(IF({is_pre_onset}, readings, 0))",
        fired_readings=f"sum(IF({is_pre_onset}, value, 0))",
        lead_hours=f"max(IF({is_pre_onset} AND value > 0, onset_hour - hour_from_admission, NULL))",
    )


def find_label_mismatches(observations: DataFrame) -> DataFrame:
    """Find readings whose 12-hour label is missing or contradicts the patient's earliest deterioration hour."""
    readings = _get_latest_patient_readings(
        observations, stored_label="deterioration_next_12h"
    )
    patient_sequences = Sequences.of(
        readings, ["patient_id"], ["sim_patient_id"], like=observations
    )
    with_onset = patient_sequences.scan(
        onset_hour=scan_min(ONSET_HOUR, ScanFrame.WHOLE)
    ).rows.where("hour_from_admission IS NOT NULL")
    validation_columns = aliased_columns(
        expected_label=f"int({in_pre_onset_window('hour_from_admission', 'onset_hour')})",
        finding="IF(stored_label IS NULL, 'missing', 'wrong')",
    )
    with_expected_labels = with_onset.select(
        "sim_patient_id",
        "patient_id",
        "hour_from_admission",
        "onset_hour",
        "stored_label",
        *validation_columns,
    )
    return with_expected_labels.where("stored_label IS DISTINCT FROM expected_label")


def compute_signal_accuracy(observations: DataFrame) -> DataFrame:
    """Compute each signal's confusion matrix against the 12-hour label, per department."""
    signals = warning_signals()
    outcome_counts = aggregate(
        observations.where(_LABELLED),
        ["department", *aliased_columns(positive=_POSITIVE, **signals)],
        records="count(*)",
    )
    signal_outcomes = unpivot(
        outcome_counts,
        ["department", "positive", "records"],
        list(signals),
        "signal_name",
    )
    confusion_matrix = aggregate(
        signal_outcomes,
        ["department", "signal_name"],
        true_positives="sum(IF(value AND positive, records, 0))",
        false_positives="sum(IF(value AND NOT positive, records, 0))",
        false_negatives="sum(IF(NOT value AND positive, records, 0))",
        true_negatives="sum(IF(NOT value AND NOT positive, records, 0))",
    )
    return derive(
        confusion_matrix,
        sensitivity="try_divide(true_positives, true_positives + false_negatives)",
        specificity="try_divide(true_negatives, true_negatives + false_positives)",
        positive_predictive_value="try_divide(true_positives, true_positives + false_positives)",
    )


def compute_roc_curve(
    observations: DataFrame, score_column: str = "sepsis_risk_score"
) -> DataFrame:
    """Compute the exact ROC curve and AUC per department, with one point per distinct score."""
    counts = aggregate(
        observations.where(f"{_LABELLED} AND {is_finite(score_column)}"),
        ["department", *aliased_columns(threshold=score_column)],
        positives=f"count_if({_POSITIVE})",
        negatives=f"count_if(NOT {_POSITIVE})",
    )
    curve = Sequences.of(counts, ["department"], ["threshold"]).scan(
        true_positives=scan_sum("positives", ScanFrame.ONWARD),
        false_positives=scan_sum("negatives", ScanFrame.ONWARD),
        all_positives=scan_sum("positives", ScanFrame.WHOLE),
        all_negatives=scan_sum("negatives", ScanFrame.WHOLE),
    )
    # Mann-Whitney U: for each negative, count the positives with a higher score plus half of the tied ones.
    with_u_statistic = curve.scan(
        outranked=scan_sum(
            "negatives * (true_positives - positives / 2)", ScanFrame.WHOLE
        )
    )
    return with_u_statistic.rows.select(
        "department",
        "threshold",
        "true_positives",
        "false_positives",
        *aliased_columns(
            true_positive_rate="try_divide(true_positives, all_positives)",
            false_positive_rate="try_divide(false_positives, all_negatives)",
            auc="try_divide(outranked, double(all_positives) * all_negatives)",
        ),
    )
