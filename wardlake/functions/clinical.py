"""Shared clinical rules. Nulls never trigger a rule, and NaN compares greater than any number."""

from collections.abc import Sequence

from wardlake.schema import HIGH_RISK_SCORE, MEDIUM_RISK_SCORE, VITAL_LIMITS, VitalLimit

# Prediction horizon of the `deterioration_next_12h` label.
LABEL_HORIZON_HOURS = 12

# Feeds report "no deterioration" as a null or as a negative hour.
ONSET_HOUR = "IF(deterioration_hour >= 0, deterioration_hour, NULL)"


def breaches(limit: VitalLimit) -> str:
    """Check whether a vital sign breaches its limit."""
    return f"coalesce({limit.column} {limit.comparison} {limit.bound}, false)"


def has_abnormal_vitals(limits: Sequence[VitalLimit] = VITAL_LIMITS) -> str:
    """Check whether any vital sign breaches its limit."""
    return "(" + " OR ".join(map(breaches, limits)) + ")"


def is_high_risk(threshold: float = HIGH_RISK_SCORE) -> str:
    """Check whether the sepsis score is in the HIGH band."""
    return f"coalesce(sepsis_risk_score >= {threshold}, false)"


def risk_band(
    high_threshold: float = HIGH_RISK_SCORE, medium_threshold: float = MEDIUM_RISK_SCORE
) -> str:
    """Classify the sepsis score as HIGH, MEDIUM or LOW. Null scores are LOW."""
    return f"IF({is_high_risk(high_threshold)}, 'HIGH', IF(sepsis_risk_score >= {medium_threshold}, 'MEDIUM', 'LOW'))"


def has_nurse_alert() -> str:
    """Check whether a nurse raised an alert for the reading."""
    return "(nurse_alert <=> 1)"


def warning_signals() -> dict[str, str]:
    """Return the three early warning signals of deterioration, keyed by name."""
    return {
        "abnormal_vitals": has_abnormal_vitals(),
        "high_sepsis_risk": is_high_risk(),
        "nurse_alert": has_nurse_alert(),
    }


def in_pre_onset_window(hour: str, onset: str) -> str:
    """Check whether ``hour`` falls within the label horizon before ``onset``."""
    return (
        f"coalesce(bigint({onset}) - {hour} BETWEEN 1 AND {LABEL_HORIZON_HOURS}, false)"
    )
