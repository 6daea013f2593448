"""Patients linked through shared monitors, for tracing a faulty or contaminated device."""

from pyspark.sql import DataFrame

from wardlake.functions.clinical import is_high_risk
from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.functions.times import utc_date
from wardlake.operators.components import connected_components
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum
from wardlake.workspace import materialize


def find_contact_groups(observations: DataFrame) -> DataFrame:
    """Group patients who are transitively connected by devices shared on the same UTC day.

    Each patient is linked to the smallest patient id for that device and day. This gives the same
    components as linking every pair, with only one edge per patient.
    """
    device_day_keys = ["sim_device_id", "day"]
    device_usage = materialize(
        aggregate(
            observations.where("patient_id IS NOT NULL"),
            [
                "patient_id",
                "sim_device_id",
                *aliased_columns(day=utc_date("event_timestamp")),
            ],
            high_risk=f"bool_or({is_high_risk()})",
        )
    )
    valid_usage = device_usage.where("sim_device_id IS NOT NULL AND day IS NOT NULL")
    hubs = aggregate(
        valid_usage, device_day_keys, hub="min(patient_id)", patients="count(*)"
    ).where("patients > 1")
    edges = valid_usage.join(materialize(hubs), device_day_keys).selectExpr(
        "patient_id AS a", "hub AS b"
    )
    labels = connected_components(materialize(edges)).withColumnRenamed(
        "node", "patient_id"
    )

    patients = aggregate(
        device_usage, ["patient_id"], high_risk="bool_or(high_risk)"
    ).join(labels, "patient_id", "left")
    groups = Sequences.of(
        derive(patients, group_id="coalesce(component, patient_id)"),
        ["group_id"],
        ["patient_id"],
    )
    measures = {
        "group_size": scan_sum("1", ScanFrame.WHOLE),
        "high_risk_patients": scan_sum("int(high_risk)", ScanFrame.WHOLE),
    }
    return groups.scan(**measures).rows.select("patient_id", "group_id", *measures)
