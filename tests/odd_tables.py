"""Generators for small input tables dominated by edge cases.

All patients, readings and malformed lines are synthetic.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.models.training_rows import NUMERIC_FEATURES
from wardlake.schema import (
    CLINICAL_INTEGERS,
    EVENT_FIELDS,
    LABS,
    MEASUREMENTS,
    OBSERVATION_COLUMNS,
)

# Start on a Saturday so that a few days of data cross a week boundary.
START = datetime(2024, 1, 6, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}
OBSERVATION_SCHEMA = pa.schema(
    (
        name,
        (
            _TIME
            if name in ("event_timestamp", "ingestion_time")
            else _TYPES[EVENT_FIELDS[name]]
        ),
    )
    for name in OBSERVATION_COLUMNS
)

_DEPARTMENTS = (
    "ICU",
    "ICU",
    "ICU",
    "icu",
    "Ward 2 ",
    "007",
    "A/B=c%41",
    "O'Neil ${x}",
    "",
    None,
)
_ADMISSIONS = ("ED", "ED", 'Transfer, "external"', "Programmée", "", None)
_THRESHOLDS = {
    "heart_rate": 120,
    "respiratory_rate": 24,
    "spo2_pct": 92,
    "temperature_c": 38,
    "systolic_bp": 90,
}
_NORMAL = {
    "heart_rate": 80,
    "respiratory_rate": 16,
    "spo2_pct": 97,
    "temperature_c": 36.5,
    "systolic_bp": 120,
}


def make_observation(source_row: int, **overrides: object) -> dict:
    """Return a default observation with normal vitals, updated with ``overrides``."""
    defaults = {
        "sim_patient_id": f"P-{source_row:04d}",
        "source_dataset": "feed",
        "sim_device_id": "monitor",
        "department": "ICU",
        "admission_type": "ED",
        "batch_id": source_row // 25 + 1,
        "cycle": 0,
        "csv_row_number": source_row,
        "event_timestamp": START,
        "ingestion_time": START,
        "patient_id": 1,
    }
    return defaults | _NORMAL | overrides


def make_observation_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, OBSERVATION_SCHEMA)


def _random_measurement(rng: random.Random, name: str) -> float | None:
    if rng.random() < (0.8 if name in LABS else 0.12):
        return rng.choice(
            [
                None,
                None,
                None,
                None,
                math.nan,
                math.inf,
                -math.inf,
                -0.0,
                -1.00005,
                999.0,
            ]
        )
    if name in _NORMAL:
        return (
            float(_THRESHOLDS[name])
            if rng.random() < 0.1
            else round(_NORMAL[name] + rng.uniform(-1, 1), 2)
        )
    return rng.choice([0.4, 0.7, round(rng.random(), 4), round(rng.random(), 5)])


def _edge_case_observation(rng: random.Random, source_row: int, delivery: int) -> dict:
    event_time = START + timedelta(
        minutes=30 * rng.randrange(130), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return make_observation(
        source_row,
        source_dataset=("feed", "feed", "Feed ")[
            source_row % 3 if source_row > 200 else 0
        ],
        sim_device_id=rng.choice(
            [
                "shared",
                f"monitor-{rng.randrange(60)}",
                f"monitor-{rng.randrange(60)}",
                "",
                None,
            ]
        ),
        sim_gateway_id=rng.choice(["north", "north", "south", None]),
        department=rng.choice(_DEPARTMENTS),
        admission_type=rng.choice(_ADMISSIONS),
        cycle=rng.choice([0, 0, 0, 1]),
        event_timestamp=None if rng.random() < 0.05 else event_time,
        ingestion_time=START + timedelta(hours=source_row // 10 + 30 * delivery),
        patient_id=rng.choice(
            [999999, 999999, rng.randrange(-2, 6), 2**40 + rng.randrange(80), None]
        ),
        **{name: _random_measurement(rng, name) for name in MEASUREMENTS},
        **{
            name: rng.choice([0, 0, 0, 1, 1, 2, None])
            for name in CLINICAL_INTEGERS
            if "hour" not in name
        },
        hour_from_admission=rng.choice([None, -1, *range(20)]),
        deterioration_hour=rng.choice([None, None, None, -1, 14, 19]),
    )


def _generate_observations(
    rng: random.Random, source_rows: range, deliveries: tuple[int, ...]
) -> list[dict]:
    rows = []
    for source_row in source_rows:
        for delivery in rng.sample(deliveries, rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            rows += [_edge_case_observation(rng, source_row, delivery)] * rng.choice(
                [1, 1, 1, 1, 3]
            )
    rng.shuffle(rows)
    return rows


def _random_bronze_line(rng: random.Random, source_row: int) -> str:
    event = {
        name: value
        for name, value in _edge_case_observation(rng, source_row, 0).items()
        if name in EVENT_FIELDS
    }
    event |= {
        name: str(value)
        for name, value in event.items()
        if isinstance(value, float) and not math.isfinite(value)
    }
    event |= {
        name: {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}.get(
            event[name], event[name]
        )
        for name in MEASUREMENTS
    }
    event["ingestion_time"] = rng.choice(
        [f"2024-01-0{rng.randrange(1, 8)}T23:30:00Z", "2024-01-03T23:30:00-02:00", "?"]
    )
    event["event_time"] = rng.choice(
        [
            "2024-01-01T23:30:00-02:00",
            "2024-01-01T23:59:59.999999Z",
            "2024-01-02T00:00:00",
            "2024-02-30T00:00:00Z",
            None,
        ]
    )
    dirty_values = [
        "+1",
        ".5",
        "5.",
        "1e-05",
        "007",
        "-3.7",
        -3.7,
        3_000_000_000,
        True,
        "true",
        "98.6F",
        "36,8",
        "",
        [1],
        None,
    ]
    event |= {
        name: rng.choice(dirty_values)
        for name in rng.sample(["heart_rate", "age", "nurse_alert", "patient_id"], 2)
    }
    event["source_dataset"] = dataset = rng.choice(
        ["full", "full", "no_pressure", "bare", None]
    )
    event["sim_patient_id"] = rng.choice([event["sim_patient_id"]] * 8 + ["", None])
    event |= rng.choice(
        [
            {},
            {},
            {"battery": 90},
            {"battery": 9.5},
            {"Heart_Rate": "x"},
            {"note": 'a "b"\n'},
        ]
    )
    omitted_fields = {
        "no_pressure": ["systolic_bp", "nurse_alert"],
        "bare": ["event_time", "department", "sim_patient_id"],
    }
    line = json.dumps(
        {
            name: value
            for name, value in event.items()
            if name
            not in omitted_fields.get(dataset, ["sepsis_risk_score"] * (not dataset))
        }
    )
    malformed_lines = [
        "",
        "  ",
        "42",
        "null",
        "[]",
        f"[{line},{line}]",
        line[:200],
        f"{line} junk",
        line + line,
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def format_csv_record(cells: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_uploads(rng: random.Random) -> dict[str, list[str]]:
    numbers = [
        "7",
        "007",
        "-3",
        "121.5",
        "5.0",
        " 8\u00a0",
        "\t9 ",
        "+1",
        ".5",
        "1,000",
        "TRUE",
        "N/A",
        "",
        "9" * 20,
    ]
    column_values = {
        "Department": [" ICU", "ICU", "icu", "none", "Ward 2 "],
        "Admission-Type": ["ED", 'Transfer, "external"', "NULL"],
        "event_time": ["2024-01-01T23:30:00-02:00", "2024-01-01T10:00:00", "never"],
        "Nurse Note": ['said "ok",\nthen\r\nslept', "back\\slash\\", "na", '""', "\n"],
        "SIM patient id": ["mine", "na"],
        "Source Dataset": ["theirs", ""],
        "heart_rate": numbers[:-1],
        "12h Flag": ["true", "False", ""],
        "Créatinine": ["1", "-20"],
    }
    headers = {
        "plain": [
            "patient_id",
            "heart_rate",
            "Admission-Type",
            "Department",
            "event_time",
            "Nurse Note",
            "nurse_alert",
        ],
        "_odd: 50%25/name+é.csv": [
            "a",
            "A",
            "a_2",
            "",
            "%%%",
            "12h Flag",
            "Créatinine",
            "heart_rate",
            "HEART RATE",
        ],
        "own lineage": [
            "Batch ID",
            "Source Dataset",
            "SIM patient id",
            "csv_row_number",
            "patient_id",
        ],
    }
    uploads = {"header only": ["\ufeffx,y"]}
    for name, header in headers.items():
        rows = (
            [rng.choice(column_values.get(column, numbers)) for column in [*header, ""]]
            for _ in range(rng.choice([52, 83]))
        )
        uploads[name] = [
            "\ufeff" + format_csv_record(header),
            *(
                format_csv_record(row[: rng.choice([0, 2, -1, -1, -1, 99])])
                for row in rows
            ),
        ]
    return uploads


def _random_feature_row(rng: random.Random, row_id: int) -> dict:
    dirty_values = [None, "", " 4 ", "1e1", "NaN", "Infinity", "12,5", "3d", ".5"]
    cells = {
        name: (
            rng.choice(dirty_values) if rng.random() < 0.15 else str(rng.randrange(30))
        )
        for name in (*NUMERIC_FEATURES, "deterioration_cases")
    }
    return cells | {
        "row_id": row_id,
        "export_name": (
            "tiny" if row_id % 40 == 0 else rng.choice(["north", "north", None])
        ),
        "department": rng.choice([*_DEPARTMENTS, f"annex {row_id}"]),
        "admission_type": rng.choice([*_ADMISSIONS, "two\nlines"]),
    }


def _make_line_table(files: dict[str, list[str]], name_column: str) -> pa.Table:
    rows = [
        {name_column: name, "line_no": 700 * position + 5, "raw_line": line}
        for name, lines in files.items()
        for position, line in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows[::-1])


def _generate_ingest_tables(rng: random.Random) -> dict[str, pa.Table]:
    counter_fields = [
        ("next_row", pa.int64()),
        ("batch_id", pa.int64()),
        ("cycle", pa.int32()),
    ]
    last_run_fields = [
        ("last_run_at", _TIME),
        ("last_status", pa.string()),
        ("last_sent_count", pa.int64()),
    ]
    state = [
        {
            "dataset_name": "plain",
            "next_row": 7,
            "batch_id": 3,
            "cycle": 2,
            "total_sent": 99,
        },
        {"dataset_name": "own lineage", "next_row": 500, "batch_id": -4},
        {"dataset_name": "header only", "next_row": -1, "total_sent": -5},
        {
            "dataset_name": "feed",
            "last_run_at": START + timedelta(hours=5),
            "last_status": "sent",
        },
        {"dataset_name": "gone"},
    ]
    runs = [
        {
            "dataset_name": rng.choice(["feed", "feed", "Feed ", "plain"]),
            "next_row": rng.randrange(3),
            "batch_id": rng.randrange(40),
            "cycle": rng.randrange(2),
            "run_at": START + timedelta(hours=rng.randrange(9)),
            "run_status": rng.choice(["sent", "dataset_missing", "empty_or_completed"]),
            "sent_count": rng.choice([0, 0, 0, 0, 7, 22, 23]),
        }
        for _ in range(150)
    ]
    run_fields = [
        ("run_at", _TIME),
        ("run_status", pa.string()),
        ("sent_count", pa.int64()),
    ]
    name_field = ("dataset_name", pa.string())
    return {
        "ingest_state": pa.Table.from_pylist(
            state,
            pa.schema(
                [
                    name_field,
                    *counter_fields,
                    *last_run_fields,
                    ("total_sent", pa.int64()),
                ]
            ),
        ),
        "ingest_runs": pa.Table.from_pylist(
            runs + runs[:20], pa.schema([name_field, *counter_fields, *run_fields])
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all seven input tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)
    paths = [f"year=2024/month=01/day=06/hour=0{i % 3}/feed-{i}.json" for i in range(6)]
    bronze = {
        path: [_random_bronze_line(rng, row) for row in range(25)]
        for path in [*paths, "loose.json", "_a b/c+%20.json"]
    }
    tables = {
        "observations": make_observation_table(
            _generate_observations(rng, range(500), (0, 1, 2))
        ),
        "new_observations": make_observation_table(
            _generate_observations(rng, range(470, 520), (1, 2, 3))
        ),
        "bronze_lines": _make_line_table(
            bronze | {"blank/only.json": ["", " "]}, "file_path"
        ),
        "csv_lines": _make_line_table(_generate_uploads(rng), "dataset_name"),
        "feature_rows": pa.Table.from_pylist(
            [_random_feature_row(rng, row_id) for row_id in range(-5, 200)]
        ),
        **_generate_ingest_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
