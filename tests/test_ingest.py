"""Tests for reading and ingesting CSV uploads. All file contents are synthetic."""

import csv
import gzip
import io
import os
from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tests.helpers import (
    list_data_files,
    create_observations_df,
    stopped_at,
    read_stored_events,
    write_file,
)
from tests.odd_tables import START, make_observation
from wardlake.functions.csv_text import split_cells
from wardlake.operators.uploads import normalize_column_names, build_upload_report
from wardlake.plans.ingest import (
    ingest_records,
    ingest_table,
    ingest_uploads,
    record_ingest_runs,
)
from wardlake.session import default_settings, create_local_dataframe
from wardlake.sources import line_files
from wardlake.sources.bronze import write_bronze
from wardlake.sources.datasets import load_table
from wardlake.sources.snapshots import SnapshotTable
from wardlake.sources.uploads import read_uploads, parse_archived_records
from wardlake.streaming.ingest import ingest_landing

NOW = datetime(2024, 3, 4, 5, 6, 7, 8, UTC)
LINES_SCHEMA = "dataset_name string, line_no bigint, raw_line string"


@pytest.fixture
def ingest(spark, tmp_path):
    def run_ingest(**options):
        state_df = ingest_uploads(
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "bronze"),
            **{"now": NOW, **options},
        )
        return {row.dataset_name: row for row in state_df.collect()}

    return run_ingest


def numbers(num_rows: int) -> str:
    return "n\n" + "".join(f"{i}\n" for i in range(num_rows))


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "split"])
def test_random_quoting_matches_python_csv_reader(spark, tmp_path, whole_file_bytes):
    rng = Random(4)
    tokens = ["a", "é", ",", ",", '"', '"', '""', "\n", "\r\n", "\r", "\\", " "]
    contents = {
        f"file{i}": "".join(rng.choices(tokens, k=3000)) + "z" for i in range(3)
    }
    for name, content in contents.items():
        write_file(tmp_path / f"{name}.csv", f'\ufeff"Two\nLines",b\r\n{content}')

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_uploads(
            spark, str(tmp_path), whole_file_bytes=whole_file_bytes
        ).where("record IS NOT NULL")
        actual = records_df.selectExpr(
            "dataset_name", "csv_row_number", "column_names", split_cells("record")
        ).collect()

    assert sorted(actual) == [
        (name, row_number, ["two_lines", "b"], cells)
        for name, content in contents.items()
        for row_number, cells in enumerate(
            filter(None, csv.reader(io.StringIO(content, newline="")))
        )
    ]


def test_reads_single_gzip_file(spark, tmp_path):
    (tmp_path / "ward [1].csv.gz").write_bytes(gzip.compress(numbers(3).encode()))
    records_df = read_uploads(spark, str(tmp_path / "ward [1].csv.gz")).dropna(
        subset="record"
    )
    assert sorted(records_df.select("csv_row_number", "record").collect()) == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
    ]


def test_reading_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_uploads(spark, str(tmp_path / "nothing.csv"))


def test_normalizes_column_names(spark):
    raw_names = [
        "SpO2 (%)",
        "__Temp--C__",
        "12h Risk",
        "%%%",
        "a",
        "A",
        "a_2",
        "a",
        "Créatinine",
        "\u212a",
    ]
    expected = [
        "spo2",
        "temp_c",
        "col_12h_risk",
        "column",
        "a",
        "a_2",
        "a_2_2",
        "a_3",
        "cr_atinine",
        "k",
    ]
    assert (
        normalize_column_names(
            spark.range(1).select(*["id"] * len(raw_names)).toDF(*raw_names)
        ).columns
        == expected
    )


def test_events_have_typed_values_and_are_partitioned_by_ingestion_hour(
    ingest, tmp_path
):
    write_file(
        tmp_path / "landing/ward.csv",
        'Batch ID,a,b,c,d,e,f\nN/A, 007 ,-00.50,TRUE,"x ""y""\n\\",.5\n',
    )
    ingest()
    [file] = list_data_files(tmp_path / "bronze")
    assert "/year=2024/month=03/day=04/hour=05/" in file
    [event] = read_stored_events(tmp_path / "bronze")
    assert [event[name] for name in "abcdef"] == [
        7,
        -0.5,
        True,
        'x "y"\n\\',
        ".5",
        None,
    ]
    assert (event["batch_id"], event["source_dataset"]) == (None, "ward")
    assert event["ingestion_time"] == "2024-03-04T05:06:07.000008Z"


def test_missing_and_header_only_sources_write_nothing(ingest, tmp_path):
    assert ingest() == {}
    write_file(tmp_path / "landing/ward.csv", numbers(0))
    assert ingest()["ward"].last_status == "empty_or_completed"
    assert not list((tmp_path / "bronze").glob("write=*"))


def test_rate_limited_runs_write_same_rows_as_single_run(ingest, tmp_path):
    write_file(tmp_path / "landing/ward.csv", numbers(5))
    assert [
        ingest(batch_size=2, max_batches=2)["ward"].sent_rows for _ in range(3)
    ] == [4, 1, 0]
    actual = [
        (event["n"], event["batch_id"])
        for event in read_stored_events(tmp_path / "bronze")
    ]
    assert actual == [(0, 1), (1, 1), (2, 2), (3, 2), (4, 3)]


def test_failure_before_state_commit_does_not_duplicate_rows(ingest, tmp_path):
    write_file(tmp_path / "landing/ward.csv", numbers(2))
    ingest()
    write_file(tmp_path / "landing/ward.csv", numbers(4))
    with stopped_at(SnapshotTable, "commit"):
        ingest()
    write_file(tmp_path / "landing/ward.csv", numbers(5))
    assert ingest(now=NOW + timedelta(hours=3))["ward"].total_sent == 5
    assert [event["n"] for event in read_stored_events(tmp_path / "bronze")] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_fully_ingested_file_is_skipped_until_modified(ingest, tmp_path):
    ingested_path = tmp_path / "landing/ward.csv"
    write_file(ingested_path, "n\n100\n")
    ingest()
    # Add a row but preserve the size and mtime, so the change is only detectable by reading the file.
    mtime_ns = ingested_path.stat().st_mtime_ns
    write_file(ingested_path, numbers(2))
    os.utime(ingested_path, ns=(mtime_ns, mtime_ns))
    write_file(tmp_path / "landing/new.csv", numbers(1))
    assert {name: row.last_status for name, row in ingest().items()} == {
        "ward": "empty_or_completed",
        "new": "sent",
    }
    write_file(ingested_path, numbers(3))
    assert ingest()["ward"].sent_rows == 2


def test_upload_file_names_are_not_url_decoded(ingest, tmp_path):
    for name in ("a b", "a%20b"):
        write_file(tmp_path / f"landing/{name}.csv", "n\r1\r2\r")
    assert {name: row.sent_rows for name, row in ingest().items()} == {
        "a b": 2,
        "a%20b": 2,
    }


def test_unclosed_quote_in_archived_line_does_not_consume_later_lines(spark, tmp_path):
    lines = [
        ("ward", 10 * n, line)
        for n, line in enumerate(["n,note", "1", "2", "", '3,"cut off', "4", "5"])
    ]
    records_df = parse_archived_records(
        create_local_dataframe(spark, lines, LINES_SCHEMA)
    )
    assert (
        ingest_records(records_df, f"{tmp_path}/bronze", f"{tmp_path}/state")
        .first()
        .sent_rows
        == 5
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "split"])
def test_upload_report_is_consistent_across_line_endings(
    spark, tmp_path, whole_file_bytes
):
    records = ['"a\nb",c', "1,2", "", "1", '"x\r\n\ry",2,3', "", ""]
    line_endings = {"CR": "\r", "CRLF": "\r\n", "LF": "\n"}
    for name, line_ending in line_endings.items():
        write_file(
            tmp_path / f"{name}.csv",
            "\ufeff" * (name != "LF") + line_ending.join(records) + line_ending,
        )
    write_file(tmp_path / "headless.csv", "\r\r1")
    report = build_upload_report(
        read_uploads(spark, str(tmp_path), whole_file_bytes)
    ).collect()
    assert sorted(report) == [
        *((name, name, name != "LF", 2, 3, 3, 1, 1, 1) for name in line_endings),
        ("headless", "CR", False, 0, 1, 1, 0, 1, 0),
    ]


def test_large_file_is_restored_in_parts_and_read_as_one_dataset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_files, "LINES_PER_CHUNK", 2)
    monkeypatch.setattr(line_files, "CHUNKS_PER_PART", 2)
    sizes = {"_large: 50%": 45, "small.parts/1": 2}
    lines = [
        (name, n, line)
        for name, size in sizes.items()
        for n, line in enumerate(numbers(size).split(), 8)
    ]
    line_files.restore_uploads(
        create_local_dataframe(spark, lines, LINES_SCHEMA), f"{tmp_path}/landing"
    )
    assert len(list_data_files(tmp_path / "landing")) == 12 + 1

    paths = (
        f"{tmp_path}/{name}" for name in ("landing", "bronze", "ledger", "checkpoint")
    )
    ingest_landing(spark, *paths, files_per_run=7).awaitTermination()
    actual = [
        (event["source_dataset"], event["n"])
        for event in read_stored_events(tmp_path / "bronze")
    ]
    assert actual == [(name, i) for name, size in sizes.items() for i in range(size)]


def test_replaying_run_log_is_idempotent(spark, odd_dir, tmp_path):
    runs_df = load_table(spark, odd_dir, "ingest_runs")
    first, second = (
        sorted(record_ingest_runs(runs_df, str(tmp_path)).collect()) for _ in range(2)
    )
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    assert all(row.runs_applied == 0 for row in second)


def test_retried_write_overwrites_only_its_own_events(spark, tmp_path):
    retry_time = START + timedelta(hours=2, microseconds=1)
    write_bronze(
        create_observations_df(spark, [make_observation(0)]), str(tmp_path), "first"
    )
    write_bronze(
        create_observations_df(spark, [make_observation(1)]), str(tmp_path), "second"
    )
    write_bronze(
        create_observations_df(spark, [make_observation(1, ingestion_time=retry_time)]),
        str(tmp_path),
        "second",
    )
    first, second = read_stored_events(tmp_path)
    assert first["lactate"] is None
    assert second["ingestion_time"] == "2024-01-06T02:00:00.000001Z"


def test_table_ingestion_uses_same_rules_as_uploads(spark, tmp_path):
    extract_df = create_local_dataframe(
        spark,
        [("10", " 80.5", "n/a"), ("9", "70", "True")],
        "`Patient ID` string, HR string, Ok string",
    )
    assert (
        ingest_table(
            extract_df, "extract", ["patient_id"], str(tmp_path), batch_size=1, now=NOW
        )
        == 2
    )
    actual = [
        (event["batch_id"], event["patient_id"], event["hr"], event["ok"])
        for event in read_stored_events(tmp_path)
    ]
    assert actual == [(1, 9, 70.0, True), (2, 10, 80.5, None)]
