"""Tests for batch job output, including failure recovery and idempotency. All events are synthetic."""

import json
import shutil
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows, query_duckdb
from tests.helpers import (
    read_csv_rows,
    list_data_files,
    create_observations_df,
    stopped_at,
    write_events,
    write_file,
)
from tests.odd_tables import START, make_observation
from wardlake.files import HadoopFileSystem
from wardlake.plans import lake, maintenance
from wardlake.plans.compaction import compact_bronze
from wardlake.queries.expected import expected_sql
from wardlake.queries.inputs import RUN_TIME, scratch_database
from wardlake.queries.lake import compact_bronze_files
from wardlake.session import default_settings
from wardlake.sources import catalog, partitioned
from wardlake.sources.bronze import BronzeZone, read_bronze_lines
from wardlake.sources.exports import publish_csv, read_text_csv
from wardlake.sources.partitioned import daily_table, silver_table
from wardlake.streaming.silver import clean_bronze

HOUR = "year=2024/month=01/day=01/hour=00"
DAY = timedelta(days=1)


def make_event(number: int, **fields: object) -> dict:
    defaults = {
        "department": "ICU",
        "admission_type": "ED",
        "event_time": "2024-01-01T00:00:00Z",
        "nurse_alert": 0,
    }
    return {"sim_patient_id": f"P-{number}"} | defaults | fields


@pytest.fixture
def database(spark):
    with scratch_database(spark) as name:
        yield name


@pytest.fixture
def zones(tmp_path):
    return lake.LakePaths(str(tmp_path))


def test_silver_preserves_unknown_fields_and_removes_stale_partitions(
    spark, tmp_path, zones
):
    write_events(tmp_path / "bronze/a.json", [make_event(0, department="Closed")])
    lake.build_silver(spark, zones.bronze, zones.silver)
    extras = {
        "battery": 9.5,
        "isolation": True,
        "Department": "x",
        "a.b `c`": [1],
        "event_date": 3,
        "id": 10**20,
    }
    write_events(
        tmp_path / "bronze/a.json",
        [make_event(0, department="007", **extras), {"sim_patient_id": None}],
    )

    assert lake.build_silver(spark, zones.bronze, zones.silver) == {
        "bronze": 2,
        "silver": 1,
    }
    [file] = list_data_files(tmp_path / "silver")
    assert file.startswith("event_date=2024-01-01/department=007/")
    silver_row = silver_table(spark, zones.silver).read().first().asDict()
    expected_extras = {
        "battery": 9.5,
        "isolation": True,
        "Department_2": "x",
        "a.b `c`": "[1]",
        "event_date_2": 3,
    }
    assert (
        silver_row.items()
        >= (expected_extras | {"department": "007", "id": str(10**20)}).items()
    )


def test_silver_tolerates_bad_input_and_accounts_for_every_line(
    spark, tmp_path, zones, database
):
    departments = ["x" * 300, "a\x00b", "/" * 72, catalog.NULL_PARTITION, "ICU"]
    valid_lines = [
        json.dumps(make_event(n, department=name, _absent_columns=n))
        for n, name in enumerate(departments)
    ]
    # Deliberately add malformed input: the tail of a JSON array and a blank line.
    write_file(
        tmp_path / "bronze/a.json",
        "\ufeff"
        + "\n".join([*valid_lines, f"{valid_lines[0]},{valid_lines[1]}]", " "]),
    )

    assert lake.rebuild_tables(spark, zones.root, database) == {
        "bronze": 6,
        "silver": 5,
        "gold": 5,
    }
    silver_df = catalog.read_table(spark, database, lake.SILVER_TABLE).select(
        "_absent_columns_2", "department"
    )
    assert sorted(silver_df.collect()) == list(enumerate(departments))
    rejected_df = maintenance.quarantine_lines(
        read_bronze_lines(spark, zones.bronze), f"{tmp_path}/quarantine"
    )
    assert [row.reason for row in rejected_df.collect()] == ["malformed"]

    clean_bronze(
        spark, zones.bronze, f"{tmp_path}/streamed", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    streamed_df = (
        silver_table(spark, f"{tmp_path}/streamed").read().orderBy("sim_patient_id")
    )
    assert [row.department for row in streamed_df.collect()] == departments


def test_all_fields_of_wide_events_become_columns(spark, tmp_path, zones, database):
    fields = {f"channel_{number}": number for number in range(600)} | {
        "year": 1999,
        "folder": "x",
    }
    write_events(
        tmp_path / f"bronze/{HOUR}/a.json",
        [make_event(0, source_dataset="a", **fields), {"unidentified": 1}],
    )
    lake.rebuild_tables(spark, zones.root, database)
    for name in (lake.BRONZE_TABLE, lake.SILVER_TABLE):
        stored_row = (
            catalog.read_table(spark, database, name)
            .where("sim_patient_id = 'P-0'")
            .first()
        )
        assert stored_row.asDict().items() >= fields.items()
    report = {
        row.field_name: row[1:]
        for row in lake.extra_field_report(spark, database).collect()
    }
    day = date(2024, 1, 1)
    assert report == dict.fromkeys(fields, (1, 1, day, day)) | {
        "unidentified": (0, 0, None, None)
    }


def test_missing_columns_fall_back_to_defaults(spark, tmp_path, zones, database):
    write_events(tmp_path / "bronze/a.json", [{"heart_rate": 130}])
    [row] = lake.refresh(spark, zones.root, database, RUN_TIME).dashboard.collect()
    assert row[:8] == ("Unknown", "Unknown", "UNKNOWN", 1, None, 0, 0, 0)
    gold_df = daily_table(spark, zones.gold).read()
    assert gold_df.first().event_date == date(2024, 2, 2)
    assert [
        name for name in gold_df.columns if name.startswith(("avg_", "estimated_"))
    ] == ["avg_heart_rate"]


def test_refresh_publishes_single_sorted_dashboard_and_is_idempotent(
    spark, tmp_path, zones, database
):
    no_alert_events = [
        make_event(number, event_time="2024-01-02T00:00:00Z") for number in range(3)
    ]
    department_events = [
        make_event(9, department=name) for name in (None, "icu", 'A, "B" ')
    ]
    write_events(
        tmp_path / f"bronze/{HOUR}/a.json",
        [make_event(3, nurse_alert=1), *no_alert_events, *department_events],
    )

    assert lake.refresh(spark, zones.root, database).row_counts == {
        "bronze": 7,
        "silver": 7,
        "gold": 5,
    }
    published = read_csv_rows(tmp_path / "exports/dashboard.csv")
    assert [row["department"] for row in published] == ['A, "B" ', "ICU", "icu", ""]
    assert published[1]["nurse_alert_rate"] == "0.5"

    lake.refresh(spark, zones.root, database)
    assert read_csv_rows(tmp_path / "exports/dashboard.csv") == published
    assert list_data_files(tmp_path / "exports") == {"dashboard.csv"}


def test_failed_export_preserves_previous_file(spark, tmp_path):
    path = tmp_path / "report.csv"
    publish_csv(
        spark.range(300_000).selectExpr("sha1(string(id)) AS id"), str(path), ["id"]
    )
    with pytest.raises(Exception, match="broken"):
        publish_csv(
            spark.range(3).selectExpr("id", "string(raise_error('broken')) AS x"),
            str(path),
            ["id"],
        )
    published_ids = [row["id"] for row in read_csv_rows(path)]
    assert len(published_ids) == 300_000 and published_ids == sorted(published_ids)
    assert not list(tmp_path.glob("_publishing*"))


def test_export_uses_native_file_system_concat(spark, tmp_path):
    concat_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with default_settings(spark, concat_fs_conf):
        publish_csv(
            spark.range(3, numPartitions=4), str(tmp_path / "report.csv"), ["id"]
        )
    assert (tmp_path / "report.csv").read_text() == "id\n0\n1\n2\n"


def test_catalog_syncs_with_storage_and_only_logs_deletions(
    spark, tmp_path, zones, database, caplog
):
    write_events(
        tmp_path / f"bronze/{HOUR}/a.json",
        [make_event(0, department="Closed", old=1, battery=1)],
    )
    lake.rebuild_tables(spark, zones.root, database)
    write_events(tmp_path / f"bronze/{HOUR}/a.json", [make_event(0, battery=1)])
    write_events(tmp_path / f"bronze/write=1/{HOUR}/b.json", [make_event(1, new="x")])
    lake.rebuild_tables(spark, zones.root, database)

    for name in (lake.BRONZE_TABLE, lake.SILVER_TABLE):
        df = catalog.read_table(spark, database, name)
        assert sorted(df.select("sim_patient_id", "old", "new").collect()) == [
            ("P-0", None, None),
            ("P-1", None, "x"),
        ]
    assert "kept: old" in caplog.text and "'Closed'" in caplog.text
    assert ("bronze", HOUR, None, None, 2) in lake.lake_inventory(
        spark, zones.root, database
    ).collect()

    write_events(tmp_path / f"bronze/{HOUR}/c.json", [make_event(2, battery=0.5)])
    lake.register_lake(spark, zones.root, database)
    assert catalog.read_table(spark, database, lake.BRONZE_TABLE).selectExpr(
        "sum(battery)"
    ).first() == (1 + 0.5,)


def test_in_place_type_change_keeps_deleted_partition_registered(
    spark, tmp_path, zones, database, caplog
):
    def ingest_day(day, *events):
        write_events(tmp_path / f"bronze/day={day}/hour=00/a.json", list(events))
        return sorted(
            lake.update_bronze_table(spark, zones.root, database, f"day={day}")
        )

    assert ingest_day(1, {}) == []
    assert ingest_day(2, {"battery": 1, "bed": None}) == [
        ("battery", None, "long"),
        ("bed", None, "string"),
    ]
    shutil.rmtree(tmp_path / "bronze/day=1")
    evolved_event = {"battery": 0.5, "bed": True, "Bed": 1}
    assert ingest_day(3, evolved_event) == [
        ("Bed", None, "long"),
        ("battery", "long", "double"),
        ("bed", "string", "boolean"),
    ]
    assert (
        ingest_day(3, evolved_event) == ingest_day(4, {"battery": 2, "bed": None}) == []
    )

    table = catalog.table_name(database, lake.BRONZE_TABLE)
    assert (
        catalog.bronze_folders(spark, table).count() == 4
        and "'write_day': '1'" in caplog.text
    )
    assert spark.table(table).selectExpr("sum(battery)").first() == (3.5,)


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path):
    write_file(
        tmp_path / "features.csv",
        "n,note\n" + "".join(f'{n},"a\nb"\n' for n in range(500)) + "500,",
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_text_csv(spark, f"{tmp_path}/features.csv", whole_file_bytes=1000)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert dict(df.collect()) == {str(n): "a\nb" for n in range(500)} | {"500": None}


def test_load_uploads_handles_empty_input_and_is_idempotent(
    spark, tmp_path, zones, database
):
    def load():
        return lake.load_uploads(
            spark, str(tmp_path / "landing"), zones.root, database
        ).dashboard.collect()

    assert load() == []
    write_file(tmp_path / "landing/ward.csv", "heart_rate\n130\n70\n")
    first_result = load()
    assert [row[:5] for row in first_result] == [
        ("Unknown", "Unknown", "UNKNOWN", 2, None)
    ]
    assert load() == first_result


def test_large_and_small_bronze_files_yield_same_lines(spark, tmp_path):
    write_file(tmp_path / "a b/c.json", "\ufeffone\r\n\n é\nlast")
    for whole_file_bytes in (0, 1000):
        rows = read_bronze_lines(spark, str(tmp_path), whole_file_bytes).collect()
        assert rows == [
            ("a b/c.json", line) for line in ("\ufeffone\r", "", " é", "last")
        ]


def test_compaction_reports_every_hour(spark, odd_dir):
    report_df = compact_bronze_files(spark, odd_dir)
    assert_same_rows(
        report_df.drop("files_after"),
        query_duckdb(odd_dir, expected_sql("bronze_hour_sizes")),
    )
    assert all(row.files_after == min(row.line_count, 1) for row in report_df.collect())


def test_compaction_is_lossless_recovers_from_failure_and_detects_changes(
    spark, tmp_path, zones
):
    def count_files_and_lines():
        rows = read_bronze_lines(spark, zones.bronze).collect()
        return len({row.file_path for row in rows}), Counter(
            row.raw_line for row in rows if row.raw_line != " "
        )

    def compact():
        return [
            report[:4]
            for report in compact_bronze(spark, zones.bronze, target_bytes=1000)
            .sort(1)
            .collect()
        ]

    lines = [f'\ufeff{{"n": {number % 150:3}, "é"\r' for number in range(200)]
    for number in range(20):
        write_file(
            tmp_path / f"bronze/write={number}/{HOUR}/a.json",
            "\n".join(lines[number::20]) + "\n \n",
        )
    write_file(tmp_path / "bronze/write=0/year=2025/a.json", "retried\n")

    with stopped_at(BronzeZone, "write_manifest"):
        compact()
    assert count_files_and_lines() == (21, Counter([*lines, "retried"]))
    assert compact() == [(HOUR, 20, 4, 20), ("year=2025", 1, 1, 0)]
    assert count_files_and_lines() == (5, Counter([*lines, "retried"]))
    assert compact() == []

    write_file(tmp_path / "bronze/write=0/year=2025/a.json", "replaced\n")
    write_events(
        tmp_path / "bronze/year=2025/later.json", [{"sim_patient_id": "later"}]
    )
    updated_line_counts = Counter([*lines, "replaced", '{"sim_patient_id": "later"}'])
    assert count_files_and_lines() == (6, updated_line_counts)
    assert compact() == [("year=2025", 2, 1, 0)]
    assert count_files_and_lines() == (5, updated_line_counts)
    assert lake.build_silver(spark, zones.bronze, zones.silver) == {
        "bronze": 202,
        "silver": 1,
    }


def test_deduplication_is_idempotent(spark, tmp_path):
    rows = [
        make_observation(0, department=""),
        make_observation(0, ingestion_time=START + DAY),
        make_observation(0, cycle=1),
    ]
    first_pass_df = maintenance.store_first_deliveries(
        create_observations_df(spark, rows), str(tmp_path / "once")
    )
    second_pass_df = maintenance.store_first_deliveries(
        first_pass_df, str(tmp_path / "twice")
    )
    assert sorted(first_pass_df.select("department", "copies").collect()) == [
        ("", 2),
        ("ICU", 1),
    ]
    with pytest.raises(ValueError, match="being read"):
        maintenance.store_first_deliveries(first_pass_df, str(tmp_path / "once"))
    assert_same_rows(second_pass_df.drop("copies"), first_pass_df.drop("copies"))


def test_merge_moves_rows_skips_unchanged_partitions_and_recovers_from_failure(
    spark, tmp_path, zones
):
    existing_rows = [
        make_observation(0, department="Old"),
        make_observation(1),
        make_observation(2, department="Spared"),
    ]
    maintenance.store_latest_versions(
        create_observations_df(spark, existing_rows), zones.silver
    )
    unchanged_files = {
        file for file in list_data_files(tmp_path / "silver") if "Spared" in file
    }
    updates_df = create_observations_df(
        spark, [make_observation(0, ingestion_time=START + DAY), existing_rows[2]]
    )

    # Simulate the worst-case failure: a partition is deleted before its replacement is written.
    with stopped_at(partitioned, "write_partitioned"):
        maintenance.merge_delivery(updates_df, zones.silver)
    shutil.rmtree(tmp_path / "silver/event_date=2024-01-06/department=ICU")
    maintenance.merge_delivery(updates_df, zones.silver)

    merged_df = spark.read.parquet(zones.silver).select("csv_row_number", "department")
    assert sorted(merged_df.collect()) == [(0, "ICU"), (1, "ICU"), (2, "Spared")]
    files = list_data_files(tmp_path / "silver")
    assert unchanged_files < files
    assert maintenance.merge_delivery(updates_df, zones.silver).isEmpty()
    assert list_data_files(tmp_path / "silver") == files


def test_incremental_load_updates_only_affected_dates_and_is_idempotent(
    spark, tmp_path, zones
):
    existing_rows = [
        make_observation(0),
        make_observation(1, event_timestamp=START + DAY),
        make_observation(2, event_timestamp=None),
    ]
    maintenance.store_observations(
        create_observations_df(spark, existing_rows), zones.silver
    )
    lake.build_gold(spark, zones.silver, zones.gold)
    unchanged_files = list_data_files(tmp_path / "gold/event_date=2024-01-07")
    batch_df = create_observations_df(
        spark, [make_observation(3), make_observation(4, event_timestamp=None)]
    )

    with stopped_at(HadoopFileSystem, "move_all"):
        maintenance.absorb_delivery(batch_df, zones.silver, zones.gold)
    for _ in range(2):
        maintenance.absorb_delivery(batch_df, zones.silver, zones.gold)

    totals = dict(
        spark.read.parquet(zones.gold).select("event_date", "total_records").collect()
    )
    assert totals == {date(2024, 1, 6): 2, date(2024, 1, 7): 1, None: 2}
    assert list_data_files(tmp_path / "gold/event_date=2024-01-07") == unchanged_files


def test_table_accepts_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = daily_table(spark, str(tmp_path))
    df = spark.range(1).selectExpr("DATE'2024-01-01' AS event_date", "id")
    table.append_once(df, "first")
    table.upsert(df.selectExpr("event_date", "id + 1 AS id", "'x' AS note"), ["id"])
    assert sorted(table.read().select("id", "note").collect()) == [(0, None), (1, "x")]
    with pytest.raises(TypeError, match="id"):
        table.append_once(df.selectExpr("event_date", "'0' AS id"), "second")
