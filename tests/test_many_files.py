"""Tests for listing, parsing, shuffle and storage costs with many small files and wide events."""

import gzip
import json
from unittest import mock

from tests.helpers import (
    list_data_files,
    create_observations_df,
    write_events,
    write_file,
)
from tests.odd_tables import make_observation
from wardlake import task_files
from wardlake.functions.json_values import example_from_shape, extract_shape
from wardlake.plans import lake
from wardlake.queries import ingest
from wardlake.queries.inputs import scratch_database
from wardlake.session import create_local_dataframe
from wardlake.sources import partitioned
from wardlake.sources.line_files import restore_files
from wardlake.sources.text_files import TextFiles
from wardlake.streaming.ingest import ingest_landing, read_ledger


def test_catalog_update_lists_only_new_partition(spark, tmp_path, caplog):
    with scratch_database(spark) as database:
        for day in (1, 2):
            write_events(
                tmp_path / f"bronze/day={day}/a.json", [{f"field_{day}": 1}] * day
            )
            with mock.patch.object(
                TextFiles, "below", wraps=TextFiles.below
            ) as list_spy:
                lake.update_bronze_table(spark, str(tmp_path), database, f"day={day}")
            assert [call.args[2:3] for call in list_spy.call_args_list] == [
                ([f"{tmp_path}/bronze/day={day}"],)
            ]
        assert lake.bronze_inventory(
            spark, str(tmp_path), database, ["day=2"]
        ).collect() == [("day=2", 2)]
    assert "no files any more" not in caplog.text


def test_json_shape_preserves_keys_types_and_syntax_errors(spark):
    # The malformed lines are synthetic test data.
    examples = {
        r'{"a": -12, "b": 0.50,"c":"x\", \"d\": 7", "e": null}': '{"a": 1, "b": 1.5,"c":"", "e": null}',
        '{"a": true, "b": 7, "c": {"d": 7}, "e": 7}': '{"a": true, "b": 1, "c": {"d": 7}, "e": 7}',
        '{"a": 7} 7': '{"a": 1} 7',
    }
    for line in (
        '{"a": 007}',
        '{"a": 7.}',
        '{"a": 7e3}',
        r'{"a": "\q"}',
        '{"a": 7',
        f'{{"a": {2**63}}}',
    ):
        examples[line] = line
    lines_df = create_local_dataframe(
        spark, [(line,) for line in examples], "line string"
    )
    assert (
        dict(
            lines_df.selectExpr(
                "line", example_from_shape(extract_shape("line"))
            ).collect()
        )
        == examples
    )


def test_streaming_ingest_does_not_launch_one_task_per_file(spark, tmp_path):
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    for number in range(num_files):
        write_file(tmp_path / f"landing/{number}.csv", f"n\n{number}\n")
    original_conf = spark.conf.getAll
    query = ingest_landing(
        spark,
        *(
            f"{tmp_path}/{name}"
            for name in ("landing", "bronze", "ledger", "checkpoint")
        ),
    )
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < num_files / 2
    )
    assert (
        read_ledger(spark, f"{tmp_path}/ledger").first().total_sent == num_files
        and spark.conf.getAll == original_conf
    )


def test_sparse_fields_are_expanded_after_shuffle(spark, tmp_path):
    lines = [
        f'{{"sim_patient_id": "P-{n}", "extra_{n}": -1, "extra_{n}": {n}, "_extra_keys": 1}}'
        for n in range(40)
    ]
    write_file(tmp_path / "bronze/a.json", "\n".join(lines))
    with mock.patch.object(
        partitioned, "write_partitioned", wraps=partitioned.write_partitioned
    ) as write_spy:
        lake.build_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")
    assert len(write_spy.call_args.args[0].columns) < 20
    silver_rows = (
        partitioned.silver_table(spark, f"{tmp_path}/silver")
        .read()
        .toArrow()
        .to_pylist()
    )
    assert {
        row["sim_patient_id"]: {
            name: value
            for name, value in row.items()
            if "extra" in name and value is not None
        }
        for row in silver_rows
    } == {f"P-{n}": {f"extra_{n}": n, "_extra_keys": 1} for n in range(40)}


def test_backfill_writes_complete_records_with_compression(
    spark, tmp_path, monkeypatch
):
    df = create_observations_df(
        spark, [make_observation(number) for number in range(200)]
    )
    bronze_dir = tmp_path / "bronze"
    df.write.parquet(f"{tmp_path}/observations.parquet")
    monkeypatch.setattr(ingest, "scratch_path", lambda *_: str(bronze_dir))
    assert (
        sum(
            row.event_count
            for row in ingest.write_bronze_hourly(spark, str(tmp_path)).collect()
        )
        == 200
    )
    compressed = b"".join(
        (bronze_dir / file).read_bytes() for file in list_data_files(bronze_dir)
    )
    decompressed = gzip.decompress(compressed)
    assert [list(json.loads(line)) for line in decompressed.splitlines()] == [
        df.columns
    ] * 200
    assert len(compressed) < len(decompressed) / 4


def test_files_are_restored_from_small_batches(spark, tmp_path, monkeypatch):
    def iter_rows_with_batch_limit(batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from zip(*batch.to_pydict().values(), strict=True)

    monkeypatch.setattr(task_files, "_rows", iter_rows_with_batch_limit)
    lines_df = spark.range(2000).selectExpr(
        "'a.json' AS file_path", "id AS line_no", "lpad(id, 5000, ' ') AS raw_line"
    )
    restore_files(lines_df, str(tmp_path))
    assert (tmp_path / "a.json").read_text().splitlines() == [
        f"{number:5000}" for number in range(2000)
    ]
