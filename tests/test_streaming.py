"""Test that streaming jobs match batch results across input splits, restarts and replayed batches."""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.compare import assert_same_rows, query_duckdb
from tests.helpers import list_data_files, read_stored_events, write_events, write_file
from wardlake.models import volume
from wardlake.queries import streams
from wardlake.queries.expected import expected_sql
from wardlake.schema import DELIVERY_KEYS, OBSERVATION_COLUMNS
from wardlake.sources.datasets import load_table, stream_parquet
from wardlake.sources.partitioned import daily_table, silver_table
from wardlake.streaming import aggregates, alarms, ingest, models, silver

SMALL_FOREST = volume.ForestSettings(trees=5, depth=3)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink wrote the last batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, tmp_path):
    """Stream a table in micro-batches, restarting the job for each one and forcing a replay of the second."""

    def run(
        table: pa.Table,
        job: Callable[..., StreamingQuery],
        splits: tuple[float, ...] = (0.6, 0.97),
    ) -> None:
        input_dir = tmp_path / "arrived"
        checkpoint = tmp_path / "checkpoint"
        input_dir.mkdir()
        bounds = [int(fraction * table.num_rows) for fraction in (0, *splits, 1)]
        for batch_id, (start, end) in enumerate(pairwise(bounds)):
            if batch_id == 2:
                delete_last_commit(checkpoint)
            pq.write_table(table[start:end], input_dir / f"{batch_id}.parquet")
            job(
                stream_parquet(spark, str(input_dir)), checkpoint=str(checkpoint)
            ).awaitTermination()

    return run


@pytest.fixture
def delivered(odd_dir):
    return pq.read_table(os.path.join(odd_dir, "observations.parquet"))


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (aggregates.maintain_gold, "stream_gold_upsert"),
        (aggregates.maintain_department_windows, "stream_department_windows"),
        (aggregates.maintain_patient_status, "stream_patient_status"),
        (alarms.maintain_alarm_bursts, "stream_alarm_bursts"),
    ],
)
def test_streaming_tables_match_batch(
    spark, replay, delivered, odd_dir, tmp_path, job, query
):
    table_path = str(tmp_path / "table")
    replay(delivered, lambda stream, checkpoint: job(stream, table_path, checkpoint))
    expected = query_duckdb(odd_dir, expected_sql(query))
    assert_same_rows(
        spark.read.parquet(table_path).select(expected.column_names), expected
    )


def test_alert_followups_match_batch(spark, replay, delivered, odd_dir, tmp_path):
    path = str(tmp_path / "table")
    replay(
        delivered,
        lambda stream, checkpoint: alarms.maintain_alert_followups(
            stream, path, checkpoint
        ),
    )
    assert_same_rows(
        alarms.read_followups(spark, path),
        query_duckdb(odd_dir, expected_sql("stream_alert_followup")),
    )


def test_routes_late_readings_without_data_loss(
    spark, replay, delivered, odd_dir, tmp_path
):
    silver_path = str(tmp_path / "silver")
    late_path = str(tmp_path / "late")
    sorted_input = delivered.sort_by(
        [("ingestion_time", "ascending"), ("event_timestamp", "descending")]
    )
    replay(
        sorted_input,
        lambda stream, checkpoint: silver.divert_late_readings(
            stream, silver_path, late_path, checkpoint
        ),
        (0.003, 0.02),
    )

    late_df = daily_table(spark, late_path).read()
    expected = query_duckdb(odd_dir, expected_sql("stream_late_readings"))
    assert_same_rows(late_df.select(expected.column_names).distinct(), expected)
    on_time_df = silver_table(spark, silver_path).read()
    assert_same_rows(
        on_time_df.select(*OBSERVATION_COLUMNS).union(
            late_df.select(*OBSERVATION_COLUMNS)
        ),
        delivered,
    )


def test_deduplicates_deliveries(spark, replay, delivered, odd_dir, tmp_path):
    table_path = str(tmp_path / "table")
    replay(
        delivered,
        lambda stream, checkpoint: silver.pass_once(stream, table_path, checkpoint),
    )
    deduped_df = spark.read.parquet(table_path)
    input_df = load_table(spark, odd_dir, "observations")
    assert_same_rows(
        deduped_df.select(*DELIVERY_KEYS), input_df.select(*DELIVERY_KEYS).distinct()
    )
    assert deduped_df.subtract(input_df).isEmpty()
    assert (
        streams.stream_dedupe_deliveries(spark, odd_dir).count() == deduped_df.count()
    )


def test_ingests_uploads_exactly_once_and_updates_ledger(spark, tmp_path):
    def run():
        paths = (
            str(tmp_path / name)
            for name in ("landing", "bronze", "ledger", "checkpoint")
        )
        ingest.ingest_landing(spark, *paths, files_per_run=2).awaitTermination()

    run()
    for name in ("a", "b [1]", "c"):
        write_file(tmp_path / f"landing/{name}.csv", "n\n1\n2\n")
    run()
    delete_last_commit(tmp_path / "checkpoint")
    write_file(tmp_path / "landing/header only.csv", "n\n")
    run()
    run()

    events = [
        (event["source_dataset"], event["n"])
        for event in read_stored_events(tmp_path / "bronze")
    ]
    assert events == [(name, n) for name in ("a", "b [1]", "c") for n in (1, 2)]
    ledger_df = ingest.read_ledger(spark, str(tmp_path / "ledger")).select(
        "run", "files", "sent_count", "total_sent"
    )
    assert sorted(ledger_df.collect()) == [(0, 2, 4, 4), (1, 1, 2, 6), (2, 1, 0, 6)]


def test_loads_bronze_into_silver_exactly_once(spark, tmp_path):
    def run():
        silver.clean_bronze(
            spark,
            *(str(tmp_path / name) for name in ("bronze", "silver", "checkpoint")),
        ).awaitTermination()

    # The second line is intentionally truncated.
    write_file(
        tmp_path / "bronze/hour=00/a.json",
        '{"sim_patient_id": "a"}\n{"sim_patient_id": "cut',
    )
    run()
    delete_last_commit(tmp_path / "checkpoint")
    write_events(
        tmp_path / "bronze/write=1/hour=00/b.json",
        [{"sim_patient_id": "b", "department": "ICU"}],
    )
    run()
    silver_df = (
        silver_table(spark, str(tmp_path / "silver"))
        .read()
        .where("silver_processed_at IS NOT NULL")
    )
    assert sorted(silver_df.select("sim_patient_id", "department").collect()) == [
        ("a", None),
        ("b", "ICU"),
    ]


def test_stream_scoring_with_reloaded_model_matches_batch(
    spark, replay, odd_dir, tmp_path
):
    df = load_table(spark, odd_dir, "feature_rows")
    model_path = f"{tmp_path}/model"
    table_path = f"{tmp_path}/table"
    model = volume.train(df, SMALL_FOREST).model
    model.save(spark, model_path)
    replay(
        df.toArrow(),
        lambda stream, checkpoint: models.score_features(
            stream, model_path, table_path, checkpoint
        ),
    )
    batch_df = model.predict(df).selectExpr(
        "row_id", "bround(prediction, 2) AS forecasted_deterioration_cases"
    )
    assert_same_rows(
        spark.read.parquet(table_path).select(batch_df.columns), batch_df.dropna()
    )


def test_streaming_forecasts_beat_mean_baseline_and_stay_in_target_range(
    spark, small_dir
):
    scored = (
        streams.stream_score_features(spark, small_dir)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
    )
    labelled = (
        query_duckdb(small_dir, expected_sql("prepare_training_rows"))
        .to_pandas()
        .set_index("row_id")
    )
    actual = scored.actual_deterioration_cases
    forecast = scored.forecasted_deterioration_cases
    assert len(scored) == load_table(spark, small_dir, "feature_rows").count()
    assert actual.dropna().to_dict() == labelled.deterioration_cases.to_dict()
    assert (
        forecast.between(0, actual.max()).all()
        and (forecast == forecast.round(2)).all()
    )
    assert (actual - forecast).abs().mean() <= 0.7 * (
        actual - actual.mean()
    ).abs().mean()


def test_trains_each_model_version_on_cumulative_observations(
    spark, replay, delivered, odd_dir, tmp_path
):
    output = str(tmp_path / "versions")
    sorted_input = delivered.sort_by("ingestion_time")
    replay(
        sorted_input,
        lambda stream, checkpoint: models.retrain_volume_model(
            stream, output, checkpoint, SMALL_FOREST, every=None
        ),
        splits=(0.005, 0.3),
    )
    expected_files = {
        f"version={n}/{name}.csv" for n in (1, 2) for name in ("metrics", "predictions")
    }
    assert {
        file for file in list_data_files(tmp_path / "versions") if file.endswith(".csv")
    } == expected_files

    def collect_rows_used(metrics_df):
        return (
            metrics_df.where("metric = 'Rows used'")
            .orderBy("version")
            .drop("version")
            .toArrow()
            .to_pylist()
        )

    versions = collect_rows_used(models.read_version_metrics(spark, output))
    for version, fraction in zip(versions, (0.3, 1), strict=True):
        ingested = (
            sorted_input[: int(fraction * len(sorted_input))]
            .to_pandas()
            .dropna(subset="hour_from_admission")
        )
        assert (version["cutoff_time"], version["observations"]) == (
            ingested.ingestion_time.max(),
            len(ingested),
        )
    labels = query_duckdb(odd_dir, expected_sql("export_hourly_features"))[
        "deterioration_cases"
    ].drop_null()
    assert versions[0]["value"] < versions[1]["value"] == len(labels)
    assert (
        collect_rows_used(streams.stream_retrain_volume_model(spark, odd_dir))
        == versions[1:]
    )
