"""Tests for the command-line interface."""

import inspect

import pytest

from tests.helpers import read_csv_rows, read_stored_events, write_file
from wardlake import cli
from wardlake.queries.inputs import scratch_database


@pytest.mark.parametrize(
    ("command", "job"), (cli.BATCH_COMMANDS | cli.STREAM_COMMANDS).items()
)
def test_usage_lists_all_required_parameters(command, job, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    usage = capsys.readouterr().out.split("\n\n")[0].lower()
    for name, parameter in inspect.signature(job).parameters.items():
        assert (
            name == "spark" or parameter.default is not parameter.empty or name in usage
        )


def test_load_stream_and_query_end_to_end(spark, tmp_path, tiny_dir):
    # Synthetic CSV upload.
    header = (
        "Department,Heart Rate,Respiratory Rate,SpO2 pct,Temperature (C),Systolic BP"
    )
    write_file(tmp_path / "landing/ward.csv", f"{header}\nICU,130\nICU,70\n")
    with scratch_database(spark) as database:
        cli.main(
            [
                "load",
                f"{tmp_path}/landing",
                f"{tmp_path}/lake",
                database,
                "--batch-size=1",
                "--now=2024-01-01",
            ]
        )
    assert [
        event["batch_id"] for event in read_stored_events(tmp_path / "lake/bronze")
    ] == [1, 2]
    assert (
        read_csv_rows(tmp_path / "lake/exports/dashboard.csv")[0][
            "abnormal_vitals_rate"
        ]
        == "0.5"
    )

    cli.main(
        [
            "stream-gold",
            f"{tiny_dir}/observations.parquet",
            f"{tmp_path}/gold",
            f"{tmp_path}/checkpoint",
        ]
    )
    cli.main(
        ["query", "daily_distinct_exact", tiny_dir, f"--output={tmp_path}/distinct"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/gold").count()
        == spark.read.parquet(f"{tmp_path}/distinct").count()
    )
