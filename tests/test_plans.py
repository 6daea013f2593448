"""Tests for physical plan and workspace properties that affect job scalability."""

import re
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from tests.helpers import create_observations_df
from tests.odd_tables import START, make_observation
from wardlake.operators.events import parse_known_events
from wardlake.operators.features import build_hourly_features
from wardlake.operators.gold import to_gold
from wardlake.operators.silver import add_missing_derived_columns, to_silver
from wardlake.operators.uploads import serialize_events, assign_initial_batches
from wardlake.queries import reports
from wardlake.queries.inputs import create_landing_folder
from wardlake.sources.datasets import load_table
from wardlake.sources.partitioned import silver_table
from wardlake.sources.uploads import read_uploads
from wardlake.workspace import materialize, scratch_scope, get_shared_folder


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


def test_silver_parses_each_line_once_without_python_udf_or_shuffle(
    spark, tiny_dir, plan
):
    plan_text = plan(
        to_silver(parse_known_events(load_table(spark, tiny_dir, "bronze_lines")))
    )
    assert plan_text.count("from_json(") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_small_uploads_are_serialized_without_shuffle(spark, tiny_dir, plan):
    uploads_df = read_uploads(spark, create_landing_folder(spark, tiny_dir))
    assert "Exchange" not in plan(
        serialize_events(assign_initial_batches(uploads_df, 25))
    )


def test_gold_uses_one_scan_and_one_shuffle(spark, tiny_dir, plan):
    plan_text = plan(to_gold(load_table(spark, tiny_dir, "observations")))
    assert (count_nodes(plan_text, "Scan"), count_nodes(plan_text, "Exchange")) == (
        1,
        1,
    )


def test_features_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan):
    plan_text = plan(build_hourly_features(load_table(spark, tiny_dir, "observations")))
    assert "PushedFilters: [IsNotNull(hour_from_admission)]" in plan_text
    assert "lactate" not in plan_text and "sim_patient_id" not in plan_text


def test_top_risk_patients_applies_group_limit_before_and_after_shuffle(
    spark, tiny_dir, plan
):
    assert (
        count_nodes(
            plan(reports.top_risk_patients(spark, tiny_dir)), "WindowGroupLimit"
        )
        == 2
    )


def test_read_prunes_unselected_partitions(spark, tmp_path):
    df = add_missing_derived_columns(
        create_observations_df(
            spark,
            [
                make_observation(0),
                make_observation(1, event_timestamp=START + timedelta(1)),
            ],
        )
    )
    table = silver_table(spark, str(tmp_path))
    table.overwrite(df)
    for file in tmp_path.glob("event_date=2024-01-07/*/part-*"):
        file.write_text("corrupted for the test")
    assert table.read(table.partitions_of(df.where("csv_row_number = 0"))).count() == 1


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///checkpoints/"
    assert get_shared_folder(mock_spark) == "hdfs:///checkpoints"
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
