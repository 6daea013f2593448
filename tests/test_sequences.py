"""Tests comparing operators that split skewed keys against brute-force reference results."""

from random import Random

import numpy as np
import pytest

from tests.odd_tables import START, make_observation, make_observation_table
from wardlake.functions.sql import aggregate
from wardlake.operators.components import connected_components
from wardlake.operators.lineage import number_rows
from wardlake.operators.patients import compute_vital_trends
from wardlake.operators.quantiles import quantile, rank_distinct_values
from wardlake.operators.sequences import ScanFrame, Scan, Sequences
from wardlake.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("small_blocks")

REFERENCE_AGGREGATES = {
    "sum": sum,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
    "nearest": lambda values: values[-1] if values else None,
}


def values_in_frame(values: list, index: int, frame: ScanFrame) -> list:
    """Return the values in the window frame at ``index``, with the nearest last for directional frames."""
    return {
        ScanFrame.THROUGH: values[: index + 1],
        ScanFrame.BEFORE: values[:index],
        ScanFrame.ONWARD: values[index:][::-1],
        ScanFrame.AFTER: values[index + 1 :][::-1],
        ScanFrame.WHOLE: values,
    }[frame]


def test_all_scans_match_brute_force(spark):
    rng = Random(3)
    lengths = {"hot": 600, None: 300, "cold": 3, "single": 1}
    values = {
        key: [rng.randrange(-9, 9) if rng.random() < 0.1 else None for _ in range(n)]
        for key, n in lengths.items()
    }
    rows = [
        (key, index, value)
        for key, sequence in values.items()
        for index, value in enumerate(sequence)
    ]
    rng.shuffle(rows)
    scans = {
        f"{agg}_{frame.name}": Scan(agg, "value", frame)
        for agg in REFERENCE_AGGREGATES
        for frame in ScanFrame
    }
    del scans["nearest_WHOLE"]

    sequences = Sequences.of(
        create_local_dataframe(spark, rows, "key string, place int, value bigint"),
        ["key"],
        ["place"],
    )
    result_rows = sequences.scan(**scans).rows.collect()

    assert sequences.is_cut and len(result_rows) == len(rows)
    for row in result_rows:
        for name, scan in scans.items():
            frame_values = [
                value
                for value in values_in_frame(values[row.key], row.place, scan.reach)
                if value is not None
            ]
            assert row[name] == REFERENCE_AGGREGATES[scan.fold](frame_values), (
                name,
                row,
            )


def test_only_skewed_key_is_split_into_blocks(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id div 30) AS key", "0 AS tied", "sha1(string(id)) AS id"
    )
    blocks = (
        Sequences.of(df, ["key"], ["tied", "id"])
        .blocks.groupBy("key", "_block")
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) < 2000
    assert {block.key for block in blocks if block["_block"] is not None} == {-1}


def test_identical_rows_get_consecutive_numbers(spark):
    numbered_df = number_rows(
        spark.range(3000).selectExpr("greatest(id, 999) AS value"), ["value"]
    )
    assert sorted(numbered_df.collect()) == [
        (max(index, 999), index) for index in range(3000)
    ]


def test_quantiles_match_numpy(spark):
    rng = Random(5)
    groups = {
        0: [1.0, 2.0, 3.0, 10.0],
        1: [4.0],
        2: [rng.choice([0.5, rng.random()]) for _ in range(900)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = (0, 0.5, 0.95, 1)
    ranked_df = rank_distinct_values(
        create_local_dataframe(spark, rows, "key int, value double"), ["key"]
    )
    result_df = aggregate(
        ranked_df,
        ["key"],
        **{f"q{index}": quantile(p) for index, p in enumerate(probabilities)},
    )
    for key, *quantiles in result_df.collect():
        assert quantiles == pytest.approx(np.quantile(groups[key], probabilities))


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = Random(2).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, node) for node in range(1000, 1200)),
        (-1, -2),
        (-2, -1),
    ]
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    members = dict(
        aggregate(
            labels_df, ["component"], nodes="sort_array(collect_list(node))"
        ).collect()
    )
    assert members == {-2: [-2, -1], 0: list(range(400)), 1000: list(range(1000, 1200))}


def test_readings_with_same_patient_and_timestamp_are_split_across_blocks(
    spark, monkeypatch
):
    max_block_sizes = []
    original_scan = Sequences.scan

    def scan_spy(sequences, **scans):
        block_sizes_df = sequences.blocks.groupBy(*sequences.keys, "_block").count()
        max_block_sizes.append(block_sizes_df.selectExpr("max(count)").first()[0])
        return original_scan(sequences, **scans)

    monkeypatch.setattr(Sequences, "scan", scan_spy)
    rows = [
        make_observation(i, patient_id=1, event_timestamp=START, heart_rate=i)
        for i in range(600)
    ]
    trends_df = compute_vital_trends(
        spark.createDataFrame(make_observation_table(rows))
    )
    assert trends_df.groupBy("readings_6h", "mean_heart_rate_6h").count().collect() == [
        (600, 299.5, 600)
    ]
    assert max(max_block_sizes) < 100
