"""Helpers for building test inputs and inspecting files."""

import csv
import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import make_observation_table


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(owner: object, name: str) -> Iterator[None]:
    """Patch ``owner.name`` to raise `SimulatedCrash` and assert that the block fails with it."""
    with mock.patch.object(owner, name, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def create_observations_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_observation_table(rows))


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_events(path: Path, events: list[dict]) -> None:
    write_file(path, "".join(json.dumps(event) + "\n" for event in events))


def list_data_files(root: Path) -> set[str]:
    """Return the relative paths of files under ``root``, skipping hidden and metadata paths as Spark does."""
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def read_stored_lines(root: Path) -> list[str]:
    return [
        line
        for file in list_data_files(root)
        for line in (root / file).read_bytes().decode().split("\n")[:-1]
    ]


def read_stored_events(root: Path) -> list[dict]:
    events = map(json.loads, read_stored_lines(root))
    return sorted(
        events,
        key=lambda event: (
            event["source_dataset"],
            event["cycle"],
            event["csv_row_number"],
        ),
    )


def read_csv_rows(path: Path) -> list[dict]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))
