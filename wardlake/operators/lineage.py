"""Row numbers, batch ids, surrogate keys and lineage columns for existing DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.functions.keys import KEY_PREFIX, surrogate_key
from wardlake.functions.sql import aggregate, derive, literal
from wardlake.functions.times import format_iso_time
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum
from wardlake.schema import DEFAULT_BATCH_SIZE


def batch_number(row_index: str, batch_size: int) -> str:
    """Return SQL for the 1-based batch number of a 0-based row index. ``batch_size`` is clamped to at least 1."""
    return f"({row_index}) div {max(1, batch_size)} + 1"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str = "row_index"
) -> DataFrame:
    """Add consecutive 0-based row numbers in ``output_column``, ordered by ``order_by``.

    Rows are materialized with a tie-breaker id, so even identical rows are distributed across blocks.
    """
    ordered = Sequences.of(
        derive(df, _tie="monotonically_increasing_id()"), [], [*order_by, "_tie"]
    )
    return ordered.scan(**{output_column: scan_sum("1", ScanFrame.BEFORE)}).rows.drop(
        "_tie"
    )


def assign_batch_ids(
    df: DataFrame, order_by: Sequence[str], batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Apply `number_rows` and group consecutive rows into batches identified by ``new_batch_id``."""
    return derive(
        number_rows(df, order_by), new_batch_id=batch_number("row_index", batch_size)
    )


def add_surrogate_key(
    df: DataFrame,
    output_column: str,
    namespace: str,
    key: str,
    prefix: str = KEY_PREFIX,
) -> DataFrame:
    """Add ``output_column``, a short hash of the ``namespace`` and ``key`` columns."""
    return derive(df, **{output_column: surrogate_key(namespace, key, prefix)})


def add_lineage(
    df: DataFrame, fields: Mapping[str, str], now: datetime | None = None
) -> DataFrame:
    """Add ``ingestion_time`` and the SQL expressions in ``fields`` without overwriting existing columns."""
    lineage = {**fields, "ingestion_time": literal(format_iso_time(now))}
    return derive(
        df, **{name: sql for name, sql in lineage.items() if name not in df.columns}
    )


def build_patient_keys(observations: DataFrame) -> DataFrame:
    """Build one surrogate key per feed and real patient, flagging hash collisions."""
    patients = aggregate(
        observations.where("patient_id IS NOT NULL"),
        ["source_dataset", "patient_id"],
        source_rows="count(DISTINCT sim_patient_id)",
    )
    patient_keys = add_surrogate_key(
        patients, "patient_key", "source_dataset", "patient_id"
    )
    return derive(
        patient_keys.select(
            "source_dataset", "patient_id", "patient_key", "source_rows"
        ),
        key_collides="count(*) OVER (PARTITION BY patient_key) > 1",
    )
