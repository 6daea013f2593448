"""Parse uploaded CSV records into named, cleaned and typed cells, and serialize them as bronze events.

Every upload reader produces a *records* DataFrame: one row per non-empty line after the header,
with ``dataset_name``, the file's normalized ``column_names``, a zero-based ``csv_row_number`` and
the unsplit ``record``. Each file also has one placeholder row with a null record, so files without
data rows are still represented.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.functions import csv_text
from wardlake.functions.json_values import json_string, infer_value_types
from wardlake.functions.keys import surrogate_key
from wardlake.functions.sql import (
    aggregate,
    derive,
    identifier,
    literal,
    literals,
    matches,
    aliased_columns,
    evaluate_once,
)
from wardlake.functions.times import format_iso_time
from wardlake.operators.events import parse_events, with_fields
from wardlake.operators.lineage import batch_number
from wardlake.schema import CLINICAL_INTEGERS, MEASUREMENTS
from wardlake.session import create_local_dataframe

# The columns that an upload is expected to have.
SOURCE_COLUMNS = (
    "patient_id",
    "admission_type",
    "department",
    "event_time",
    *MEASUREMENTS,
    *CLINICAL_INTEGERS,
    "nurse_note",
)

# Event lineage fields. Normalized column names never start with an underscore, so no file can overwrite these.
UPLOAD_NAME = "_upload_name"
UPLOAD_ROW = "_upload_row"
_SUMMARY_FIELDS = (
    "source_dataset",
    "batch_id",
    "sim_patient_id",
    "patient_id",
    "heart_rate",
    "admission_type",
)

# Maps each per-row cell count column to the JSON value types it counts.
CELL_COUNTS = {
    "null_cells": ("null",),
    "boolean_cells": ("boolean",),
    "number_cells": ("integer", "oversized", "float"),
    "text_cells": ("text",),
}


def parse_header_columns(lines: DataFrame) -> DataFrame:
    """Extract each file's raw and normalized column names from ``(dataset_name, line_no, raw_line)`` rows."""
    headers = aggregate(
        lines, ["dataset_name"], header=csv_text.strip_bom("min_by(raw_line, line_no)")
    )
    split_headers = derive(headers, raw_names=csv_text.split_header("header"))
    columns = split_headers.selectExpr(
        "*",
        f"posexplode({csv_text.clean_names('raw_names')}) AS (column_index, column_name)",
    )
    return columns.select(
        "dataset_name",
        "column_index",
        *aliased_columns(raw_name="raw_names[column_index]"),
        "column_name",
    )


def build_source_table(
    records: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Combine all files into one table of string ``columns``; columns missing from a file are null."""
    cell_expr = "get(cells, int(array_position(column_names, name)) - 1)"
    selected_cells_expr = f"transform(transform(array({literals(columns)}), name -> {cell_expr}), raw -> {csv_text.clean_cell('raw')})"
    split_records = derive(
        records.where("record IS NOT NULL"),
        cells=evaluate_once(csv_text.split_cells("record")),
    )
    return derive(split_records, chosen=evaluate_once(selected_cells_expr)).select(
        "dataset_name",
        "csv_row_number",
        *aliased_columns(
            **{name: f"chosen[{index}]" for index, name in enumerate(columns)}
        ),
    )


def _column_type_sql(cell: str) -> str:
    """Return a SQL aggregate for the narrowest type (boolean, long, double or string) that fits all cleaned cells.

    Each cell sets one bit in a type mask, so it is tested only once and the masks combine before the shuffle.
    """
    type_bit = f"""CASE
        WHEN {matches(cell, csv_text.INTEGER)} AND try_cast({cell} AS BIGINT) IS NOT NULL THEN 1
        WHEN {matches(cell, csv_text.NUMBER)} THEN 2
        WHEN {matches(cell, csv_text.BOOLEAN)} THEN 4
        WHEN {cell} IS NOT NULL THEN 8
    END"""
    return f"""CASE
        WHEN bit_or({type_bit}) = 1 THEN 'long'
        WHEN bit_or({type_bit}) IN (2, 1 + 2) THEN 'double'
        WHEN bit_or({type_bit}) = 4 THEN 'boolean'
        ELSE 'string'
    END"""


def column_types(records: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all of its cells."""
    raw_cells_expr = f"slice({csv_text.split_cells('record')}, 1, size(column_names))"
    cells = derive(records, raw_cells=raw_cells_expr).selectExpr(
        "*", "posexplode(column_names) AS (column_index, column_name)"
    )
    return aggregate(
        derive(cells, cell=csv_text.clean_cell("get(raw_cells, column_index)")),
        ["dataset_name", "column_index", "column_name"],
        inferred_type=_column_type_sql("cell"),
        value_cells="count(cell)",
        null_cells="count(record) - count(cell)",
    )


def build_upload_report(records: DataFrame) -> DataFrame:
    """Report each file's ``layout`` and its short, long and multiline row counts, given records read from files."""
    cell_count = f"IF(record IS NULL, NULL, size({csv_text.split_cells('record')}))"
    return aggregate(
        derive(records, surplus=f"{cell_count} - size(column_names)"),
        ["dataset_name"],
        line_end="max(layout.line_end)",
        has_bom="bool_or(layout.has_bom)",
        header_cells="max(size(column_names))",
        data_rows="count(record)",
        empty_lines="max(layout.empty_lines)",
        short_rows="count_if(surplus < 0)",
        long_rows="count_if(surplus > 0)",
        multiline_rows=r"count_if(contains(record, '\n') OR contains(record, '\r'))",
    )


def assign_initial_batches(records: DataFrame, batch_size: int) -> DataFrame:
    """Assign ``cycle`` and ``batch_id`` to records from files that have no cursor."""
    return derive(
        records, cycle="0", batch_id=batch_number("csv_row_number", batch_size)
    )


def serialize_events(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Serialize each record to a JSON object in ``raw_line``, with typed cells followed by lineage fields.

    ``records`` must also have ``cycle`` and ``batch_id``. A file column with the same name as a
    lineage field overrides that field, even when its value is null.
    """
    lineage_exprs = {
        UPLOAD_NAME: json_string("dataset_name"),
        UPLOAD_ROW: "csv_row_number",
        "source_dataset": json_string("dataset_name"),
        "batch_id": "batch_id",
        "cycle": "cycle",
        "csv_row_number": "csv_row_number",
        "sim_patient_id": f"""'"' || {surrogate_key("dataset_name", "csv_row_number")} || '"'""",
        "ingestion_time": literal(f'"{format_iso_time(now)}"'),
    }
    field_expr = f"""concat('"', name, '":', {csv_text.cell_as_json("cell")})"""
    cell_fields = f"zip_with(column_names, {csv_text.clean_cells('record', 'size(column_names)')}, (name, cell) -> {field_expr})"
    lineage_fields = ", ".join(
        f"""IF(array_contains(column_names, '{name}'), NULL, concat('"{name}":', {value}))"""
        for name, value in lineage_exprs.items()
    )
    json_expr = f"concat('{{', concat_ws(',', {cell_fields}, {lineage_fields}), '}}')"
    return records.where("record IS NOT NULL").select(
        *aliased_columns(raw_line=json_expr)
    )


def describe_events(lines: DataFrame) -> DataFrame:
    """Extract the lineage, keys and three data fields from stored `serialize_events` output."""
    return parse_events(lines, [UPLOAD_NAME, UPLOAD_ROW, *_SUMMARY_FIELDS]).select(
        *aliased_columns(**_summary_expressions(identifier))
    )


def describe_events_and_cells(lines: DataFrame) -> DataFrame:
    """Compute the `describe_events` and `CELL_COUNTS` columns in one parse. Cells are the fields before the lineage."""
    cells_expr = f"slice(map_values(fields), 1, int(array_position(map_keys(fields), '{UPLOAD_NAME}')) - 1)"
    count_exprs = {
        name: f"size(filter(kinds, kind -> kind IN ({literals(value_types)})))"
        for name, value_types in CELL_COUNTS.items()
    }
    summary_exprs = _summary_expressions(lambda name: f"fields['{name}']")
    return derive(
        with_fields(lines), kinds=evaluate_once(infer_value_types(cells_expr))
    ).select(*aliased_columns(**summary_exprs, **count_exprs))


def _summary_expressions(field_sql: Callable[[str], str]) -> dict[str, str]:
    def cast_numeric_field(name: str, data_type: str, *accepted_types: str) -> str:
        is_accepted = f"{infer_value_types(f'array({field_sql(name)})')}[0] IN ({literals(accepted_types)})"
        return f"IF({is_accepted}, try_cast({field_sql(name)} AS {data_type}), NULL)"

    return {
        "dataset_name": f"string({field_sql(UPLOAD_NAME)})",
        "csv_row_number": f"bigint({field_sql(UPLOAD_ROW)})",
        "source_dataset": f"string({field_sql('source_dataset')})",
        "batch_id": cast_numeric_field("batch_id", "bigint", "integer"),
        "sim_patient_id": f"string({field_sql('sim_patient_id')})",
        "patient_id": cast_numeric_field("patient_id", "bigint", "integer"),
        "heart_rate": cast_numeric_field(
            "heart_rate", "double", *CELL_COUNTS["number_cells"]
        ),
        "admission_type": f"string({field_sql('admission_type')})",
    }


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize a DataFrame's column names using the same rules as upload headers."""
    header = create_local_dataframe(
        df.sparkSession, [(df.columns,)], "raw_names array<string>"
    )
    return df.toDF(*header.selectExpr(csv_text.clean_names("raw_names")).first()[0])


def _text_columns(df: DataFrame, columns: Sequence[str] | None) -> Sequence[str]:
    return (
        [name for name, data_type in df.dtypes if data_type == "string"]
        if columns is None
        else columns
    )


def clean_null_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim ``columns`` (all string columns by default) and replace null tokens with nulls."""
    return derive(
        df,
        **{
            name: csv_text.clean_cell(identifier(name))
            for name in _text_columns(df, columns)
        },
    )


def cast_to_inferred_types(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast cleaned string ``columns`` to types inferred in one pass, using the same rules as `column_types`."""
    columns = _text_columns(df, columns)
    if not columns:
        return df
    inferred_types = df.selectExpr(
        *(_column_type_sql(identifier(name)) for name in columns)
    ).first()
    casts = zip(columns, inferred_types, strict=True)
    return derive(
        df,
        **{
            name: f"cast({identifier(name)} AS {data_type})"
            for name, data_type in casts
        },
    )
