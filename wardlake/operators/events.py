"""Parse raw JSON lines (``raw_line``) into events and infer their schema.

A line is a valid event only if it is exactly one JSON object, after an optional byte-order mark. Keys
are case-sensitive, and duplicate keys resolve to the last value.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, from_json, inline
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wardlake.functions.csv_text import strip_bom
from wardlake.functions.json_values import (
    VALUE_TYPES,
    can_extract_shape,
    example_from_shape,
    is_blank,
    extract_shape,
    infer_value_types,
)
from wardlake.functions.sql import (
    aggregate,
    derive,
    distinct_names,
    literal,
    literals,
    aliased_columns,
)
from wardlake.schema import EVENT_FIELDS, SILVER_COLUMNS, WORKING_COLUMNS
from wardlake.workspace import materialize

# Randomized to avoid collisions with keys in the input.
_SENTINEL = f"end_{uuid4().hex}"
_EXTRA_FIELD_ARRAYS = ("_extra_keys", "_extra_values")


def _parse(lines: DataFrame, schema: DataType) -> DataFrame:
    """Parse each line into ``_parsed`` using ``schema``; the result is null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content, so the line is wrapped in an array with a sentinel after it
    and accepted only if the second element is that sentinel. The generator prevents downstream
    filters from being pushed below the parser, where each would parse the line again.
    """
    wrapped_json = expr(
        f"""concat('[', {strip_bom("raw_line")}, ',{{"{_SENTINEL}":0}}]')"""
    )
    elements = from_json(
        wrapped_json, ArrayType(schema), {"allowSingleQuotes": "false"}
    )
    parsed = lines.withColumn("_parsed", explode(array(elements)))
    return derive(
        parsed,
        _parsed=f"IF(get(_parsed, 1)['{_SENTINEL}'] IS NULL, NULL, get(_parsed, 0))",
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, a map of JSON keys to variants, or null if the line is not a valid event."""
    return _parse(lines, MapType(StringType(), VariantType())).withColumnRenamed(
        "_parsed", "fields"
    )


def parse_events(
    lines: DataFrame, columns: Mapping[str, str] | Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Add ``is_event`` and one variant column per field to every line; ``columns`` may map keys to column names."""
    column_names = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    parsed = _parse(
        lines,
        StructType(
            [StructField(key, VariantType()) for key in (*column_names, _SENTINEL)]
        ),
    )
    values = inline(array("_parsed")).alias(*column_names.values(), _SENTINEL)
    return parsed.select(
        *lines.columns, *aliased_columns(is_event="_parsed IS NOT NULL"), values
    ).drop(_SENTINEL)


def parse_known_events(
    lines: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return the valid events in ``lines`` with a fixed schema: one variant column for each of ``fields``."""
    return (
        parse_events(lines.select("raw_line"), fields).where("is_event").select(*fields)
    )


def _count_field_types(lines: DataFrame) -> DataFrame:
    """Count values by type and infer the merged type per ``field_name``. The row with a null name counts all lines.

    Lines are first grouped by shape (keys and value types). Feeds have few distinct shapes, so parsing
    and exploding run once per shape instead of once per line.
    """
    flagged_lines = derive(
        lines.select("raw_line").where(f"NOT {is_blank('raw_line')}"),
        is_outline=can_extract_shape("raw_line"),
    )
    shape_text = aliased_columns(
        text=f"IF(is_outline, {extract_shape('raw_line')}, raw_line)"
    )
    shape_counts = aggregate(
        flagged_lines, ["is_outline", *shape_text], lines="count(*)"
    )
    examples = shape_counts.select(
        "lines",
        *aliased_columns(
            raw_line=f"IF(is_outline, {example_from_shape('text')}, text)"
        ),
    )
    schemas = aggregate(
        with_fields(examples),
        aliased_columns(
            keys="reverse(map_keys(fields))",
            kinds=infer_value_types("reverse(map_values(fields))"),
        ),
        lines="sum(lines)",
    )
    flagged_schemas = derive(
        schemas, has_repeats="size(array_distinct(keys)) < size(keys)"
    )
    fields = flagged_schemas.selectExpr(
        "*",
        "posexplode(concat(coalesce(keys, array()), array(NULL))) AS (position, field_name)",
    )
    deduplicated_fields = fields.where(
        "field_name IS NULL OR NOT has_repeats OR array_position(keys, field_name) = position + 1"
    )
    counts = aggregate(
        deduplicated_fields,
        ["field_name"],
        lines="sum(lines)",
        events="sum(IF(keys IS NULL, 0, lines))",
        **{
            f"{value_type}_values": f"sum(IF(get(kinds, position) = '{value_type}', lines, 0))"
            for value_type in (*VALUE_TYPES, "oversized")
        },
    )
    return derive(
        derive(counts, integer_values="integer_values + oversized_values"),
        merged_type="""CASE events - null_values
            WHEN 0 THEN 'string'
            WHEN boolean_values THEN 'boolean'
            WHEN integer_values THEN 'long'
            WHEN integer_values + float_values THEN 'double'
            ELSE 'string'
        END""",
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return the merged type and per-type value counts for every field found in the events."""
    counts = materialize(_count_field_types(lines))
    total_events = counts.selectExpr("max(events)").scalar()
    return counts.where("field_name IS NOT NULL").select(
        "field_name",
        "merged_type",
        (total_events - col("events")).alias("absent_lines"),
        *(f"{value_type}_values" for value_type in VALUE_TYPES),
    )


def merge_types(left: str | None, right: str | None) -> str | None:
    """Merge a field's inferred types from two sets of lines; None means it was always null or absent."""
    types = {left, right} - {None}
    if len(types) < 2:
        return left or right
    return "double" if types == {"long", "double"} else "string"


def map_extra_columns(fields: Iterable[str]) -> dict[str, str]:
    """Map each unknown field to a silver column name, numbering any names that would collide."""
    return distinct_names(
        sorted(set(fields) - EVENT_FIELDS.keys()),
        taken=(*SILVER_COLUMNS, *WORKING_COLUMNS),
    )


@dataclass(frozen=True)
class EventSchema:
    """The schema inferred from one pass over raw lines, with the number of non-blank lines.

    ``merged_types`` holds each field's inferred type, or None if all its values are null.
    ``field_types`` holds the storage type, which falls back to string for integers beyond 64 bits.
    """

    merged_types: dict[str, str | None]
    field_types: dict[str, str]
    line_count: int

    @classmethod
    def discover(cls, lines: DataFrame) -> "EventSchema":
        """Infer the schema in one scan of ``lines``, collecting one row per field to the driver."""
        field_stats = {
            row.field_name: row for row in _count_field_types(lines).collect()
        }
        line_count = field_stats.pop(None).lines if field_stats else 0
        names = [name for name in EVENT_FIELDS if name in field_stats] + sorted(
            field_stats.keys() - EVENT_FIELDS.keys()
        )
        fields = [field_stats[name] for name in names]
        return cls(
            {
                field.field_name: (
                    field.merged_type if field.events > field.null_values else None
                )
                for field in fields
            },
            {
                field.field_name: (
                    "string" if field.oversized_values else field.merged_type
                )
                for field in fields
            },
            line_count,
        )

    def events(self, lines: DataFrame) -> DataFrame:
        """Parse events with the inferred schema: known fields as variants, others cast to their inferred type."""
        return self.unpack(self.packed_events(lines))

    def packed_events(self, lines: DataFrame) -> DataFrame:
        """Parse like `events`, but pack unknown fields into key and value arrays to avoid wide, sparse rows."""
        parsed = with_fields(lines.select("raw_line")).where("fields IS NOT NULL")
        entries_expr = "struct(reverse(map_keys(fields)) AS keys, reverse(map_values(fields)) AS contents)"
        known_columns = {
            name: _lookup_value_sql(literal(name), "keys", "contents")
            for name in self._known_fields
        }
        extras_expr = f"filter(arrays_zip(keys, contents), field -> field.keys NOT IN ({literals(EVENT_FIELDS)}))"
        extracted = parsed.selectExpr(f"inline(array({entries_expr}))").select(
            *aliased_columns(**known_columns, others=extras_expr)
        )
        return extracted.select(
            *known_columns,
            *aliased_columns(
                _extra_keys="others.keys", _extra_values="others.contents"
            ),
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Expand the unknown fields from `packed_events` into separate columns, after the known fields."""
        extra_columns = map_extra_columns(self.field_types)
        keys_by_type = {}
        typed_columns = []
        for key, name in extra_columns.items():
            keys = keys_by_type.setdefault(self.field_types[key], [])
            typed_columns.append(
                expr(f"get(_extra_{self.field_types[key]}, {len(keys)})").alias(name)
            )
            keys.append(key)
        derived_columns = [
            name
            for name in df.columns
            if name not in (*self._known_fields, *_EXTRA_FIELD_ARRAYS)
        ]
        # Use one transform per type; a lookup and cast for each of hundreds of columns generates too much code to compile.
        cast_exprs = [
            f"transform(array({literals(keys)}), key -> try_cast({_lookup_value_sql('key', *_EXTRA_FIELD_ARRAYS)} AS {data_type})) _extra_{data_type}"
            for data_type, keys in keys_by_type.items()
        ]
        if cast_exprs:
            df = df.selectExpr("*", f"inline(array(struct({', '.join(cast_exprs)})))")
        return df.select(*self._known_fields, *typed_columns, *derived_columns)

    @property
    def _known_fields(self) -> list[str]:
        return [name for name in self.field_types if name in EVENT_FIELDS] or [
            "source_dataset"
        ]


def _lookup_value_sql(key: str, keys: str, values: str) -> str:
    return f"get({values}, int(array_position({keys}, {key})) - 1)"
