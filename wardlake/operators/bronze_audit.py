"""Audits for issues that the lenient silver job hides: rejected lines, cast failures, schema drift, sparse columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlake.functions.json_values import is_blank, get_last_field, lenient_cast
from wardlake.functions.sql import (
    aggregate,
    derive,
    identifier,
    aliased_columns,
    unpivot,
)
from wardlake.functions.times import parse_iso_time, utc_date
from wardlake.operators.events import parse_known_events, parse_events, with_fields
from wardlake.schema import EVENT_FIELDS, TEXT_FIELDS
from wardlake.session import create_local_dataframe
from wardlake.workspace import materialize


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are excluded from silver, each with its rejection ``reason``."""
    parsed_df = parse_events(
        lines.where(f"NOT {is_blank('raw_line')}"), ["sim_patient_id"]
    )
    metadata_columns = [name for name in lines.columns if name != "raw_line"]
    return parsed_df.where("string(sim_patient_id) IS NULL").select(
        *metadata_columns,
        *aliased_columns(reason="IF(is_event, 'no_identifier', 'malformed')"),
        "raw_line",
    )


def count_cast_failures(lines: DataFrame) -> DataFrame:
    """Count missing, converted and failed values per feed and numeric column, with an example failure."""
    numeric_fields = {
        name: data_type
        for name, data_type in EVENT_FIELDS.items()
        if name not in TEXT_FIELDS
    }
    events = parse_known_events(
        lines, ["source_dataset", "sim_patient_id", *numeric_fields]
    )
    outcome_exprs = {name: f"""CASE
            WHEN {name} IS NULL OR is_variant_null({name}) THEN struct('missing' AS outcome, NULL AS example)
            WHEN {lenient_cast(name, "variant", data_type)} IS NOT NULL THEN struct('converted' AS outcome, NULL AS example)
            ELSE struct('failed' AS outcome, IF(schema_of_variant({name}) = 'STRING', string({name}), NULL) AS example)
        END""" for name, data_type in numeric_fields.items()}
    valid_events = events.where("string(sim_patient_id) IS NOT NULL")
    outcomes_df = valid_events.select(
        *aliased_columns(source_dataset="string(source_dataset)", **outcome_exprs)
    )
    unpivoted_df = unpivot(
        outcomes_df, ["source_dataset"], list(numeric_fields), "column_name"
    )
    keys = ["source_dataset", "column_name"]
    # Count first so that the large aggregation stays a hash aggregation, which min() over strings would prevent.
    counts = aggregate(
        unpivoted_df, [*keys, "value.outcome", "value.example"], cells="count(*)"
    )
    return aggregate(
        counts,
        keys,
        **{
            f"{outcome}_values": f"sum(IF(outcome = '{outcome}', cells, 0))"
            for outcome in ("missing", "converted", "failed")
        },
        failed_example="min(example)",
    )


def detect_schema_changes(lines: DataFrame) -> DataFrame:
    """Return the fields that each feed added or removed between its consecutive ingestion dates."""
    parsed_df = with_fields(lines.select("raw_line")).select(
        *aliased_columns(
            source_dataset=f"""string({get_last_field("fields", "'source_dataset'")})""",
            ingestion_time=f"""string({get_last_field("fields", "'ingestion_time'")})""",
            keys="map_keys(fields)",
        )
    )
    daily_schemas = parsed_df.select(
        "source_dataset",
        *aliased_columns(day=utc_date(parse_iso_time("ingestion_time"))),
        "keys",
    ).distinct()
    daily_fields = materialize(
        daily_schemas.select(
            "source_dataset", "day", *aliased_columns(field_name="explode(keys)")
        ).distinct()
    )
    daily_fields = daily_fields.where("source_dataset IS NOT NULL AND day IS NOT NULL")

    # Both windows run over calendar days, so neither grows with the number of lines.
    feed_window = "OVER (PARTITION BY source_dataset ORDER BY day)"
    field_window = "OVER (PARTITION BY source_dataset, field_name ORDER BY day)"
    feed_days = derive(
        daily_fields.select("source_dataset", "day").distinct(),
        before=f"lag(day) {feed_window}",
        after=f"lead(day) {feed_window}",
    )
    field_history = derive(
        daily_fields.join(feed_days, ["source_dataset", "day"]),
        seen_before=f"lag(day) {field_window}",
        seen_after=f"lead(day) {field_window}",
    )
    changes = field_history.selectExpr(
        "source_dataset",
        "field_name",
        """stack(2,
            'added', before, day, before IS DISTINCT FROM seen_before,
            'removed', day, after, after IS DISTINCT FROM seen_after
        ) AS (change_kind, previous_date, change_date, happened)""",
    )
    return changes.where("happened").select(
        "source_dataset", "change_date", "field_name", "change_kind", "previous_date"
    )


def profile_populated_columns(
    silver_df: DataFrame, field_to_column: Mapping[str, str]
) -> DataFrame:
    """Return the row count, feed count and date range of each field's non-null values. Nulls are never exploded."""
    index_exprs = "".join(
        f", IF({identifier(name)} IS NULL, NULL, {i})"
        for i, name in enumerate(field_to_column.values())
    )
    feed_expr = (
        "source_dataset" if "source_dataset" in silver_df.columns else "string(NULL)"
    )
    non_null_df = silver_df.select(
        "event_date",
        *aliased_columns(
            feed=feed_expr,
            number=f"explode(array_compact(array(int(NULL){index_exprs})))",
        ),
    )
    counts = aggregate(
        non_null_df,
        ["number"],
        filled_rows="count(*)",
        feed_count="count(DISTINCT feed)",
        first_date="min(event_date)",
        last_date="max(event_date)",
    )
    fields_df = create_local_dataframe(
        silver_df.sparkSession,
        list(enumerate(field_to_column)),
        "number int, field_name string",
    )
    return fields_df.join(counts, "number", "left").drop("number").fillna(0)
