"""Parse uploaded CSV files, each with its own header, into the *records* used by `wardlake.operators.uploads`.

A file's ``dataset_name`` is its path relative to the source, without ``.csv``. Small files are read whole
and need no shuffle. Large files are read in parallel as physical lines. Record boundaries depend on
the quote state across all preceding lines, which is computed with running sums.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.files import HadoopFileSystem
from wardlake.functions import csv_text
from wardlake.functions.sql import aggregate, derive, aliased_columns, evaluate_once
from wardlake.operators.sequences import ScanFrame, Sequences, nearest, scan_sum
from wardlake.sources.text_files import WHOLE_FILE_BYTES, TextFiles
from wardlake.workspace import materialize

RECORDS_SCHEMA = "dataset_name string, column_names array<string>, csv_row_number bigint, record string"
DATASET_NAME_SQL = r"regexp_replace(file_path, r'\.csv\z', '')"

_LINE_ORDER = ("part", "split_start", "line_id", "piece")


def read_uploads(
    spark: SparkSession, source: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from a single UTF-8 file or from all files under a directory."""
    if not HadoopFileSystem(spark, source).exists(source):
        raise FileNotFoundError(f"No upload at {source}")
    return parse_file_records(
        TextFiles.below(spark, source, whole_file_bytes=whole_file_bytes)
    )


def parse_file_records(files: TextFiles) -> DataFrame:
    """Parse ``files`` into records.

    Each file's header row has a null ``record`` and a ``layout`` struct of file metadata: the header's
    ``line_end``, a ``has_bom`` flag and the number of ``empty_lines``.
    """
    records_df = _parse_whole_files(files.whole())
    header_expr = f"{csv_text.split_records(csv_text.strip_bom('head'))}[0]"
    lines_df = files.lines(ends_in_cr=rf"endswith({header_expr}, '\r')")
    return (
        records_df
        if lines_df is None
        else records_df.unionByName(_assemble_records(lines_df))
    )


def parse_archived_records(lines_df: DataFrame) -> DataFrame:
    """Parse uploads archived as ``(dataset_name, line_no, raw_line)``, with one record per row."""
    headers_df = materialize(
        aggregate(
            lines_df,
            ["dataset_name"],
            header_no="min(line_no)",
            column_names=_column_names(csv_text.strip_bom("min_by(raw_line, line_no)")),
        )
    )
    filtered_df = lines_df.join(headers_df, "dataset_name").where(
        "raw_line <> '' OR line_no = header_no"
    )
    sequences = Sequences.of(
        filtered_df, ["dataset_name"], ["line_no"], like=lines_df
    ).scan(record_no=scan_sum("1", ScanFrame.BEFORE))
    return _to_records(sequences.rows.withColumnRenamed("raw_line", "text"))


def _column_names(header_expr: str) -> str:
    return csv_text.clean_names(csv_text.split_header(header_expr))


def _layout_sql(raw_header: str, has_bom: str, empty_lines: str) -> str:
    fields = (
        f"{csv_text.detect_line_ending(raw_header)} AS line_end, {has_bom} AS has_bom"
    )
    return f"IF(record_no = 0, struct({fields}, bigint({empty_lines}) AS empty_lines), NULL)"


def _to_records(numbered_df: DataFrame, **extra_cols: str) -> DataFrame:
    """Project to the records schema. ``text`` holds the header at ``record_no`` 0 and data rows from 1."""
    record_cols = aliased_columns(
        csv_row_number="nullif(record_no, 0) - 1L",
        record="IF(record_no = 0, NULL, text)",
        **extra_cols,
    )
    return numbered_df.select("dataset_name", "column_names", *record_cols)


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    raw_records_expr = csv_text.split_records(csv_text.strip_bom("content"))
    has_bom = r"startswith(content, '\uFEFF')"
    split_df = files_df.select(
        *aliased_columns(
            dataset_name=DATASET_NAME_SQL,
            has_bom=has_bom,
            ended=evaluate_once(raw_records_expr),
        )
    )
    stripped_expr = f"transform(ended, text -> {csv_text.strip_line_ending('text')})"
    filtered_df = derive(
        split_df,
        texts=evaluate_once(
            f"filter({stripped_expr}, (text, position) -> position = 0 OR text <> '')"
        ),
    )
    # The split always matches one extra empty record at EOF.
    metadata_cols = aliased_columns(
        column_names=_column_names("texts[0]"),
        header="ended[0]",
        empty="greatest(size(ended) - size(texts) - 1, 0)",
    )
    numbered_df = filtered_df.select(
        "dataset_name", "has_bom", "texts", *metadata_cols
    ).selectExpr("*", "posexplode(texts) AS (record_no, text)")
    return _to_records(numbered_df, layout=_layout_sql("header", "has_bom", "empty"))


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble physical lines into CSV records. Only multiline records are shuffled for reassembly."""
    keys = ["dataset_name", "record_no"]
    numbered_df = materialize(_number_records(_split_physical_lines(lines_df)))
    filtered_df = numbered_df.where("NOT is_skipped")
    concat_expr = f"array_join(sort_array(collect_list(struct({', '.join(_LINE_ORDER)}, text))).text, '')"
    multiline_df = materialize(
        aggregate(filtered_df.where("NOT is_whole_record"), keys, text=concat_expr)
    )
    records_df = (
        filtered_df.where("is_whole_record").select(*keys, "text").union(multiline_df)
    )
    records_df = derive(
        records_df, ended="text", text=csv_text.strip_line_ending("text")
    )

    headers_df = records_df.where("record_no = 0").select(
        "dataset_name", *aliased_columns(column_names=_column_names("text"))
    )
    file_stats_df = aggregate(
        numbered_df,
        ["dataset_name"],
        has_bom="bool_or(has_bom)",
        empty="count_if(is_skipped)",
    )
    enriched_df = records_df.join(
        materialize(headers_df.join(file_stats_df, "dataset_name")), "dataset_name"
    )
    return _to_records(enriched_df, layout=_layout_sql("ended", "has_bom", "empty"))


def _split_physical_lines(lines_df: DataFrame) -> DataFrame:
    """Split on any line endings other than the scan's separator. Each ``text`` retains its line ending."""
    split_expr = csv_text.split_lines(
        "concat(IF(has_bom, substring(text, 2), text), separator)"
    )
    return lines_df.selectExpr(
        f"{DATASET_NAME_SQL} AS dataset_name",
        "has_bom",
        *_LINE_ORDER[:-1],
        f"posexplode({split_expr}) AS (piece, text)",
    )


def _number_records(lines_df: DataFrame) -> DataFrame:
    """Assign a record number to each physical line and flag empty records as skipped.

    A line ends either inside or outside a quoted field. If that doesn't depend on its starting quote
    state, the line *resets* the state (``settled``); otherwise it preserves or *toggles* it. The state
    before a line is therefore that of the last reset, inverted once for each subsequent toggle.
    """
    has_quote = """contains(text, '"')"""
    quote_prefixed_text = """concat('"', text)"""
    transitions_df = derive(
        lines_df,
        is_empty=f"{csv_text.strip_line_ending('text')} = ''",
        from_outside=f"int({has_quote} AND {csv_text.ends_inside_quotes('text')})",
        from_inside=f"int(NOT {has_quote} OR {csv_text.ends_inside_quotes(quote_prefixed_text)})",
    )
    toggle_expr = "int(from_outside > from_inside)"
    reset_expr = "IF(from_outside = from_inside, from_outside + flips_before, NULL)"
    starts_outside_quotes = "(coalesce(settled, 0) + flips_before) % 2 = 0"
    is_skipped = f"({starts_outside_quotes} AND is_empty AND lines_before > 0)"
    sequences = (
        Sequences.of(transitions_df, ["dataset_name"], _LINE_ORDER)
        .scan(
            flips_before=scan_sum(toggle_expr, ScanFrame.BEFORE),
            lines_before=scan_sum("1", ScanFrame.BEFORE),
        )
        .scan(settled=nearest(reset_expr, ScanFrame.BEFORE))
        .scan(
            records_begun=scan_sum(
                f"int({starts_outside_quotes} AND NOT {is_skipped})", ScanFrame.THROUGH
            )
        )
    )
    record_cols = aliased_columns(
        record_no="records_begun - 1",
        is_whole_record=f"{starts_outside_quotes} AND from_outside = 0",
        is_skipped=is_skipped,
    )
    return sequences.rows.select(
        "dataset_name", "has_bom", *_LINE_ORDER, "text", *record_cols
    )
