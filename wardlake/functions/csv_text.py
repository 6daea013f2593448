"""Parsing rules for uploaded CSV files: quoting, header names, null tokens and cell types.

Spark's CSV source applies one schema to all files. Each upload has its own header, so its
records are split into arrays here and matched to that header's column names.

Quoting follows RFC 4180: a quote is special only at the start of a cell and is escaped by doubling.
Quoted cells may contain commas and line breaks. Records end in LF, CRLF or CR.
"""

from string import ascii_lowercase, ascii_uppercase

from wardlake.functions.json_values import json_string
from wardlake.functions.sql import literal, matches

# Cell values treated as null (case-insensitive).
NULL_TOKENS = ("", "null", "none", "nan", "na", "n/a")

# Type inference patterns. Cells that match none of these are strings.
BOOLEAN = "(?i:true|false)"
INTEGER = "-?[0-9]+"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_PREFIX = rf'(?:"{_QUOTED_CONTENT}"?)?+'
_CELL = rf"{_QUOTED_PREFIX}[^,\r\n]*+"
_LINE_END = r"\r\n|\r|\n"
_SPACE = r"\p{IsWhite_Space}"


def strip_bom(text: str) -> str:
    """Remove a leading byte-order mark from ``text``."""
    return rf"IF(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"


def strip_line_ending(record: str) -> str:
    """Remove the trailing line ending from a record."""
    return rf"trim(TRAILING '\r\n' FROM {record})"


def detect_line_ending(record: str) -> str:
    """Return a record's line ending (CRLF, CR or LF), or null if the file ends without one."""
    return rf"""CASE
        WHEN endswith({record}, '\r\n') THEN 'CRLF'
        WHEN endswith({record}, '\r') THEN 'CR'
        WHEN endswith({record}, '\n') THEN 'LF'
    END"""


def split_records(content: str) -> str:
    """Split a file into records, keeping line endings and empty records. The last element is an empty string."""
    record_pattern = literal(rf"{_CELL}(?:,{_CELL})*+(?:{_LINE_END}|\z)")
    return f"regexp_extract_all({content}, {record_pattern}, 0)"


def split_lines(text: str) -> str:
    """Split newline-terminated text into physical lines, keeping line endings."""
    line_pattern = literal(rf"[^\r\n]*+(?:{_LINE_END})")
    return f"regexp_extract_all({text}, {line_pattern}, 0)"


def ends_inside_quotes(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted cell."""
    return matches(line, rf'(?:{_CELL},)*+"{_QUOTED_CONTENT}')


def split_cells(record: str) -> str:
    """Split a record into unquoted cells."""
    pattern = literal(rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)')
    unquoted = f"""replace(regexp_extract(cell, {pattern}, 1), '""', '"') || regexp_extract(cell, {pattern}, 2)"""
    return f"""IF(
        contains({record}, '"'),
        transform(
            regexp_extract_all(',' || {record}, {literal(f",({_QUOTED_PREFIX}[^,]*+)")}, 1),
            cell -> IF(startswith(cell, '"'), {unquoted}, cell)),
        split({record}, ','))"""


def split_header(header: str) -> str:
    """Split a header into raw column names. An empty header yields an empty array."""
    return f"IF({header} = '', array(), {split_cells(header)})"


def _lower_ascii(text: str) -> str:
    """Lowercase the characters that map to ASCII: A to Z, the Kelvin sign and the dotted capital I.

    No other letters are kept in names or keywords, and ``lower`` takes seconds to load its Unicode tables.
    """
    return rf"translate(replace({text}, '\u0130', 'i\u0307'), '{ascii_uppercase}\u212A', '{ascii_lowercase}k')"


def clean_names(raw_names: str) -> str:
    """Normalize an array of header cells to unique snake_case names. Duplicates get the first unused ``_<n>``."""
    normalized = (
        f"trim(BOTH '_' FROM regexp_replace({_lower_ascii('raw')}, '[^a-z0-9]+', '_'))"
    )
    base_name = "CASE WHEN words = '' THEN 'column' WHEN words RLIKE '^[0-9]' THEN 'col_' || words ELSE words END"
    suffixed_name = "array_except(transform(sequence(2, size(taken) + 1), n -> concat(base, '_', n)), taken)[0]"
    return f"""aggregate(
        transform(transform({raw_names}, raw -> {normalized}), words -> {base_name}),
        cast(array() AS ARRAY<STRING>),
        (taken, base) -> concat(taken, array(IF(array_contains(taken, base), {suffixed_name}, base))))"""


def clean_cell(cell: str) -> str:
    """Trim Unicode whitespace from a cell and convert null tokens to null."""
    is_null = matches(cell, f"{_SPACE}*+(?i:{'|'.join(NULL_TOKENS)}){_SPACE}*+")
    trim_pattern = literal(rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z")
    # Fast path: most cells are numbers or timestamps and need no regex.
    is_clean = (
        f"ascii({cell}) BETWEEN 48 AND 57 AND ascii(right({cell}, 1)) BETWEEN 48 AND 90"
    )
    return f"CASE WHEN {is_clean} THEN {cell} WHEN NOT {is_null} THEN regexp_replace({cell}, {trim_pattern}, '') END"


def clean_cells(record: str, num_columns: str) -> str:
    """Split a record into cleaned cells, dropping any beyond the header's ``num_columns``."""
    return f"transform(slice({split_cells(record)}, 1, {num_columns}), raw -> {clean_cell('raw')})"


def cell_as_json(cell: str) -> str:
    """Encode a cleaned cell as a JSON null, number, boolean or string. Numbers keep full precision."""
    return f"""CASE
        WHEN {cell} IS NULL THEN 'null'
        WHEN {matches(cell, _JSON_NUMBER)} THEN {cell}
        WHEN {matches(cell, NUMBER)} THEN regexp_replace({cell}, '^(-?)0+(?=[0-9])', '$1')
        WHEN {matches(cell, BOOLEAN)} THEN {_lower_ascii(cell)}
        ELSE {json_string(cell)}
    END"""
