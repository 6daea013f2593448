"""Strict parsing of JSON lines and lenient casting of their values.

Values are stored as ``VARIANT`` to preserve distinctions that strings would lose: ``true`` vs. ``"true"``,
``1000`` vs. ``1e3``, and a null field (variant null) vs. a missing field (SQL null).
"""

from wardlake.functions.numbers import text_to_double, text_to_integer
from wardlake.functions.sql import literal, literals, matches

VALUE_TYPES = ("null", "boolean", "integer", "float", "text")

# Options that make Spark's JSON functions lossless by preserving null fields and microseconds.
EXACT_JSON_OPTIONS = "map({})".format(
    literals(
        [
            "ignoreNullFields",
            "false",
            "timeZone",
            "UTC",
            "timestampFormat",
            "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ]
    )
)

_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
# Match consecutive fields from the start of the line so that no match begins inside a string.
_SIMPLE_FIELD = (
    rf'\G([{{,] ?"{_PLAIN_TEXT}": ?)(?:-?(?:0|[1-9][0-9]{{0,17}}+)(?:(\.)[0-9]{{1,18}}+)?|(null|true|false)'
    rf'|("){_PLAIN_TEXT}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_PLAIN_TEXT}){{0,32}}+")(?=[,}}])'
)
_VALUE_PLACEHOLDER = "\x01"
# Maps each type marker in a shape to the replacement that turns it back into a valid JSON value.
_EXAMPLE_VALUES = {'"': '""', ".": "1.5", "l": "l", "e": "e", "": "1"}


def can_extract_shape(line: str) -> str:
    """Check whether `extract_shape` can be safely applied to ``line``."""
    return f"(octet_length({line}) < {2**20} AND NOT contains({line}, '{_VALUE_PLACEHOLDER}'))"


def extract_shape(line: str) -> str:
    """Replace the values in ``line`` with type markers, up to the first nested, unsupported or malformed field."""
    return f"regexp_replace({line}, {literal(_SIMPLE_FIELD)}, {literal(f'$1$2$3$4{_VALUE_PLACEHOLDER}')})"


def example_from_shape(shape: str) -> str:
    """Build an example line with the same keys, value types and errors as any line with this ``shape``."""
    for marker, value in _EXAMPLE_VALUES.items():
        shape = f"replace({shape}, '{marker}{_VALUE_PLACEHOLDER}', '{value}')"
    return shape


def is_blank(line: str) -> str:
    """Check whether ``line`` is empty or contains only whitespace."""
    return matches(line, r"\p{IsWhite_Space}*+")


def infer_value_types(values: str) -> str:
    """Map each variant in an array to one of `VALUE_TYPES`, or to ``oversized`` for integers beyond 64 bits.

    Arrays and objects are classified as text.
    """
    return rf"""transform(transform({values}, value -> schema_of_variant(value)), type -> CASE
        WHEN type = 'BIGINT' THEN 'integer'
        WHEN type = 'STRING' THEN 'text'
        WHEN type = 'VOID' THEN 'null'
        WHEN type = 'BOOLEAN' THEN 'boolean'
        WHEN endswith(type, ',0)') AND type RLIKE r'^DECIMAL\((19|[23]\d),' THEN 'oversized'
        WHEN startswith(type, 'DECIMAL') OR type = 'DOUBLE' THEN 'float'
        ELSE 'text'
    END)"""


def get_last_field(fields: str, name: str) -> str:
    """Return the value of ``name`` in a parsed object, using the last occurrence of a duplicate key."""
    return f"get(reverse(map_values({fields})), int(array_position(reverse(map_keys({fields})), {name})) - 1)"


def json_string(text: str) -> str:
    """Encode ``text`` as a JSON string. The encoder is expensive, so it only runs on text that needs escaping."""
    is_plain = matches(text, r'[^"\\\x00-\x1f]*+')
    return f"""IF({is_plain}, concat('"', {text}, '"'), to_json(cast({text} AS VARIANT)))"""


def lenient_cast(value: str, from_type: str, to_type: str) -> str:
    """Cast ``value`` from ``from_type`` to string, double, int or bigint, returning null on failure.

    Numbers may be quoted. Integer casts truncate toward zero and convert booleans to 1 and 0,
    but reject scientific notation. Double casts reject booleans.
    """
    cast = f"try_cast({value} AS {to_type})"
    if to_type == "string":
        return cast
    text = f"string({value})"
    parsed = (
        text_to_double(text) if to_type == "double" else text_to_integer(text, to_type)
    )
    if from_type != "variant":
        return (
            parsed
            if from_type == "string" or (from_type, to_type) == ("boolean", "double")
            else cast
        )
    dtype = f"schema_of_variant({value})"
    rejected = "BOOLEAN" if to_type == "double" else "DOUBLE"
    return f"CASE WHEN {dtype} NOT IN ('STRING', '{rejected}') THEN {cast} WHEN {dtype} = 'STRING' THEN {parsed} END"
