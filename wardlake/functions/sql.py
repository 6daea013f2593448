"""Helpers for using SQL expressions with the DataFrame API."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def distinct_names(keys: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map keys to unique column names. Empty or colliding keys (case-insensitive) get the first unused ``_<n>``."""
    used = {"", *(name.lower() for name in taken)}
    names = {}
    for key in keys:
        candidates = (key if suffix == 1 else f"{key}_{suffix}" for suffix in count(1))
        names[key] = next(name for name in candidates if name.lower() not in used)
        used.add(names[key].lower())
    return names


def literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping ``$`` to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def double(value: float) -> str:
    """Format ``value`` as a SQL double constant without losing precision."""
    return f"double('{float(value)!r}')"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    return f"({text} RLIKE " + literal(rf"\A(?:{pattern})\z") + ")"


def evaluate_once(value: str) -> str:
    """Force ``value`` to be evaluated exactly once per row. Only one such column is allowed per projection.

    The optimizer inlines an ordinary column's expression into every filter and lambda that uses it,
    regardless of cost. It does not inline generator output.
    """
    return f"explode(array({value}))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return (
        rows.withColumns({name: expr(sql) for name, sql in expressions.items()})
        if expressions
        else rows
    )


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], /, **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute each measure, aliased by its keyword name."""
    return rows.groupBy(*keys).agg(*aliased_columns(**measures))


def unpivot(
    rows: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | Mapping[str, str],
    name_col: str,
) -> DataFrame:
    """Unpivot the columns or named expressions in ``values`` into ``name_col`` and ``value``, keeping ``ids``."""
    expressions = (
        values if isinstance(values, Mapping) else {name: name for name in values}
    )
    pairs = ", ".join(f"{literal(name)}, {sql}" for name, sql in expressions.items())
    return rows.selectExpr(
        *ids, f"stack({len(values)}, {pairs}) AS ({name_col}, value)"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )
