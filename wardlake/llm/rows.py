"""DataFrame transformations shared by several operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive
from wardlake.session import shuffle_partitions
from wardlake.workspace import materialize


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Uniqueness is checked on the id column first, so full rows are shuffled only if there are duplicates.
    """
    df = df.where(f"{id_column} IS NOT NULL")
    if df.selectExpr(f"count(*) = count(DISTINCT {id_column})").first()[0]:
        return df
    row_structs = df.selectExpr(f"{id_column} AS id", "struct(*) AS whole")
    return aggregate(
        row_structs, ["id"], whole="min_by(whole, sha2(to_json(whole), 256))"
    ).select("whole.*")


def with_group_first(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Add ``group_first`` (the minimum ``position``) and ``group_size`` for each group of rows with equal ``keys``.

    Keys are salted to spread skewed groups across tasks, and only one partial aggregate per salt is merged.
    A row with a null key forms its own group. ``df`` is read twice.
    """
    salted = derive(
        df, _salt=f"pmod(xxhash64({position}), {shuffle_partitions(df.sparkSession)})"
    )
    partials = aggregate(
        salted, [*keys, "_salt"], group_first=f"min({position})", group_size="count(*)"
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    groups = derive(
        partials,
        group_first=f"min(group_first) {window}",
        group_size=f"sum(group_size) {window}",
    )
    joined = salted.join(
        materialize(groups.where("group_size > 1")), [*keys, "_salt"], "left"
    ).drop("_salt")
    return derive(
        joined,
        group_first=f"coalesce(group_first, {position})",
        group_size="coalesce(group_size, 1)",
    )


def shuffle_hash_join(
    wide_df: DataFrame, narrow_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``wide_df`` to its per-row attributes in ``narrow_df`` with a shuffle hash join.

    The narrow side grows with the corpus, so it is never broadcast, and a hash join avoids sorting the wide rows.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), join_key, how)


def let(name: str, value: str, body: str) -> str:
    """Build SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def integers(start: str, stop: str) -> str:
    """Build SQL for the integers in the half-open range ``[start, stop)``. Unlike ``sequence``, it never descends."""
    return f"IF({start} < {stop}, sequence({start}, {stop} - 1), array())"
