"""Cleaning, imputation and train/test splitting of hourly feature rows (typed or CSV text) for the volume model."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlake.functions.keys import digest
from wardlake.functions.numbers import DECIMAL, finite
from wardlake.functions.sql import derive, double, literal, matches, unpivot
from wardlake.operators.quantiles import medians
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum
from wardlake.schema import UNKNOWN_CATEGORY
from wardlake.workspace import materialize_with_count

# The volume model's target and features.
TARGET = "deterioration_cases"
NUMERIC_FEATURES = (
    "time_index",
    "total_records",
    "abnormal_vitals_cases",
    "nurse_alert_cases",
    "high_sepsis_risk_cases",
    "avg_sepsis_risk_score",
    "avg_heart_rate",
    "avg_respiratory_rate",
    "avg_spo2_pct",
    "avg_temperature_c",
)
CATEGORIES = ("department", "admission_type")
FEATURES = (*NUMERIC_FEATURES, *CATEGORIES)

MIN_LABELLED_ROWS = 10
TEST_FRACTION = 0.25
SEED = 42


class InsufficientDataError(ValueError):
    """The feature rows are well formed, but no model can be trained on them."""


@dataclass(frozen=True)
class TrainingRows:
    """Labelled rows without missing values, and the medians used for imputation."""

    rows: DataFrame
    count: int
    medians: dict[str, float]


@dataclass(frozen=True)
class Split(TrainingRows):
    """Training rows with ``is_test``; ``train_count`` of them are not held out."""

    train_count: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("is_test")


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, raising ``ValueError`` with the names of any that are missing."""
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"The feature rows lack required columns: {', '.join(missing_columns)}"
        )
    return df.select(*columns)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double; values that are not finite decimal numbers become null."""
    dtypes = dict(df.dtypes)

    def cast_to_double(name: str) -> str:
        cast_expr = finite(f"try_cast({name} AS DOUBLE)")
        return (
            f"IF({matches(name, f' *{DECIMAL} *')}, {cast_expr}, NULL)"
            if dtypes[name] == "string"
            else cast_expr
        )

    return derive(df, **{name: cast_to_double(name) for name in columns})


def fill_missing_categories(
    df: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Replace null and empty categories with ``Unknown``."""
    return derive(
        df,
        **{
            name: f"coalesce(nullif(string({name}), ''), {literal(UNKNOWN_CATEGORY)})"
            for name in columns
        },
    )


def drop_unlabelled(df: DataFrame) -> DataFrame:
    """Keep only rows with a numeric target."""
    return coerce_numeric(df, [TARGET]).where(f"{TARGET} IS NOT NULL")


def clean_features(df: DataFrame) -> DataFrame:
    """Cast the twelve features and fill missing categories; numeric features may still be null."""
    return fill_missing_categories(coerce_numeric(df, NUMERIC_FEATURES))


def compute_feature_medians(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``median`` of each numeric ``feature`` that has non-null values, grouped by ``keys``."""
    return medians(unpivot(df, keys, NUMERIC_FEATURES, "feature"), [*keys, "feature"])


def impute_median(df: DataFrame, feature_medians: Mapping[str, float]) -> DataFrame:
    """Replace nulls in each numeric feature with its median."""
    return derive(
        df,
        **{
            name: f"coalesce({name}, {double(value)})"
            for name, value in feature_medians.items()
        },
    )


def prepare_training_data(
    features: DataFrame, keep: Sequence[str] = ()
) -> TrainingRows:
    """Validate, clean and impute ``features``, passing through the columns in ``keep``.

    Raises ``ValueError`` if a column is missing, too few rows are labelled, or a feature is entirely null.
    """
    selected_df = require_columns(features, [*keep, *FEATURES, TARGET])
    labelled_df, count = materialize_with_count(
        clean_features(drop_unlabelled(selected_df))
    )
    if count < MIN_LABELLED_ROWS:
        raise InsufficientDataError(
            f"Only {count} rows have a target; training needs at least {MIN_LABELLED_ROWS}"
        )
    feature_medians = dict(compute_feature_medians(labelled_df).collect())
    if null_features := [
        name for name in NUMERIC_FEATURES if name not in feature_medians
    ]:
        raise InsufficientDataError(
            f"No labelled row has a value for: {', '.join(null_features)}"
        )
    return TrainingRows(
        impute_median(labelled_df, feature_medians), count, feature_medians
    )


def mark_holdout(
    df: DataFrame,
    key_exprs: Sequence[str],
    within: Sequence[str] = (),
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``fraction`` of the rows (rounded up) in each group of ``within``.

    Test rows are those with the lowest ``draw``, the SHA-256 hash of the seed and ``key_exprs``.
    Unlike ``randomSplit``, the result depends on neither the order nor the partitioning of the input.
    """
    hashed_df = derive(
        df,
        draw=digest(str(seed), *key_exprs),
        _content="xxhash64(*)",
        _tie="monotonically_increasing_id()",
    )
    ranked = Sequences.of(hashed_df, within, ["draw", "_content", "_tie"]).scan(
        _rank=scan_sum("1", ScanFrame.THROUGH), _size=scan_sum("1", ScanFrame.WHOLE)
    )
    return derive(ranked.rows, is_test=f"_rank <= ceil(_size * {fraction})").drop(
        "_content", "_tie", "_rank", "_size"
    )


def prepare_and_split(features: DataFrame) -> Split:
    """Run `prepare_training_data` and hold out 25%, keyed by ``row_id`` if present, else by hour and categories."""
    has_row_id = "row_id" in features.columns
    indexed_df = derive(features, _tie="monotonically_increasing_id()")
    prepared = prepare_training_data(
        indexed_df, keep=["_tie", "row_id"] if has_row_id else ["_tie"]
    )
    key_exprs = (
        ["row_id"] if has_row_id else ["try_cast(time_index AS BIGINT)", *CATEGORIES]
    )
    content_hash = f"xxhash64({', '.join(FEATURES)}, {TARGET})"
    hashed_df = derive(
        prepared.rows, draw=digest(str(SEED), *key_exprs), _content=content_hash
    )

    # Select the same rows as `mark_holdout`, but rank only the sort keys and use the last test key as a cutoff.
    sort_columns = ["draw", "_content", "_tie"]
    test_count = math.ceil(prepared.count * TEST_FRACTION)
    keys_df = hashed_df.select(*sort_columns)
    ranked_df = (
        Sequences.of(keys_df, [], sort_columns, like=keys_df)
        .scan(rank=scan_sum("1", ScanFrame.THROUGH))
        .rows
    )
    [(split_hash, content_hash, tiebreaker)] = (
        ranked_df.where(f"rank = {test_count}").select(*sort_columns).collect()
    )
    split_df = derive(
        hashed_df,
        is_test=f"({', '.join(sort_columns)}) <= ({literal(split_hash)}, {content_hash}L, {tiebreaker}L)",
    )
    return Split(
        split_df.drop("_content", "_tie"),
        prepared.count,
        prepared.medians,
        prepared.count - test_count,
    )
