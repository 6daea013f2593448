"""Day-ahead forecast of each department's hourly deterioration volume, backtested on the final week."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, aliased_columns, unpivot
from wardlake.functions.times import epoch_hour
from wardlake.models.metrics import error_metric_expressions
from wardlake.operators.features import DEPARTMENT_HOUR_WINDOW, build_hourly_series
from wardlake.workspace import materialize_with_count

HORIZON_HOURS = 24
TEST_HOURS = 168

# Trailing mean features, as (count column, window length in hours).
_TRAILING_WINDOWS = (
    ("deterioration_cases", 3),
    ("deterioration_cases", 24),
    ("deterioration_cases", 168),
    ("total_records", 3),
    ("total_records", 168),
)
# Seasonal periods in hours: daily, weekly, and half-weekly to capture the weekend effect.
_SEASONAL_PERIODS = (24, 168, 84)


def _feature_expressions() -> dict[str, str]:
    """Build SQL for features known a day ahead: trailing means, and Fourier terms scaled by the department's mean volume."""

    def trailing_mean(column: str, hours: int | None = None) -> str:
        frame_start = "UNBOUNDED" if hours is None else HORIZON_HOURS + hours - 1
        frame = f"ROWS BETWEEN {frame_start} PRECEDING AND {HORIZON_HOURS} PRECEDING"
        return f"coalesce(avg({column}) OVER ({DEPARTMENT_HOUR_WINDOW} {frame}), 0)"

    mean_cases = trailing_mean("deterioration_cases")
    fourier_terms = {
        f"{func}_{period}h": f"{mean_cases} * {func}(2 * pi() * pmod({epoch_hour('hour_start')}, {period}) / {period})"
        for period in _SEASONAL_PERIODS
        for func in ("sin", "cos")
    }
    return (
        {"usual_cases": mean_cases}
        | {
            f"{column}_{hours}h": trailing_mean(column, hours)
            for column, hours in _TRAILING_WINDOWS
        }
        | fourier_terms
    )


def backtest(silver: DataFrame, test_hours: int = TEST_HOURS) -> DataFrame:
    """Forecast the last ``test_hours`` with a ridge regression fitted on all earlier hours.

    Returns ``actual_cases``, ``forecasted_cases`` and ``repeated_cases``, a seasonal naive baseline that
    repeats the previous day. Raises ``ValueError`` if no hours are left for training.
    """
    feature_exprs = _feature_expressions()
    hour = epoch_hour("hour_start")
    series = build_hourly_series(silver).select(
        "department",
        "hour_start",
        *aliased_columns(
            actual_cases="deterioration_cases",
            repeated_cases=f"lag(deterioration_cases, {HORIZON_HOURS}, 0) OVER ({DEPARTMENT_HOUR_WINDOW})",
            is_test=f"max({hour}) OVER (PARTITION BY department) - {hour} < {test_hours}",
            **feature_exprs,
        ),
    )
    series, train_count = materialize_with_count(series, "NOT is_test")
    if train_count == 0:
        raise ValueError(
            f"The observations span at most {test_hours} hours, which leaves none for training"
        )

    examples = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(series)
    # Omit the intercept so that a department with no prior readings gets a forecast of zero.
    regression = LinearRegression(
        labelCol="actual_cases", fitIntercept=False, regParam=0.05, solver="normal"
    )
    scored = regression.fit(examples.where("NOT is_test")).transform(
        examples.where("is_test")
    )
    return scored.select(
        "department",
        "hour_start",
        "actual_cases",
        *aliased_columns(forecasted_cases="greatest(prediction, 0)"),
        "repeated_cases",
    )


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for the model and the previous-day baseline, one row each."""
    methods = {
        "model": "forecasted_cases",
        "repeat_previous_day": "double(repeated_cases)",
    }
    predictions = unpivot(forecasts, ["actual_cases"], methods, "method")
    return aggregate(
        predictions, ["method"], **error_metric_expressions("actual_cases", "value")
    ).drop("r2")
