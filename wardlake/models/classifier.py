"""Predict the probability that a patient deteriorates within 12 hours of a reading."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from wardlake.functions.keys import digest
from wardlake.functions.numbers import finite
from wardlake.functions.sql import derive, double, aliased_columns
from wardlake.models.encoding import fit_encoder
from wardlake.models.training_rows import CATEGORIES, SEED, fill_missing_categories
from wardlake.operators.versions import get_latest_versions
from wardlake.schema import MEASUREMENTS
from wardlake.workspace import materialize_with_count

logger = logging.getLogger(__name__)

# Features available at prediction time. Length of stay and outcomes are known only later and would leak the target.
INPUT_COLUMNS = (
    *MEASUREMENTS,
    "hour_from_admission",
    "age",
    "mobility_score",
    "comorbidity_index",
    "nurse_alert",
)

# Inputs are clipped to these training set quantiles to limit the effect of sensor glitches such as 999.
_CLIP_QUANTILES = (0.005, 0.995)

_OUTPUT_COLUMNS = ("sim_patient_id", "patient_id", "actual")


def _clip_and_impute_inputs(train_df: DataFrame) -> dict[str, str]:
    """Build a SQL expression per input column that imputes nulls with the median and clips outliers."""
    percentiles = f"array({_CLIP_QUANTILES[0]}, 0.5, {_CLIP_QUANTILES[1]})"
    stats = train_df.selectExpr(
        *(f"percentile_approx({name}, {percentiles}, 1000)" for name in INPUT_COLUMNS)
    ).first()
    input_exprs = {}
    for name, quantiles in zip(INPUT_COLUMNS, stats, strict=True):
        lower, median, upper = map(double, quantiles or (0, 0, 0))
        input_exprs[name] = (
            f"least(greatest(coalesce({name}, {median}), {lower}), {upper})"
        )
    return input_exprs


def score_held_out_patients(observations: DataFrame) -> DataFrame:
    """Fit a logistic regression on 75% of the patients and score the held-out patients' readings.

    The split is by patient to avoid leakage, since readings from the same stay are highly correlated.
    If the training set is empty, every probability defaults to 0.5.
    """
    inputs = derive(
        observations,
        actual="deterioration_next_12h",
        **{name: finite(f"double({name})") for name in INPUT_COLUMNS},
    )
    readings = get_latest_versions(
        fill_missing_categories(inputs),
        ["patient_id", "actual", *INPUT_COLUMNS, *CATEGORIES],
    )
    labelled = readings.where("patient_id IS NOT NULL AND actual IN (0, 1)")
    dataset, train_count = materialize_with_count(
        derive(labelled, is_test=f"{digest(str(SEED), 'patient_id')} < '4'"),
        "NOT is_test",
    )
    if train_count == 0:
        logger.warning("No labelled reading is left for training")
        return dataset.select(*_OUTPUT_COLUMNS, *aliased_columns(probability="0.5D"))

    cleaned = derive(dataset, **_clip_and_impute_inputs(dataset.where("NOT is_test")))
    encoded = fit_encoder(
        cleaned.where("NOT is_test"), CATEGORIES, INPUT_COLUMNS
    ).transform(cleaned)
    regression = LogisticRegression(
        labelCol="actual", family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model = regression.fit(encoded.where("NOT is_test"))
    weights = ", ".join(map(double, model.coefficients.toArray()))
    terms = f"zip_with(slots, array({weights}), (slot, weight) -> slot * weight)"
    log_odds = (
        f"aggregate({terms}, {double(model.intercept)}, (total, term) -> total + term)"
    )
    held_out = encoded.where("is_test").withColumn("slots", vector_to_array("features"))
    return held_out.select(
        *_OUTPUT_COLUMNS, *aliased_columns(probability=f"1 / (1 + exp(-{log_odds}))")
    )
