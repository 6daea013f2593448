"""Cluster patients by their median vital signs."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from wardlake.functions.numbers import finite
from wardlake.functions.sql import aggregate, unpivot
from wardlake.models.encoding import training_layout
from wardlake.models.training_rows import SEED
from wardlake.operators.quantiles import medians
from wardlake.schema import VITALS
from wardlake.workspace import materialize_with_count

MEDIAN_COLUMNS = tuple(f"median_{vital}" for vital in VITALS)


def compute_median_vitals(observations: DataFrame) -> DataFrame:
    """Return the exact median of each vital, plus the outcome, for every patient with all five vitals."""
    # Unpivot the outcome as a sixth measurement, present only for patients who deteriorated.
    value_exprs = {vital: finite(vital) for vital in VITALS} | {
        "outcome": "IF(deterioration_event = 1, 1D, NULL)"
    }
    measurements = unpivot(
        observations.where("patient_id IS NOT NULL"),
        ["patient_id"],
        value_exprs,
        "vital",
    )
    patients = aggregate(
        medians(measurements, ["patient_id", "vital"]),
        ["patient_id"],
        **{
            f"median_{vital}": f"max(IF(vital = '{vital}', median, NULL))"
            for vital in VITALS
        },
        deteriorated="bool_or(vital = 'outcome')",
    )
    return patients.dropna(subset=MEDIAN_COLUMNS)


def cluster_patients(observations: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the output of `compute_median_vitals` with a ``cluster_id`` from k-means on the standardised medians."""
    patients, patient_count = materialize_with_count(
        compute_median_vitals(observations)
    )
    if patients.select(*MEDIAN_COLUMNS).distinct().limit(2).count() < 2:
        return patients.selectExpr("*", "0 AS cluster_id")
    assembled = VectorAssembler(
        inputCols=list(MEDIAN_COLUMNS), outputCol="medians"
    ).transform(patients)
    scaled = (
        StandardScaler(inputCol="medians", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    with training_layout(
        scaled.select("patient_id", "features"), patient_count, ["patient_id"]
    ) as train_df:
        model = KMeans(
            k=num_clusters, seed=SEED, maxIter=30, tol=0.01, predictionCol="cluster_id"
        ).fit(train_df)
    return model.transform(scaled).select(*patients.columns, "cluster_id")
