"""Random forest regression model for deterioration volume.

The features cover the same hour as the target and the test rows are sampled at random, so the metrics
show how well the features explain the volume. `wardlake.models.backtest` measures forecast accuracy.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from wardlake.files import HadoopFileSystem
from wardlake.functions.sql import derive, identifier, aliased_columns
from wardlake.models.encoding import (
    fit_encoder,
    get_slot_source_columns,
    training_layout,
)
from wardlake.models.training_rows import (
    CATEGORIES,
    FEATURES,
    NUMERIC_FEATURES,
    SEED,
    TARGET,
    Split,
    clean_features,
    impute_median,
    prepare_and_split,
)
from wardlake.session import run_concurrently, create_local_dataframe
from wardlake.workspace import materialize


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers every feature, at up to ``bins`` thresholds."""

    trees: int = 150
    depth: int = 8
    seed: int = SEED
    bins: int = 128


DEFAULT_FOREST = ForestSettings()

# MLlib sends the whole partially trained forest to every task at every level, and blocks between levels. The trees
# are independent, so they are trained as this many concurrent subforests, which is about three times faster.
NUM_SUBFORESTS = 5

_ROW_HASH_SQL = f"xxhash64(draw, {', '.join(FEATURES)}, {TARGET})"


def _build_subforest_regressors(
    settings: ForestSettings,
) -> list[RandomForestRegressor]:
    return [
        RandomForestRegressor(
            labelCol=TARGET,
            predictionCol=f"_grove_{subforest_idx}",
            numTrees=len(range(subforest_idx, settings.trees, NUM_SUBFORESTS)),
            maxDepth=settings.depth,
            maxBins=settings.bins,
            # MLlib adds the partition index to the seed, so the subforests' seeds must be far apart.
            seed=settings.seed + subforest_idx * 2**24,
            featureSubsetStrategy="all",
        )
        for subforest_idx in range(min(NUM_SUBFORESTS, settings.trees))
    ]


@dataclass(frozen=True)
class VolumeModel:
    """A fitted forest, stored as subforests in ``groves``, with its imputation medians and feature encoder."""

    medians: Mapping[str, float]
    encoder: PipelineModel
    groves: Sequence[RandomForestRegressionModel]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        row_count: int,
        medians: Mapping[str, float],
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> "VolumeModel":
        """Fit on at most ``row_count`` rows of a `Split`. The same rows give the same model on any cluster."""
        [model] = cls.fit_each(train_df, row_count, medians, [settings])
        return model

    @classmethod
    def fit_each(
        cls,
        train_df: DataFrame,
        row_count: int,
        medians: Mapping[str, float],
        candidates: Sequence[ForestSettings],
    ) -> Iterator["VolumeModel"]:
        """Fit one model per candidate sequentially, encoding and partitioning the training data only once."""
        encoder = fit_encoder(train_df, CATEGORIES, NUMERIC_FEATURES)
        encoded_df = encoder.transform(train_df).select(
            "features", TARGET, *aliased_columns(place=_ROW_HASH_SQL)
        )
        with training_layout(encoded_df, row_count, ["place"]) as partitioned_df:
            for settings in candidates:
                fit_tasks = [
                    partial(regressor.fit, partitioned_df)
                    for regressor in _build_subforest_regressors(settings)
                ]
                yield cls(
                    medians, encoder, run_concurrently(train_df.sparkSession, fit_tasks)
                )

    def predict(self, df: DataFrame) -> DataFrame:
        """Preprocess raw or prepared feature rows, batch or streaming, and add a non-negative ``prediction``."""
        encoded_df = self.encoder.transform(
            impute_median(clean_features(df), self.medians)
        )
        weighted_sum = " + ".join(
            f"{subforest.getNumTrees} * {subforest.getPredictionCol()}"
            for subforest in self.groves
        )
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        scored_df = PipelineModel(list(self.groves)).transform(encoded_df)
        return scored_df.select(
            *map(identifier, df.columns),
            *aliased_columns(prediction=f"greatest(({weighted_sum}) / {num_trees}, 0)"),
        )

    def feature_importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of the squared error reduction, summing a categorical feature's vector slots."""
        slot_importances = sum(
            subforest.getNumTrees * subforest.featureImportances.toArray()
            for subforest in self.groves
        )
        importances = dict.fromkeys(FEATURES, 0.0)
        for feature, importance in zip(
            get_slot_source_columns(self.encoder),
            slot_importances / (slot_importances.sum() or 1),
            strict=True,
        ):
            importances[feature] += float(importance)
        ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        return create_local_dataframe(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The metadata file is written last and marks the save as complete."""
        stages = {"encoder": self.encoder} | {
            f"grove-{i}": subforest for i, subforest in enumerate(self.groves)
        }
        run_concurrently(
            spark,
            [partial(stage.save, f"{path}/{name}") for name, stage in stages.items()],
        )
        metadata = {"medians": dict(self.medians), "groves": len(self.groves)}
        HadoopFileSystem(spark, path).write_text(
            f"{path}/model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VolumeModel":
        """Load a model written by `save`."""
        metadata_json = HadoopFileSystem(spark, path).read_text(f"{path}/model.json")
        if metadata_json is None:
            raise FileNotFoundError(f"No complete model at {path}")
        metadata = json.loads(metadata_json)
        loaders = [
            partial(RandomForestRegressionModel.load, f"{path}/grove-{i}")
            for i in range(metadata["groves"])
        ]
        encoder, *subforests = run_concurrently(
            spark, [partial(PipelineModel.load, f"{path}/encoder"), *loaders]
        )
        return cls(metadata["medians"], encoder, subforests)


@dataclass(frozen=True)
class Training:
    """A fitted model and its train/test split."""

    model: VolumeModel
    split: Split

    def score_held_out(self) -> DataFrame:
        """Return the test rows with their unrounded ``prediction``, and ``rows_used`` for the report."""
        return materialize(
            derive(
                self.model.predict(self.split.test), rows_used=f"{self.split.count}L"
            )
        )


def train(features: DataFrame, settings: ForestSettings = DEFAULT_FOREST) -> Training:
    """Prepare ``features``, hold out 25% of the rows and fit the forest on the rest."""
    split = prepare_and_split(features)
    return Training(
        VolumeModel.fit(split.train, split.train_count, split.medians, settings), split
    )


def format_forecast_results(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, the actual cases and the forecast (rounded half to even) for publishing."""
    return scored_df.select(
        *columns,
        *aliased_columns(
            actual_deterioration_cases=TARGET,
            forecasted_deterioration_cases="bround(prediction, 2)",
        ),
    )
