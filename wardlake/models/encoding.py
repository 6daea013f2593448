"""Feature vectors for MLlib."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

ROWS_PER_TRAINING_TASK = 50_000
MIN_TRAINING_TASKS = 2


def fit_encoder(
    train_df: DataFrame,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
) -> PipelineModel:
    """Fit a pipeline that adds ``features``: one-hot encoded categorical columns, then unscaled numeric columns.

    Each column's one-hot slots are in code-point order. Values not seen in ``train_df`` are encoded as all zeros.
    """
    index_columns = [f"_{name}_index" for name in categorical_columns]
    one_hot_columns = [f"_{name}_slots" for name in categorical_columns]
    stages = [
        StringIndexer(
            inputCols=list(categorical_columns),
            outputCols=index_columns,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        # The indexer assigns unseen values the last index, which is the slot that dropLast removes.
        OneHotEncoder(
            inputCols=index_columns, outputCols=one_hot_columns, dropLast=True
        ),
        VectorAssembler(
            inputCols=[*one_hot_columns, *numeric_columns], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def get_slot_source_columns(encoder: PipelineModel) -> list[str]:
    """Return the source column for each slot of the encoder's feature vector."""
    indexer, _, assembler = encoder.stages
    categorical_columns = indexer.getInputCols()
    one_hot_sources = [
        name
        for name, labels in zip(categorical_columns, indexer.labelsArray, strict=True)
        for _ in labels
    ]
    return one_hot_sources + assembler.getInputCols()[len(categorical_columns) :]


@contextmanager
def training_layout(
    rows: DataFrame, row_count: int, order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` cached, with deterministic partitioning and ordering that depend only on the data.

    MLlib generates random numbers per partition, so a seed alone does not make training reproducible.
    """
    num_partitions = max(
        MIN_TRAINING_TASKS, math.ceil(row_count / ROWS_PER_TRAINING_TASK)
    )
    partitioned = (
        rows.repartition(num_partitions, *order).sortWithinPartitions(*order).cache()
    )
    try:
        yield partitioned
    finally:
        partitioned.unpersist()
