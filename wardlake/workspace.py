"""Materialization of intermediate tables in the cluster's shared storage.

Results reused by several steps are written under ``spark.checkpoint.dir``. This truncates lineage,
tolerates executor loss, and gives the optimizer accurate size statistics: small tables are broadcast,
and large ones use shuffle joins, where adaptive query execution can split skewed partitions.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from wardlake.files import HadoopFileSystem
from wardlake.functions.sql import aliased_columns
from wardlake.session import default_settings

# Small row groups allow high read parallelism even when only a few tasks wrote the table.
_ROW_GROUP_BYTES = 16 * 2**20
# Delete upstream shuffle files once a table is written. Spark would otherwise keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark_context.master == "local" or spark_context.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write"
    )


def _get_application_folder(spark: SparkSession) -> str:
    root = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = (
            HadoopFileSystem(spark, root).new_folder(root, "wardlake").remove_at_exit()
        )
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    return (
        f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so long-running streams do not accumulate them."""
    app_folder = _get_application_folder(spark)
    with HadoopFileSystem(spark, app_folder).new_folder(app_folder, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` (a scratch path by default) and read it back."""
    path = path or scratch_path(rows.sparkSession, "table")
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, where: str = "true"
) -> tuple[DataFrame, int]:
    """Run `materialize` and count the rows matching ``where`` in the same pass."""
    write_metrics = Observation()
    materialized_df = materialize(
        rows.observe(write_metrics, *aliased_columns(rows=f"count_if({where})"))
    )
    return materialized_df, write_metrics.get["rows"]
