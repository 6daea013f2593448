"""Named input tables, each stored as a ``<name>.parquet`` file or folder in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.files import HadoopFileSystem, escape_glob

# By default, a file stream skips files more than a week older than the newest one, which would miss backfills.
MAX_FILE_AGE = "36500d"
# Maximum micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files as a stream. If ``schema`` is omitted, at least one file must exist to infer it from."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    reader = reader.options(maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=BYTES_PER_BATCH)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source only accepts a folder or a glob, so convert a single file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{escape_glob(folder)}{separator}{{{escape_glob(file_name)}}}"
    return reader.parquet(path)
