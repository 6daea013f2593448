"""A state table that is replaced atomically, so readers never see a partial write."""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlake.files import HadoopFileSystem
from wardlake.session import create_local_dataframe


class SnapshotTable:
    """A table whose snapshots alternate between two directories.

    A pointer file, written last, identifies the current snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._files = HadoopFileSystem(spark, path)
        self._pointer = f"{path}/current.json"

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self._folder() is not None

    def version(self) -> str:
        """Return a version ID that is unique across tables and snapshots and changes only on `commit`."""
        if self._current() is None:
            self._files.write_text(
                self._pointer, json.dumps({"version": uuid4().hex, "folder": None})
            )
        return self._current()["version"]

    def read(self) -> DataFrame:
        """Read the current snapshot, or an empty DataFrame if none has been committed.

        The result remains readable until the second subsequent commit overwrites its files.
        """
        folder = self._folder()
        if folder is None:
            return create_local_dataframe(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(f"{self.path}/{folder}")

    def commit(self, df: DataFrame, version: str | None = None) -> DataFrame:
        """Commit ``df`` as the current snapshot and return the stored data. ``df`` may be derived from `read`."""
        folder = "b" if self._folder() == "a" else "a"
        df.write.parquet(f"{self.path}/{folder}", mode="overwrite")
        self._files.write_text(
            self._pointer,
            json.dumps({"version": version or uuid4().hex, "folder": folder}),
        )
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def _current(self) -> dict | None:
        pointer_json = self._files.read_text(self._pointer)
        return None if pointer_json is None else json.loads(pointer_json)

    def _folder(self) -> str | None:
        return (self._current() or {}).get("folder")
