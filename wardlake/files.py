"""File utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import aliased_columns
from wardlake.session import default_settings, listing_settings
from wardlake.task_files import concatenate_files, move_files


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("fs.Path")
        self._fs = self._path(path).getFileSystem(self._conf)

    def _hadoop(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")

    def _array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        array[:] = items
        return array

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def parent(self, path: str) -> str:
        return self.qualified(path).rpartition("/")[0]

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to ``folder``."""
        statuses = (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, path: str) -> str | None:
        """Read the text last written to ``path`` by `write_text`, or return None if there is none."""
        for candidate in (path, f"{path}.next"):
            if self.exists(candidate):
                with closing(self._fs.open(self._path(candidate))) as stream:
                    return bytes(stream.readAllBytes()).decode()
        return None

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file so that either the old or the new content is readable after a crash.

        Most file systems replace a file in two steps, so the complete text is staged in ``.next`` as a fallback.
        """
        with closing(self._fs.create(self._path(f"{path}.draft"))) as stream:
            stream.write(text.encode())
        self.move(f"{path}.draft", f"{path}.next")
        self.move(f"{path}.next", path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source``, creating parent folders and overwriting any file at ``target``."""
        src, dst = self._path(source), self._path(target)
        if self._fs.isFile(dst):
            rename = self._hadoop("fs.Options$Rename")
            options = self._array(rename, [rename.OVERWRITE])
            self._hadoop("fs.FileContext").getFileContext(
                self._fs.getUri(), self._conf
            ).rename(src, dst, options)
        elif not (self._fs.mkdirs(dst.getParent()) and self._fs.rename(src, dst)):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, source: str, target: str) -> None:
        """Move the data files under ``source`` to ``target`` in Spark tasks, preserving relative paths."""
        move_files(
            list_data_files(self._spark, source),
            self.qualified(source),
            self.qualified(target),
        )

    def concatenate(self, folder: str, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` into a new file ``target``. All names are relative to ``folder``.

        The part files may be deleted in the process. HDFS only relinks their blocks; on other
        file systems, a Spark task copies the bytes in constant memory.
        """
        target_path = self._path(f"{folder}/{target}")
        if not self._fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
            concatenate_files(self._spark, self.qualified(folder), parts, target)
            return
        part_paths = [self._path(f"{folder}/{part}") for part in parts]
        self._fs.create(target_path).close()
        self._fs.concat(
            target_path,
            self._array(
                self._path, [path for path in part_paths if self._fs.getLength(path)]
            ),
        )

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named folder under ``parent``."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._path(path))
        return OwnFolder(path, self._fs, self._path(path))


class OwnFolder:
    """A folder created in this run by `HadoopFileSystem.new_folder`. Jobs may delete only these folders."""

    def __init__(self, path: str, file_system, location) -> None:
        self.path = path
        self._fs = file_system
        self._location = location

    def remove_at_exit(self) -> str:
        """Mark the folder for deletion on application exit and return its path."""
        self._fs.deleteOnExit(self._location)
        return self.path

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a safe folder name, otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"Use only letters, digits, '-' and '_' in an id: {name!r}")
    return name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def percent_decode(text: str) -> str:
    """Return SQL that decodes ``%XX`` escapes in ``text``, leaving invalid input unchanged."""
    return f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"


def relative_file_path(spark: SparkSession, root: str) -> str:
    """Return SQL for the path of each row's source file, relative to ``root``."""
    fs = HadoopFileSystem(spark, root)
    if fs.is_file(root):
        return percent_decode("_metadata.file_name")
    depth = len(re.findall("[^/]+", fs.qualified(root)))
    return percent_decode(
        f"regexp_replace(_metadata.file_path, '^(?:[^/]+/+){{{depth}}}', '')"
    )


def parent_folder(file_path: str) -> str:
    """Return SQL for the parent folder of ``file_path``, which is empty if the path has no slash."""
    return f"left({file_path}, length({file_path}) - length(substring_index({file_path}, '/', -1)) - 1)"


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list data files as ``file_path``, relative to ``root``, without opening them."""
    with default_settings(spark, listing_settings(spark)):
        files_df = spark.read.load(
            escape_glob(root), "binaryFile", recursiveFileLookup=True
        )
    return files_df.select(*aliased_columns(file_path=relative_file_path(spark, root)))


def list_data_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the distinct folders under ``root`` that contain data files, in a ``folder`` column."""
    return (
        list_data_files(spark, root)
        .select(*aliased_columns(folder=parent_folder("file_path")))
        .distinct()
    )
