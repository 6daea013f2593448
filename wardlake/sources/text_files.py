"""Read text files of widely varying sizes.

Spark's text source adds milliseconds of overhead per file, and most files here are only a few
kilobytes. Small uncompressed files are therefore read whole. Large files use the text source, which
splits them across tasks. Compressed files also use the text source.

A file written by multiple tasks is stored as a ``<name>.parts`` directory of numbered parts, split at
line boundaries. It is read as a single file, ``<name>``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlake.files import (
    HadoopFileSystem,
    escape_glob,
    percent_decode,
    relative_file_path,
)
from wardlake.functions.sql import derive, literals, aliased_columns
from wardlake.session import default_settings, listing_settings
from wardlake.task_files import read_file_heads

WHOLE_FILE_BYTES = 16 * 2**20
PARTS_SUFFIX = ".parts"
# Marker file indicating that file names under the root are percent-encoded.
ENCODED_NAMES_MARKER = "_ENCODED_NAMES"

_PART_PATTERN = re.escape(PARTS_SUFFIX) + "/([0-9]{1,18})$"
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_HEAD_BYTES = 2**20
_FILE_PATH_SQL = percent_decode("_metadata.file_path")


def resolve_file_part(path: str) -> tuple[str, int]:
    """Return the parts directory and zero-based part index of ``path``, or ``(path, 0)`` for a regular file."""
    part_match = re.search(_PART_PATTERN, path)
    return (path.rpartition("/")[0], int(part_match[1])) if part_match else (path, 0)


@dataclass(frozen=True)
class TextFiles:
    """A listing of text files, each read by either `whole` or `lines`, preserving any byte-order mark (BOM).

    ``file_path`` is a SQL expression for the path relative to the root, and ``chosen`` is a SQL predicate
    that selects the files to read.
    """

    listing: DataFrame
    paths: Sequence[str]
    file_path: str
    whole_file_bytes: int
    chosen: str = "true"

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        root: str,
        include_paths: Sequence[str] = (),
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> "TextFiles":
        """Recursively list the files at or under ``root``, or only those at or under ``include_paths`` if given."""
        paths = [escape_glob(path) for path in include_paths or [root]]
        with default_settings(spark, listing_settings(spark)):
            listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        file_path = (
            f"regexp_replace({relative_file_path(spark, root)}, r'{_PART_PATTERN}', '')"
        )
        if HadoopFileSystem(spark, root).exists(f"{root}/{ENCODED_NAMES_MARKER}"):
            file_path = percent_decode(file_path)
        return cls(listing, paths, file_path, whole_file_bytes)

    def where(self, condition: str) -> "TextFiles":
        """Filter files by a condition on `file_path`. Excluded files are never opened."""
        return replace(self, chosen=f"{self.chosen} AND ({condition})")

    def stamps(self) -> DataFrame:
        """Return the ``file_path`` of each file or part, with a fingerprint (``stamp``) that changes on rewrite."""
        fingerprint = (
            f"xxhash64({self.file_path}, _metadata.file_name, length, modificationTime)"
        )
        return self.listing.where(self.chosen).select(
            *aliased_columns(file_path=self.file_path, stamp=fingerprint)
        )

    def whole(self) -> DataFrame:
        """Read each small file as one row of ``file_path`` and ``content``."""
        small_files_df = self.listing.where(
            f"{self.chosen} AND NOT {self._is_read_by_line}"
        )
        return small_files_df.select(
            *aliased_columns(file_path=self.file_path, content="string(content)")
        )

    def lines(self, ends_in_cr: str = "false") -> DataFrame | None:
        """Read large, compressed and multipart files line by line, or return None if there are none.

        Each row has ``file_path``, ``text`` and ``separator``. Line order within a file is given by ``part``,
        ``split_start`` and ``line_id``. Lines are split on LF, or on CR if the SQL predicate ``ends_in_cr``
        is true for the file's leading text, ``head``. ``has_bom`` flags a file's first line if it has a BOM.
        """
        if not self._has_lines:
            return None
        spark = self.listing.sparkSession
        is_large = f"{self.chosen} AND {self._is_read_by_line}"
        heads_df = read_file_heads(
            self.listing.where(is_large).select(
                *aliased_columns(location=_FILE_PATH_SQL)
            ),
            _HEAD_BYTES,
        )
        formats_df = derive(
            derive(heads_df, head="string(head)"),
            is_marked=r"startswith(head, '\uFEFF')",
            uses_cr=ends_in_cr,
        )
        bom_or_cr_files = (
            formats_df.where("is_marked OR uses_cr").drop("head").collect()
        )
        bom_paths = [file.location for file in bom_or_cr_files if file.is_marked]
        cr_paths = [file.location for file in bom_or_cr_files if file.uses_cr]

        def read_lines(separator: str, condition: str) -> DataFrame:
            with default_settings(spark, listing_settings(spark)):
                lines_df = spark.read.text(
                    list(self.paths), lineSep=separator, recursiveFileLookup=True
                )
            columns = aliased_columns(
                file_path=self.file_path,
                part=f"coalesce(try_cast(regexp_extract(_metadata.file_path, r'{_PART_PATTERN}') AS BIGINT), 0)",
                split_start="_metadata.file_block_start",
                line_id="monotonically_increasing_id()",
                text="value",
                separator=f"chr({ord(separator)})",
                has_bom="false",
            )
            is_bom_split = (
                f"_metadata.file_block_start = 0 AND {_location_filter_sql(bom_paths)}"
            )
            lines_df = lines_df.where(f"{is_large} AND {condition}")
            intact_df = lines_df.where(f"NOT ({is_bom_split})").select(*columns)
            return (
                intact_df.union(
                    _restore_bom(lines_df.where(is_bom_split).select(*columns))
                )
                if bom_paths
                else intact_df
            )

        lf_lines_df = read_lines("\n", f"NOT {_location_filter_sql(cr_paths)}")
        return (
            lf_lines_df.union(read_lines("\r", _location_filter_sql(cr_paths)))
            if cr_paths
            else lf_lines_df
        )

    @property
    def _is_read_by_line(self) -> str:
        is_compressed = " OR ".join(
            f"endswith(_metadata.file_name, '{suffix}')"
            for suffix in _COMPRESSED_SUFFIXES
        )
        is_part = f"_metadata.file_path RLIKE r'{_PART_PATTERN}'"
        return f"(_metadata.file_size > {self.whole_file_bytes} OR {is_part} OR {is_compressed})"

    @cached_property
    def _has_lines(self) -> bool:
        return not self.listing.where(
            f"{self.chosen} AND {self._is_read_by_line}"
        ).isEmpty()


def _location_filter_sql(locations: Sequence[str]) -> str:
    return f"({_FILE_PATH_SQL} IN ({literals(locations)}))" if locations else "false"


def _restore_bom(first_splits_df: DataFrame) -> DataFrame:
    """Restore the BOM that the text source strips from the first line of a file."""
    is_first = "row_number() OVER (PARTITION BY file_path, part ORDER BY line_id) = 1"
    text_with_bom = rf"IF({is_first}, concat('\uFEFF', text), text)"
    return derive(
        first_splits_df, text=text_with_bom, has_bom=f"{is_first} AND part = 0"
    )
