"""Parallel reader and writer for indexed WARC 1.1 archives.

Each record is a separate gzip member. The task that writes it also emits its offset, length, URL
and digest, and those rows are committed as the Parquet index. Reads start from the index: the
selected rows are sorted by file and offset, and nearby records are fetched with a single range read.

Each task attempt writes to unique file names, so a failed or retried attempt never modifies
an indexed file. Files that the index does not reference are not part of the archive.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.files import HadoopFileSystem
from wardlake.functions.sql import aggregate, derive
from wardlake.llm.rows import deduplicate_by_id
from wardlake.task_files import resolve_file_system
from wardlake.workspace import materialize

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# Reads are coalesced if the records are at most MAX_GAP_BYTES apart and the combined read fits in MAX_READ_BYTES.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**22

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31


def write_warc(
    pages: DataFrame,
    root: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 10**9,
    gzip_level: int = 3,
) -> DataFrame:
    """Write each page's ``html`` as UTF-8 to a new archive under ``root`` and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes the
    response record and the rest become revisits. A null ``html`` is stored as an empty payload. The index keeps
    ``url`` unchanged; in the record, whitespace and control characters are percent-encoded and a missing URL
    becomes ``about:blank``. Rows with a null ``page_id`` are dropped, one row is kept per ``page_id``, and extra
    columns are ignored. Pages are never split, even beyond ``max_file_bytes``. Empty input gives an empty index.
    """
    spark = pages.sparkSession
    hadoop_fs = HadoopFileSystem(spark, root)
    if hadoop_fs.exists(f"{root}/index"):
        raise FileExistsError(f"{root} already holds an archive")
    hadoop_fs.make_folder(f"{root}/records")
    records_dir = hadoop_fs.qualified(f"{root}/records")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    namespace = uuid.uuid4()

    pages = deduplicate_by_id(pages, "page_id")
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    pages = derive(pages, digest="sha2(payload, 256)")
    candidates = pages.where(f"length(payload) >= {min_revisit_bytes}")
    duplicate_digests = aggregate(
        candidates, ["digest"], response="min(page_id)", copies="count(*)"
    ).where("copies > 1")
    joined = pages.join(materialize(duplicate_digests.drop("copies")), "digest", "left")
    records = joined.selectExpr(
        "page_id", "url", "digest", "payload", "nullif(response, page_id) AS refers_to"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_file_system(records_dir)
        rows = _rows(batches)
        for first_row in rows:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            entries = []
            with file_system.open_output_stream(
                f"{path}/{filename}", compression=None, buffer_size=2**20
            ) as file:
                offset = file.write(
                    zlib.compress(
                        _build_warcinfo_record(filename, date), gzip_level, _GZIP_FORMAT
                    )
                )
                for row in chain([first_row], rows):
                    row["record_type"] = (
                        "response" if row["refers_to"] is None else "revisit"
                    )
                    length = file.write(
                        zlib.compress(
                            _build_page_record(row, date, namespace),
                            gzip_level,
                            _GZIP_FORMAT,
                        )
                    )
                    entries.append(
                        row
                        | {
                            "payload": None,
                            "file": filename,
                            "offset": offset,
                            "length": length,
                        }
                    )
                    offset += length
                    if len(entries) == 4096:
                        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
                        entries = []
                    if offset >= max_file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    return materialize(
        records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
        f"{root}/index",
    )


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Read an archive's index. Filter the result to select which records to read."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{root}/index")


def read_records(index: DataFrame, root: str) -> DataFrame:
    """Read the records for the given ``index`` rows as stored, so revisits have a null ``payload``.

    Raises an error if a record fails gzip checksum, content length or digest validation.
    """
    records_dir = HadoopFileSystem(index.sparkSession, root).qualified(
        f"{root}/records"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_file_system(records_dir)
        for filename, entries in groupby(_rows(batches), itemgetter("file")):
            with file_system.open_input_file(f"{path}/{filename}") as file:
                for ranges in coalesce_ranges(
                    map(itemgetter("offset", "length"), entries)
                ):
                    start = ranges[0][0]
                    data = memoryview(file.read_at(sum(ranges[-1]) - start, start))
                    members = (
                        data[offset - start : offset - start + length]
                        for offset, length in ranges
                    )
                    records = [
                        _parse_record(zlib.decompress(member, _GZIP_FORMAT))
                        for member in members
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # Index rows are much smaller than their records, so base the partition count on the bytes to be read.
    locations = index.select("file", "offset", "length")
    num_reads = locations.selectExpr(
        f"int(ceil(coalesce(sum(length), 1) / {MAX_READ_BYTES}))"
    ).first()[0]
    num_partitions = min(
        num_reads,
        max(num_reads // 32, 4 * index.sparkSession.sparkContext.defaultParallelism),
    )
    partitioned = locations.repartition(
        num_partitions, "file", expr(f"offset DIV {MAX_READ_BYTES}")
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(index: DataFrame, root: str, **payload_exprs: str) -> DataFrame:
    """Read the pages for the given ``index`` rows, resolving revisits to their response records.

    Returns ``page_id``, ``target_uri``, ``record_type``, ``refers_to`` and a column for each of ``payload_exprs``,
    which are SQL expressions over the full ``payload`` (by default, the payload itself). They are evaluated
    before responses are joined to revisits, so only their results are materialised and shuffled.
    """
    payload_exprs = payload_exprs or {"payload": "payload"}
    required_ids = (
        index.selectExpr("explode(array(page_id, refers_to)) AS page_id")
        .dropna()
        .distinct()
    )
    entries = materialize(
        read_index(index.sparkSession, root).join(required_ids, "page_id", "left_semi")
    )
    header_columns = ["page_id", "target_uri", "record_type", "refers_to"]
    records = materialize(
        derive(read_records(entries, root), **payload_exprs).select(
            *header_columns, *payload_exprs
        )
    )

    selected_pages = records.select(*header_columns).join(index, "page_id", "left_semi")
    responses = records.where("refers_to IS NULL").select(
        col("page_id").alias("response"), *payload_exprs
    )
    return (
        derive(selected_pages, response="coalesce(refers_to, page_id)")
        .join(responses, "response")
        .drop("response")
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched with a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > MAX_GAP_BYTES
            or offset + length - group[0][0] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch[start : start + 256].to_pylist()


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: wardlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str, namespace: uuid.UUID) -> bytes:
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{uuid.uuid5(namespace, str(page['page_id'])).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    payload = page["payload"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page["refers_to"] is None:
        return _serialize_record(headers, http_header + payload)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<{uuid.uuid5(namespace, str(page['refers_to'])).urn}>"
    headers["Refers-To-Page-ID"] = page["refers_to"]
    return _serialize_record(headers, http_header)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    page = {
        "page_id": int(headers["Page-ID"]),
        "target_uri": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
    }
    if len(body) != int(headers["Content-Length"]) + len(_BLANK_LINE):
        raise ValueError(
            f"The record of page {page['page_id']} is not of its stated length"
        )
    if page["record_type"] == "revisit":
        return page | {"refers_to": int(headers["Refers-To-Page-ID"])}
    payload = body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]
    if (
        f"sha256:{hashlib.sha256(payload).hexdigest()}"
        != headers["WARC-Payload-Digest"]
    ):
        raise ValueError(
            f"The payload of page {page['page_id']} does not match its digest"
        )
    return page | {"payload": payload}
