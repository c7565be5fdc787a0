"""Read and write web pages as WARC archives.

Each task streams one archive at a time, so memory use scales with the largest record and losing an
executor affects only its in-progress files. Tasks access storage through Arrow filesystems: a
mounted path, HDFS, S3 or GCS.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import named
from tallyhouse.llm.warc_records import (
    Record,
    WarcError,
    gzip_record,
    format_digest,
    read_records,
)
from tallyhouse.operators.lookup import join_aggregate
from tallyhouse.sources.folders import qualify_path
from tallyhouse.sources.workspace import working_table, materialize_to_parquet

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})", re.IGNORECASE | re.MULTILINE
)
_INVALID_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_BYTES_BESIDE_PAYLOAD = 1 << 10

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to a new ``folder`` and return an ``(archive, n_records)`` manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by digest alone. The page with the
    largest id is written as the response record, and its duplicates as revisit records.

    Null HTML is written as an empty payload, and long payloads are not truncated. A null URL is
    written as ``about:blank``; spaces and control characters in URLs are percent-encoded. A null id
    is omitted from its record and sorts lowest. Duplicate rows each get a record, and all rows tied
    for the largest id are responses. Extra columns are ignored, and empty input writes no archives.
    """
    payload = F.coalesce(named(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        named(id_col).cast("bigint").alias("page_id"),
        named(url_col).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    digests = working_table(
        rows.where(F.col("size") >= min_revisit_bytes).select("page_id", "content"),
        "digests",
    )
    response_ids = digests.groupBy("content").agg(F.max("page_id").alias("refers_to"))
    capture_key = F.struct("page_id", "content").alias("capture")
    revisits = working_table(
        join_aggregate(digests, response_ids, ["content"])
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(capture_key, "refers_to")
        .distinct(),
        "revisits",
    )
    folder = qualify_path(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    records = (
        rows.select("*", capture_key).join(revisits, "capture", "left").drop("capture")
    )
    manifest = records.mapInArrow(
        partial(_write_partition, folder=folder, date=date),
        "archive string, n_records bigint",
    )
    return materialize_to_parquet(manifest, f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files in a folder as one row per record, verifying digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records,
    which do not store it. A digest mismatch or corrupt archive fails the job. With
    ``strict=False``, it produces a row with ``fault`` set instead, and the rest of a corrupt
    archive is skipped.
    """
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    read = partial(_read_partition, strict=strict)
    return files.select("path").mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write an archive to a temporary file, then rename it. A retried task overwrites it."""
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}.warc.gz"
    file_system, output_dir = _resolve_filesystem(folder)
    temp_path = f"{output_dir}/.{name}.{task.taskAttemptId()}.open"
    n_records = 0
    file_system.create_dir(output_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        for page in chain([first_page], pages):
            out.write(_serialize_page_record(page, date))
            n_records += 1
    file_system.move(temp_path, f"{output_dir}/{name}")
    yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [n_records]})


def _serialize_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{date}/{page_id}/{page['content'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["refers_to"] is not None
    url = _INVALID_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": format_digest(hashlib.sha1(page["payload"]).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["refers_to"])
        headers["Refers-To-Page-ID"] = page["refers_to"]
    http_header = _HTTP_HEADER_TEMPLATE.format(page["size"]).encode()
    return gzip_record(
        headers, http_header if is_revisit else http_header + page["payload"]
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    archives = (path for batch in batches for path in batch["path"].to_pylist())
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(map(_read_archive_rows, archives)):
        if strict and row["fault"]:
            raise ValueError(
                f"In {row['archive']} at byte {row['offset']}, {row['fault']}"
            )
        rows.append(row)
        buffered_bytes += len(row.get("payload") or b"") + _BYTES_BESIDE_PAYLOAD
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_archive_rows(archive: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(path, compression=None) as stream:
        try:
            for record in read_records(stream):
                yield {"archive": archive, **_record_to_row(record)}
        except WarcError as error:
            yield {"archive": archive, "offset": error.offset, "fault": str(error)}


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    if headers.get("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(record.http_head)
        payload = None
        size = length_match and int(length_match[1])
        digest = headers.get("warc-payload-digest")
    else:
        payload = record.payload
        size = len(record.payload)
        digest = format_digest(hashlib.sha1(payload).digest())
    return {
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id", "")),
        "refers_to": _parse_int(headers.get("refers-to-page-id", "")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "headers": headers,
        "fault": record.digest_fault(),
    }


def _parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark path, which is an unescaped URI."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
