"""Write web pages to gzipped WARC files and read WARC files in parallel."""

import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
    when,
)

from lendloom.llm.batches import Batches, split_by_bytes, map_batches
from lendloom.llm.staging import group_by_struct_key, staged
from lendloom.llm.task_files import creating, opened, get_partition_file_stem
from lendloom.llm.warc_members import (
    DamagedArchiveError,
    WarcMember,
    compress_record,
    head,
    read_members_in_range,
    split_headers,
)
from lendloom.sources import files

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, date string, url string, "
    "page_id bigint, refers_to bigint, refers_to_record string, payload_digest string, "
    "payload_bytes bigint, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_BATCH = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured: datetime | None = None,
    level: int = 6,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the count.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` is stored as a response and the others as revisits that
    refer to it. Pages are shuffled only if there are too many duplicate digests to broadcast.

    A null html becomes an empty payload, and long payloads are not truncated. Characters not
    allowed in a URI are percent-encoded, and the header for a null url or id is omitted. Null ids
    sort last; rows that tie for the smallest id are all responses. Empty input writes no archives.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = files.make_new_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    url = col("url").cast("string").cast("binary")
    df = pages.select(col("page_id").cast("bigint"), url.alias("url"), payload)
    df = df.withColumn("digest", sha2("payload", 256))
    originals = staged(
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    refers_to = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    records = df.join(originals, "digest", "left").select(
        *df.columns, refers_to.alias("to")
    )
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = partial(_write_archive, folder=folder, date=date, level=level)
    record_count = (
        map_batches(records, writer, "records bigint").agg(F.sum("records")).first()[0]
    )
    files.write_text(spark, files.join(folder, "_SUCCESS"), "")
    return record_count or 0


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` as ``RECORD_SCHEMA`` rows. No index is required.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the start of a
    gzip member and reads the records that start within the split, so every record is read exactly
    once. Corrupt data raises an error.

    ``payload`` is the body of an HTTP message, the whole block of any other record, and null for a
    revisit, whose ``payload_bytes`` comes from its HTTP Content-Length. ``payload_digest`` is the
    raw header value. Missing headers become nulls. The result is empty if no files match.
    """
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = sequence(lit(0).cast("bigint"), col("length") - 1, lit(split_bytes))
    splits = archives.filter("length > 0").select(
        "path", "length", explode(starts).alias("start")
    )
    stop = least("length", col("start") + split_bytes).alias("stop")
    splits = splits.select("path", "start", stop)
    return map_batches(
        splits.repartition(max(1, splits.count())), _read_ranges, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest, or null if none matches."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = staged(records.filter(is_revisit).drop("payload"))
    revisit_digests = staged(revisits.select("payload_digest").distinct())
    responses = records.filter("record_type = 'response'").join(
        revisit_digests, "payload_digest"
    )
    payloads = group_by_struct_key(responses, "payload_digest").agg(
        F.min("payload").alias("payload")
    )
    payloads = staged(payloads.select("key.*", "payload"))
    return records.filter(~is_revisit).unionByName(
        revisits.join(payloads, "payload_digest", "left")
    )


def _write_archive(
    batches: Batches, folder: str, date: str, level: int
) -> Iterator[list]:
    slices = split_by_bytes(batches, "payload", _BYTES_PER_BATCH)
    if (first_batch := next(slices, None)) is None:
        return
    record_count = 0
    with creating(
        posixpath.join(folder, f"{get_partition_file_stem()}.warc.gz")
    ) as archive:
        for batch in chain([first_batch], slices):
            for page in batch.to_pylist():
                archive.write(_build_record(**page, date=date, level=level))
            record_count += len(batch)
    yield [[record_count]]


def _build_record(
    page_id, url, payload: bytes, digest: str, to, date: str, level: int
) -> bytes:
    headers = {
        "WARC-Type": "response" if to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, _URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = head("HTTP/1.1 200 OK", http_headers)
    if to is None:
        return compress_record(headers, http_head + payload, level)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _make_record_id(to, digest)
    headers["WARC-Refers-To-Page-ID"] = to
    return compress_record(headers, http_head, level)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _read_ranges(batches: Batches) -> Iterator[list]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        path, rows, buffered_bytes = split["path"], [], 0
        with opened(path) as file:
            try:
                for member in read_members_in_range(
                    file, split["start"], split["stop"]
                ):
                    rows.append((path, *_fields(member)))
                    buffered_bytes += len(member.block)
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield list(map(list, zip(*rows)))
                        rows, buffered_bytes = [], 0
            except DamagedArchiveError as error:
                raise DamagedArchiveError(f"{error} of {path}") from None
        if rows:
            yield list(map(list, zip(*rows)))


def _fields(member: WarcMember) -> tuple:
    get_header = member.headers.get
    is_http = get_header("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_headers(member.block) if is_http else ({}, member.block)
    )
    is_revisit = get_header("warc-type") == "revisit"
    return (
        member.start,
        get_header("warc-type"),
        get_header("warc-record-id"),
        get_header("warc-date"),
        get_header("warc-target-uri"),
        _parse_int(get_header("warc-page-id")),
        _parse_int(get_header("warc-refers-to-page-id")),
        get_header("warc-refers-to"),
        get_header("warc-payload-digest"),
        _parse_int(http_headers.get("content-length")) if is_revisit else len(payload),
        None if is_revisit else payload,
    )


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
