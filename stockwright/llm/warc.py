"""Write pages to WARC archives with revisit records, and read archives in byte-range splits.

Gzip is not splittable, but a WARC file compresses each record separately. A task can therefore scan its byte range for
the gzip magic bytes, decode to verify that a record starts there, and continue reading, so one large archive is read
in parallel. Tasks open files through PyArrow, so a folder must be on HDFS, S3, GCS, Azure or a shared file system.
"""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockwright.llm.batches import BATCH_BYTES, text_batch_slices
from stockwright.llm.columns import text_or_empty, index_range
from stockwright.llm.warc_records import Archive, Span, compressed_record, sha1_base32
from stockwright.operators.joins import lookup_join
from stockwright.sources.folders import HadoopPath
from stockwright.sources.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    content_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row to ``.warc.gz`` files in a new or empty folder, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is written as a response
    and the others as revisits that refer to it. The integer id is stored in the ``Page-ID`` field. A null payload is
    written as empty, a null URL as ``about:blank``, and invalid URI characters are percent-encoded. A row with a null
    id is always a response. Duplicate rows produce identical records, and empty input produces no archives.

    Each task writes to a hidden temporary file and renames it on completion, so task retries create no duplicates.
    A ``_SUCCESS`` marker indicates that the output is complete.
    """
    target = HadoopPath(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    location = target.qualified()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for span in text_batch_slices(batch["payload"])
            for row in batch[span].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_system, path = _resolve_path(location)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for count, row in enumerate(chain([first_row], rows), 1):
                archive.write(_build_record(row, date, content_type))
        file_system.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        yield pa.record_batch({"records": [count]})

    content = coalesce(col(payload).cast("binary"), lit(b""))
    captures = pages.select(
        col(key).cast("long").alias("id"),
        text_or_empty(url).alias("url"),
        content.alias("payload"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    with_originals = lookup_join(
        captures, _find_revisits(captures, min_revisit_bytes), ["id", "digest"], "left"
    )
    target.create()
    (record_count,) = (
        with_originals.mapInArrow(write_partition, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()
    )
    if not target.holds("_SUCCESS"):
        target.add_note("_SUCCESS", {"records": record_count})
    return record_count


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = 32 * 2**20,
    max_member_bytes: int = 2**29,
    report_damage: bool = False,
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, returning one row per record regardless of ``split_bytes``.

    The columns are ``file``, ``offset`` and ``compressed_bytes`` of the record's gzip member, ``record_type``, the
    header ``fields`` by lowercase name, the stored ``payload`` (empty for a revisit) and its base32 ``payload_sha1``.
    The result is empty if there are no files or only empty ones.

    The read fails on corrupt bytes, or on a member that decompresses to more than ``max_member_bytes``, which bounds
    task memory. With ``report_damage``, each such byte range is returned as one row of type ``damaged`` instead, along
    with all valid records around it. The end of a corrupt member cannot be determined, so if it contains a nested
    archive stored without compression, that archive's records are returned too.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = materialize(
        listing.select(
            "path", "length", ceil(col("length") / split_bytes).alias("ranges")
        )
    )
    (range_count,) = files.agg(F.sum("ranges")).first()
    start = col("number").cast("long") * split_bytes
    ranges = files.withColumn("number", explode(index_range(col("ranges")))).select(
        "path", start.alias("start"), least(start + split_bytes, "length").alias("end")
    )

    def read_range(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
        file_system, fs_path = _resolve_path(path)
        rows, buffered_bytes = [], 0
        with file_system.open_input_file(fs_path) as file:
            for span in Archive(file, max_member_bytes).spans(start, end):
                if not span.records and not report_damage:
                    raise ValueError(
                        f"{path} is damaged, or over max_member_bytes, at bytes {span.start}-{span.end}"
                    )
                rows += _rows(path, span)
                buffered_bytes += (
                    span.end
                    - span.start
                    + sum(len(record.block) for record in span.records)
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            records
            for batch in batches
            for split in batch.to_pylist()
            for records in read_range(**split)
        )

    return ranges.repartition(range_count or 1).mapInArrow(
        read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``id`` and ``digest`` of each capture with a duplicate payload, plus the ``original`` id and URL."""
    eligible = captures.where(
        col("id").isNotNull() & (octet_length("payload") >= min_bytes)
    )
    digests = materialize(eligible.drop("payload"))
    originals = (
        digests.groupBy("digest")
        .agg(F.min(struct("id", "url")).alias("original"), F.max("id").alias("last_id"))
        .where("last_id > original.id")
    )
    duplicates = lookup_join(digests, originals, "digest").where("id > original.id")
    return duplicates.select("id", "digest", "original").distinct()


def _build_record(capture: dict, date: str, content_type: str) -> bytes:
    payload = capture["payload"]
    original = capture["original"]

    def build_record_id(row: dict) -> str:
        name = f"{_target_uri(row['url'])} {row['id']} {base64.b64encode(capture['digest']).decode()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["id"] is not None:
        fields["Page-ID"] = capture["id"]
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return compressed_record(fields, http_header if original else http_header + payload)


def _target_uri(url: str) -> str:
    return quote(url, safe=URI_PUNCTUATION) if url else "about:blank"


def _rows(path: str, span: Span) -> list[dict]:
    location = {
        "file": path,
        "offset": span.start,
        "compressed_bytes": span.end - span.start,
    }
    contents = [(record.fields, record.payload) for record in span.records]
    return [
        dict(
            location,
            record_type=fields["warc-type"],
            fields=fields,
            payload=body,
            payload_sha1=sha1_base32(body),
        )
        for fields, body in contents
    ] or [location | {"record_type": "damaged"}]


def _resolve_path(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (a URI without percent-encoding) to a PyArrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe="/:@")
    )
