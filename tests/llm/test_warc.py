import gzip
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from stockwright.llm.warc import read_warc, write_warc
from stockwright.llm.warc_records import (
    GZIP_MAGIC,
    Archive,
    compressed_record,
    parse_records,
)
from tests.llm.corpus import make_dataframe, generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
EMPTY_SHA1 = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def resource(block):
    return compressed_record({"WARC-Type": "resource"}, block)


def read_spans_by_split(content, split_bytes):
    archive = Archive(pa.BufferReader(content), 2**24)
    return [
        span
        for offset in range(0, len(content), split_bytes)
        for span in archive.spans(offset, min(offset + split_bytes, len(content)))
    ]


@pytest.mark.parametrize("split", [1009, 30_000, 10**7])
def test_splits_read_each_record_exactly_once_with_nested_archives(split):
    rng = random.Random(1)
    nested_members = [resource(rng.randbytes(3000)) for _ in range(60)]
    blocks = [
        b"first",
        b"".join(nested_members),
        b"",
        rng.randbytes(900) + GZIP_MAGIC * 50,
        b"".join(nested_members[:9]),
        b"last",
    ]
    content = b"".join(
        gzip.compress(gzip.decompress(resource(block)), compresslevel=0)
        for block in blocks
    )
    assert sum(member in content for member in nested_members) > 30
    assert [
        record.block
        for span in read_spans_by_split(content, split)
        for record in span.records
    ] == blocks


def test_splitting_at_every_byte_preserves_all_records():
    content = b"".join(resource(bytes([n]) * n) for n in range(6))
    assert (
        read_spans_by_split(content, 1)
        == read_spans_by_split(content, 2)
        == read_spans_by_split(content, len(content))
    )


@pytest.mark.parametrize("split", [4001, 70_000, 10**7])
def test_corruption_is_reported_consistently_across_split_sizes(split):
    members = [resource(random.Random(n).randbytes(5000)) for n in range(60)]
    # One member is deliberately corrupted, and the last is truncated.
    members[20], members[59] = (
        members[20][:999] + b"broken" + members[20][999:],
        members[59][:-5],
    )
    spans = read_spans_by_split(b"".join(members), split)
    assert [span.end - span.start for span in spans] == list(map(len, members))
    assert [index for index, span in enumerate(spans) if not span.records] == [20, 59]


@pytest.mark.parametrize("split", [257, 4001, 70_000, 10**7])
def test_returns_all_valid_records_between_corrupt_members(split):
    blocks = [random.Random(n).randbytes(1000) for n in range(200)]
    members = list(map(resource, blocks))
    # Two members are deliberately corrupted.
    members[80], members[130] = (
        members[80][:500] + b"broken" + members[80][500:],
        members[130][:-20],
    )
    actual = [
        record.block
        for span in read_spans_by_split(b"".join(members), split)
        for record in span.records
    ]
    assert actual == blocks[:80] + blocks[81:130] + blocks[131:]


def test_oversized_member_is_reported_as_corrupt_without_dropping_other_records(
    spark, tmp_path
):
    (tmp_path / "a.warc.gz").write_bytes(
        resource(b"one") + resource(bytes(10**6)) + resource(b"two")
    )
    records_df = read_warc(
        spark, str(tmp_path), split_bytes=900, max_member_bytes=1000, report_damage=True
    )
    assert [row.payload for row in records_df.orderBy("offset").collect()] == [
        b"one",
        None,
        b"two",
    ]
    with pytest.raises(PythonException, match="max_member_bytes"):
        read_warc(spark, str(tmp_path), max_member_bytes=1000).collect()


def test_pages_round_trip_with_revisit_records_for_duplicate_payloads(
    spread_spark, tmp_path
):
    long_text = generate_text(1, 300_000)
    rows = [
        (7, "https://a.example/x", "<p>é</p>\r\n\r\nWARC/1.1"),
        (3, "https://a.example/ü y\r\nZ: 1", "<p>é</p>\r\n\r\nWARC/1.1"),
    ]
    rows += [
        (4, None, None),
        (5, "", ""),
        (8, "u", long_text),
        (9, "v", long_text),
        (9, "v", long_text),
        (None, "w", long_text),
    ]
    pages_df = add_conflicting_columns(
        make_dataframe(spread_spark, PAGES_SCHEMA, rows),
        "id",
        "payload",
        "digest",
        "original",
    )
    output_dir = tmp_path / "a b%20c"
    assert (
        write_warc(
            pages_df,
            str(output_dir),
            min_revisit_bytes=1,
            captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        )
        == 8
    )
    records = read_warc(spread_spark, str(output_dir), split_bytes=200_000).collect()

    responses = {"3": rows[1][2], "4": "", "5": "", "8": long_text, None: long_text}
    expected = [(page_id, "response", html) for page_id, html in responses.items()] + [
        (page_id, "revisit", "") for page_id in "799"
    ]
    actual = [
        (row.fields.get("page-id"), row.record_type, row.payload.decode())
        for row in records
    ]
    assert Counter(actual) == Counter(expected)
    fields = {row.fields.get("page-id"): row.fields for row in records}
    assert (
        fields["7"]["warc-refers-to"]
        == fields["3"]["warc-record-id"]
        != fields["7"]["warc-record-id"]
    )
    assert fields["7"]["warc-payload-digest"] == fields["3"]["warc-payload-digest"]
    assert (
        fields["7"]["warc-refers-to-target-uri"]
        == "https://a.example/%C3%BC%20y%0D%0AZ:%201"
    )
    assert [
        fields["4"][f"warc-{name}"] for name in ("target-uri", "payload-digest", "date")
    ] == ["about:blank", f"sha1:{EMPTY_SHA1}", "2024-05-06T00:00:00Z"]
    assert (
        sum(
            len(parse_records(gzip.decompress(file.read_bytes())))
            for file in output_dir.glob("*.warc.gz")
        )
        == 8
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_corruption_raises_unless_report_damage_is_enabled(spark, tmp_path):
    # The bytes between the records are deliberately invalid.
    (tmp_path / "a.warc.gz").write_bytes(resource(b"one") + b"junk" + resource(b"two"))
    (tmp_path / "empty.warc.gz").touch()
    records = (
        read_warc(spark, str(tmp_path), report_damage=True).orderBy("offset").collect()
    )
    assert [row.record_type for row in records] == ["resource", "damaged", "resource"]
    assert [row.payload for row in records] == [b"one", None, b"two"]
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_dataframe_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_dataframe(spark, PAGES_SCHEMA, []), f"{tmp_path}/none") == 0
    assert read_warc(spark, f"{tmp_path}/none").count() == 0
