"""All pages and deliberately corrupted archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from datetime import datetime, timezone
from operator import attrgetter

import pytest

from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.llm.warc_records import WarcError, gzip_record, read_records
from tests.llm.samples import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né\x00"
RECORD = gzip_record({"WARC-Type": "resource"}, b"hello")


def sha1_base32(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(RECORD).replace(old, new))


def test_pages_round_trip_and_duplicates_become_revisits_of_max_id(
    spark, frame, tmp_path
):
    pages = [
        (1, "http://a.test/1", "same", "revisit", 3),
        (None, "http://a.test/2", "same", "revisit", 3),
        (3, "http://a.test/3", "same", "response", None),
        (3, "http://a.test/3", "same", "response", None),
        (4, None, None, "revisit", 5),
        (5, "http://a.test/a b\r\nPage-ID: 9", "", "response", None),
        (-6, "http://a.test/é", WARC_LIKE_PAYLOAD, "response", None),
        (7, "http://a.test/7", generate_prose(1, 300_000), "response", None),
    ]
    output_dir = str(tmp_path / "new archives 100%20")
    pages_df = with_conflicting_columns(
        frame(PAGE_SCHEMA, [page[:3] for page in pages])
    )
    assert (
        sum(
            row.n_records
            for row in write_archives(pages_df, output_dir, NOON).collect()
        )
        == 8
    )
    records = read_archives(spark, output_dir).collect()
    get_metadata = attrgetter(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(
        map(get_metadata, records),
        [
            (n, len((html or "").encode()), sha1_base32(html), *rest)
            for n, _, html, *rest in pages
        ],
    )
    by_id = {record.page_id: record for record in records}
    assert (by_id[-6].payload, by_id[1].payload) == (WARC_LIKE_PAYLOAD.encode(), None)
    assert (by_id[4].url, by_id[5].url) == (
        "about:blank",
        "http://a.test/a%20b%0D%0APage-ID:%209",
    )
    assert by_id[1].headers["warc-refers-to"] == by_id[3].headers["warc-record-id"]
    for record in records:
        with open(record.archive.removeprefix("file:"), "rb") as archive:
            member = zlib.decompressobj(31).decompress(archive.read()[record.offset :])
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
        assert member.endswith((record.payload or b"") + b"\r\n\r\n")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, frame, tmp_path):
    pages = frame(
        PAGE_SCHEMA,
        [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
    )
    write_archives(pages, str(tmp_path), NOON, min_revisit_bytes=3)
    actual = dict(
        collect_rows(read_archives(spark, str(tmp_path)), "page_id", "refers_to")
    )
    assert actual == {0: None, 1: None, 2: 3, 3: None}
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages, str(tmp_path), NOON)


def test_reads_records_regardless_of_chunk_boundaries():
    class ShortReadStream(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            return super().read(7)

    blocks = [b"", random.Random(1).randbytes(70_000), bytes(300_000)]
    members = [gzip_record({"Note": "two\r\n lines"}, block) for block in blocks]
    offsets = [len(b"".join(members[:n])) for n in range(3)]
    for stream_cls in (io.BytesIO, ShortReadStream):
        records = list(read_records(stream_cls(b"".join(members))))
        assert [record.payload for record in records] == blocks
        assert [record.offset for record in records] == offsets
        assert records[0].headers["note"] == "two lines"


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (RECORD[:-3], "ends within a gzip member"),
        (RECORD[:-8] + bytes(8), "incorrect data check"),
        (
            make_modified_record(b"Length: 5", b"Length: 4"),
            "where its Content-Length says",
        ),
        (
            make_modified_record(b"Length: 5", b"Length: 999999999999"),
            "where its Content-Length says",
        ),
        (
            make_modified_record(b"Length: 5", b"Length: five"),
            "no valid Content-Length",
        ),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "WARC version"),
    ],
)
def test_invalid_framing_raises_error_with_byte_offset(damaged, reason):
    with pytest.raises(WarcError, match=reason) as exc_info:
        list(read_records(io.BytesIO(RECORD + damaged)))
    assert exc_info.value.offset == len(RECORD)


def test_digest_mismatch_raises_in_strict_mode_and_flags_row_otherwise(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_modified_record(b"hello", b"jello") + RECORD + RECORD[:20]
    )
    with pytest.raises(
        Exception, match="at byte 0, the block does not have the digest"
    ):
        read_archives(spark, str(tmp_path)).collect()
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [(row.payload, bool(row.fault)) for row in rows] == [
        (b"jello", True),
        (b"hello", False),
        (None, True),
    ]


def test_empty_input_writes_no_archives(spark, frame, tmp_path):
    assert write_archives(frame(PAGE_SCHEMA, []), str(tmp_path), NOON).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0
