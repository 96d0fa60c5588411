"""Lossless round-trip tests for WARC files and the content store. All pages and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import re
import zlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm.archive import ContentStore, list_pages, store_pages, store_records
from starmart.llm.warc import read_warc
from tests.llm.brute_force import page_listing
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
LISTING_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def split_records_by_length(content: bytes) -> list[bytes]:
    """Split a WARC file into records using only Content-Length, stripping the required separator after each record."""
    records = []
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.") and rest[length : length + 4] == b"\r\n\r\n"
        )
        records.append(content[: len(header) + 4 + length])
        content = rest[length + 4 :]
    return records


def gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def make_external_record(
    record_type: str,
    block: bytes,
    content_type: str = "application/http; msgtype=response",
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nContent-Length: {len(block)}\r\nContent-Type: {content_type}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("session_name", "least_bytes"), [("spark", 0), ("wide_spark", 4)]
)
def test_pages_round_trip_through_warc(request, tmp_path, session_name, least_bytes):
    spark = request.getfixturevalue(session_name)
    random = Random(1)
    fragments = ["\r\n", "\r\n\r\n", "\r", "\n", "é", "WARC/1.1\r\nContent-Length: 3"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.choices(fragments, k=random.randrange(6)))
            for _ in range(400)
        ),
    ]
    texts += ["<p>hot</p>"] * 200 + ["".join(random.choices(fragments[:4], k=200_000))]
    pages = dict(zip(random.sample(range(-500, 500), len(texts)), texts))
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in pages.items()
    ]
    store = store_pages(
        with_conflicting_columns(make_df(spark, rows + rows[:50], PAGES_SCHEMA)),
        f"{tmp_path}/store",
        least_bytes,
    )
    store.export(f"{tmp_path}/warc")

    records = read_warc(spark, f"{tmp_path}/warc")
    assert to_multiset(list_pages(records), *LISTING_COLUMNS) == to_multiset(
        page_listing(pages, least_bytes)
    )
    assert to_multiset(store.payloads(), "payload") == to_multiset(
        {((html or "").encode(),) for html in texts}
    )
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "warc").glob("*.gz")
    ]
    exported_records = to_multiset(
        (record,)
        for content in file_contents
        for record in split_records_by_length(content)
    )
    assert to_multiset(records, "head", "payload") == to_multiset(
        store.records(), "head", "payload"
    )
    assert to_multiset(records.selectExpr("concat(head, payload)")) == exported_records


def test_export_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    pages = dict(enumerate(["<p>small</p>", "x" * 2**24, "", "<p>small</p>", "\0"]))
    pages_df = make_df(
        spark, [(page_id, "a", html) for page_id, html in pages.items()], PAGES_SCHEMA
    )
    store_pages(pages_df, f"{tmp_path}/store").export(f"{tmp_path}/warc")
    members = [
        member
        for path in (tmp_path / "warc").glob("*.warc.gz")
        for member in gzip_members(path.read_bytes())
    ]
    assert [len(split_records_by_length(member)) for member in members if member] == [
        1
    ] * len(pages)
    assert to_multiset(
        list_pages(read_warc(spark, f"{tmp_path}/warc")), *LISTING_COLUMNS
    ) == to_multiset(page_listing(pages, 0))


def test_null_ids_and_malformed_urls_do_not_corrupt_headers(spark, tmp_path):
    rows = [
        (None, "a", "same"),
        (2, "http://é.example/a b\r\nWARC-Type: forged", "same"),
        (3, None, "same"),
    ]
    listing_df = list_pages(
        store_pages(make_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/store").records()
    )
    assert to_multiset(
        listing_df, "page_id", "url", "record_type", "refers_to"
    ) == to_multiset(
        [
            (None, "a", "revisit", 2),
            (2, "http://é.example/a%20b%0D%0AWARC-Type:%20forged", "response", None),
            (3, "about:blank", "revisit", 2),
        ]
    )


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) * 3 + b"\r\n"
    records = [
        make_external_record(
            "warcinfo", b"software: other\r\n", "application/warc-fields"
        ),
        make_external_record(
            "response", b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n" + image
        ),
        make_external_record("resource", image, "image/png"),
        make_external_record("request", b"GET / HTTP/1.1\r\n\r\n"),
        *[make_external_record("metadata", b"", "text/plain")] * 2,
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "crawl" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    store = store_records(read_warc(spark, f"{tmp_path}/crawl"), f"{tmp_path}/store")
    assert store.payloads().count() == 3
    records_by_file = {"plain.warc": [], "members.warc.gz": []}
    for row in store.records().orderBy("position").collect():
        records_by_file[Path(row.archive).name].append(
            row["head"] + row.payload + b"\r\n\r\n"
        )
    assert list(records_by_file.values()) == [records, records]


@pytest.mark.parametrize("damage", [b"<p>other</p>", None])
def test_corrupt_or_missing_payload_raises(spark, tmp_path, damage):
    store = store_pages(
        make_df(spark, [(1, "a", "<p>mine</p>")], PAGES_SCHEMA), f"{tmp_path}/store"
    )
    store.heads().write.parquet(f"{tmp_path}/damaged/heads")
    payloads = (
        store.payloads()
        .toArrow()
        .set_column(1, "payload", pa.array([damage], pa.binary()))
        .drop_null()
    )
    pq.write_table(payloads, tmp_path / "damaged" / "payloads")
    with pytest.raises(Exception, match="missing or damaged payload"):
        ContentStore(spark, f"{tmp_path}/damaged").records().collect()


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (make_external_record("resource", b"0123456789")[:-9], "ends inside a record"),
        (make_external_record("resource", b"0123456789")[:-5], "does not end where"),
        (
            make_external_record("resource", b"0123456789").replace(b": 10", b": 7"),
            "does not end where",
        ),
        (b"<html>", "no WARC header"),
    ],
)
def test_corrupt_warc_file_raises(spark, tmp_path, content, message):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match=message):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    store_pages(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/store").export(
        f"{tmp_path}/warc"
    )
    assert list_pages(read_warc(spark, f"{tmp_path}/warc")).collect() == []
