"""Tests for web archive round trips and ZIP reader compatibility with zipfile. Pages and corrupt data are synthetic."""

import gzip
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from reelspark.llm import web_archives as archives
from reelspark.llm.zip_directory import iter_member_lines, iter_zip_members
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_via_zip_and_zip64_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 4)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"looks like an end record: PK\x05\x06" + bytes(30)
        package.writestr("stored/é.txt", b"one\ntwo")
        package.writestr("deflated.txt", b"line\n" * 500_000, zipfile.ZIP_DEFLATED)
        package.writestr(
            "twice.gz",
            gzip.compress(b"a\nb") + gzip.compress(b"c\n"),
            zipfile.ZIP_DEFLATED,
        )
    data = buffer.getvalue()
    reader = pa.BufferReader(data)
    stored, deflated, double_compressed = iter_zip_members(reader)
    assert (b"PK\x06\x06" in data) == zip64
    assert (stored.name, data[stored.start :][: stored.size]) == (
        "stored/é.txt",
        b"one\ntwo",
    )
    assert list(iter_member_lines(reader, deflated)) == [b"line"] * 500_000
    assert list(iter_member_lines(reader, double_compressed)) == [b"a", b"bc"]
    for corrupt_data in (
        b"",
        data[: len(data) // 2],
        data.replace(b"PK\x01\x02", b"PK??"),
    ):
        with pytest.raises(ValueError, match="ZIP"):
            list(iter_zip_members(pa.BufferReader(corrupt_data)))


def test_pages_round_trip_and_payloads_are_deduplicated(spark, folder):
    duplicate_html = "é" * 500
    below_threshold_html = "x" * 999
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 50_000
    rows = [(page_id, "http://a.example/", duplicate_html) for page_id in range(-3, 40)]
    rows += [
        (50, None, below_threshold_html),
        (51, "", below_threshold_html),
        (52, "http://b.example/ä b\r\nX: y", None),
        (53, "u", ""),
    ]
    rows += [(54, "u", warc_like_html), (None, "u", duplicate_html), rows[0], rows[42]]
    pages = add_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows),
        "payload",
        "content",
        "digest",
    )
    archives.write_web_archives(pages, folder, package_bytes=2000)
    (folder / "pages-of-a-lost-task.wacz").create_file("half written")

    index = archives.read_record_index(archives.list_committed_packages(folder))
    records = archives.resolve_revisits(archives.read_records(index), ["payload"])
    expected_metadata = [
        ("revisit", 39) if page_id is not None and page_id < 39 else ("response", None)
        for page_id, *_ in rows
    ]
    expected = [
        (page_id, (html or "").encode(), *metadata)
        for (page_id, _, html), metadata in zip(rows, expected_metadata)
    ]
    assert_rows_equal(
        records.select("page_id", "payload", "record_type", "original_id"), expected
    )
    filtered_records = archives.read_records(
        index.filter("url LIKE 'http://b.%' OR url = 'about:blank'")
    )
    escaped_url = "http://b.example/%C3%A4%20b%0D%0AX:%20y"
    assert_rows_equal(
        filtered_records.select("page_id", "url"),
        [(50, "about:blank"), (51, "about:blank"), (52, escaped_url)],
    )

    packages = [
        zipfile.ZipFile(path)
        for path in Path(folder.path).glob("*.wacz")
        if zipfile.is_zipfile(path)
    ]
    assert len(packages) > 3 and not any(package.testzip() for package in packages)
    assert (
        sum(
            gzip.decompress(package.read("archive/data.warc.gz")).count(
                duplicate_html.encode()
            )
            for package in packages
        )
        == 3
    )


def test_reads_third_party_package_unless_records_are_deflated(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:x\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    index_entry = json.dumps(
        {
            "url": "urn:x",
            "filename": "x.warc",
            "offset": "3",
            "length": str(len(record)),
        }
    )

    def write_and_read_package(compression: int):
        with zipfile.ZipFile(path := tmp_path / f"{compression}.wacz", "w") as package:
            package.writestr(
                "indexes/index.cdx.gz",
                gzip.compress(f"!meta 0 {{}}\nurn:x 2025 {index_entry}\n".encode()),
            )
            package.writestr("archive/x.warc", b"..." + record, compression)
        return archives.read_records(
            archives.read_record_index(
                create_df(spark, "package string", [(str(path),)])
            )
        )

    assert_rows_equal(
        write_and_read_package(zipfile.ZIP_STORED).select(
            "record_type", "url", "payload"
        ),
        [("resource", "urn:x", b"hello")],
    )
    with pytest.raises(Exception, match="is not stored"):
        write_and_read_package(zipfile.ZIP_DEFLATED).collect()


def test_batch_records_splits_by_size_without_dropping_records():
    sizes = [40, 40, 40, 500, 0, 10]
    records = [
        {"page_id": page_id, "payload": b"x" * size}
        for page_id, size in enumerate(sizes)
    ]
    batches = list(archives.batch_records(records, max_bytes=100))
    assert [batch["page_id"].to_pylist() for batch in batches] == [
        [0, 1, 2],
        [3],
        [4, 5],
    ]
    assert [
        len(payload) for batch in batches for payload in batch["payload"].to_pylist()
    ] == sizes
    assert not list(archives.batch_records([]))
