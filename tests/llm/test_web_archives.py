"""All pages and corrupted packages are synthetic test data."""

import gzip
import io
import json
import zipfile
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pytest

from daytally.llm import web_archives
from daytally.llm.warc import decode_record
from daytally.llm.web_archives import (
    find_packages,
    locate_records,
    read_records,
    write_packages,
)
from daytally.llm.zip_directory import read_central_directory, read_member
from tests.comparing import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(body: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\n%bContent-Length: %d" % (
        extra_headers,
        len(body),
    )
    return b"\r\n\r\n".join([header, body, b""])


def make_zip_archive(
    members: dict[str, tuple[bytes, int]], comment: bytes = b""
) -> bytes:
    with zipfile.ZipFile(content := io.BytesIO(), "w") as file:
        file.comment = comment
        for name, (data, method) in members.items():
            file.writestr(name, data, method)
    return content.getvalue()


def make_index_line(archive: str, offset: int, length: int) -> bytes:
    location = {"filename": archive, "offset": str(offset), "length": str(length)}
    return f"key 20200101 {json.dumps(location)}\n".encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    members = {
        "a": (b"tiny", 0),
        "ü/b": (b"x" * 900, 0),
        "c": (b"y" * 900, 8),
        "d": (b"", 0),
    }
    content = make_zip_archive(
        members, comment=b"a comment with PK\5\6 in it, and room for a record after"
    )
    assert (b"PK\6\6" in content) == zip64
    file = pa.BufferReader(content)
    actual = {
        m.name: (b"".join(read_member(file, m)), m.method)
        for m in read_central_directory(file)
    }
    assert actual == members
    with pytest.raises(ValueError, match="cut off"):
        read_central_directory(pa.BufferReader(content[:-70]))


def test_reads_third_party_packages_by_byte_range(spark, tmp_path):
    first = make_warc_record(b"one")
    second = make_warc_record(b"two\r\n\r\n")
    gzipped = gzip.compress(make_warc_record(b"three"))
    plain_index = make_index_line("a.warc", len(first), len(second))
    plain_index += make_index_line("a.warc", 0, len(first))
    gzipped_index = gzip.compress(b"!meta 0 {}\n")
    gzipped_index += gzip.compress(make_index_line("b.warc.gz", 4, len(gzipped)))
    members = {
        "archive/a.warc": (first + second, zipfile.ZIP_STORED),
        "archive/b.warc.gz": (b"junk" + gzipped, zipfile.ZIP_STORED),
        "indexes/a.cdxj": (plain_index, zipfile.ZIP_DEFLATED),
        "indexes/b.cdx.gz": (gzipped_index, zipfile.ZIP_STORED),
    }
    (tmp_path / "a crawl.wacz").write_bytes(make_zip_archive(members))
    ranges = locate_records(find_packages(spark, str(tmp_path)))
    assert_same_rows(
        read_records(ranges, ["payload"]), [(b"one",), (b"two\r\n\r\n",), (b"three",)]
    )
    (record,) = read_records(ranges.filter("archive LIKE '%.gz'")).collect()
    assert (record.record_type, record.warc_headers["content-length"]) == (
        "resource",
        "5",
    )


def test_zip_compressed_warc_raises_error_with_package_name(spark, tmp_path):
    members = {"archive/a.warc": (make_warc_record(b"one"), zipfile.ZIP_DEFLATED)}
    (tmp_path / "squeezed.zip").write_bytes(make_zip_archive(members))
    with pytest.raises(
        Exception, match="squeezed.zip: archive/a.warc is ZIP-compressed"
    ):
        locate_records(find_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "damaged",
    [
        b"nonsense",
        make_warc_record(b"whole")[:-7],
        make_warc_record(b"x", b"WARC-Payload-Digest: sha256:%b\r\n" % (b"0" * 64)),
    ],
)
def test_rejects_corrupt_record(damaged):
    with pytest.raises(ValueError):
        decode_record(damaged)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_writes_all_rows_to_valid_zip_files(
    frame, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(web_archives, "BROADCAST_ROWS", broadcast_rows)
    html = "<p>é</p>" * 20
    pages = [
        (2, "x://a b\n", html),
        (1, None, html),
        (1, None, html),
        (None, "u", html),
    ]
    packages = write_packages(
        frame(PAGE_SCHEMA, pages), str(tmp_path / "o 1"), package_bytes=1
    )

    assert packages.count() == 4
    for (uri,) in packages.collect():
        with zipfile.ZipFile(unquote(urlparse(uri).path)) as file:
            assert file.testzip() is None
    records = read_records(
        locate_records(packages), ["page_id", "url", "refers_to", "payload"]
    )
    revisits = [(2, "x://a%20b%0A", 1, None), (None, "u", 1, None)]
    assert_same_rows(records, [(1, "about:blank", None, html.encode())] * 2 + revisits)
