"""Tests for reading and writing WARC archives. All pages, URLs and corrupted files are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime
from email.parser import BytesHeaderParser

import pytest

from quartermill.llm import queries, warc
from quartermill.llm.warc import writer
from quartermill.sources.scratch import create_small_dataframe, stage
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 2, 12)
SMALL_LAYOUT = warc.ArchiveLayout(min_shards=3, file_bytes=4_000)
PAGES = [
    (
        n,
        f"https://made-up.example/{n * 7 % 60:02}",
        generate_text(n if n % 3 else 0, 100),
    )
    for n in range(60)
]


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def members(content):
    """Yield the WARC headers and content block of each gzip member, without using the reader under test."""
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(content).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        yield BytesHeaderParser().parsebytes(header.partition(b"\r\n")[2]), body[:-4]
        content = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    warc.write_archive(
        create_small_dataframe(spark, PAGES, PAGE_SCHEMA),
        str(archive_dir),
        NOON,
        SMALL_LAYOUT,
    )
    return archive_dir


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    uris = []
    record_types = []
    for content in files.values():
        (info_headers, _), *records = members(content)
        assert (
            info_headers["WARC-Type"] == "warcinfo"
            and len(content) <= SMALL_LAYOUT.file_bytes
        )
        for headers, block in records:
            assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
                str(len(block)),
                f"sha1:{sha1(block)}",
            )
            assert headers["WARC-Date"] == "2025-01-02T12:00:00Z"
            uris.append(headers["WARC-Target-URI"])
            record_types.append(headers["WARC-Type"])
    assert (
        uris == sorted(url for _, url, _ in PAGES)
        and record_types.count("revisit") == 19
        and len(files) > 6
    )
    manifest_df = warc.read_manifest(spark, str(archive)).select(
        "file", "bytes", "sha256"
    )
    assert_rows_equal(
        manifest_df,
        [
            (name, len(content), hashlib.sha256(content).hexdigest())
            for name, content in files.items()
        ],
    )


def test_interrupted_write_is_not_committed_and_retry_is_byte_identical(
    strained, archive, tmp_path, monkeypatch
):
    pages_df = create_small_dataframe(strained, PAGES[::-1], PAGE_SCHEMA).repartition(7)
    build_record = writer.response_or_revisit

    def build_record_or_fail(page, *args):
        if page.page_id == 50:
            raise InterruptedError("made-up crash")
        return build_record(page, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(writer, "response_or_revisit", build_record_or_fail)
        warc.write_archive(pages_df, str(tmp_path), NOON, SMALL_LAYOUT)
    with pytest.raises(FileNotFoundError):
        warc.read_archive(strained, str(tmp_path))
    warc.write_archive(pages_df, str(tmp_path), NOON, SMALL_LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path), NOON, SMALL_LAYOUT)


def test_edge_case_rows_round_trip(spark, tmp_path):
    forged_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: é", forged_record),
        (3, "a b\r\nX: é", forged_record),
        (None, "c", forged_record),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*rows, (4, "c", long_text), (5, "c", long_text)], PAGE_SCHEMA
        ),
        "payload",
        "shard",
        "size",
    )
    warc.write_archive(
        pages_df,
        str(tmp_path),
        NOON,
        warc.ArchiveLayout(min_shards=2, file_bytes=100, revisit_bytes=1),
    )
    records_df = warc.resolve_revisits(
        stage(warc.read_archive(spark, str(tmp_path)), "test")
    )
    assert_rows_equal(
        records_df.select("page_id", "uri", "record_type", "refers_to", "payload"),
        [
            (1, "about:blank", "response", None, b""),
            (2, "about:blank", "response", None, b""),
            (3, "a%20b%0D%0AX:%20%C3%A9", "response", None, forged_record.encode()),
            (None, "c", "revisit", 3, forged_record.encode()),
            (4, "c", "revisit", 5, long_text.encode()),
            (5, "c", "response", None, long_text.encode()),
        ],
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        warc.write_archive(
            create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path), NOON
        ).collect()
        == []
    )
    assert (
        warc.resolve_revisits(warc.read_archive(spark, str(tmp_path))).collect() == []
    )


CORRUPTIONS = {
    "length or digests": lambda content: content.replace(b"200 OK", b"200 Ok"),
    "manifest lists": lambda content: content[: content.rindex(b"WARC/1.1")],
}


@pytest.mark.parametrize("complaint", CORRUPTIONS)
def test_read_archive_detects_corruption(spark, archive, tmp_path, complaint):
    (tmp_path / "manifests").symlink_to(archive / "manifests")
    for name, content in read_warc_files(archive).items():
        (tmp_path / name).write_bytes(
            gzip.compress(CORRUPTIONS[complaint](gzip.decompress(content)))
        )
    with pytest.raises(Exception, match=complaint):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_archived_pages_round_trips_every_page(spark, data_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_parquet_rows(data_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = []
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if page_id == max_id_by_payload[payload]
            else ("revisit", max_id_by_payload[payload])
        )
        expected.append((page_id, len(payload), sha1(payload), *type_and_ref))
    assert_rows_equal(queries.archived_pages(spark, data_dir).drop("file"), expected)
