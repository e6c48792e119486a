"""Tests for web archives: lossless round trips, random access and on-disk formats."""

import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard

from spokehouse.llm.seekable import CorruptArchiveError, SeekableReader
from spokehouse.llm.warc_records import parse
from spokehouse.llm.web_archives import WebArchive
from tests.llm.corpora import frame, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "s" * 999
# Synthetic content that mimics the boundary between two WARC records.
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
ROWS = [
    *((n, f"http://example.org/{n}?q=%20", LARGE) for n in (3, 9, 5, None)),
    *((n, "about:blank", SMALL) for n in (10, 11)),
    (12, None, None),
    (13, "", ""),
    (14, f"http://example.org/ä {FORGED_WARC_HEADER}", FORGED_WARC_HEADER),
    (15, "http://example.org/long", generate_text(random.Random(0), 200_000)),
    *(
        (n, "http://example.org/", generate_text(random.Random(n), 300))
        for n in [*range(20, 80), 20]
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web") / "an archive"


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = WebArchive(spark, str(folder))
    archive.write(frame(spark, ROWS, PAGE_SCHEMA), frame_bytes=6000, bundle_bytes=5000)
    (folder / "bundles" / "left-by-a-lost-task").write_bytes(b"half a bundle")
    return archive


def test_pages_round_trip(archive):
    assert Counter(archive.pages().collect()) == Counter(
        (n, url, html or "") for n, url, html in ROWS
    )


def test_large_duplicate_payloads_become_revisit_records_referencing_max_id(archive):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 9) if html == LARGE and page_id != 9 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert Counter(row[:5] for row in archive.catalogue().collect()) == Counter(
        expected
    )


def test_records_are_fetched_by_id(archive):
    fetched = archive.fetch(archive.index().filter("page_id IN (14, 42, 43)")).collect()
    assert {r.page_id: r.payload.decode() for r in fetched} == {
        n: h for n, _, h in ROWS if n in (14, 42, 43)
    }


def test_bundles_are_seekable_zstandard_and_index_locates_records(archive, folder):
    entries = archive.index().collect()
    assert (
        max(entry.frame for entry in entries) > 0
        and max(entry.offset for entry in entries) > 0
    )
    for name in {entry.bundle for entry in entries}:
        data = (folder / "bundles" / name).read_bytes()
        frames = list(SeekableReader(io.BytesIO(data)).frames())
        assert struct.unpack("<IBI", data[-9:]) == (len(frames), 0, 0x8F92EAB1)
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert stream.read() == b"".join(frames)
        for entry in (entry for entry in entries if entry.bundle == name):
            record = frames[entry.frame][entry.offset : entry.offset + entry.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: <{entry.record_id}>".encode() in record


def test_detects_corruption(archive, folder):
    # The bytes are corrupted on purpose.
    entry = archive.index().filter("page_id = 10").first()
    data = (folder / "bundles" / entry.bundle).read_bytes()
    frame = SeekableReader(io.BytesIO(data)).frame(entry.frame)
    with pytest.raises(CorruptArchiveError):
        parse(frame.replace(b"sss", b"sts"), entry.offset)
    for corrupted in data[:-1], data[:40] + bytes(8) + data[48:], b"":
        with pytest.raises(CorruptArchiveError):
            SeekableReader(io.BytesIO(corrupted)).frame(0)


def test_deduplicates_skewed_payload_without_broadcast(spark, as_if_large, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(frame(spark, [(n, "u", LARGE) for n in range(100)], PAGE_SCHEMA))
    assert Counter(row.refers_to for row in archive.catalogue().collect()) == {
        99: 99,
        None: 1,
    }


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(frame(spark, [], PAGE_SCHEMA))
    assert archive.catalogue().collect() == archive.pages().collect() == []
