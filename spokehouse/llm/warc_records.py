"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
import string
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

from spokehouse.llm.seekable import CorruptArchiveError

_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PLACEHOLDER_URL = "about:blank"


class WarcRecord(NamedTuple):
    """An archived page. A revisit record omits the payload but keeps its length and digest."""

    record_id: str
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def serialize(record: WarcRecord, date: str) -> bytes:
    """Serialize a record to bytes.

    Two extension fields store the page id and any URL that the target URI cannot round-trip.
    """
    is_revisit = record.refers_to_record is not None
    block = b"%s%d%s%s" % (
        _HTTP_HEADER,
        record.payload_bytes,
        _HEADER_TERMINATOR,
        record.payload or b"",
    )
    uri = quote(record.url or _PLACEHOLDER_URL, safe=string.punctuation)
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    needs_page_url = record.url is not None and (
        uri != record.url or uri == _PLACEHOLDER_URL
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{record.refers_to_record}>" if is_revisit else None,
        "Page-ID": record.page_id,
        "Page-URL": quote(record.url) if needs_page_url else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        (b"WARC/1.1", header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR)
    )


def parse(data: bytes, start: int = 0) -> tuple[WarcRecord, int]:
    """Parse the record at ``start`` and return it with its end offset.

    Raises ``CorruptArchiveError`` if the payload does not match its digest.
    """
    header_end = data.find(_HEADER_TERMINATOR, start)
    if not data.startswith(b"WARC/1.", start) or header_end < 0:
        raise CorruptArchiveError(f"no record starts at byte {start}")
    lines = data[start:header_end].decode().split("\r\n")[1:]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    block_start = header_end + len(_HEADER_TERMINATOR)
    block_end = block_start + int(fields["content-length"])
    http_header, _, payload = data[block_start:block_end].partition(_HEADER_TERMINATOR)

    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if fields["warc-type"] == "revisit":
        refers_to = fields["warc-refers-to"][1:-1]
        payload = None
        size = int(http_header.split()[-1])
    elif hashlib.sha1(payload).hexdigest() == digest:
        refers_to, size = None, len(payload)
    else:
        raise CorruptArchiveError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )

    uri = fields["warc-target-uri"]
    url = (
        unquote(fields["page-url"])
        if "page-url" in fields
        else None if uri == _PLACEHOLDER_URL else uri
    )
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    record = WarcRecord(
        fields["warc-record-id"][1:-1], page_id, url, refers_to, size, digest, payload
    )
    return record, block_end + len(_HEADER_TERMINATOR)


def parse_all(data: bytes) -> Iterator[WarcRecord]:
    """Yield every record in ``data``."""
    start = 0
    while start < len(data):
        record, start = parse(data, start)
        yield record
