"""Serialize and parse WARC 1.1 records. Headers derive from the page and the given date, so output is deterministic."""

import base64
import hashlib
import json
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# URI reserved characters, plus "%" so that existing escapes are not encoded again.
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"


class Capture(NamedTuple):
    """The fields that uniquely identify a record."""

    url: str | None
    page_id: int | None
    payload_sha256: str

    @property
    def uri(self) -> str:
        return quote(self.url, safe=_URI_PUNCTUATION) if self.url else "about:blank"


def warcinfo(file_name: str, date: str) -> bytes:
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    fields = b"software: quartermill\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo", _record_id(date, file_name), date, headers, fields
    )


def response_or_revisit(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialize a page as a response record, or as a revisit record without the payload if ``original`` is given."""
    headers = {
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload)
    if original is None:
        return _serialize_record(
            "response", _record_id(date, *page), date, headers, http_head + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, *original),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(
        "revisit", _record_id(date, *page), date, headers, http_head
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's headers and payload (None for non-responses). Raise ``ValueError`` on a corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        payload = (
            block.partition(_BLANK_LINE)[2]
            if headers.get("WARC-Type") == "response"
            else None
        )
        is_valid = stream.read(len(_BLANK_LINE)) == _BLANK_LINE and headers.get(
            "WARC-Block-Digest"
        ) == _digest(block)
        if not is_valid or (
            payload is not None
            and headers.get("WARC-Payload-Digest") != _digest(payload)
        ):
            raise ValueError(
                f"record {headers.get('WARC-Record-ID')} does not match its length or digests"
            )
        yield headers, payload


def _serialize_record(
    record_type: str,
    record_id: str,
    date: str,
    extra_headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **extra_headers,
    }
    headers |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"
