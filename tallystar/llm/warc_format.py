"""Serialize captures as WARC 1.1 records and parse records from a byte stream."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

# Terminates both the record header and the record itself.
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The metadata record field that holds the page id.
PAGE_ID_FIELD = "page-id"
# Records are compressed individually, so higher levels are slower for little gain.
GZIP_LEVEL = 1

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_LINE_ENDS = re.compile(rb"[\r\n]*")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_HOST_AND_TARGET = re.compile(r"://([^/?#]*)/?([^#]*)")


class Page(NamedTuple):
    """The key of a capture, from which any task can derive the same record ids."""

    page_id: int | None
    url: str | None
    sha1: bytes

    def record_id(self, warc_type: str) -> str:
        name = f"{warc_type} {self.page_id} {self.sha1.hex()} {self.url!a}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    @property
    def uri(self) -> str | None:
        """The URL with header-unsafe characters percent-encoded."""
        return self.url and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), self.url)


class Record(NamedTuple):
    """A parsed WARC record.

    Attributes:
        type: The WARC-Type, or "damaged" for malformed or truncated data.
        declared_digest: The WARC-Payload-Digest as written, such as "sha1:...".
        head: The HTTP start line and headers, or the text of an `application/warc-fields` block.
        payload_sha1: The base32 SHA-1 computed from the actual payload.
    """

    record_id: str
    type: str | None
    target_uri: str | None = None
    date: str | None = None
    concurrent_to: tuple[str, ...] = ()
    refers_to: str | None = None
    declared_digest: str | None = None
    head: str | None = None
    payload_bytes: int = 0
    payload_sha1: str | None = None
    payload: bytes | None = None


def serialize_capture(
    page: Page, payload: bytes, original: Page | None, date: str
) -> bytes:
    """Serialize a page's response (or revisit), request and metadata as separate gzip members."""
    uri = page.uri
    response_id = page.record_id("response")
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    response = {"WARC-Type": "response", "WARC-Record-ID": response_id, **common}
    response["WARC-Payload-Digest"] = f"sha1:{base64.b32encode(page.sha1).decode()}"
    response["Content-Type"] = "application/http;msgtype=response"
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is None:
        message = f"{head}Content-Length: {len(payload)}\r\n\r\n".encode() + payload
    else:
        message = f"{head}\r\n".encode()
        response |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id("response"),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
        }

    def build_related_record(warc_type: str, content_type: str, block: str) -> bytes:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": page.record_id(warc_type),
            **common,
        }
        fields |= {"WARC-Concurrent-To": response_id, "Content-Type": content_type}
        return _build_gzip_member(fields, block.encode())

    host, target = (
        match.groups() if (match := _HOST_AND_TARGET.search(uri or "")) else ("", "")
    )
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page.page_id is None else f"{PAGE_ID_FIELD}: {page.page_id}\r\n"
    return (
        _build_gzip_member(response, message)
        + build_related_record("request", "application/http;msgtype=request", request)
        + build_related_record("metadata", "application/warc-fields", metadata)
    )


def _build_gzip_member(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        header + block + BLANK_LINE, GZIP_LEVEL, wbits=zlib.MAX_WBITS + 16
    )


class RecordReader:
    """Incrementally parses the byte stream of one archive into records.

    Content-Length determines where a record ends, regardless of payload content. Malformed or
    truncated data is reported as a "damaged" record, and parsing resumes at the next version line.
    """

    def __init__(self, file: str):
        self.file = file
        self._pending = b""
        self._passed = 0

    def feed(self, data: bytes, is_last: bool = False) -> Iterator[Record]:
        """Append `data` to the buffer and yield all complete records."""
        data, pos = self._pending + data, 0
        while (pos := _LINE_ENDS.match(data, pos).end()) < len(data):
            fallback_id = f"{self.file}#{self._passed + pos}"
            fields, start, end = _parse_header(data, pos)
            if fields and data.startswith(BLANK_LINE, end):
                yield _parse_record(fields, data[start:end], fallback_id)
                pos = end
                continue
            next_header = _VERSION.search(data, pos + 1)
            needs_more_data = not next_header or (
                fields and end + len(BLANK_LINE) > len(data)
            )
            if needs_more_data and not is_last:
                break
            end = next_header.start() if next_header else len(data)
            yield Record(
                fallback_id, "damaged", payload_bytes=end - pos, payload=data[pos:end]
            )
            pos = end
        self._pending, self._passed = data[pos:], self._passed + pos


def _parse_header(data: bytes, pos: int) -> tuple[dict[str, str], int, int]:
    """Return the header fields, keyed by lowercase name, and the block's start and end offsets.

    A missing or invalid header yields no fields. Values of a repeated field are joined by a space.
    """
    version = _VERSION.match(data, pos)
    end = data.find(BLANK_LINE, pos)
    if not version or end < 0:
        return {}, pos, pos
    fields: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", data[version.end() : end].decode(errors="replace")
    ).split("\r\n"):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]} {value}" if name in fields else value
    length = fields.get("content-length", "")
    start = end + len(BLANK_LINE)
    is_valid_length = length.isascii() and length.isdigit() and len(length) < 19
    return (fields, start, start + int(length)) if is_valid_length else ({}, pos, pos)


def _parse_record(fields: dict[str, str], block: bytes, fallback_id: str) -> Record:
    content_type = fields.get("content-type", "").lower()
    head = None
    payload = block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    warc_type = fields.get("warc-type")
    uri = fields.get("warc-target-uri")
    has_payload = payload or warc_type in ("response", "resource")
    return Record(
        fields.get("warc-record-id") or fallback_id,
        warc_type,
        uri and uri.strip("<>"),
        fields.get("warc-date"),
        tuple(fields.get("warc-concurrent-to", "").split()),
        fields.get("warc-refers-to"),
        fields.get("warc-payload-digest"),
        None if head is None else head.decode(errors="replace"),
        len(payload),
        (
            base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if has_payload
            else None
        ),
        payload,
    )
