"""Serialization of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import hashlib
import json
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptRecord(ValueError):
    """Raised when the bytes at an indexed location do not match the record the index describes."""


class WarcRecord(NamedTuple):
    """A page capture. A revisit record has no payload and refers to the response that stores it."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _build_uri_fields(name: str, url: str | None) -> dict[str, str]:
    """Build the standard URI field, plus an `Exact-` field if the URL is null or not header-safe."""
    safe_url = quote(url, safe=string.punctuation) if url else "about:blank"
    return {f"WARC-{name}": safe_url} | (
        {} if safe_url == url else {f"Exact-{name}": json.dumps(url)}
    )


def _read_uri(headers: dict[str, str], name: str) -> str | None:
    exact_url_json = headers.get(f"Exact-{name}")
    return json.loads(exact_url_json) if exact_url_json else headers.get(f"WARC-{name}")


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def serialize_record(
    record: WarcRecord, warc_date: str, compression_level: int
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        record.payload or b""
    )
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": warc_date,
        **_build_uri_fields("Target-URI", record.url),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "Page-ID": record.page_id,
    }
    if record.record_type == "revisit":
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(record.refers_to, record.payload_digest),
            **_build_uri_fields("Refers-To-Target-URI", record.refers_to_url),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": record.refers_to,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def deserialize_record(member: bytes, expected_digest: str) -> WarcRecord:
    """Parse a record from a gzip member and verify its payload digest against `expected_digest`."""
    warc_headers, content = _parse_message(gzip.decompress(member))
    http_headers, body = _parse_message(content[: int(warc_headers["Content-Length"])])
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    header_digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    actual_digest = header_digest if is_revisit else hashlib.sha256(body).hexdigest()
    if not actual_digest == header_digest == expected_digest:
        raise CorruptRecord(
            f"{warc_headers['WARC-Record-ID']} has the digest {actual_digest}, not {expected_digest}"
        )
    return WarcRecord(
        page_id=int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None,
        url=_read_uri(warc_headers, "Target-URI"),
        record_type=warc_headers["WARC-Type"],
        payload_bytes=int(http_headers["Content-Length"]) if is_revisit else len(body),
        payload_digest=actual_digest,
        refers_to=int(warc_headers["Refers-To-Page-ID"]) if is_revisit else None,
        refers_to_url=_read_uri(warc_headers, "Refers-To-Target-URI"),
        payload=None if is_revisit else body,
    )
