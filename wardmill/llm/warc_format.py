"""Encode and decode WARC 1.1 (ISO 28500) records. Each is a separate gzip member to allow random access."""

import base64
import hashlib
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_NO_URI = "about:blank"


class Record(NamedTuple):
    """A captured page. A revisit record has no payload, only the size and SHA-1 digest of the original payload."""

    page_id: int | None
    url: str | None
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None


RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string"
)


def encode_warcinfo(date: str, label: str) -> bytes:
    """Encode the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, label),
        "WARC-Date": date,
    }
    block = b"software: wardmill\r\nformat: WARC File Format 1.1\r\n"
    return _encode_gzip_member(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def encode_record(record: Record, date: str) -> bytes:
    """Encode a response or revisit record. Extension headers store page ids and any URL that is not a valid URI."""
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(
            date, record.page_id, record.url, record.payload_digest
        ),
        "WARC-Date": date,
        **_encode_url_fields("WARC-Target-URI", "Page-URL", record.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record.payload_digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": record.page_id,
    }
    if record.record_type == "revisit":
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, record.refers_to, record.refers_to_url, record.payload_digest
            ),
            "WARC-Refers-To-Date": date,
            **_encode_url_fields(
                "WARC-Refers-To-Target-URI", "Refers-To-Page-URL", record.refers_to_url
            ),
            "Refers-To-Page-ID": record.refers_to,
        }
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return _encode_gzip_member(
        headers, http_template % record.payload_bytes + (record.payload or b"")
    )


def decode_record(member: bytes) -> Record:
    """Decode a record from one gzip member. Raises ValueError on truncation or a payload digest mismatch."""
    try:
        content = zlib.decompress(member, wbits=31)
    except zlib.error as error:
        raise ValueError(f"Damaged WARC record: {error}") from error
    headers, body = _split_headers(content)
    if (
        not content.startswith(b"WARC/")
        or body[int(headers["content-length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError(
            "Damaged WARC record: its block does not have the stated length."
        )
    http_headers, payload = _split_headers(body[:-4])
    digest = base64.b32decode(
        headers["warc-payload-digest"].removeprefix("sha1:")
    ).hex()
    is_revisit = headers["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"Damaged WARC record {headers['warc-record-id']}: its payload does not fit its digest."
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return Record(
        page_id,
        _decode_url_fields(headers, "warc-target-uri", "page-url"),
        headers["warc-type"],
        None if is_revisit else payload,
        int(http_headers["content-length"]) if is_revisit else len(payload),
        digest,
        refers_to,
        _decode_url_fields(headers, "warc-refers-to-target-uri", "refers-to-page-url"),
    )


def _encode_url_fields(uri_field: str, raw_url_field: str, url: str | None) -> dict:
    if url is None:
        return {uri_field: _NO_URI}
    uri = quote(url, _URI_PUNCTUATION) or _NO_URI
    return {
        uri_field: uri,
        raw_url_field: (
            None if url == uri != _NO_URI else base64.b64encode(url.encode()).decode()
        ),
    }


def _decode_url_fields(headers: dict, uri_field: str, raw_url_field: str) -> str | None:
    if raw_url_field in headers:
        return base64.b64decode(headers[raw_url_field]).decode()
    return None if headers.get(uri_field) == _NO_URI else headers.get(uri_field)


def _record_id(*key_parts) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_gzip_member(headers: dict, block: bytes) -> bytes:
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    content = (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(content, level=4, wbits=31)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body
