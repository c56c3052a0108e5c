"""Parse and format WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

CHUNK_BYTES = 1 << 24
INFLATE_CHUNK_BYTES = 1 << 18
GZIP_MAGIC = b"\x1f\x8b"
# Content encodings decompressed with Arrow, mapped to their Arrow codec names.
ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
# Browsers decode these charsets using a superset, and pages rely on that (WHATWG Encoding Standard).
CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
    "tis-620": "cp874",
}

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
# Excludes Python codecs that are not web charsets, such as punycode and unicode-escape.
_WEB_CODEC = re.compile(
    r"ascii|shift_jis|tis-620|(?:big5|cp|euc_|gb|iso2022_|iso8859-|koi8-|mac-|utf-8|utf-16).*"
)


class DamagedRecordError(ValueError):
    """A WARC record or its payload could not be parsed or decoded."""


class Headers:
    """A start line and header fields, with original order and case preserved. Lookups are case-insensitive."""

    def __init__(self, raw_headers: bytes):
        try:
            text = raw_headers.decode()
        except UnicodeDecodeError:
            text = raw_headers.decode("latin-1")
        unfolded = text.replace("\r", "").replace("\n ", " ").replace("\n\t", " ")
        self.first_line, *lines = unfolded.split("\n")
        parts = (line.partition(":") for line in lines)
        self.fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        self._first_values = {
            name.lower(): value for name, value in reversed(self.fields)
        }

    def get(self, name: str) -> str | None:
        """Return the first value of a field, or None if it is missing."""
        return self._first_values.get(name.lower())

    def as_json(self) -> dict[str, str | list[str]]:
        """Return all fields as a dict, with repeated fields mapped to a list of values."""
        grouped = {}
        for name, value in self.fields:
            grouped.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in grouped.items()
        }


def _parse_record(
    first_line: bytes, stream: io.BufferedIOBase
) -> tuple[Headers, bytes] | DamagedRecordError:
    lines = [first_line]
    while (line := stream.readline()).strip():
        lines.append(line)
    headers = Headers(b"".join(lines))
    length = headers.get("Content-Length") or ""
    if not re.fullmatch(r"[0-9]{1,18}", length):
        return DamagedRecordError("no valid Content-Length")
    chunks, remaining_bytes = [], int(length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return (
        DamagedRecordError("the block is cut short")
        if remaining_bytes
        else (headers, b"".join(chunks))
    )


def read_records(
    archive: bytes,
) -> Iterator[tuple[Headers, bytes] | DamagedRecordError]:
    """Yield the headers and block of each record in a plain or gzipped archive.

    Each corrupt section yields a single error, and parsing resumes at the next line that starts a record.
    """
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    in_corrupt_section = False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                record = _parse_record(line, stream)
                in_corrupt_section = isinstance(record, DamagedRecordError)
                yield record
            elif line.strip() and not in_corrupt_section:
                in_corrupt_section = True
                yield DamagedRecordError("no WARC record starts here")
    except (OSError, EOFError, zlib.error):
        yield DamagedRecordError("the gzip stream is broken")


def format_header(fields: Mapping[str, object]) -> str:
    """Serialize a record header, including the blank line before the block. Fields set to None are omitted."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n"


def compute_digest(data: bytes) -> str:
    """Compute the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected_digest: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest against ``data``. Return None if it is missing or its algorithm is unsupported."""
    label, _, value = (expected_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.lower() == actual.hex() or value.upper().rstrip(
        "="
    ) == base64.b32encode(actual).decode().rstrip("=")


def split_response(block: bytes) -> tuple[Headers, bytes]:
    """Split a block into HTTP headers and the raw payload. A non-HTTP block is treated entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return Headers(b""), block
    raw_headers, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return Headers(raw_headers), b"".join(payload)


def _decode_chunked(payload: bytes) -> bytes:
    """Decode a chunked payload, or return it unchanged, since some crawlers dechunk but keep the original headers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(payload, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(size_line.end() + size, len(payload))
        chunks.append(payload[size_line.end() : offset])
    return payload


def _decompress_payload(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    """Decompress a payload according to its content encoding, stopping once the output exceeds ``max_bytes``.

    Some crawlers store gzip payloads already decompressed, and some servers send ``deflate`` without a zlib header.
    """
    if payload.startswith(GZIP_MAGIC):
        return zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(
            payload, max_bytes + 1
        )
    if encoding in ("identity", "gzip", "x-gzip") or not payload:
        return payload
    if encoding == "deflate":
        has_header = (
            payload[0] & 0x0F == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
        )
        return zlib.decompressobj(
            zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
        ).decompress(payload, max_bytes + 1)
    if encoding not in ARROW_CODECS:
        raise DamagedRecordError(f"the content encoding {encoding} is not supported")
    decompressed = bytearray()
    with pa.CompressedInputStream(
        pa.BufferReader(payload), ARROW_CODECS[encoding]
    ) as stream:
        while len(decompressed) <= max_bytes and (
            chunk := stream.read(INFLATE_CHUNK_BYTES)
        ):
            decompressed += chunk
    return bytes(decompressed)


def _parse_declared_codec(declaration: str) -> str | None:
    """Return the codec for the charset declared in a header or page prefix, or None if no web charset is declared."""
    charset_match = _CHARSET.search(declaration)
    try:
        name = codecs.lookup(charset_match[1]).name if charset_match else ""
    except LookupError:
        return None
    return CHARSET_SUPERSETS.get(name, name) if _WEB_CODEC.fullmatch(name) else None


def _detect_codec(http: Headers, payload: bytes) -> str:
    """Detect the codec using browser precedence: byte order mark, then HTTP headers, then the in-page declaration."""
    if payload.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    if header_codec := _parse_declared_codec(http.get("Content-Type") or ""):
        return header_codec
    # Ignore an in-page UTF-16 declaration: if it is readable as ASCII, the page cannot be UTF-16.
    page_codec = _parse_declared_codec(payload[:1024].decode("latin-1"))
    return page_codec if page_codec and not page_codec.startswith("utf-16") else "utf-8"


def decode_payload(http: Headers, payload: bytes, max_inflated_bytes: int) -> str:
    """Dechunk and decompress a payload, then decode it with the detected charset, defaulting to UTF-8."""
    if "chunked" in (http.get("Transfer-Encoding") or "").lower():
        payload = _decode_chunked(payload)
    try:
        decompressed = _decompress_payload(
            payload,
            (http.get("Content-Encoding") or "identity").lower(),
            max_inflated_bytes,
        )
    except (zlib.error, OSError) as exc:
        raise DamagedRecordError("the compressed payload is broken") from exc
    if decompressed is not payload and len(decompressed) > max_inflated_bytes:
        raise DamagedRecordError(
            f"the payload inflates to over {max_inflated_bytes} bytes"
        )
    return decompressed.decode(_detect_codec(http, decompressed), errors="replace")
