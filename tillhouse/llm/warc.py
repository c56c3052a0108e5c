"""Derive metadata (WAT) and plain-text (WET) records from web crawl responses."""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.page_content import PageContent, parse_page
from tillhouse.llm.warc_format import (
    DamagedRecordError,
    Headers,
    decode_payload,
    verify_digest,
    compute_digest,
    format_header,
    read_records,
    split_response,
)
from tillhouse.operators.columns import column

RECORD_SCHEMA = """
    record_type string, record_id string, refers_to string, target_uri string, date string, block_digest string,
    source_block_digest string, source_payload_digest string, source_verified boolean, problem string,
    header string, block string
"""
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
OUTPUT_BATCH_CHARS = 4 << 20


def _extract_content(
    http: Headers, payload: bytes, max_inflated_bytes: int
) -> PageContent | None:
    """Extract HTML or text content, else return None. Without a content type, a leading ``<`` implies HTML."""
    media_type = (http.get("Content-Type") or "").partition(";")[0].strip().lower()
    if "html" in media_type or (not media_type and payload.lstrip().startswith(b"<")):
        return parse_page(decode_payload(http, payload, max_inflated_bytes))
    return (
        PageContent(decode_payload(http, payload, max_inflated_bytes))
        if media_type.startswith("text/")
        else None
    )


def _build_envelope(
    warc: Headers, http: Headers, payload: bytes, page: PageContent | None, source: dict
) -> str:
    response = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), http.first_line.split(maxsplit=2))
        ),
        "Headers": http.as_json(),
        "Entity-Length": len(payload),
        "Entity-Digest": source["source_payload_digest"],
    }
    if page:
        response["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload_metadata = {
        "Block-Digest": source["source_block_digest"],
        "HTTP-Response-Metadata": response,
    }
    envelope = {
        "Format": warc.first_line,
        "WARC-Header-Metadata": warc.as_json(),
        "Payload-Metadata": payload_metadata,
    }
    return json.dumps({"Envelope": envelope})


def _iter_derived_records(
    warc: Headers, block: bytes, max_inflated_bytes: int
) -> Iterator[dict]:
    http, payload = split_response(block)
    block_digest = warc.get("WARC-Block-Digest")
    payload_digest = warc.get("WARC-Payload-Digest")
    digest_checks = {
        verify_digest(block_digest, block),
        verify_digest(payload_digest, payload),
    } - {None}
    source = {
        "refers_to": warc.get("WARC-Record-ID"),
        "target_uri": warc.get("WARC-Target-URI"),
        "date": warc.get("WARC-Date"),
        "source_block_digest": block_digest or compute_digest(block),
        "source_payload_digest": payload_digest or compute_digest(payload),
        "source_verified": all(digest_checks) if digest_checks else None,
    }
    source_key = " ".join(
        str(source[name])
        for name in ("refers_to", "target_uri", "date", "source_block_digest")
    )
    try:
        page, error = _extract_content(http, payload, max_inflated_bytes), None
    except DamagedRecordError as exc:
        page, error = None, str(exc)

    blocks = {"metadata": _build_envelope(warc, http, payload, page, source)} | (
        {"conversion": page.text} if page else {}
    )
    ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_key}').urn}>"
        for kind in blocks
    }
    for kind, text in blocks.items():
        data = text.encode(errors="replace")
        record = {
            "record_type": kind,
            "record_id": ids[kind],
            "block_digest": compute_digest(data),
            "problem": error,
        }
        header_fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Date": source["date"],
            "WARC-Target-URI": source["target_uri"],
            "WARC-Refers-To": source["refers_to"],
            "WARC-Concurrent-To": ids.get("conversion") if kind == "metadata" else None,
            "WARC-Block-Digest": record["block_digest"],
            "WARC-Source-Payload-Digest": source["source_payload_digest"],
            "Content-Type": CONTENT_TYPES[kind],
            "Content-Length": len(data),
        }
        yield {
            **source,
            **record,
            "header": format_header(header_fields),
            "block": data,
        }


def _iter_archive_rows(archive: bytes, max_inflated_bytes: int) -> Iterator[dict]:
    for record in read_records(archive):
        if isinstance(record, DamagedRecordError):
            yield {"problem": str(record)}
        elif (record[0].get("WARC-Type") or "").lower() == "response":
            yield from _iter_derived_records(*record, max_inflated_bytes)


def derive_records(
    archives: DataFrame,
    key: str = "path",
    content: str = "content",
    max_inflated_bytes: int = 256 << 20,
) -> DataFrame:
    """Derive a ``metadata`` record for each response, plus a ``conversion`` record for HTML and text responses.

    Each ``content`` value holds any number of plain or gzipped WARC records, so the input can have one response per
    row or come from Spark's ``binaryFile`` source. No shuffle is needed. Output rows contain ``key`` and the columns
    of ``RECORD_SCHEMA``, where ``header`` and ``block`` make up the serialized record.

    Both records reference the response's ID, and the metadata record also references its conversion record. The
    metadata includes all WARC and HTTP headers and the page's title, meta tags and links. Source digests are preserved
    if present and computed otherwise; ``source_verified`` indicates whether the declared digests match. IDs and dates
    are derived from the source, so retries and duplicate rows produce identical records.

    Other record types and null or empty content produce no rows; an empty page produces an empty conversion record.
    Malformed records produce a row with only ``key`` and ``problem`` set. If a payload cannot be decoded or
    decompresses to more than ``max_inflated_bytes``, only its metadata record is emitted, with ``problem`` set. Keys
    may be null, and other columns are ignored.
    """
    input_df = archives.select(
        column(key).alias("key"), column(content).cast("binary").alias("content")
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(RECORD_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for archive_key, archive in zip(batch["key"].to_pylist(), batch["content"]):
                for row in _iter_archive_rows(
                    archive.as_py() or b"", max_inflated_bytes
                ):
                    rows.append({"key": archive_key, **row})
                    buffered_bytes += len(row.get("block", ""))
                    if buffered_bytes > OUTPUT_BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return input_df.mapInArrow(derive_batches, schema).withColumnRenamed("key", key)


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC files to a new directory, partitioned by ``record_type``."""
    serialized_df = records.where("record_type IS NOT NULL").select(
        "record_type", concat("header", "block")
    )
    serialized_df.write.partitionBy("record_type").text(
        path, compression=compression, lineSep="\r\n\r\n"
    )
