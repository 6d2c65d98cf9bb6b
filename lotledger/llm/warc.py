"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record, a JSON summary of its headers, digests and links, and
a ``conversion`` record with its visible text. Both reference the response, and the metadata record
also references the conversion record. Record IDs are derived deterministically from the response,
so task retries write identical bytes. No shuffle is required.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from lotledger.llm.batches import batch_udf
from lotledger.llm.frames import store, with_struct_fields
from lotledger.llm.warc_format import (
    RECORD_END,
    Message,
    Page,
    build_record,
    decode_text,
    digest,
    decode_body,
    parse_record,
    parse_response,
    parse_html,
    split_records,
)

_LINK_FIELDS = "status refers_to target_uri payload_digest metadata_id conversion_id text_digest".split()
_DERIVED_TYPE = pa.struct(
    [(name, pa.string()) for name in _LINK_FIELDS]
    + [("metadata_record", pa.binary()), ("conversion_record", pa.binary())]
)
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_BATCH_BYTES = 2**22
# A gzip member ends with the most significant byte of its uncompressed size, which is 0 below 16 MB.
_MEMBER_END = b"\0"


def derive_records(
    records: DataFrame, record_col: str = "record", max_inflated_bytes: int = 2**28
) -> DataFrame:
    """Add ``metadata_record`` and ``conversion_record`` columns for each response in ``records``.

    Also adds the response's ID as ``refers_to``, its ``target_uri`` and ``payload_digest``, the new
    ``metadata_id`` and ``conversion_id``, the ``text_digest``, and a ``status``:

    - ``converted``: both records were created. An empty page produces empty text.
    - ``not_text``, ``unreadable`` or ``digest_mismatch``: only the metadata record was created. A
      body that decompresses to more than ``max_inflated_bytes`` is unreadable.
    - ``not_response`` or ``malformed``: neither was created. NULL and empty values are malformed.

    All rows are preserved, and duplicates produce identical records. Existing columns with the same
    name as an output column are replaced. Pages are never truncated, and an empty input returns an
    empty DataFrame.
    """

    def derive_batch(batch: pa.Array) -> pa.Array:
        rows = [
            _derive_record(record or b"", max_inflated_bytes)
            for record in batch.to_pylist()
        ]
        return pa.array(rows, _DERIVED_TYPE)

    derived = batch_udf(lambda: derive_batch, _DERIVED_TYPE)(
        col(record_col).cast("binary")
    )
    return with_struct_fields(records, derived)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its source ``path``.

    Each task loads a whole file into memory and decompresses it incrementally. Files are typically
    1 GB and must be under 2 GB. A truncated or corrupt gzip stream ends with one NULL record.
    """

    def split_files(file_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("record", pa.binary())])
        for batch in file_batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _iter_record_batches(content.as_py()):
                    yield pa.record_batch([[file_path] * len(records), records], schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(split_files, "path string, record binary")


def write_warc(
    records: DataFrame, record_col: str, path: str, compression: str = "gzip"
) -> None:
    """Write non-NULL records to a new directory, with one WARC file per partition.

    ``compression`` must be gzip or none. Each record is gzipped separately, which WARC readers rely
    on for random access by offset. Files use Spark's default names.
    """
    if compression not in ("gzip", "none"):
        raise ValueError("An archive's compression is gzip or none.")
    record, terminator = col("record"), RECORD_END
    records = records.select(col(record_col).cast("binary").alias("record")).dropna()
    if compression == "gzip":
        records = records.withColumn(
            "record", batch_udf(lambda: _gzip_each, pa.binary())(record)
        )
        terminator = _MEMBER_END
    # The text writer passes raw bytes through and restores the stripped terminator via lineSep.
    stripped_record = substring(record, 1, length(record) - len(terminator)).cast(
        "string"
    )
    records.select(stripped_record).write.text(
        path, compression="none", lineSep=terminator.decode()
    )


def build_derivatives(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Derive metadata and text records from WARC files and write them under ``output_path``.

    Creates the ``metadata`` and ``conversion`` directories. Returns the source ``path`` and the
    remaining :func:`derive_records` columns, which report the outcome for every input record.
    """
    derived_df = store(
        derive_records(read_warc(spark, input_path)).drop("record"), "derivatives"
    )
    for record_type in ("metadata", "conversion"):
        write_warc(derived_df, f"{record_type}_record", f"{output_path}/{record_type}")
    return derived_df.select("path", *_LINK_FIELDS)


def _gzip_each(records: pa.Array) -> pa.Array:
    members = (gzip.compress(record, 6, mtime=0) for record in records.to_pylist())
    empty_member = gzip.compress(b"", mtime=0)
    terminated = [
        member if member.endswith(_MEMBER_END) else member + empty_member
        for member in members
    ]
    return pa.array(terminated, pa.binary())


def _iter_record_batches(content: bytes) -> Iterator[list[bytes | None]]:
    stream = io.BytesIO(content)
    records, batch_bytes = [], 0
    try:
        for record in split_records(
            gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
        ):
            records.append(record)
            batch_bytes += len(record)
            if batch_bytes >= _BATCH_BYTES:
                yield records
                records, batch_bytes = [], 0
    except (EOFError, gzip.BadGzipFile, zlib.error):
        records.append(None)
    yield records


def _derive_record(record: bytes, max_inflated_bytes: int) -> dict:
    try:
        source = parse_record(record)
    except ValueError:
        return {"status": "malformed"}
    refers_to = source.field("WARC-Record-ID")
    uri = source.field("WARC-Target-URI")
    result = {"refers_to": refers_to, "target_uri": uri}
    if source.field("WARC-Type") != "response":
        return {**result, "status": "not_response"}

    block_digest = digest(source.body)
    status, response, page = _read_response(source, block_digest, max_inflated_bytes)
    result.update(status=status, payload_digest=response and digest(response.body))
    date = source.field("WARC-Date")

    def add_derived_record(record_type: str, content_type: str, block: bytes) -> str:
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{refers_to} {block_digest} {record_type}"
        )
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": result.get("conversion_id"),
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        result[f"{record_type}_id"] = fields["WARC-Record-ID"]
        result[f"{record_type}_record"] = build_record(fields, block)
        return fields["WARC-Block-Digest"]

    metadata = {
        "status": status,
        "warc": {
            "headers": source.fields,
            "length": len(source.body),
            "digest": block_digest,
        },
    }
    if response:
        metadata["http"] = {
            "status_line": response.first_line,
            "headers": response.fields,
            "length": len(response.body),
            "digest": result["payload_digest"],
        }
    if page:
        text_digest = add_derived_record(
            "conversion", "text/plain; charset=utf-8", page.text.encode()
        )
        metadata["page"] = {
            "title": page.title,
            "links": page.links,
            "digest": text_digest,
        }
        result["text_digest"] = text_digest
    add_derived_record(
        "metadata",
        "application/json",
        json.dumps(metadata, separators=(",", ":")).encode(),
    )
    return result


def _read_response(
    source: Message, block_digest: str, max_inflated_bytes: int
) -> tuple[str, Message | None, Page | None]:
    """Return a response record's status, plus its HTTP message and page if they can be parsed."""
    declared_digest = (source.field("WARC-Block-Digest") or "").upper()
    response = None
    try:
        response = parse_response(source.body)
        # Digests that use another algorithm or encoding are preserved but not verified.
        is_verifiable = declared_digest.startswith("SHA1:") and len(
            declared_digest
        ) == len(block_digest)
        if is_verifiable and declared_digest != block_digest.upper():
            return "digest_mismatch", response, None
        content_type = response.field("Content-Type") or ""
        media_type = content_type.partition(";")[0].strip().lower()
        if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
            return "not_text", response, None
        text = decode_text(decode_body(response, max_inflated_bytes), content_type)
        page = parse_html(text) if media_type in _HTML_TYPES else Page(None, text, [])
    except ValueError:
        return "unreadable", response, None
    return "converted", response, page
