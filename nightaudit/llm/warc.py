"""Read and write WARC 1.1 web archives, with one gzip member per record.

Tasks access the files directly through Arrow's file systems.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightaudit.llm.frames import (
    CHUNK_BYTES,
    broadcast_if_small,
    split_batches,
    staged,
    staging,
)
from nightaudit.operators.groups import build_lookup_table
from nightaudit.sources.documents import open_folder
from nightaudit.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 14
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us"),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url``, ``captured_at`` (UTC) and ``html``.

    Returns the URI of each new ``archive``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id is written as a response and the others as revisit
    records. Duplicate rows each get a record, and rows with a null id are always responses. Null
    HTML defaults to an empty string, a null URL to ``about:blank``, and a null timestamp to the
    Unix epoch.

    Each file is written to a temporary path and renamed on completion. Task retries write to the
    same final paths.
    """
    target = Folder(pages.sparkSession, folder)
    target.create()
    prefix = f"{target.uri()}/{uuid.uuid4().hex[:12]}"
    captures = pages.selectExpr(
        "bigint(page_id) as page_id",
        "coalesce(nullif(url, ''), 'about:blank') as url",
        "coalesce(cast(captured_at as timestamp_ntz), timestamp_ntz'1970-01-01') as captured_at",
        "binary(coalesce(html, '')) as payload",
    ).withColumn("digest", F.sha2("payload", 256))

    with staging(pages.sparkSession) as stage:
        dedup_candidates = captures.where(
            F.length("payload") >= min_revisit_bytes
        ).dropna()
        dedup_candidates = stage(dedup_candidates.drop("payload"))
        first_capture = F.min(F.struct("page_id", "captured_at")).alias("original")
        originals = build_lookup_table(
            dedup_candidates, ["digest"], first_capture, F.count("*").alias("copies")
        )
        originals = stage(originals.where("copies > 1").drop("copies"))
        is_revisit = F.col("page_id") > F.col("original.page_id")
        records = captures.join(
            broadcast_if_small(originals, 10), "digest", "left"
        ).withColumn("original", F.when(is_revisit, F.col("original")))
        return staged(
            records.mapInArrow(
                lambda batches: _write(batches, prefix, archive_bytes), "archive string"
            )
        )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each ``archive``'s response and revisit records, with their ``offset`` and ``length``.

    A response's ``payload_bytes`` and SHA-256 ``payload_digest`` are computed from its ``payload``.
    A revisit has no payload and reports the original's values. Corrupt files raise an error.
    """

    def read_records(batches: Batches) -> Iterator[dict]:
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            fs, path = open_folder(archive)
            with fs.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for offset, length, record in _iter_gzip_members(stream):
                    yield _parse_record(record) | {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }

    uris = archives.select("archive").dropna().distinct()
    partitioned_uris = uris.repartition(max(uris.count(), 1))
    return partitioned_uris.mapInArrow(
        lambda batches: _to_record_batches(read_records(batches)),
        from_arrow_schema(_RECORD_SCHEMA, True),
    )


def fetch_records(captures: DataFrame) -> DataFrame:
    """Fetch records by ``archive``, ``offset`` and ``length``, in :func:`read_archives` format."""

    def read_records(batches: Batches) -> Iterator[dict]:
        for location in (row for batch in batches for row in batch.to_pylist()):
            fs, path = open_folder(location["archive"])
            with fs.open_input_file(path) as file:
                member = file.read_at(location["length"], location["offset"])
            yield _parse_record(zlib.decompress(member, wbits=31)) | location

    locations = captures.select("archive", "offset", "length").dropna()
    return locations.mapInArrow(
        lambda batches: _to_record_batches(read_records(batches)),
        from_arrow_schema(_RECORD_SCHEMA, True),
    )


def _write(batches: Batches, prefix: str, archive_bytes: int) -> Batches:
    fs, path = open_folder(prefix)
    task = TaskContext.get()
    members = (
        _build_capture_record(**row)
        for batch in split_batches(batches, "payload")
        for row in batch.to_pylist()
    )
    for file_index, first_member in zip(count(), members):
        suffix = f"-{task.partitionId():05}-{file_index:05}.warc.gz"
        temp_path = f"{path}{suffix}.{task.taskAttemptId()}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(_build_warcinfo_record(prefix.rpartition("/")[2] + suffix))
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= archive_bytes:
                    break
        fs.move(temp_path, path + suffix)
        yield pa.record_batch({"archive": [prefix + suffix]})


def _member(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {"Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 4, wbits=31
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _build_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _member(fields, b"software: nightaudit\r\nformat: WARC File Format 1.1\r\n")


def _build_capture_record(
    digest: str,
    page_id: int | None,
    url: str,
    captured_at: datetime,
    payload: bytes,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            url if page_id is None else page_id, captured_at, digest
        ),
        "WARC-Date": f"{captured_at.isoformat()}Z",
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return _member(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["captured_at"], digest
        ),
        "WARC-Refers-To-Date": f"{original['captured_at'].isoformat()}Z",
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _member(fields, http_headers)


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed contents of each gzip member."""
    offset, pending = 0, stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise EOFError(f"the archive ends within the record at offset {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    content_length = int(fields["content-length"])
    if body[content_length:] != b"\r\n\r\n":
        raise ValueError("each gzip member must hold exactly one record")
    http_headers, payload = _split_headers(body[:content_length])

    def parse_optional_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    parsed = {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "captured_at": datetime.fromisoformat(fields["warc-date"].removesuffix("Z")),
        "page_id": parse_optional_int(fields.get("warc-page-id")),
        "refers_to": parse_optional_int(fields.get("warc-refers-to-page-id")),
    }
    if parsed["record_type"] == "revisit":
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        return parsed | {
            "payload_bytes": parse_optional_int(http_headers.get("content-length")),
            "payload_digest": digest if algorithm == "sha256" else None,
        }
    digest = hashlib.sha256(payload).hexdigest()
    return parsed | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _to_record_batches(records: Iterator[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for record in records:
        if record["record_type"] in ("response", "revisit"):
            buffer.append(record)
            buffered_bytes += record["length"] + len(record.get("payload", b""))
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
