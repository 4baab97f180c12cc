"""Utilities for listing, reading and writing individual files on executors.

Drop folders and exports need features that Spark's file sources lack: listing empty files and
files whose names start with ``_`` or ``.``, reading only the files named in a DataFrame, and
controlling output file names. These helpers use PyArrow file systems instead. Folders are passed
as URIs, such as those returned by :meth:`nightaudit.sources.folders.Folder.uri`.

A missing file or a permission error yields null. Any other error fails the task, so a transient
outage is retried rather than mistaken for an invalid file.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nightaudit.session import (
    PYTHON_BATCH_BYTES,
    limit_python_batches,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Marker file that a sender writes when a dated sub-folder is complete.
SUCCESS_MARKER = "_SUCCESS"

_DATED_FOLDER_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}")
_BLOCK_BYTES = 4 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def _get_entry_name(entry: fs.FileInfo) -> str:
    """Return the base name, escaping non-UTF-8 bytes. An escaped name cannot be opened."""
    try:
        return entry.base_name
    except UnicodeDecodeError as exc:
        return exc.object.decode(errors="backslashreplace")


def _iter_entries(files: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield folder entries. Local folders are scanned lazily, as Arrow only lists eagerly."""
    if isinstance(files, fs.LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(path.encode()) as entries:
            yield from (files.get_file_info([entry.path])[0] for entry in entries)
    else:
        yield from files.get_file_info(fs.FileSelector(path, allow_not_found=True))


def list_sub_folders(folders_df: DataFrame) -> DataFrame:
    """Explode each ``folder`` into one row per dated ``sub_folder``, plus '' for the root."""

    def list_sub_folder_names(folder: str) -> list[str]:
        filesystem, path = open_folder(folder)
        entries = filesystem.get_file_info(fs.FileSelector(path))
        return [
            "",
            *filter(
                _DATED_FOLDER_PATTERN.match,
                (_get_entry_name(e) for e in entries if not e.is_file),
            ),
        ]

    def list_batch(uris: pa.Array) -> pa.Array:
        return pa.array(
            [list_sub_folder_names(uri) for uri in uris.to_pylist()],
            pa.list_(pa.string()),
        )

    list_udf = F.arrow_udf(list_batch, "array<string>").asNondeterministic()
    return folders_df.withColumn("sub_folder", F.explode_outer(list_udf("folder")))


def list_files(sub_folders_df: DataFrame) -> DataFrame:
    """Return one row per file in each ``sub_folder``, with its ``entry_name``, size and mtime."""

    def iter_files(folder: str, sub_folder: str) -> Iterator[fs.FileInfo]:
        filesystem, path = open_folder(posixpath.join(folder, sub_folder))
        # The listing is only guaranteed complete if the marker existed before it started.
        was_complete = filesystem.get_file_info(f"{path}/{SUCCESS_MARKER}").is_file
        entries = _iter_entries(filesystem, path)
        return (
            e
            for e in entries
            if e.is_file and (was_complete or _get_entry_name(e) != SUCCESS_MARKER)
        )

    def list_partition(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            entries = iter_files(row["folder"], row["sub_folder"])
            while chunk := list(islice(entries, 10_000)):
                names = [
                    posixpath.join(row["sub_folder"], _get_entry_name(entry))
                    for entry in chunk
                ]
                yield pa.record_batch(
                    {
                        "file_kind": pa.repeat(row["file_kind"], len(chunk)),
                        "sub_folder": pa.repeat(row["sub_folder"], len(chunk)),
                        "entry_name": names,
                        "size_bytes": [entry.size for entry in chunk],
                        "modified_ns": [entry.mtime_ns for entry in chunk],
                    }
                )

    return sub_folders_df.mapInArrow(
        list_partition,
        "file_kind string, sub_folder string, entry_name string, "
        "size_bytes bigint, modified_ns bigint",
    )


def _read_files(
    uris: pa.Array, names: pa.Array, reader: Callable[[pa.NativeFile], object]
) -> Iterator[object]:
    def read_file(files: fs.FileSystem, path: str, name: str) -> object:
        try:
            with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                return reader(stream)
        except (FileNotFoundError, PermissionError):
            return None

    folders_by_uri = {uri: open_folder(uri) for uri in uris.unique().to_pylist()}
    uri_name_pairs = zip(uris.to_pylist(), names.to_pylist())
    return (
        name and read_file(*folders_by_uri[uri], name) for uri, name in uri_name_pairs
    )


def _apply_file_reader(
    folder: Column | str,
    entry_name: Column | str,
    reader: Callable[[pa.NativeFile], object],
    return_type: pa.DataType,
) -> Column:
    def read_batch(uris: pa.Array, names: pa.Array) -> pa.Array:
        return pa.array(list(_read_files(uris, names, reader)), return_type)

    return F.arrow_udf(read_batch, from_arrow_type(return_type)).asNondeterministic()(
        folder, entry_name
    )


def can_open(folder: Column | str, entry_name: Column | str) -> Column:
    """Return true if the file opens, or null if it is missing or access is denied. Reads no data."""
    return _apply_file_reader(folder, entry_name, lambda stream: True, pa.bool_())


def content_hash(folder: Column | str, entry_name: Column | str) -> Column:
    """Return the SHA-256 hex digest of a file's contents."""

    def compute_digest(stream: pa.NativeFile) -> str:
        return hashlib.file_digest(stream, "sha256").hexdigest()

    return _apply_file_reader(folder, entry_name, compute_digest, pa.string())


def read_document(folder: Column | str, entry_name: Column | str) -> Column:
    """Read a whole file into a struct of ``content_hash`` and ``file_text`` (null if not UTF-8).

    A batch of file names can reference any amount of text, so the output is rebatched by size.
    """
    return_type = pa.struct({"content_hash": pa.string(), "file_text": pa.string()})

    def read_and_hash(stream: pa.NativeFile) -> tuple[str, bytearray | None]:
        content = bytearray()
        while block := stream.read(_BLOCK_BYTES):
            content += block
        return hashlib.sha256(content).hexdigest(), (
            content if _is_utf8(content) else None
        )

    def to_zero_copy_array(digest: str, content: bytearray) -> pa.Array:
        offsets = pa.array([0, len(content)], pa.int32()).buffers()[1]
        text = pa.StringArray.from_buffers(1, offsets, pa.py_buffer(content))
        return pa.StructArray.from_arrays(
            [pa.array([digest]), text], fields=list(return_type)
        )

    def read_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for uris, names in batches:
            buffer, buffer_bytes = [], 0
            for document in _read_files(uris, names, read_and_hash):
                buffer_bytes += len(document[1] or b"") if document else 0
                if buffer_bytes < PYTHON_BATCH_BYTES:
                    buffer.append(document)
                    continue
                if buffer:
                    yield pa.array(buffer, return_type)
                # The document that hits the limit may be very large, so emit it alone, zero-copy.
                yield to_zero_copy_array(*document)
                buffer, buffer_bytes = [], 0
            if buffer:
                yield pa.array(buffer, return_type)

    return F.arrow_udf(read_batches, from_arrow_type(return_type)).asNondeterministic()(
        folder, entry_name
    )


def _is_utf8(content: bytearray) -> bool:
    """Validate UTF-8 in blocks, since decoded text can use four times the memory of its bytes."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for start in range(0, len(content), _BLOCK_BYTES):
            decoder.decode(content[start : start + _BLOCK_BYTES])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def read_lines(files: DataFrame, folder: str, separator: str) -> DataFrame:
    """Stream files of any size into rows of ``file_id``, ``line_no`` (1-based) and ``line_text``.

    A leading byte order mark is stripped. ``line_text`` is null if the line is not valid UTF-8.
    """

    def iter_line_chunks(stream: pa.NativeFile) -> Iterator[list[bytes]]:
        remainder = b""
        block = stream.read(_BLOCK_BYTES).removeprefix(codecs.BOM_UTF8)
        while block:
            *lines, remainder = (remainder + block).split(separator.encode())
            yield lines
            block = stream.read(_BLOCK_BYTES)
        yield [remainder] if remainder else []

    def read_partition(batches: Batches) -> Batches:
        filesystem, path = open_folder(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            name = file["entry_name"]
            with filesystem.open_input_stream(
                f"{path}/{name}", compression=None
            ) as stream:
                next_line_no = 1
                for lines in filter(None, iter_line_chunks(stream)):
                    line_numbers = pa.array(
                        range(next_line_no, next_line_no + len(lines))
                    )
                    columns = [
                        pa.repeat(file["file_id"], len(lines)),
                        line_numbers,
                        pa.array(lines),
                    ]
                    yield pa.record_batch(columns, ["file_id", "line_no", "line"])
                    next_line_no += len(lines)

    return (
        files.select("file_id", "entry_name")
        .mapInArrow(read_partition, "file_id bigint, line_no bigint, line binary")
        .selectExpr(
            "file_id", "line_no", "try_validate_utf8(string(line)) as line_text"
        )
    )


def written(documents_df: DataFrame, folder: str) -> DataFrame:
    """Return the input rows, writing each ``content`` to ``folder/entry_name`` when evaluated.

    Missing folders are created. Each file is overwritten in full, so task retries are idempotent.
    """

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = open_folder(folder)
        for batch in batches:
            for name, content in zip(batch["entry_name"].to_pylist(), batch["content"]):
                path = f"{root}/{name}"
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch

    limit_python_batches(documents_df.sparkSession)
    return documents_df.mapInArrow(write_partition, documents_df.schema)


def write_documents(documents_df: DataFrame, folder: str) -> None:
    """Write the files eagerly. See :func:`written` for the lazy equivalent."""
    contents_df = documents_df.select("entry_name", "content")
    written(contents_df, folder).write.format("noop").mode("append").save()
