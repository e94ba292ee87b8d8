"""Executor-side archive reader. Lists ZIP entries, extracts nested ZIPs and streams CSV members.

An entry is identified by the `zip_uri` of its containing file and its `position` in that file, because a ZIP may
contain duplicate names. A nested ZIP is extracted once to a shared directory and then read like any other file.
"""

import io
import lzma
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from zipfile import BadZipFile, ZipFile

from spokehouse.functions.names import JUNK_ENTRY_PATTERN
from spokehouse.sources.blocks import split_csv_blocks
from spokehouse.sources.tasks import WorkItem, open_folder

_BUFFER_BYTES = 1 << 20

# Exceptions that the standard library raises for corrupt or unsupported content.
_BAD_CONTENT = (
    BadZipFile,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class StoreUnavailableError(Exception):
    """A storage I/O failure. Fails the task so that Spark retries it, rather than marking the archive as failed."""


@contextmanager
def _wrap_store_errors(uri: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StoreUnavailableError(f"Cannot reach {uri}: {error}") from error


class _StoredFile(io.RawIOBase):
    """A seekable file wrapper that distinguishes storage failures from corrupt content."""

    def __init__(self, uri: str):
        self._uri = uri
        self._position = 0
        self._file = None
        with _wrap_store_errors(uri):
            filesystem, path = open_folder(uri)
            self._file = filesystem.open_input_file(path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("Seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_store_errors(self._uri):
            data = (
                self._file.read_at(len(buffer), self._position)
                if self._position < self._size
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


@contextmanager
def _open_zip(uri: str) -> Iterator[ZipFile]:
    with io.BufferedReader(_StoredFile(uri), _BUFFER_BYTES) as stream, ZipFile(
        stream
    ) as zip_file:
        yield zip_file


def _extract_entry(parent_zip: ZipFile, position: int, scratch_uri: str) -> str:
    """Extract an entry to a scratch file in chunks and return its URI. Each task attempt writes its own file."""
    uri = f"{scratch_uri}/{uuid.uuid4().hex}.zip"
    with _wrap_store_errors(uri):
        filesystem, path = open_folder(uri)
        output_stream = filesystem.open_output_stream(path, compression=None)
    try:
        with parent_zip.open(parent_zip.infolist()[position]) as input_stream:
            while chunk := input_stream.read(_BUFFER_BYTES):
                with _wrap_store_errors(uri):
                    output_stream.write(chunk)
    finally:
        with _wrap_store_errors(uri):
            output_stream.close()
    return uri


def _make_error_item(item: WorkItem, name: str, error: Exception) -> WorkItem:
    return {
        "archive_name": item["archive_name"],
        "error": f"{name}: {type(error).__name__}: {error}",
    }


def _entries(
    archive_name: str, container: str, zip_uri: str, scratch_uri: str | None
) -> Iterator[WorkItem]:
    """Yield the entries of a ZIP. Nested ZIPs are expanded if `scratch_uri` is given, and otherwise left `unopened`."""
    with _open_zip(zip_uri) as zip_file:
        bytes_before = 0
        for position, info in enumerate(zip_file.infolist()):
            entry = {
                "archive_name": archive_name,
                "container": container,
                "entry_name": info.filename,
                "zip_uri": zip_uri,
                "position": position,
                "member_bytes": info.file_size,
                "bytes_before": bytes_before,
                "unopened": info.filename.lower().endswith(".zip")
                and not re.search(JUNK_ENTRY_PATTERN, info.filename),
                "error": None,
            }
            bytes_before += info.file_size
            yield from (
                _list_nested_entries(zip_file, entry, scratch_uri)
                if entry["unopened"] and scratch_uri
                else [entry]
            )


def _list_nested_entries(
    parent_zip: ZipFile, entry: WorkItem, scratch_uri: str
) -> Iterator[WorkItem]:
    extracted_uri = _extract_entry(parent_zip, entry["position"], scratch_uri)
    return _entries(
        entry["archive_name"],
        f"{entry['container']}{entry['entry_name']}/",
        extracted_uri,
        scratch_uri,
    )


def list_archives(folder_uri: str, items: Iterator[WorkItem]) -> Iterator[WorkItem]:
    """Yield the top-level entries of each `archive_name`, or an `error` item if the archive is unreadable."""
    for item in items:
        try:
            yield from _entries(
                item["archive_name"], "", f"{folder_uri}/{item['archive_name']}", None
            )
        except _BAD_CONTENT as error:
            yield _make_error_item(item, item["archive_name"], error)


def expand_nested_archives(
    scratch_uri: str, items: Iterator[WorkItem]
) -> Iterator[WorkItem]:
    """Recursively expand each `unopened` ZIP into its entries, yielding an `error` item if it is unreadable."""
    for zip_uri, group in groupby(
        items, lambda item: item["zip_uri"] if item.get("unopened") else None
    ):
        if zip_uri is None:
            yield from group
            continue
        with _open_zip(zip_uri) as parent_zip:
            for entry in group:
                try:
                    yield from _list_nested_entries(parent_zip, entry, scratch_uri)
                except _BAD_CONTENT as error:
                    yield _make_error_item(entry, entry["entry_name"], error)


def _read_member_blocks(
    member: WorkItem, parent_zip: ZipFile, block_bytes: int
) -> Iterator[WorkItem]:
    summary = member | {"num_rows": 0}
    try:
        with parent_zip.open(parent_zip.infolist()[member["position"]]) as stream:
            for block in split_csv_blocks(stream, block_bytes):
                summary |= {
                    "header_cells": block["header_cells"],
                    "num_rows": summary["num_rows"] + block["num_rows"],
                }
                if block["num_rows"]:
                    yield member | block
    except _BAD_CONTENT as error:
        summary |= _make_error_item(member, member["full_name"], error)
    yield summary


def read_members(items: Iterator[WorkItem], block_bytes: int) -> Iterator[WorkItem]:
    """Yield each member's CSV blocks, then a summary item that has no text and holds the total row count or an `error`.

    Consecutive members of the same ZIP share one file handle. Items that already have an `error` pass through.
    """
    for zip_uri, group in groupby(
        items, lambda item: None if item["error"] else item["zip_uri"]
    ):
        if zip_uri is None:
            yield from group
            continue
        with _open_zip(zip_uri) as parent_zip:
            for member in group:
                yield from _read_member_blocks(member, parent_zip, block_bytes)
