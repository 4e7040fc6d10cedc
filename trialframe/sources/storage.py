"""List, read and write raw files inside Spark tasks using PyArrow file systems.

This module is pickled by value, so executors do not need the package installed. It must
therefore not import anything from the package.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

ENTRY_SCHEMA = "path string, kind string, n_bytes long, modified long"
FILE = "file"
FOLDER = "folder"
EMPTY_FOLDER = "empty folder"

# Non-data files left by file systems and writers: markers, checksums and incomplete part files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_COMMITTED|\.DS_Store|\._.*|\..*\.(crc|part)"
)


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system for a fully qualified URI, and the path within it."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def list_entries(file_system: FileSystem, folders: Batches) -> Batches:
    """Yield the entries of each ``path``, or the path itself if it is a file or an empty folder."""
    for folder in _rows(folders):
        path_info = file_system.get_file_info(folder["path"])
        listing = (
            [path_info]
            if path_info.is_file
            else file_system.get_file_info(FileSelector(path_info.path))
        )
        classified = [
            (entry, FILE if entry.is_file else FOLDER)
            for entry in listing
            if not (entry.is_file and _METADATA_FILE_PATTERN.fullmatch(entry.base_name))
        ]
        entries = [
            {
                "path": entry.path,
                "kind": kind,
                "n_bytes": entry.size or 0,
                "modified": (entry.mtime_ns or 0) // 1000,
            }
            for entry, kind in classified or [(path_info, EMPTY_FOLDER)]
        ]
        yield pa.RecordBatch.from_pylist(entries)


def read_ranges(file_system: FileSystem, requests: Batches) -> Batches:
    """Read ``length`` bytes at ``offset`` of each row's ``path`` into a new ``bytes`` column."""
    for batch in requests:
        for i, request in enumerate(
            batch.select(["path", "offset", "length"]).to_pylist()
        ):
            data = b""
            if request["length"]:
                with file_system.open_input_file(request["path"]) as file:
                    data = file.read_at(request["length"], request["offset"])
            if len(data) != request["length"]:
                raise OSError(f"{request['path']} has changed since it was listed")
            yield batch.slice(i, 1).append_column(
                "bytes", pa.array([data], pa.binary())
            )


def write_files(file_system: FileSystem, pieces: Batches) -> Batches:
    """Stream consecutive ``bytes`` chunks to their ``path`` and yield each completed path.

    Rows with a null path are appended to the preceding file. Each file is written under a
    temporary name and renamed on completion, so failed or retried tasks are safe.
    """
    rows = (
        row
        for b in pieces
        for row in zip(b["path"].to_pylist(), b["bytes"].to_pylist())
    )
    forward_filled = accumulate(rows, lambda prev, row: (row[0] or prev[0], row[1]))
    for path, chunks in groupby(forward_filled, itemgetter(0)):
        file_system.create_dir(dirname(path))
        temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as file:
            for _, data in chunks:
                file.write(data)
        file_system.move(temp_path, path)
        yield pa.RecordBatch.from_pydict({"path": [path]})


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
