"""File I/O from within executor tasks, where Spark's Hadoop file systems are unavailable.

All functions take a fully qualified URI, as returned by ``files.to_uri``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def tasks_can_open(folder_uri: str) -> bool:
    """Return whether PyArrow supports an existing folder's file system and can access the folder."""
    try:
        filesystem, path = resolve_uri(folder_uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def make_folder_from_task(uri: str) -> None:
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(path)


def write_lines_from_task(uri: str, lines: Iterable[str]) -> None:
    """Write lines of text to a file in an existing folder. Compression is inferred from the file extension."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_output_stream(path) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def write_json_from_task(uri: str, content: Any) -> None:
    """Write a JSON document as a single line."""
    write_lines_from_task(uri, [json.dumps(content)])


def read_json_files_from_task(folder_uri: str) -> Iterator[Any]:
    """Yield a folder's JSON documents in descending name order, skipping malformed ones such as partial writes."""
    filesystem, folder = resolve_uri(folder_uri)
    for path in sorted(
        (file.path for file in filesystem.get_file_info(fs.FileSelector(folder))),
        reverse=True,
    ):
        with filesystem.open_input_stream(path) as stream, suppress(
            json.JSONDecodeError
        ):
            yield json.loads(stream.read())
