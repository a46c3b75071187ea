"""Helpers for folder listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_folders_made_here: set[str] = set()


@dataclass(frozen=True)
class FileEntry:
    """A file or folder returned by a listing."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_parent(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the form that Spark's readers accept."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def has_children(spark: SparkSession, folder: str) -> bool:
    """Return whether ``list_children`` would find any entry in an existing folder, stopping at the first match."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return any(
        not status.getPath().getName().startswith(("_", "."))
        for status in fs.listStatus(hadoop_path)
    )


def list_children(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List entries sorted by name, skipping hidden ones ('_' or '.' prefix). A missing folder gives an empty list."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        FileEntry(s.getPath().toString(), s.getLen(), s.isDirectory())
        for s in fs.listStatus(hadoop_path)
    )
    return sorted(
        (entry for entry in entries if not entry.name.startswith(("_", "."))),
        key=lambda e: e.path,
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the text before the first line feed of an uncompressed UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(
        _java_class(spark, "java.util.Scanner")(fs.open(hadoop_path), "UTF-8")
    ) as scanner:
        return scanner.findWithinHorizon("[^\\n]*", 0) or ""


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, such as a run summary, as a single line."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(json.dumps(content, default=str) + "\n", "utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``, or return None if the file is missing or empty."""
    line = read_first_line(spark, path) if exists(spark, path) else ""
    return json.loads(line) if line else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move the ``source`` folder to ``target``, which must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def create_unique_folder(
    spark: SparkSession, parent: str, prefix: str, temporary: bool = False
) -> str:
    """Create a uniquely named folder. If ``temporary`` is set, it is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    _folders_made_here.add(path)
    return path


def delete_if_owned(spark: SparkSession, path: str) -> None:
    """Delete ``path`` only if this process created it, or its direct parent, with ``create_unique_folder``."""
    if _folders_made_here & {path, path.rpartition("/")[0]}:
        _folders_made_here.discard(path)
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
