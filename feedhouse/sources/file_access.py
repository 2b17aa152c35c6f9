"""Executor-side helpers that stream files which Spark's built-in readers would load whole.

This module is pickled by value and shipped with each task, so it imports nothing else from this package.
"""

import csv
import hashlib
import io
import re
import sys
from collections.abc import Iterator

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI reported by Spark to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + path


def _open(uri: str, compression: str | None = None) -> io.BufferedReader:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_stream(path, compression))


def first_line(uri: str) -> str:
    """Read only the first line of a UTF-8 file, keeping any trailing carriage return."""
    with _open(uri, "detect") as file:
        return file.readline().decode("utf-8-sig", "replace").removesuffix("\n")


def content_digest(uri: str) -> str:
    with _open(uri) as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_file_records(uri: str, encoding: str, delimiter: str) -> Iterator[list[str]]:
    """Yield each record's cells without padding or truncation, skipping empty lines.

    Quoting starts only at the beginning of a cell and runs to the next unescaped quote or the end of the file.
    """
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(_open(uri), encoding) as stream:
        yield from filter(
            None,
            csv.reader(
                stream, delimiter=delimiter, quotechar=None if delimiter == '"' else '"'
            ),
        )
