"""Binary files written and read by tasks in a folder that the whole cluster shares."""

from __future__ import annotations

import re
from typing import BinaryIO

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; ``s3a`` and ``s3n`` are spelled ``s3`` here."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(path: str) -> BinaryIO:
    """A new file for writing; missing parent folders are made."""
    system, inner = _located(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def reading(path: str) -> BinaryIO:
    """A file for reading at any place."""
    system, inner = _located(path)
    return system.open_input_file(inner)
