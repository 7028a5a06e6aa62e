"""Files that tasks write and read themselves, in the cluster's shared storage.

Spark has no writer for these formats, so each task writes one file under a name
of its own and returns a row that describes it.  Only files in that stored list
count: what a failed or repeated task left behind is never read.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if ":" in uri else f"file://{uri}")


def new_name(folder: str, ending: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{ending}"


def create(uri: str) -> BinaryIO:
    """Open a new file for writing, with its folder."""
    system, path = _at(uri)
    if isinstance(system, (fs.LocalFileSystem, fs.HadoopFileSystem)):
        system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_at(uri: str) -> BinaryIO:
    """Open a file for reading at any place."""
    system, path = _at(uri)
    return system.open_input_file(path)
