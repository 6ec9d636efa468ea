"""Binary files in the shared store, written and read from inside tasks.

A task writes each file under a name of its own and reports the name only after closing it, so what a
lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a plain path or URI."""
    local = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str):
    """Path and open stream of a new file in ``folder``."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = opened(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def one_per_task(files: DataFrame) -> DataFrame:
    """``files``, whose rows name one file each, with a task for each row.

    Spark sizes tasks by their rows; short names would otherwise put all files into one task.
    """
    return files.repartition(max(files.count(), 1))


def reader(path: str):
    """Seekable input file."""
    store, inner = opened(path)
    return store.open_input_file(inner)
