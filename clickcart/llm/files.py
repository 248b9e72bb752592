"""Files that tasks write to and read from shared storage.

Paths are URIs (``file:``, ``hdfs:``, ``s3:`` and others that Arrow's file systems
know) or plain paths. A file is written whole under a name of its own, so that a task
which is run again never touches what an earlier attempt wrote; only the files named
in a job's result count.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/", 1)[0] else (fs.LocalFileSystem(), path)


def new_file(folder: str, suffix: str):
    """An output stream for a new file in ``folder``, and its path. The folder is made if needed."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, local = _open(path)
    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(local, compression=None), path


def open_file(path: str):
    """A file for reading at any position."""
    system, local = _open(path)
    return system.open_input_file(local)
