"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_file(folder: str, name: str, data: bytes) -> str:
    """Write a file whole or not at all, and return its address.

    A task that runs again writes the same name again, so a lost executor or a
    second attempt leaves one complete file.
    """
    storage, path = fs.FileSystem.from_uri(folder)
    storage.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with storage.open_output_stream(part, compression=None) as out:
        out.write(data)
    storage.move(part, f"{path}/{name}")
    return f"{folder}/{name}"


def read_file(address: str) -> bytes:
    """The bytes of one file."""
    storage, path = fs.FileSystem.from_uri(address)
    with storage.open_input_stream(path, compression=None) as source:
        return source.read()
