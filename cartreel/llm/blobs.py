"""Binary files that tasks write to a shared directory and read back via memory mapping.

Each task attempt writes to a unique file name. A file is considered committed only once a table
committed by Spark references it, or once it is fully written and renamed to its final name. This
makes failed and speculative attempts harmless.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

from cartreel.sources.files import resolve_arrow_path


def create_blob(dir_uri: str, index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``dir_uri`` and return its name and output stream."""
    filesystem, path = resolve_arrow_path(dir_uri)
    filesystem.create_dir(path)
    name = f"{index:06d}-{uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(f"{path}/{name}", compression=None)


def publish_blob(dir_uri: str, temp_name: str, final_name: str) -> None:
    """Rename a completed file to its final name. All attempts must write interchangeable files."""
    filesystem, path = resolve_arrow_path(dir_uri)
    filesystem.move(f"{path}/{temp_name}", f"{path}/{final_name}")


def open_blob(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if it is local and range reads otherwise."""
    filesystem, path = resolve_arrow_path(f"{dir_uri}/{name}")
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)
