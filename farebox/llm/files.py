"""Whole files that tasks write to and read from the shared working folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile, fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"file:/*(/.*)", path)
    return fs.FileSystem.from_uri(local[1] if local else re.sub("^s3[an]:", "s3:", path))


class NewFile:
    """A file that appears under its name only when it is complete.

    A task that is run again replaces the file of the first attempt.
    """

    def __init__(self, path: str):
        self.system, self.path = _located(path)
        self.system.create_dir(self.path.rsplit("/", 1)[0], recursive=True)
        self.partial = f"{self.path}.{uuid.uuid4().hex}.partial"
        self.stream = self.system.open_output_stream(self.partial, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def finish(self) -> None:
        self.stream.close()
        self.system.move(self.partial, self.path)


def open_file(path: str) -> NativeFile:
    system, path = _located(path)
    return system.open_input_stream(path, compression=None)
