"""Multi-member gzip files that tasks write to a shared folder and read by byte range."""

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from rillcast.storage.filesystem import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Use the fastest level; higher levels are much slower and save little space.
_COMPRESSION_LEVEL = 1


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's full URI as Spark resolves it, so tasks do not mistake a schemeless path for a local one."""
    return FileSystem(spark, folder).uri(folder)


class MemberWriter:
    """Context manager that writes a temporary file and, on success, renames it to a content-addressed ``name``."""

    def __init__(self, uri: str, suffix: str):
        self._files, self._folder = fs.FileSystem.from_uri(uri)
        self._suffix = suffix
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._content_hash = hashlib.sha1(usedforsecurity=False)
        self._size = 0
        self.name: str | None = None

    def __enter__(self) -> "MemberWriter":
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        return self

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its byte offset and compressed length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._content_hash.update(member)
        self._size += len(member)
        return self._size - len(member), len(member)

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._stream.close()
        if exc_type is None:
            self.name = self._content_hash.hexdigest() + self._suffix
            self._files.move(self._draft, f"{self._folder}/{self.name}")
        else:
            self._files.delete_file(self._draft)


@contextmanager
def open_members(uri: str, name: str) -> Iterator[Callable[[int, int], bytes]]:
    """Open a file and yield a reader that decompresses a member by offset and length, raising if it is corrupt."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(f"{path}/{name}") as stream:
        yield lambda offset, length: zlib.decompress(
            stream.read_at(length, offset), _GZIP_WBITS
        )
