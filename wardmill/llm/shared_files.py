"""Byte-range file I/O for tasks, which Spark's built-in readers and writers do not support.

I/O goes through PyArrow filesystems, so the folder may be on a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def open_random_access(folder: str, filename: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{filename}")


class AtomicFileWriter:
    """Write task output to a temporary file and rename it to a content-addressed name once complete.

    A failed task attempt leaves at most an unreferenced ``.open`` file, and a retry can never overwrite a
    committed file with different content.
    """

    def __init__(self, folder: str):
        self._filesystem, self._folder = _resolve_filesystem(folder)
        self._filesystem.create_dir(self._folder)
        self._draft = f"{self._folder}/{uuid.uuid4().hex}.open"
        self._stream = self._filesystem.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write ``content`` and return its offset and length."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def finish(self, extension: str) -> str:
        """Close and commit the file, and return its final name."""
        self._stream.close()
        filename = f"{TaskContext.get().partitionId():05d}-{self._digest.hexdigest()[:20]}.{extension}"
        self._filesystem.move(self._draft, f"{self._folder}/{filename}")
        return filename
