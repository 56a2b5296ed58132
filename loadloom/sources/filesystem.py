"""Directory checks and I/O for small metadata files, on any file system that Spark supports."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, for use with libraries other than Spark."""
        return self._files.makeQualified(self._path).toUri().toString()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme and host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def numbered_entries(self) -> list[int]:
        """Return the directory's numeric entry names, such as versions, as sorted integers."""
        return sorted(int(name) for name in self.names() if name.isdigit())

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a UTF-8 file; see `create_bytes`."""
        self.create_bytes(text.encode("utf-8"))

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. It must not already exist."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot move {self} to {target}; is another writer at work?"
            )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> tuple[int, int]:
    """Return a checksum of file paths, sizes and modification times, and the total size in bytes.

    File contents are not read.
    """
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    totals_df = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.sum("length")
    )
    return tuple(total or 0 for total in totals_df.first())
