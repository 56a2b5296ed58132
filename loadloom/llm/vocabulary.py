"""Broadcast tokenizer vocabulary files to executors."""

import hashlib
import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from loadloom.sources.filesystem import Location

MAX_FILE_BYTES = 64 << 20

Built = TypeVar("Built")

# Per-process cache mapping each builder function to its most recent (file digest, result).
_build_cache: dict[Callable, tuple[str, object]] = {}


def tokenizer_file(filename: str) -> str:
    """Return the path of a file under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


class Vocabulary:
    """A size-checked, broadcast vocabulary file. Only the driver needs access to the file."""

    def __init__(self, spark: SparkSession, path: str):
        """Read and broadcast the file. A ``path`` without a URI scheme is treated as local."""
        self.path = str(path)
        uri = self.path if ":/" in self.path else f"file://{os.path.abspath(path)}"
        file = Location(spark, uri)
        if not file.is_file():
            raise FileNotFoundError(f"there is no vocabulary file {path}")
        if file.size() > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} has over {MAX_FILE_BYTES} bytes; is it a vocabulary?"
            )
        content = file.read_bytes()
        self._digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def load(self, builder: Callable[[bytes], Built]) -> Built:
        """Return ``builder(content)``, cached across tasks in the same worker process."""
        if builder not in _build_cache or _build_cache[builder][0] != self._digest:
            _build_cache[builder] = self._digest, builder(self._content.value)
        return _build_cache[builder][1]
