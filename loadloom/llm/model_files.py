"""Model persistence, so that a fitted classifier can be reused to score other corpora."""

import io
from dataclasses import asdict
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from loadloom.sources.filesystem import Location


class ArrayModel:
    """Mixin that stores a dataclass of NumPy arrays as one file on any Spark-accessible file system."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the model to a new file."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **asdict(self))
        Location(spark, path).create_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        with np.load(io.BytesIO(Location(spark, path).read_bytes())) as arrays:
            return cls(**arrays)
