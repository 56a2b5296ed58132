"""Checkpoint the stages of a long-running job so that a restart skips completed work."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.filesystem import Location, fingerprint_files

log = logging.getLogger(__name__)


class StageStore:
    """Stage checkpoints in ``folder`` for one run over the input files or folders ``sources``.

    Reusing the folder with different ``settings`` or modified sources raises an error, because the
    checkpoints would be stale. Each stage is written to a hidden staging folder and then renamed,
    so the file system must support atomic folder renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Sequence[str],
        **settings: object,
    ):
        self._spark = spark
        self._folder = folder
        run_settings = json.loads(
            json.dumps(settings | {"sources": sources}, default=str)
        )
        if (
            saved_settings := self.value("_settings", lambda: run_settings)
        ) != run_settings:
            raise ValueError(
                f"{folder} belongs to a run with the settings {saved_settings}"
            )
        checksum, _ = fingerprint_files(spark, sources)
        if self.value("_listing", lambda: checksum) != checksum:
            raise ValueError(
                f"the sources have changed since {folder} was begun; use a new folder"
            )

    def folder(self, name: str, build: Callable[[str], object]) -> str:
        """Return the stage's path. If missing, ``build(parent)`` must write ``<parent>/<name>``."""
        target = f"{self._folder}/{name}"
        if Location(self._spark, target).exists():
            log.info("%s is finished already", target)
        else:
            staging_dir = f"{self._folder}/_drafts/{uuid.uuid4().hex}"
            build(staging_dir)
            Location(self._spark, f"{staging_dir}/{name}").rename_to(
                Location(self._spark, target)
            )
        return target

    def table(self, name: str, build: Callable[[str], object]) -> DataFrame:
        """Read the table in a stage's ``parquet`` subfolder, building it if needed; see `folder`."""
        return self._spark.read.parquet(f"{self.folder(name, build)}/parquet")

    def value(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a small JSON-serializable result, computing it only if it has no checkpoint."""
        checkpoint = Location(self._spark, f"{self._folder}/{name}.json")
        if not checkpoint.exists():
            checkpoint.create_text(json.dumps(compute()))
        return json.loads(checkpoint.read_text())
