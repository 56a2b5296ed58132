"""All-reduce (sum) of arrays across the tasks of a barrier stage, using a shared filesystem.

Spark's `allGather` takes a second per call, which is too slow for thousands of small reductions.
"""

import os
import time
import uuid
from pathlib import Path

import numpy as np
from pyspark import BarrierTaskContext

# Maximum number of children per task in the reduction tree.
_FAN_IN = 16
_MIN_PAUSE_SECONDS = 0.0002
_MAX_PAUSE_SECONDS = 0.05
# Spark aborts the stage when any task fails, so only a faulty mount reaches this timeout.
_PATIENCE_SECONDS = 900


class FileAllReduce:
    """Per-task handle for a file-based all-reduce. Every task in the stage must join every round."""

    def __init__(self, context: BarrierTaskContext, shared_dir: str):
        # Unique directory names prevent a stage retry from reading a previous attempt's files.
        task_dir_name = uuid.uuid4().hex
        Path(shared_dir, task_dir_name).mkdir(parents=True)
        self._folders = [
            Path(shared_dir, name) for name in context.allGather(task_dir_name)
        ]
        self._task = self._folders.index(Path(shared_dir, task_dir_name))
        self._step = 0
        self._written = None

    def total(self, partial_sum: np.ndarray) -> np.ndarray:
        """Sum float64 arrays across all tasks. The result is bitwise identical in every task."""
        self._step += 1
        first_child = self._task * _FAN_IN + 1
        child_dirs = self._folders[first_child : first_child + _FAN_IN]
        self._write(sum(map(self._read, child_dirs), partial_sum.ravel()))
        return self._read(self._folders[0]).reshape(partial_sum.shape)

    def _write(self, values: np.ndarray) -> None:
        """Atomically write this step's file and delete the previous one, which is no longer read."""
        tmp_path = self._folders[self._task] / "draft"
        tmp_path.write_bytes(values.tobytes())
        previous_path, self._written = self._written, tmp_path.rename(
            tmp_path.with_name(str(self._step))
        )
        if previous_path:
            previous_path.unlink()

    def _read(self, task_dir: Path) -> np.ndarray:
        filename = str(self._step)
        start = time.monotonic()
        # Poll the directory listing, because network mounts cache negative lookups of a path.
        while filename not in os.listdir(task_dir):
            elapsed = time.monotonic() - start
            if elapsed > _PATIENCE_SECONDS:
                raise TimeoutError(f"no other task wrote {task_dir / filename}")
            time.sleep(min(_MIN_PAUSE_SECONDS + elapsed / 20, _MAX_PAUSE_SECONDS))
        return np.frombuffer((task_dir / filename).read_bytes())
