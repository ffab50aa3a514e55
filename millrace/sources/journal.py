"""A small persistent state store with atomic updates."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from millrace.errors import ConcurrentWriteError
from millrace.sources.folders import Folder


class Journal:
    """An append-only log of versioned JSON files, where the latest version holds the current state.

    Writes use optimistic concurrency control: each writer creates the version after the one it read.
    If two writers start from the same version, the second fails instead of overwriting the first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        latest_file = max(self._folder.names("[0-9]*.json"), default=None)
        self._number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.state: dict[str, Any] = (
            json.loads(self._folder.read_text(latest_file)) if latest_file else {}
        )

    def record(self, **updates: Any) -> None:
        """Merge `updates` into the current state and commit the result as a new version."""
        new_state = {**self.state, **updates}
        if not self._folder.write_new(
            f"{self._number + 1:012d}.json", json.dumps(new_state)
        ):
            raise ConcurrentWriteError(
                f"another writer has changed {self._folder.path}"
            )
        self._number += 1
        self.state = new_state
