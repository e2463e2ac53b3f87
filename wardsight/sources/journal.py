"""A durable, append-only log of small records, used for table commits and run history."""

import json
from datetime import UTC, datetime
from threading import RLock

from pyspark.sql import SparkSession

from wardsight.sources.files import Folder


class CommitLog:
    """A thread-safe log of numbered JSON files. Supports many reader processes but only one writer process."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._known: list[dict] = []
        self._lock = RLock()

    def _next_name(self) -> str:
        return f"{len(self._known):010d}.json"

    def records(self) -> list[dict]:
        """Return all records, oldest first. Records are immutable and cached, so only new ones are read."""
        with self._lock:
            while self._folder.exists(self._next_name()):
                self._known.append(
                    json.loads(self._folder.read_text(self._next_name()))
                )
            return list(self._known)

    def append(self, **fields) -> None:
        """Append a record with the current UTC timestamp."""
        with self._lock:
            self.records()
            payload = json.dumps(
                {"recorded_at": datetime.now(UTC).isoformat(), **fields}, default=str
            )
            self._folder.add_text(self._next_name(), payload)
            self._known.append(json.loads(payload))
