"""Versioned storage for trained models."""

import uuid
from typing import Protocol

from pyspark.sql import SparkSession

from ticketlake.sources.files import Location


class Model(Protocol):
    def save(self, path: str) -> None: ...


class ModelRegistry:
    """Store numbered versions of a model. Each is published atomically and old ones are kept."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def add(self, model: Model) -> None:
        staging_dir = self._root / f"staged-{uuid.uuid4().hex}"
        model.save(staging_dir.path)
        staging_dir.rename_to(self._root / str(self._last_version() + 1))

    def newest_path(self) -> str | None:
        """Return the path of the latest version, or None if the registry is empty."""
        version = self._last_version()
        return (self._root / str(version)).path if version else None

    def _last_version(self) -> int:
        return max(
            (int(name) for name in self._root.names() if name.isdigit()), default=0
        )
