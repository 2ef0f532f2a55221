"""Result tables written in numbered, atomic batches.

Each batch is written to a staging directory and then renamed to ``batch=<n>``. Readers never see
partial batches, interrupted writes leave the table unchanged, and replayed batches are skipped.
Like Spark checkpoints, this requires an atomic rename and a single writer per table.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.operators.selection import last_by
from ticketlake.sources.files import Location
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import no_rows, stream_parquet

_BATCH = "batch"
_NOTE = "_NOTE"
# Marker file in a compacted batch, containing the number of the first batch it supersedes.
_FOLDED_FROM = "_FOLDED_FROM"
# Manifest file in a ``MergedLog`` batch, listing the log's segments as of that batch.
_PARTS = "_PARTS"


class BatchTable:
    """Base class for tables stored as numbered batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._format = file_format
        self._root = Location(spark, path)
        self._written: set[int] = set()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        name_parts = (name.partition("=") for name in self._root.names())
        return sorted(
            int(batch_id) for prefix, _, batch_id in name_parts if prefix == _BATCH
        )

    def batches_after(self, batch: int) -> list[int]:
        """Return the committed batch IDs greater than ``batch``."""
        return [batch_id for batch_id in self.batches() if batch_id > batch]

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 for a new table."""
        return max(self.batches(), default=-1)

    def note(self) -> str | None:
        """Return the metadata text committed with the latest batch."""
        return (self._folder(self.last_batch()) / _NOTE).read_text()

    def _folder(self, batch: int) -> Location:
        return self._root / f"{_BATCH}={batch}"

    def _load(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {_BATCH} bigint"
        if not batch_ids:
            return no_rows(self.spark, schema)
        paths = [f"{self.path}/{_BATCH}={batch_id}" for batch_id in batch_ids]
        return self.spark.read.load(paths, self._format, schema, basePath=self.path)

    def _stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Location:
        staging_dir = self._root / f"_staged-{uuid.uuid4().hex}"
        writer = df.select(self.columns).write
        writer.partitionBy(*partition_by).save(
            staging_dir.path, self._format, ignoreNullFields=False
        )
        return staging_dir

    def _commit(
        self, staging_dir: Location, batch: int, note: str | None = None
    ) -> None:
        if note is not None:
            (staging_dir / _NOTE).write_text(note)
        staging_dir.rename_to(self._folder(batch))
        self._written.add(batch)

    def _free_number(self, batch: int | None) -> int | None:
        """Return ``batch`` (the next ID if it is None), or None if it was already committed."""
        latest_id = self.last_batch()
        if batch is None:
            return latest_id + 1
        return batch if batch > latest_id else None

    def _discard_all_but(self, *retained_ids: int) -> None:
        """Delete superseded batches, but only those written by this instance."""
        for batch_id in self._written.difference(retained_ids):
            self._folder(batch_id).remove()
            self._written.remove(batch_id)


class AppendTable(BatchTable):
    """An append-only table. The writer tracks its own batch IDs to avoid directory listings."""

    def last_batch(self) -> int:
        return max(self._written) if self._written else super().last_batch()

    def batches_after(self, batch: int) -> list[int]:
        if self._written and batch >= min(self._written):
            return sorted(batch_id for batch_id in self._written if batch_id > batch)
        return super().batches_after(batch)

    def append(
        self, df: DataFrame, batch: int | None = None, note: str | None = None
    ) -> None:
        """Append ``df``, unless the batch was already committed."""
        batch_id = self._free_number(batch)
        if batch_id is not None:
            self._commit(self._stage(df), batch_id, note)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._load(self.batches() if batch_ids is None else batch_ids).drop(
            _BATCH
        )

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        latest_id = self.last_batch()
        return self.read([latest_id] if latest_id >= 0 else [])

    def read_stream(self, **options) -> DataFrame:
        """Stream existing and new rows, passing ``options`` to Spark's file source."""
        self._root.make_folder()
        return stream_parquet(
            self.spark, self.path, self.schema, recursiveFileLookup=True, **options
        )


class _Segment(NamedTuple):
    """A ``MergedLog`` directory with its compaction level and key range."""

    folder: str
    level: int = 0
    low: float = -math.inf
    high: float = math.inf


class MergedLog(BatchTable):
    """An append-only table that uses tiered compaction to keep range scans fast.

    Every ``merge_after`` segments of one level are compacted into one segment of the next, so the
    segment count grows logarithmically with the batch count. A manifest records each segment's
    range of the integer ``key``, so scans read only overlapping segments. All rows are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Column | None = None,
        merge_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._merge_after = merge_after
        self._own_folders: set[str] = set()

    def append(
        self, df: DataFrame, batch: int | None = None, note: str | None = None
    ) -> None:
        """Append ``df``, unless the batch was already committed."""
        batch_id = self._free_number(batch)
        if batch_id is None:
            return
        staging_dir = self._stage(df)
        existing = self._parts()
        new_segment = _Segment(
            f"{_BATCH}={batch_id}", 0, *self.key_range(self._open([staging_dir.path]))
        )
        compacted = self._merge(existing)
        (staging_dir / _PARTS).write_text(json.dumps([*compacted, new_segment]))
        self._commit(staging_dir, batch_id, note)
        if compacted != existing:
            # Segments just superseded may still have readers, so keep them until the next compaction.
            for folder in self._own_folders - {
                segment.folder for segment in existing + compacted
            }:
                (self._root / folder).remove()
                self._own_folders.remove(folder)
        self._own_folders.add(new_segment.folder)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all rows, or the given batches, which must be among the last ``merge_after``."""
        return (
            self._read(self._parts())
            if batch_ids is None
            else self._load(batch_ids).drop(_BATCH)
        )

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return self.read(self.batches()[-1:])

    def key_range(self, df: DataFrame) -> tuple[float, float]:
        """Return the minimum and maximum key in ``df``, or an empty range if it has no values."""
        if self._key is None:
            return -math.inf, math.inf
        min_key, max_key = df.agg(F.min(self._key), F.max(self._key)).first()
        return (math.inf, -math.inf) if min_key is None else (min_key, max_key)

    def read_between(
        self, low: float, high: float, before: int | None = None
    ) -> DataFrame:
        """Read an inclusive key range. Pass the latest batch ID as ``before`` to exclude it."""
        overlapping = [
            segment
            for segment in self._parts()
            if max(segment.low, low) <= min(segment.high, high)
            and segment.folder != f"{_BATCH}={before}"
        ]
        return self._read(overlapping).filter(self._key.between(low, high))

    def _parts(self) -> list[_Segment]:
        manifest = (self._folder(self.last_batch()) / _PARTS).read_text()
        if manifest is None:
            return [_Segment(f"{_BATCH}={batch_id}") for batch_id in self.batches()]
        return [_Segment(*entry) for entry in json.loads(manifest)]

    def _merge(self, segments: list[_Segment]) -> list[_Segment]:
        """Recursively compact the trailing segments once ``merge_after`` of them share a level."""
        tail = [segment for segment in segments if segment.level == segments[-1].level]
        if len(tail) < self._merge_after:
            return segments
        _, levels, lows, highs = zip(*tail)
        compacted = _Segment(
            f"merged-{uuid.uuid4().hex}", levels[0] + 1, min(lows), max(highs)
        )
        self._read(tail).hint("rebalance").write.parquet(
            (self._root / compacted.folder).path
        )
        self._own_folders.add(compacted.folder)
        return self._merge([*segments[: -len(tail)], compacted])

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        return self._open([(self._root / segment.folder).path for segment in segments])

    def _open(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else no_rows(self.spark, self.schema)


class SnapshotTable(BatchTable):
    """A table that is fully overwritten on each write."""

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table. ``check`` validates the staged rows and raises to abort."""
        staging_dir = self._stage(df, partition_by)
        if check:
            check(self.spark.read.load(staging_dir.path, self._format, self.schema))
        previous_id = self.last_batch()
        self._commit(staging_dir, previous_id + 1)
        # Retain the previous batch, which may still have readers.
        self._discard_all_but(previous_id, previous_id + 1)

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or an earlier ``batch`` that is still on disk."""
        return self._load(self.batches()[-1:] if batch is None else [batch]).drop(
            _BATCH
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per non-null key. Upserts write only changed rows.

    Reads apply later batches as deltas to the first. Once there are ``fold_after`` active batches,
    the next write also compacts the newer ones. A large batch is not compacted until as much data
    has been written after it, so small updates don't repeatedly rewrite the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        file_format: str = "parquet",
        fold_after: int = 16,
    ):
        super().__init__(spark, path, schema, file_format)
        self._keys = list(keys)
        self._fold_after = fold_after

    def upsert(
        self, df: DataFrame, batch: int | None = None, note: str | None = None
    ) -> None:
        """Upsert ``df`` (one row per key), unless the batch was already committed."""
        batch_id = self._free_number(batch)
        if batch_id is None:
            return
        active_ids = self._live_batches()
        ids_to_compact = (
            self._worth_folding(active_ids)
            if len(active_ids) >= self._fold_after
            else []
        )
        if not ids_to_compact:
            self._commit(self._stage(df), batch_id, note)
            return
        staging_dir = self._stage(
            self._overlay(self._latest_rows(ids_to_compact), materialize(df))
        )
        (staging_dir / _FOLDED_FROM).write_text(str(ids_to_compact[0]))
        self._commit(staging_dir, batch_id, note)
        self._discard_all_but(*active_ids, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest_rows(self._live_batches())

    def read_versions(self) -> DataFrame:
        """Return all distinct row versions still on disk."""
        return self._load(self.batches()).drop(_BATCH).distinct()

    def _live_batches(self) -> list[int]:
        """Return the IDs of batches not superseded by compaction."""
        active_ids, compacted_from = [], math.inf
        for batch_id in reversed(self.batches()):
            if batch_id < compacted_from:
                active_ids.insert(0, batch_id)
                compacted_from = int(
                    (self._folder(batch_id) / _FOLDED_FROM).read_text() or batch_id
                )
        return active_ids

    def _worth_folding(self, active_ids: list[int]) -> list[int]:
        """Select the trailing batches to compact.

        Start at the first batch no larger than all later ones combined, or else at the latest.
        """
        sizes = [self._folder(batch_id).size() for batch_id in active_ids]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return active_ids[next(start_indices, -1) :]

    def _latest_rows(self, batch_ids: list[int]) -> DataFrame:
        base = self._load(batch_ids[:1]).drop(_BATCH)
        if len(batch_ids) < 2:
            return base
        updates = self._load(batch_ids[1:])
        if len(batch_ids) > 2:
            updates = last_by(updates, self._keys, [_BATCH])
        return self._overlay(base, updates)

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = base.join(updates, self._keys, "left_anti")
        return updates.select(base.columns).unionByName(unchanged)
