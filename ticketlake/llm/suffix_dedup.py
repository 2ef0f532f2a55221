"""Exact byte-level substring deduplication using suffix arrays.

Each task splits its documents into shards and builds a suffix array per shard. Adjacent suffixes
with a long common prefix are duplicates within the shard. Removing them leaves a sorted list of
distinct substrings, and these lists are merged across shards by binary search.

Shuffling every substring would move a hundred times the corpus size. Instead, each substring has an
*anchor*: its minimizer, or lowest-hash n-gram. Equal substrings have equal anchors, so a substring
whose anchor occurs nowhere else is not shuffled. Consecutive substrings usually share an anchor and
are shuffled together as a *run*, which stores their bytes once along with their suffix array order.
Hashes are only used for partitioning. A substring is removed only after a full byte comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlake.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    join_results,
    alias_columns,
    with_derived_columns,
)
from ticketlake.llm.suffix_arrays import (
    MAX_BYTES,
    POSITION_BITS,
    compute_lcp_array,
    build_suffix_array,
)
from ticketlake.llm.texts import (
    INTERVALS,
    RollingHash,
    to_list_array,
    counts_to_offsets,
    chunks,
    search_sorted,
    merge_intervals,
    counts_to_group_ids,
    concat_ranges,
    runs,
    flatten_text_bytes,
    text_udf,
)
from ticketlake.operators.skew import salted_join
from ticketlake.sources.scratch import materialize_and_clean_up, materialize

# Maximum substrings per shuffle key. Runs with frequent anchors are split to stay within it.
_GROUP_STRINGS = 2**17
# Maximum substrings per run, because a run's sort order is stored as int8.
_RUN_STRINGS = 128

# ``count`` consecutive substrings from ``start``. Rows with no ``text`` are known duplicates.
_SPAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*IDENTITY_COLUMNS, "start", "count")]
)
_RUN_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("key", pa.int64()),
        ("text", pa.binary()),
        ("order", pa.list_(pa.int8())),
    ]
)
_RESULT_TYPE = pa.struct(
    [
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", INTERVALS),
        ("kept", pa.binary()),
    ]
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, shard_bytes: int = 2**20
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the ``removed`` intervals and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also
    starts earlier in the same document or in one with a smaller id. Substrings may overlap but
    never span documents. Intervals are maximal, zero-based and exclude ``end``. They can split a
    multi-byte character, so ``kept`` is binary. Different texts with the same id are ordered by
    hash. Null text is treated as empty. See ``ticketlake.llm`` for other edge cases.

    Task memory is bounded by roughly 150 times ``shard_bytes``, which never affects the result.
    """
    if not 2 <= 2 * length <= shard_bytes // 2 <= MAX_BYTES // 2:
        raise ValueError(
            f"shard_bytes must lie between four times the length and {MAX_BYTES}"
        )
    texts = docs.select(
        *alias_columns(identity()), F.col("text").cast("binary").alias("text")
    )
    intervals = materialize_and_clean_up(
        lambda: _find_duplicate_intervals(texts, length, shard_bytes)
    )
    return with_derived_columns(
        join_results(docs, identity(), intervals, "removed"),
        text_udf(_remove_intervals, _RESULT_TYPE)(
            F.col("text").cast("binary"), "removed.covered"
        ),
        lambda result: {field.name: result[field.name] for field in _RESULT_TYPE},
    )


def _find_duplicate_intervals(
    texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the possibly overlapping ``covered`` intervals of each document with duplicates."""
    shards = partial(_build_shards, length=length, size=shard_bytes)
    duplicates = (
        texts.join(
            materialize_and_clean_up(lambda: _find_shared_anchors(texts, shards)),
            "doc_id",
            "left",
        )
        # Sort the input so that a task retried after executor loss builds the same shards.
        .sortWithinPartitions(*IDENTITY_COLUMNS)
        .mapInArrow(
            partial(_sort_shards, shards=shards), from_arrow_schema(_RUN_SCHEMA)
        )
        .repartition("key")
        .sortWithinPartitions("key", *IDENTITY_COLUMNS, "start")
        .mapInArrow(
            partial(_merge_runs, length=length), from_arrow_schema(_SPAN_SCHEMA)
        )
    )
    interval = F.struct(
        "start", (F.col("start") + F.col("count") + length - 1).alias("end")
    )
    return duplicates.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set(interval).alias("covered")
    )


class _Shard(NamedTuple):
    """Document segments concatenated in corpus order.

    Segment i spans ``bounds[i]`` to ``bounds[i + 1]``. It starts at offset ``starts[i]`` in the
    document identified by row i of ``rows``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    rows: pa.RecordBatch
    length: int

    @property
    def anchor_bytes(self) -> int:
        return max(self.length // 3, 1)

    def whole_strings(self) -> np.ndarray:
        """Return a mask of the start positions whose substring fits within one segment."""
        mask = np.ones(len(self.data), bool)
        mask[(self.bounds[1:, None] - np.arange(1, self.length)).ravel()] = False
        return mask

    def anchors(self, hashes: RollingHash) -> np.ndarray:
        """Return the position of each substring's anchor, its leftmost lowest-hash n-gram."""
        count = len(self.data) - self.anchor_bytes + 1
        minima = hashes.between(slice(count), slice(self.anchor_bytes, None)).view(
            np.int64
        )
        minima = minima << POSITION_BITS | np.arange(count)
        width = 1
        n_candidates = self.length - self.anchor_bytes + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & MAX_BYTES

    def segments(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map each shard position to its document's identity columns and ``start`` offset."""
        segments = self.segments(positions)
        doc_keys = {
            name: self.rows[name].to_numpy()[segments] for name in IDENTITY_COLUMNS
        }
        return doc_keys | {
            "start": positions - self.bounds[segments] + self.starts[segments]
        }


_Sharder = Callable[[Iterator[pa.RecordBatch]], Iterator[_Shard]]


def _build_shards(
    batches: Iterator[pa.RecordBatch], length: int, size: int
) -> Iterator[_Shard]:
    """Pack documents into shards, splitting long ones so that each substring is in one segment."""
    stride = size // 2 - length + 1
    for batch in batches:
        batch = batch.sort_by([(name, "ascending") for name in IDENTITY_COLUMNS])
        data, bounds = flatten_text_bytes(batch["text"])
        distinct_rows, _ = runs(*(batch[name].to_numpy() for name in IDENTITY_COLUMNS))
        substring_counts = np.maximum(np.diff(bounds)[distinct_rows] - length + 1, 0)
        counts = -(-substring_counts // stride)
        rows = np.repeat(distinct_rows, counts)
        starts = concat_ranges(np.zeros_like(counts), counts, stride)
        data_starts = bounds[rows] + starts
        data_ends = np.minimum(data_starts + size // 2, bounds[rows + 1])
        offsets = counts_to_offsets(data_ends - data_starts)
        metadata = batch.drop_columns("text")
        first = 0
        while first < len(rows):
            part = slice(
                first, np.searchsorted(offsets, offsets[first] + size, side="right") - 1
            )
            segments = [
                data[start:end]
                for start, end in zip(data_starts[part], data_ends[part])
            ]
            segment_bounds = counts_to_offsets(data_ends[part] - data_starts[part])
            yield _Shard(
                np.concatenate(segments),
                segment_bounds,
                starts[part],
                metadata.take(rows[part]),
                length,
            )
            first = part.stop


def _find_shared_anchors(texts: DataFrame, shards: _Sharder) -> DataFrame:
    """Return each document's ``anchors`` that occur in multiple segments, with total ``uses``."""
    schema = "doc_id bigint, anchor bigint, uses bigint"
    counts = materialize(
        texts.mapInArrow(partial(_list_anchors, shards=shards), schema)
    )
    totals = counts.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("segments")
    )
    shared = materialize(totals.where(F.col("segments") > 1).drop("segments"))
    matches = salted_join(
        counts.drop("uses"), shared, ["anchor"], spread_by="doc_id", how="inner"
    )
    anchors = F.collect_set(F.struct("anchor", "uses")).alias("anchors")
    return matches.groupBy("doc_id").agg(anchors)


def _list_anchors(
    batches: Iterator[pa.RecordBatch], shards: _Sharder
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment and anchor, with the anchor's occurrence count."""
    for shard in shards(batches):
        hashes = RollingHash(shard.data)
        positions = shard.anchors(hashes)
        positions = positions[shard.whole_strings()[: len(positions)]]
        positions = positions[runs(positions)[0]]
        anchors = hashes.between(positions, positions + shard.anchor_bytes).view(
            np.int64
        )
        order = np.argsort(anchors, kind="stable")
        positions = positions[order]
        anchors = anchors[order]
        run_starts, counts = runs(anchors, shard.segments(positions))
        doc_ids = shard.locate(positions[run_starts])["doc_id"]
        yield pa.record_batch(
            {"doc_id": doc_ids, "anchor": anchors[run_starts], "uses": counts}
        )


def _sort_shards(
    batches: Iterator[pa.RecordBatch], shards: _Sharder
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's local duplicates, then runs of its substrings that may occur elsewhere."""
    for shard in shards(batches):
        suffix_array = build_suffix_array(shard.data)
        group_ids = np.cumsum(
            compute_lcp_array(shard.data, suffix_array, shard.length) < shard.length
        )
        fits_segment = shard.whole_strings()[suffix_array]
        suffix_array = suffix_array[fits_segment]
        run_starts, counts = runs(group_ids[fits_segment])
        first_occurrences = np.minimum.reduceat(suffix_array, run_starts)

        duplicates = np.sort(
            suffix_array[suffix_array != np.repeat(first_occurrences, counts)]
        )
        run_starts, counts = runs(
            duplicates - np.arange(len(duplicates)), shard.segments(duplicates)
        )
        spans = shard.locate(duplicates[run_starts]) | {"count": counts}
        null_columns = dict.fromkeys(("text", "order"), pa.nulls(len(run_starts)))
        yield pa.record_batch(
            spans | null_columns | {"key": spans["version"] ^ run_starts}, _RUN_SCHEMA
        )
        yield _build_sorted_runs(shard, first_occurrences)


def _build_sorted_runs(shard: _Shard, sorted_positions: np.ndarray) -> pa.RecordBatch:
    """Group a shard's sorted distinct substrings into runs, skipping those with unshared anchors.

    A run's shuffle key is the hash of the bytes common to every substring it could contain. For a
    rare anchor, that is just the anchor. More frequent anchors get shorter runs, down to a single
    substring, and hash more bytes into their keys. This spreads the substrings of a frequent line
    across many partitions to avoid skew.
    """
    rank = np.full(len(shard.data), -1, np.int32)
    rank[sorted_positions] = np.arange(len(sorted_positions))
    positions = np.flatnonzero(rank >= 0)
    hashes = RollingHash(shard.data)
    anchor_starts = shard.anchors(hashes)[positions]

    shared_anchors, frequencies = (
        field.to_numpy() for field in shard.rows["anchors"].flatten().flatten()
    )
    shared_anchors, unique_idx = np.unique(shared_anchors, return_index=True)
    run_starts, counts = runs(anchor_starts)
    local_anchors = hashes.between(
        anchor_starts[run_starts], anchor_starts[run_starts] + shard.anchor_bytes
    ).view(np.int64)
    match_idx, is_shared = search_sorted(shared_anchors, local_anchors)
    is_candidate = np.repeat(is_shared, counts)
    positions = positions[is_candidate]
    anchor_starts = anchor_starts[is_candidate]
    widths = np.clip(
        _GROUP_STRINGS // frequencies[unique_idx[match_idx[is_shared]]], 1, _RUN_STRINGS
    )
    widths = np.repeat(widths, counts[is_shared])

    last_starts = positions + (anchor_starts - positions) % widths
    run_starts, counts = runs(
        positions - np.arange(len(positions)), anchor_starts, last_starts
    )
    key_starts = last_starts[run_starts]
    key_ends = key_starts + shard.length - widths[run_starts] + 1
    keys = hashes.between(
        key_starts, np.maximum(key_ends, anchor_starts[run_starts] + shard.anchor_bytes)
    )

    order = np.argsort(
        counts_to_group_ids(counts) << POSITION_BITS | rank[positions]
    ) - np.repeat(run_starts, counts)
    data = shard.data.tobytes()
    starts = positions[run_starts]
    spans = zip(starts.tolist(), (starts + counts + shard.length - 1).tolist())
    columns = {
        "count": counts,
        "key": keys.view(np.int64),
        "text": [data[start:end] for start, end in spans],
        "order": to_list_array(order.astype(np.int8), counts_to_offsets(counts)),
    }
    return pa.record_batch(shard.locate(starts) | columns, _RUN_SCHEMA)


def _merge_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a stream of runs sorted by key and corpus position."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(_SPAN_SCHEMA.names)
        batch = batch.filter(batch["text"].is_valid())
        for rows in chunks(batch["text"]):
            combined = pa.concat_batches([*carryover, batch[rows]])
            first_idx = pc.index_in(combined["text"], combined["text"]).to_numpy()
            positions = _get_corpus_positions(combined)
            is_duplicate = (positions != positions[first_idx]).any(axis=1)
            yield combined.filter(is_duplicate).select(_SPAN_SCHEMA.names)

            distinct = combined.filter(first_idx == np.arange(len(combined)))
            yield _find_cross_run_duplicates(distinct, length)
            carryover = [
                distinct.filter(pc.equal(distinct["key"], distinct["key"][-1]))
            ]


def _get_corpus_positions(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's start position in the corpus. Duplicate input rows can share a position."""
    return np.column_stack([batch[name] for name in (*IDENTITY_COLUMNS, "start")])


def _find_cross_run_duplicates(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge each key's sorted runs pairwise until one remains, and return the duplicate spans.

    Substrings from the later run of each pair are looked up in the earlier run by binary search.
    Matches are duplicates, and the rest are inserted. Each substring is prefixed with its pair id
    so that a single search covers all pairs.
    """
    data, bounds = flatten_text_bytes(batch["text"])
    starts, sizes = runs(batch["key"].to_numpy())
    group_starts = np.repeat(starts, sizes)
    group_sizes = np.repeat(sizes, sizes)
    run_ids = counts_to_group_ids(batch["count"].to_numpy())
    offsets = batch["order"].flatten().to_numpy()
    index_in_group = run_ids - group_starts[run_ids]
    runs_in_group = group_sizes[run_ids]
    positions = _get_corpus_positions(batch)[run_ids]
    positions[:, -1] += offsets

    is_duplicate = np.zeros(len(run_ids), bool)
    merged = np.flatnonzero(runs_in_group > 1)
    level = 0
    while len(merged):
        pair_ids = group_starts[run_ids[merged]] + (index_in_group[merged] >> level + 1)
        substrings = sliding_window_view(data, length)[
            bounds[run_ids[merged]] + offsets[merged]
        ]
        search_keys = np.hstack(
            [pair_ids.astype(">u4")[:, None].view(np.uint8), substrings]
        )
        search_keys = search_keys.view(f"S{length + 4}").ravel()
        is_later = index_in_group[merged] >> level & 1 == 1
        earlier = merged[~is_later]
        later = merged[is_later]
        indices, found = search_sorted(search_keys[~is_later], search_keys[is_later])
        is_duplicate[later[found]] = (
            positions[later[found]] != positions[earlier[indices[found]]]
        ).any(axis=1)
        merged = np.insert(earlier, indices[~found], later[~found])
        level = level + 1
        merged = merged[runs_in_group[merged] > 2**level]

    duplicates = np.flatnonzero(is_duplicate)
    duplicates = duplicates[
        np.argsort(bounds[run_ids[duplicates]] + offsets[duplicates])
    ]
    starts, counts = runs(
        run_ids[duplicates], offsets[duplicates] - np.arange(len(duplicates))
    )
    return pa.record_batch(
        [*positions[duplicates[starts]].T, counts], schema=_SPAN_SCHEMA
    )


def _remove_intervals(texts: pa.Array, covered: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.fill_null(b"").to_pylist(), covered):
        intervals, kept_bytes = [], bytearray(text)
        if spans.is_valid:
            intervals = merge_intervals(
                *(field.to_numpy() for field in spans.values.flatten())
            )
        for start, end in reversed(intervals):
            del kept_bytes[start:end]
        results.append((len(text), len(text) - len(kept_bytes), intervals, kept_bytes))
    return pa.array(results, _RESULT_TYPE)
