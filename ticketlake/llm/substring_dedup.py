"""Remove word sequences that already occur in an earlier document.

Each sliding window of words gets a Rabin-Karp hash, and Spark counts its occurrences in earlier
documents. One row per window would be several times the size of the corpus, so hashes are shuffled
as one array per batch and partition. A second, independent hash selects the partition. Two distinct
windows collide only if they share both hash and partition, so the collision probability per window
is the number of windows in one partition divided by 2**64, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.corpus import document_id, join_results, with_derived_columns
from ticketlake.llm.texts import (
    INTERVALS,
    RollingHash,
    Words,
    to_list_array,
    chunks,
    search_sorted,
    merge_intervals,
    concat_ranges,
    find_run_starts,
    runs,
    text_udf,
)
from ticketlake.operators.skew import get_shuffle_partitions
from ticketlake.sources.scratch import materialize

_PARTITION_HASH_BASE = 0xC2B2AE3D27D4EB4F
# Size of the text chunks that are deduplicated map-side, before the shuffle.
_COMBINE_BYTES = 2**22

_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", INTERVALS),
        ("kept", pa.binary()),
    ]
)


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the ``removed`` word intervals and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id. Words are compared without normalisation, and the remaining ones are joined
    by single spaces. Intervals are maximal, zero-based and exclude ``end``. Duplicates within a
    document are kept, and rows with the same id are not deduplicated against each other. Null text
    yields an empty ``kept_text``. See ``ticketlake.llm`` for other edge cases.
    """
    duplicates = materialize(_find_repeated_windows(docs, window))
    doc_hashes = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("hash")).alias("hashes")
    )
    joined = join_results(docs, {"doc_id": document_id()}, doc_hashes, "removed")
    remove_windows_udf = text_udf(partial(_remove_windows, window=window), _RESULT_TYPE)
    return with_derived_columns(
        joined,
        remove_windows_udf(F.col("text").cast("binary"), "removed.hashes"),
        lambda result: {
            "n_words": result.n_words,
            "n_removed": result.n_removed,
            "removed": result.removed,
            "kept_text": result.kept.cast("string"),
        },
    )


def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``doc_id`` and ``hash`` of each window that also occurs in an earlier document."""
    num_partitions = get_shuffle_partitions(docs)
    # Sort the input so that a task retried after executor loss produces the same packed rows.
    texts = docs.select(document_id().alias("doc_id"), "text")
    packed_windows = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_partition_windows, window=window, tasks=num_partitions),
        "task int, settled boolean, hash array<bigint>, doc_id array<bigint>",
    )
    windows = packed_windows.repartitionById(num_partitions, "task").select(
        "task", "settled", F.inline(F.arrays_zip("hash", "doc_id"))
    )
    earlier_count = (
        F.rank().over(Window.partitionBy("hash", "task").orderBy("doc_id")) - 1
    )
    ranked = windows.withColumn("earlier", earlier_count)
    return ranked.filter(F.col("settled") | (F.col("earlier") > 0)).select(
        "doc_id", "hash"
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each window's first occurrence in a chunk, and salt duplicates by document id.

    Occurrences in later documents of the chunk are known duplicates and are marked ``settled``.
    Salting them prevents a frequent passage from skewing one partition.
    """
    for batch in batches:
        for rows in chunks(batch["text"], _COMBINE_BYTES):
            words = Words.of(batch["text"][rows])
            counts = np.maximum(words.counts() - window + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            tokens = words.hashes()
            hashes = RollingHash(tokens).between(starts, starts + window).view(np.int64)
            partition_ids = (
                RollingHash(tokens, _PARTITION_HASH_BASE).between(
                    starts, starts + window
                )
                % tasks
            )
            doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), counts)

            first, later = _split_first_and_repeat_occurrences(hashes, doc_ids)
            yield _pack_by_partition(
                partition_ids[first], hashes[first], doc_ids[first], settled=False
            )
            salted_partition_ids = (hashes[later] ^ doc_ids[later]) % tasks
            yield _pack_by_partition(
                salted_partition_ids, hashes[later], doc_ids[later], settled=True
            )


def _split_first_and_repeat_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one first occurrence per hash, and of duplicates in later documents."""
    order = np.argsort(hashes)
    starts, counts = runs(hashes[order])
    ids = doc_ids[order]
    is_later = ids > np.repeat(np.minimum.reduceat(ids, starts), counts)
    earliest = order[~is_later]
    return np.sort(earliest[find_run_starts(hashes[earliest])]), np.sort(
        order[is_later]
    )


def _pack_by_partition(
    tasks: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Build one row per partition. Equal ids stay adjacent so they compress well in the shuffle."""
    order = np.argsort(
        tasks.astype(np.min_scalar_type(tasks.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(tasks[order])
    bounds = np.append(starts, len(order))
    return pa.record_batch(
        {
            "task": tasks[order[starts]].astype(np.int32),
            "settled": np.full(len(starts), settled),
            "hash": to_list_array(hashes[order], bounds),
            "doc_id": to_list_array(doc_ids[order], bounds),
        }
    )


def _remove_windows(texts: pa.Array, repeated: pa.Array, window: int) -> pa.Array:
    """Locate each text's ``repeated`` windows by hash, merge their intervals and remove them."""
    results = []
    for row, (text, duplicate_hashes) in enumerate(zip(texts.to_pylist(), repeated)):
        words, intervals = (text or b"").split(), []
        n_words = len(words)
        if duplicate_hashes.is_valid and n_words >= window:
            starts = np.arange(n_words - window + 1)
            rolling_hash = RollingHash(Words.of(texts[row : row + 1]).hashes())
            window_hashes = rolling_hash.between(starts, starts + window).view(np.int64)
            starts = starts[
                search_sorted(duplicate_hashes.values.to_numpy(), window_hashes)[1]
            ]
            intervals = merge_intervals(starts, starts + window)
        for start, end in reversed(intervals):
            del words[start:end]
        results.append((n_words, n_words - len(words), intervals, b" ".join(words)))
    return pa.array(results, _RESULT_TYPE)
