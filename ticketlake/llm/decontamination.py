"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Documents and benchmark items are normalised to words: A-Z is lower-cased, and non-alphanumeric
ASCII characters are delimiters. A document word is a *hit* if it lies in a window of consecutive
words that also occurs in a benchmark item.

Indexing every window would store each benchmark word ``window`` times. Instead, each item is stored
once, split into blocks of half a window. Every window contains a whole block, so extending each
block match by a few words in both directions finds exactly the matching windows.
"""

import math
import re
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ticketlake.llm.corpus import unique_column_name, valid_utf8_text
from ticketlake.llm.texts import chunks, merge_intervals
from ticketlake.sources.scratch import materialize

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_automaton_bytes: int = 2**22,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the matched ``spans``, their ``item_ids`` and ``contaminated``.

    The benchmark's ``text_columns``, such as question and answer, are matched independently. A
    value with fewer than ``window`` words must match in full. Each span is a maximal run of hits,
    with ``start`` and ``end`` character offsets into the original text. Ids are sorted as strings.
    A document is contaminated if it has hits and they cover at least ``min_percent`` of its words.

    The corpus is scanned once, without a shuffle. If the benchmark exceeds ``max_automaton_bytes``
    (an automaton needs about 80 times that much memory), it is split into shards of that size and
    the corpus is scanned once per shard.

    Items without words match nothing, and duplicate items count once. Items with a null id produce
    hits but are omitted from ``item_ids``. A null text has no words, and an empty benchmark
    produces no hits. See ``ticketlake.llm`` for other edge cases.
    """
    texts = F.explode(F.array(*(F.make_valid_utf8(column) for column in text_columns)))
    items = benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
    items = materialize(items.dropna(subset="text").distinct())
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / max_automaton_bytes)

    temp_col = unique_column_name(docs, "found")
    result = F.col(temp_col)
    docs = docs.withColumn(
        temp_col, F.lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    )
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        )
        scan_udf = _make_scan_udf(
            [tuple(item) for item in shard_items.collect()], window
        )
        docs = (materialize(docs) if shard else docs).withColumn(
            temp_col, scan_udf(valid_utf8_text(), result)
        )

    n_hit = _count_span_words(result.spans)
    output_columns = {
        "n_words": result.n_words,
        "n_hit": n_hit,
        "spans": result.spans,
        "item_ids": result.item_ids,
        "contaminated": n_hit * 100
        >= F.greatest(result.n_words * min_percent, F.lit(1)),
    }
    return docs.withColumns(output_columns).drop(temp_col)


def _count_span_words(spans: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span.end_word - span.first_word
    )


def _make_scan_udf(items: list[tuple[str | None, str]], window: int):
    """Build a UDF that scans texts for ``items`` and merges the hits with previous results."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(items, window)
        for texts, previous in batches:
            results = []
            for chunk in chunks(texts):
                results += map(
                    matcher.scan, texts[chunk].to_pylist(), previous[chunk].to_pylist()
                )
            yield pa.array(results, _MATCH_RESULT_TYPE)

    return F.arrow_udf(scan, from_arrow_type(_MATCH_RESULT_TYPE))


class _BenchmarkMatcher:
    """Aho-Corasick matcher that maps each block to its length and its positions in the items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self._window = window
        self._automaton = ahocorasick.Automaton()
        for item_id, text in items:
            if not (words := _split_normalized_words(text)):
                continue
            block_length = (window + 1) // 2 if len(words) > window else len(words)
            for start in range(0, len(words) - block_length + 1, block_length):
                block = _join_with_boundaries(words[start : start + block_length])
                if block not in self._automaton:
                    self._automaton.add_word(block, (block_length, []))
                self._automaton.get(block)[1].append((item_id, words, start))
        self._automaton.make_automaton()

    def scan(
        self, text: str, previous: dict | None
    ) -> tuple[int, list[tuple], list[str]]:
        """Return the text's word count, matched spans and item ids, merged with ``previous``."""
        words = _split_normalized_words(text)
        previous = previous or {"spans": [], "item_ids": []}
        hits = {(span["first_word"], span["end_word"]) for span in previous["spans"]}
        item_ids = set(previous["item_ids"])
        for item_id, start, end in self._matches(words):
            hits.add((start, end))
            item_ids.add(item_id)
        if not hits:
            return len(words), [], []
        offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
        merged = merge_intervals(*np.array(list(hits)).T)
        spans = [
            (start, end, offsets[start][0], offsets[end - 1][1])
            for start, end in merged
        ]
        return len(words), spans, sorted(item_ids - {None})

    def _matches(self, words: list[bytes]) -> Iterator[tuple[str | None, int, int]]:
        """Yield the item id and word range of each block match that extends to a full window."""
        if not len(self._automaton):
            return
        normalized_text = _join_with_boundaries(words)
        end = 0
        prev_offset = 0
        for last_space, (block_length, occurrences) in self._automaton.iter(
            normalized_text
        ):
            end += normalized_text.count(" ", prev_offset, last_space)
            prev_offset = last_space
            start = end - block_length
            for item_id, item_words, item_offset in occurrences:
                remaining = min(self._window, len(item_words)) - block_length
                n_before = _count_matching_words(
                    words, start - 1, item_words, item_offset - 1, -1, remaining
                )
                n_after = _count_matching_words(
                    words, end, item_words, item_offset + block_length, 1, remaining
                )
                if n_before + n_after >= remaining:
                    yield item_id, start - n_before, end + n_after


def _split_normalized_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_with_boundaries(words: list[bytes]) -> str:
    """Join and pad with spaces so only whole words match, decoding one character per byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _count_matching_words(
    left: list[bytes], i: int, right: list[bytes], j: int, step: int, limit: int
) -> int:
    """Count consecutive equal words starting at ``left[i]`` and ``right[j]``, up to ``limit``."""
    count = 0
    while (
        count < limit
        and 0 <= i < len(left)
        and 0 <= j < len(right)
        and left[i] == right[j]
    ):
        count, i, j = count + 1, i + step, j + step
    return count
