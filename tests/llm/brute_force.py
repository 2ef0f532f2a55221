"""Brute-force reference implementations of the operators, over dicts of texts keyed by ID."""

import re
from collections import Counter, defaultdict
from itertools import groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[n:] for n in range(width))))


def positions_to_intervals(positions: set[int]) -> list[tuple[int, int]]:
    consecutive_runs = groupby(
        enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0]
    )
    return [
        (run[0][1], run[-1][1] + 1)
        for run in (list(pairs) for _, pairs in consecutive_runs)
    ]


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 3)
    counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def deduplicate_windows(texts: dict[int, str | None], width: int) -> dict[int, tuple]:
    """Return the removed word intervals and remaining text for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = sliding_windows(words, width)
        removed = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        seen.update(windows)
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results[doc_id] = positions_to_intervals(removed), kept_text
    return results


def deduplicate_bytes(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Return the removed byte intervals and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, removed = (texts[doc_id] or "").encode(), set()
        for i in range(len(data) - length + 1):
            if (substring := data[i : i + length]) in seen:
                removed.update(range(i, i + length))
            seen.add(substring)
        kept_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        results[doc_id] = positions_to_intervals(removed), kept_bytes
    return results


def split_normalized_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def benchmark_hits(
    texts: dict[int, str | None], items: list, width: int
) -> dict[int, tuple]:
    """Return each document's word count, matched word intervals and sorted benchmark item IDs."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for window in sliding_windows(words, min(width, len(words))):
            inverted_index[window].add(item_id)
    widths = set(map(len, inverted_index))
    results = {}
    for doc_id, text in texts.items():
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for size in widths:
            for i, window in enumerate(sliding_windows(words, size)):
                if window in inverted_index:
                    hit_positions.update(range(i, i + size))
                    item_ids |= inverted_index[window]
        results[doc_id] = (
            len(words),
            positions_to_intervals(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return results


def compute_jaccard_clusters(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> dict[int, tuple]:
    """Return each document's cluster ID and its number of links in the similarity graph."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words((text or "").lower())
        shingle_sets[doc_id] = set(sliding_windows(words, min(width, len(words))))
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    links = {}
    for left_id, shingles in shingle_sets.items():
        overlaps = Counter(
            right_id for shingle in shingles for right_id in inverted_index[shingle]
        )
        unions = {
            right_id: len(shingles) + len(shingle_sets[right_id]) - overlaps[right_id]
            for right_id in overlaps
        }
        links[left_id] = {
            right_id
            for right_id in overlaps
            if 100 * overlaps[right_id] >= threshold_pct * unions[right_id]
        }
    cluster_ids = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += links[doc_id]
    return {
        doc_id: (cluster_ids[doc_id], len(links[doc_id] - {doc_id})) for doc_id in texts
    }
