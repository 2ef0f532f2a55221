"""Tests that word-level and byte-level deduplication match a sequential scan of the corpus."""

import random

import pytest

from tests.llm.brute_force import deduplicate_bytes, deduplicate_windows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_rows
from ticketlake.llm import suffix_dedup
from ticketlake.llm.substring_dedup import remove_repeated_windows
from ticketlake.llm.suffix_dedup import remove_repeated_bytes
from ticketlake.session import session_settings


def _build_corpus_with_duplicates() -> dict[int, str | None]:
    """Build a corpus with random document IDs.

    It contains exact and near-duplicates, a shared passage, periodic texts and edge cases.
    """
    rng = random.Random(5)
    passage = generate_text(1, 30)
    base = generate_text(2, 120)
    texts = [
        None,
        "",
        " \n",
        "kurz",
        base,
        base,
        base.replace(" ", " \t"),
        generate_text(3, 2_000) * 2,
    ]
    texts += [replace_random_words(base, 1 + seed % 9, seed) for seed in range(25)]
    texts += [
        f"{generate_text(seed, seed % 20)} {passage} {generate_text(-seed, 7)}"
        for seed in range(100, 150)
    ]
    texts += [
        "a" * 700,
        "a" * 99,
        "a" * 100,
        "ab " * 300,
        "é🙂" * 90,
        "\0" * 150,
        "\0" * 120,
    ]
    texts += ["".join(rng.choices("ab ", k=300)) for _ in range(10)]
    return dict(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


CORPUS = _build_corpus_with_duplicates()


@pytest.mark.parametrize("window", [13, 2])
def test_window_dedup_matches_brute_force(spark, window):
    result_df = remove_repeated_windows(documents(spark, CORPUS), window)
    assert collect_by_id(result_df, "removed", "kept_text") == deduplicate_windows(
        CORPUS, window
    )


def test_window_dedup_merges_overlaps_and_only_matches_lower_ids(spark):
    rows = [(1, "a b c a b c"), (1, "a b c"), (2, "x a b c a y b c"), (None, "a b c z")]
    result_df = remove_repeated_windows(documents(spark, rows), window=3)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_removed", "removed", "kept_text"
    ) == [
        (None, 4, 3, [(0, 3)], "z"),
        (1, 3, 0, [], "a b c"),
        (1, 6, 0, [], "a b c a b c"),
        (2, 8, 4, [(1, 5)], "x y b c"),
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 2**20), (100, 900), (9, 500)]
)
def test_byte_dedup_matches_brute_force(spark, length, shard_bytes):
    result_df = remove_repeated_bytes(documents(spark, CORPUS), length, shard_bytes)
    assert collect_by_id(result_df, "removed", "kept") == deduplicate_bytes(
        CORPUS, length
    )


@pytest.mark.usefixtures("tiny_slices")
def test_byte_dedup_is_unaffected_by_hot_anchor_splits_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_GROUP_STRINGS", 60)
    duplicated_df = documents(spark, [*CORPUS.items()] * 2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        actual = collect_sorted_rows(
            remove_repeated_bytes(duplicated_df, 250, 1_500),
            "doc_id",
            "removed",
            "kept",
        )
    expected = deduplicate_bytes(CORPUS, 250)
    assert actual == sorted(
        [(doc_id, *result) for doc_id, result in expected.items()] * 2
    )


def test_substrings_can_overlap_but_not_cross_document_boundaries(spark):
    texts = {1: "abc", 2: "def", 3: "bcde", 4: "xxxxxx", 5: "ébcdeé"}
    result_df = remove_repeated_bytes(documents(spark, texts, partitions=1), length=4)
    assert collect_by_id(result_df, "n_bytes", "n_removed", "removed") == {
        1: (3, 0, []),
        2: (3, 0, []),
        3: (4, 0, []),
        4: (6, 5, [(1, 6)]),
        5: (8, 4, [(2, 6)]),
    }
