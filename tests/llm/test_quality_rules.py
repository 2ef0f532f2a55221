"""Tests for text metrics and per-host boilerplate removal."""

import random

import pytest

from tests.llm.brute_force import text_measures
from tests.llm.corpora import collect_by_id, documents, generate_text
from ticketlake.llm.quality_rules import (
    BoilerplateThresholds,
    compute_text_metrics,
    remove_frequent_lines,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    alphabet = "aab🙂#<|   \n\n\r\x0b\xa0\x85"
    texts = ["".join(rng.choices(alphabet, k=size)) for size in range(0, 400, 4)]
    texts += [
        None,
        "a b c",
        "a a a a",
        "a b c d a b c",
        generate_text(1, 20_000),
        "la " * 20_000,
    ]
    actual = collect_by_id(
        compute_text_metrics(documents(spark, enumerate(texts))), *METRIC_COLUMNS
    )
    assert actual == dict(enumerate(map(text_measures, texts)))


@pytest.mark.usefixtures("tiny_slices")
def test_removes_frequent_lines_per_host(spark):
    def make_page(doc_id, host, *lines):
        return doc_id, "\n".join(lines), None, host

    body = {n: generate_text(n, 30) for n in range(40)}
    rows = [
        make_page(n, "big", f"PAGE {n}: Home!", body[n], "---", "") for n in range(3)
    ]
    rows += [
        make_page(3, "big", "page 77 home", "two words"),
        make_page(4, "big", "Page 1 home"),
    ]
    rows += [
        make_page(n, "big", "At the limit", body[n], "At the limit")
        for n in range(5, 9)
    ]
    rows += [
        rows[-1],
        make_page(9, "big", body[9]),
        make_page(10, "other", "Page 1: Home!", body[10]),
    ]
    rows += [make_page(n, None, body[n], "Small print") for n in (20, 21, 22)]
    rows += [(23, None), make_page(24, None, "")]

    thresholds = BoilerplateThresholds(max_documents=4, min_words=3)
    cleaned_df = remove_frequent_lines(documents(spark, rows), limits=thresholds)
    actual = collect_by_id(
        cleaned_df, "clean_text", "n_lines_removed", "n_words_removed", "depleted"
    )
    unchanged = {doc_id: (text, 0, 0, False) for doc_id, text, *_ in rows}
    assert actual == unchanged | {
        **{n: (f"{body[n]}\n---\n", 1, 3, False) for n in range(3)},
        3: ("two words", 1, 3, True),
        4: ("", 1, 3, True),
        **{n: (body[n], 1, 2, False) for n in (20, 21, 22)},
    }


def test_document_below_min_retained_fraction_is_flagged_depleted(spark):
    banner = generate_text(0, 90)
    texts = {n: f"{banner}\n{generate_text(n, n)}" for n in (29, 30, 31)}
    actual = collect_by_id(remove_frequent_lines(documents(spark, texts)), "depleted")
    assert actual == {29: (True,), 30: (False,), 31: (False,)}
