"""Tests that the decontamination automaton matches exactly the benchmark's n-grams."""

import random

import pytest

from tests.llm.brute_force import benchmark_hits
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    to_arrow_table,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import get_executed_plan
from ticketlake.llm.decontamination import find_contamination
from ticketlake.llm.queries import benchmark_hits as benchmark_job


@pytest.mark.parametrize(("window", "automaton_bytes"), [(13, 2**22), (6, 400)])
def test_hits_match_brute_force(spark, window, automaton_bytes):
    rng = random.Random(3)

    def generate_noisy_text(word_count):
        words = rng.choices(["ka", "KA", "É", "7"], [4, 4, 6, 1], k=word_count)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0"]) for word in words
        )

    items = [
        (n, generate_noisy_text(word_count))
        for n, word_count in enumerate([5, 7, 12, 13, 14, 19, 20, 21, 40, 0])
    ]
    items += [(10, None), (None, generate_noisy_text(15)), (100, items[3][1]), items[4]]
    texts = {n: generate_noisy_text(rng.randrange(300)) for n in range(40)} | {
        40: None,
        41: "",
        42: "?!",
    }
    for n, (_, text) in enumerate(items * 3, start=50):
        texts[n] = (
            f"{generate_noisy_text(n % 3)}{(text or '')[rng.randrange(12) * (n % 2) :]}"
        )

    benchmark_df = spark.createDataFrame(to_arrow_table(BENCHMARK_SCHEMA, items))
    result_df = find_contamination(
        documents(spark, texts),
        benchmark_df,
        window=window,
        max_automaton_bytes=automaton_bytes,
    )
    results = collect_by_id(result_df, "n_words", "spans", "item_ids").items()
    assert benchmark_hits(texts, items, window) == {
        n: (n_words, [span[:2] for span in spans], ids)
        for n, (n_words, spans, ids) in results
    }


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "Où est le café?", "Rue Haute"), ("q2", "Quelle heure", None)],
        "item_id string, question string, answer string",
    )
    texts = {
        1: "🙂 -- Où EST le...café! Dans la rue_haute.",
        2: f"rue haute {generate_text(1, 38)}",
        3: f"rue haute {generate_text(1, 39)}",
        4: "OÙ est le café, grue haute",
    }
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, ["question", "answer"]
    )
    results = collect_by_id(result_df, "n_hit", "contaminated", "spans")
    assert [results[n][:2] for n in texts] == [
        (6, True),
        (2, True),
        (2, False),
        (0, False),
    ]
    passages = [texts[1][span.start : span.end] for span in results[1][2]]
    assert passages == ["Où EST le...café", "rue_haute"]


def test_scans_corpus_once_without_shuffle(spark, tiny):
    plan = get_executed_plan(benchmark_job(spark, tiny))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
