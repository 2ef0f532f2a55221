"""Check that the corpus pipeline removes only the injected bad data. All texts are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    to_arrow_table,
    generate_text,
    replace_random_words,
)
from tests.support import shared_folder


def test_final_mix_reflects_every_stage(spark, tmp_path):
    question = generate_text(1_000, 20)
    texts = {n: generate_text(n, 100) for n in range(60)}
    texts[0] = f"{generate_text(0, 99)} jo@example.org"
    texts |= {n: f"{generate_text(n, 98)} grumpwit snarlbag" for n in range(100, 130)}
    texts |= {
        200: texts[5],
        201: replace_random_words(texts[6], 1, 0),
        202: f"{generate_text(202, 80)} {question}",
    }
    rows = [(n, text, "aa", "ab"[n >= 20], len(text)) for n, text in texts.items()]
    labels = [(n, 1, int(n >= 100)) for n in (*range(40), *range(100, 120))]
    tables = {
        "documents": to_arrow_table(DOCUMENTS_SCHEMA, rows),
        "labels": to_arrow_table(LABELS_SCHEMA, labels),
        "benchmark": to_arrow_table(BENCHMARK_SCHEMA, [(1, question)]),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    with shared_folder(spark, f"{tmp_path}/shared"):
        mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*DOCUMENTS_SCHEMA.names, "copy_no"]
    assert all(f"{tmp_path}/shared/" in path for path in mix.inputFiles())

    # After filtering, the source sizes match their 1:2 weights, so each text is sampled once.
    sampled_rows = mix.collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(range(60))
    assert [row.doc_id for row in sampled_rows if row.text != texts[row.doc_id]] == [0]
    assert all(
        row.n_chars == len(row.text) and "jo@example" not in row.text
        for row in sampled_rows
    )
