"""Edge-case inputs for every operator and pipeline stage. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    to_arrow_table,
    generate_text,
)
from tests.support import collect_sorted_rows
from ticketlake.llm import quality_ranker, queries
from ticketlake.llm.corpus import read_corpus_table
from ticketlake.llm.decontamination import find_contamination
from ticketlake.llm.jaccard_join import jaccard_join
from ticketlake.llm.language_id import fit_language_model, identify_languages
from ticketlake.llm.mixing import assign_cyclic_weights, plan_mix
from ticketlake.llm.pii import replace_personal_data
from ticketlake.llm.quality_rules import compute_text_metrics, remove_frequent_lines
from ticketlake.llm.substring_dedup import remove_repeated_windows
from ticketlake.llm.suffix_dedup import remove_repeated_bytes

_DUPLICATE_ROW = (1, f"{generate_text(1, 60)} jo@example.org", "aa", "web", 7)
_ROWS = [
    _DUPLICATE_ROW,
    _DUPLICATE_ROW,
    (2, None, "aa", "web"),
    (3, "", None, None),
    (4, " \n\t", "bb", ""),
    (5, generate_text(5, 100_000), "aa", "web"),
    (6, "x" * 600_000, "bb", "books"),
    (7, "one id", "aa", "web"),
    (7, "with two texts", "bb", None),
    (None, generate_text(8, 60), "aa", "web"),
    (None, None),
]
# The operators' intermediate and output column names, plus one name that needs quoting.
_CONFLICTING_COLUMNS = """
    value VALUE_ key found our_doc_id our_version version lines words windows source_key host hash
    count rank row weight rate size copies copy_no target score strength removed kept entities spans
    n_words depleted rejected contaminated toxic class_id other_5 _salt odd.name""".split()


def _write(directory, documents=(), labels=(), benchmark=()) -> str:
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }
    for (name, schema), rows in zip(schemas.items(), (documents, labels, benchmark)):
        pq.write_table(to_arrow_table(schema, rows), directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    labels = [(1, 1, 0), (1, 1, 0), (2, 0, 1), (3,), (5, 1, 0), (6, 0), (None, 0, 1)]
    benchmark = [
        (1, "two texts"),
        (1, "two texts"),
        (2, None),
        (3, "?"),
        (None, "one id"),
    ]
    return _write(tmp_path_factory.mktemp("odd"), _ROWS, labels, benchmark)


@pytest.fixture(scope="module")
def blank(tmp_path_factory) -> str:
    return _write(tmp_path_factory.mktemp("blank"))


def _make_docs_with_conflicting_columns(spark, tables_dir):
    """Read the documents, add conflicting columns and append invalid UTF-8 to one text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    invalid_utf8 = F.concat("text", F.lit(b"\xff\xc3").cast("string"))
    text = F.when(F.col("doc_id") == 5, invalid_utf8).otherwise(F.col("text"))
    return docs.withColumns(
        {"text": text} | {name: F.lit(name) for name in _CONFLICTING_COLUMNS}
    )


def _ranked(docs, table):
    preferences = quality_ranker.build_preference_pairs(docs, table("labels"))
    ranker = quality_ranker.fit_ranker(docs, preferences)
    threshold = quality_ranker.compute_strength_histogram(
        docs, ranker, table("labels")
    ).quantile(0.5)
    return quality_ranker.score_quality(docs, ranker, threshold)


# Each operator, paired with its expected output for null text.
_OPERATORS = {
    "surrogates": (
        lambda docs, _: replace_personal_data(docs),
        {"text": None, "entities": []},
    ),
    "mixing": (
        lambda docs, _: plan_mix(docs, assign_cyclic_weights(docs, [1, 2])).drop(
            "target"
        ),
        {"size": 0, "copies": 0},
    ),
    "rules": (
        lambda docs, _: remove_frequent_lines(compute_text_metrics(docs)),
        {"n_words": 0, "n_repeat_words": 0, "clean_text": None, "depleted": False},
    ),
    "ranker": (
        _ranked,
        {"strength": -64, "score": pytest.approx(0), "accepted": False},
    ),
    "language": (
        lambda docs, _: identify_languages(docs, fit_language_model(docs)),
        {"lang_pred": "und", "score": 0},
    ),
    "decontamination": (
        lambda docs, table: find_contamination(docs, table("benchmark")),
        {"n_words": 0, "spans": [], "item_ids": [], "contaminated": False},
    ),
    "bytes": (
        lambda docs, _: remove_repeated_bytes(docs),
        {"removed": [], "kept": b""},
    ),
    "windows": (
        lambda docs, _: remove_repeated_windows(docs),
        {"n_words": 0, "removed": [], "kept_text": ""},
    ),
    "toxicity": (
        lambda docs, table: queries.judge_toxicity(docs, table("labels")),
        {"toxic_score": 0, "rejected": False},
    ),
}
_JOBS = """
    pseudonymised_texts source_mix quality_verdicts quality_scores predicted_languages
    near_duplicate_classes benchmark_hits repeated_bytes repeated_windows toxicity_scores""".split()


@pytest.mark.parametrize("name", _OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(spark, odd, name):
    operator, expected_for_null = _OPERATORS[name]
    result = operator(
        _make_docs_with_conflicting_columns(spark, odd),
        lambda table: read_corpus_table(spark, odd, table),
    )
    rows = [row.asDict() for row in result.collect()]

    assert len(set(map(str.lower, result.columns))) == len(result.columns)
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(row[0]) for row in _ROWS
    )
    passthrough_columns = [
        column
        for column in _CONFLICTING_COLUMNS
        if column not in (*expected_for_null, "target")
    ]
    assert all(row[column] == column for row in rows for column in passthrough_columns)
    first_row, duplicate_row = (row for row in rows if row["doc_id"] == 1)
    (null_text_row,) = (row for row in rows if row["doc_id"] == 2)
    assert first_row == duplicate_row
    assert {
        column: null_text_row[column] for column in expected_for_null
    } == expected_for_null


def test_jaccard_join_returns_one_row_per_id(spark, odd):
    actual = collect_sorted_rows(
        jaccard_join(_make_docs_with_conflicting_columns(spark, odd))
    )
    assert actual[:7] == [(n, n, 0) for n in range(1, 8)]
    assert [(doc_id >= 2**62, n_edges) for doc_id, _, n_edges in actual[7:]] == [
        (True, 0)
    ] * 2


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.drop_toxic, [None, None, 1, 1, 2, 3, 4, 5, 6, 7, 7]),
        (corpus_pipeline.keep_one_per_group, [None, None, 1, 2, 3, 4, 5, 6, 7]),
        (corpus_pipeline.drop_contaminated, [None, None, 1, 1, 2, 3, 4, 5, 6]),
        (corpus_pipeline.pseudonymise, [None, None, 1, 1, 2, 3, 4, 5, 6, 7, 7]),
    ],
)
def test_stages_preserve_input_columns(spark, odd, stage, kept_ids):
    docs = _make_docs_with_conflicting_columns(spark, odd)
    result = stage(spark, docs, odd)
    assert result.dtypes == docs.dtypes
    actual = collect_sorted_rows(
        result, "doc_id", *(f"`{name}`" for name in _CONFLICTING_COLUMNS)
    )
    assert actual == [(doc_id, *_CONFLICTING_COLUMNS) for doc_id in kept_ids]


def test_mix_sources_excludes_texts_without_words(spark, odd):
    mix = corpus_pipeline.mix_sources(
        spark, _make_docs_with_conflicting_columns(spark, odd), odd
    )
    actual = collect_sorted_rows(mix, "doc_id", "copy_no", "copies")
    assert [row for row in actual if row[0] in (2, 3, 4, 6)] == [
        (6, n, "copies") for n in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    "job", [*(getattr(queries, name) for name in _JOBS), corpus_pipeline.run]
)
def test_empty_tables_give_empty_results(spark, blank, job):
    assert job(spark, blank).collect() == []


def test_empty_labels_and_benchmark_reject_no_documents(spark, tmp_path):
    tables_dir = _write(tmp_path, [(1, generate_text(1, 60)), (2, generate_text(2, 9))])
    assert (
        collect_sorted_rows(queries.toxicity_scores(spark, tables_dir), "toxic")
        == [(False,)] * 2
    )
    assert (
        collect_sorted_rows(queries.quality_scores(spark, tables_dir), "predicted")
        == [(1,)] * 2
    )
    assert collect_sorted_rows(
        queries.benchmark_hits(spark, tables_dir), "n_words", "n_hit"
    ) == [(9, 0), (60, 0)]
    assert (
        collect_sorted_rows(queries.predicted_languages(spark, tables_dir), "lang_pred")
        == [("und",)] * 2
    )
