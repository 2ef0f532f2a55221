"""Validate corpus jobs on the sample tables against brute-force results or held-out documents."""

import hashlib
import re
import zlib

import duckdb
import pandas as pd
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id
from tests.support import get_executed_plan, collect_sorted_rows
from ticketlake.llm import queries
from ticketlake.llm.corpus import read_corpus_table


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _sum_interval_lengths(intervals) -> int:
    return sum(end - start for start, end in intervals)


def _collect_all_columns(df) -> dict:
    return collect_by_id(df, *df.columns[1:])


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "benchmark_hits", "repeated_windows"]
)
def test_jobs_match_reference_sql(spark, small, name):
    result = getattr(queries, name)(spark, small)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.load_reference_sql(name))
        assert (result.columns, collect_sorted_rows(result)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_repeated_windows(spark, tiny, sample_texts):
    expected = brute_force.deduplicate_windows(sample_texts, 13)
    assert _collect_all_columns(queries.repeated_windows(spark, tiny)) == {
        doc_id: (
            len(brute_force.split_words(sample_texts[doc_id])),
            _sum_interval_lengths(removed_spans),
            _sha256(kept_text.encode()),
        )
        for doc_id, (removed_spans, kept_text) in expected.items()
    }


def test_repeated_bytes(spark, tiny, sample_texts):
    expected = brute_force.deduplicate_bytes(sample_texts, 100)
    assert _collect_all_columns(queries.repeated_bytes(spark, tiny)) == {
        doc_id: (
            len(sample_texts[doc_id].encode()),
            _sum_interval_lengths(removed_spans),
            len(removed_spans),
            _sha256(kept_bytes),
        )
        for doc_id, (removed_spans, kept_bytes) in expected.items()
    }


def test_near_duplicate_classes(spark, tiny, sample_texts):
    expected = brute_force.compute_jaccard_clusters(sample_texts, 5, 80)
    assert _collect_all_columns(queries.near_duplicate_classes(spark, tiny)) == expected


def test_benchmark_hits(spark, tiny, sample_texts):
    items = pd.read_parquet(f"{tiny}/benchmark.parquet").to_numpy().tolist()
    expected = {}
    for doc_id, (n_words, spans, item_ids) in brute_force.benchmark_hits(
        sample_texts, items, 13
    ).items():
        n_hit = _sum_interval_lengths(spans)
        digest = _sha256(",".join(item_ids).encode())
        expected[doc_id] = (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
    assert _collect_all_columns(queries.benchmark_hits(spark, tiny)) == expected


def test_quality_verdicts(spark, tiny, sample_texts):
    verdicts = queries.quality_verdicts(spark, tiny)
    assert not re.search("Python|Arrow", get_executed_plan(verdicts))
    for doc_id, (
        *metrics,
        base_failed,
        is_kept,
        lines_removed,
        _,
    ) in _collect_all_columns(verdicts).items():
        assert tuple(metrics) == brute_force.text_measures(sample_texts[doc_id])
        assert base_failed == (metrics[0] < 50 or 2 * metrics[-1] > metrics[0])
        assert is_kept != base_failed or (lines_removed and not is_kept)


def test_source_mix(spark, small):
    docs = pd.read_parquet(f"{small}/documents.parquet")
    mix = queries.source_mix(spark, small).toPandas().merge(docs)
    assert mix["size"].tolist() == [
        len(brute_force.split_words(text)) for text in mix.text
    ]
    by_source = mix.groupby("source")
    targets = by_source.target.max()
    weights = [1 + i % 3 for i in range(len(targets))]
    assert list(targets) == pytest.approx(
        [mix["size"].sum() * w / sum(weights) for w in weights]
    )
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert by_source.source_size.max().equals(by_source["size"].sum())


def test_quality_scores(spark, small):
    scores = queries.quality_scores(spark, small).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    held_out = scores[scores.held_out].merge(pd.read_parquet(f"{small}/labels.parquet"))
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.9
    ).all()


def test_predicted_languages(spark, small):
    docs = pd.read_parquet(f"{small}/documents.parquet")
    held_out = (
        queries.predicted_languages(spark, small)
        .where("held_out")
        .toPandas()
        .merge(docs)
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    for name, column, wrong_label in [
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ]:
        table = pd.read_parquet(f"{tiny}/{name}.parquet")
        table.loc[[zlib.crc32(b"%d" % n) % 4 == 2 for n in table.doc_id], column] = (
            wrong_label
        )
        table.to_parquet(tmp_path / f"{name}.parquet")
    for job in (queries.predicted_languages, queries.quality_scores):
        assert _collect_all_columns(job(spark, str(tmp_path))) == _collect_all_columns(
            job(spark, tiny)
        )


def test_detects_toxicity_in_held_out_documents(spark, test_data):
    tables_dir = str(test_data / "sf0.1")
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    scored_df = queries.judge_toxicity(docs, labels.where(~queries.is_held_out()))
    held_out = (
        scored_df.where(queries.is_held_out())
        .join(labels, "doc_id")
        .drop("text")
        .toPandas()
    )
    false_positive_rate, recall = held_out.groupby("toxic").rejected.mean()
    assert recall > 0.9 and false_positive_rate < 0.01


def test_pseudonymised_texts(spark, tiny, sample_texts):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\d+(?:\.\d+){3}|\(\d+\) \d+-\d+|[0-9a-fA-F]{40}"
    )
    actual = _collect_all_columns(queries.pseudonymised_texts(spark, tiny))
    assert any(n_entities for _, n_entities, _ in actual.values())
    for doc_id, (text, n_entities, _) in actual.items():
        pii_values = pii_pattern.findall(sample_texts[doc_id])
        assert len(pii_values) == n_entities and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", sample_texts[doc_id])
