"""Tests for the model-based operators on small synthetic corpora with known ground truth."""

import random

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, documents, generate_text
from ticketlake.llm import toxicity
from ticketlake.llm.language_id import Ftrl, fit_language_model, identify_languages
from ticketlake.llm.linear import SparseRows
from ticketlake.llm.quality_ranker import (
    StrengthHistogram,
    fit_ranker,
    score_quality,
    compute_strength_histogram,
)
from ticketlake.llm.toxicity import classify_toxicity, fit_chain

_SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne su",
    "bb": "ka lu mo ni se",
    "ru": "да не по ми ру",
}


def test_ranker_learns_global_order_from_local_pairs_and_applies_quantile_cutoff(spark):
    def generate_noisy_text(doc_id):
        words = generate_text(doc_id, 100).split()
        return " ".join(
            f"{word}###" if i < doc_id else word for i, word in enumerate(words)
        )

    docs = documents(
        spark, {n: generate_noisy_text(n) for n in range(98)} | {98: "", 99: None}
    )
    pairs = [(n, n + 6) for n in range(0, 90, 2)] + [(None, 1), (1, 1_000)]
    ranker = fit_ranker(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )
    cutoff = compute_strength_histogram(docs, ranker).quantile(0.3)
    scored_pdf = score_quality(docs, ranker, cutoff, pass_mark=0.7).toPandas()

    holdout_pdf = scored_pdf[scored_pdf.doc_id % 2 == 1]
    assert holdout_pdf.score.rank().corr(holdout_pdf.doc_id) < -0.97
    assert scored_pdf.accepted.sum() == 70 and scored_pdf.accepted.equals(
        scored_pdf.score >= 0.7
    )
    assert set(scored_pdf.nsmallest(2, "score").doc_id) == {98, 99}


def test_best_share_minimizes_label_errors_without_splitting_ties():
    strengths = np.array([-5.0, -4.0, -3.0, 2.0, 3.0])
    counts = np.array([2, 1, 1, 4, 2])
    histogram = StrengthHistogram(
        strengths, counts, np.r_[1, 0, 0, 3, 1], np.r_[1, 1, 0, 1, 0]
    )
    assert histogram.best_share() == 0.4
    assert [histogram.quantile(fraction) for fraction in (0, 0.4, 0.5, 1)] == [
        -5.5,
        -0.5,
        2.5,
        3.5,
    ]


def test_language_id_is_accurate_and_calibrated_to_label_noise(spark):
    rng = random.Random(0)
    languages = list(_SYLLABLES_BY_LANGUAGE)
    true_labels = {n: languages[n % 3] for n in range(1_500)}
    noisy_labels = {
        n: rng.choice(languages) if rng.random() < 0.15 else true_labels[n]
        for n in true_labels
    }
    rows = [
        (
            n,
            generate_text(n, 25, _SYLLABLES_BY_LANGUAGE[true_labels[n]]),
            noisy_labels[n],
        )
        for n in true_labels
    ]
    rows += [
        (2_000, None, "xx"),
        (2_001, "12 ½ 🙂 ́", "xx"),
        (2_002, "ДАНЕПО МИРУДА", None),
    ]
    docs = documents(spark, rows)
    model = fit_language_model(docs.where("doc_id >= 300"))
    predictions = collect_by_id(identify_languages(docs, model), "lang_pred", "score")

    assert model.languages == tuple(languages)
    assert np.mean([predictions[n][0] == true_labels[n] for n in range(300)]) > 0.95
    agreement = np.mean([predictions[n][0] == noisy_labels[n] for n in range(300)])
    assert np.mean([predictions[n][1] for n in range(300)]) == pytest.approx(
        agreement, abs=0.06
    )
    assert (predictions[2_000], predictions[2_001], predictions[2_002][0]) == (
        ("und", 0),
        ("und", 0),
        "ru",
    )


def test_elastic_net_zeroes_uninformative_feature_weights():
    labels = np.arange(200) % 2
    columns = np.column_stack([labels, 2 + np.arange(200) // 2 % 20]).ravel()
    examples = SparseRows(columns, np.ones(400, np.float32), np.full(200, 2))
    weights = Ftrl(l1=1.5).fit(examples, labels, (22, 2))
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()
    assert Ftrl(l1=0).fit(examples, labels, (22, 2))[2:].any()


def test_classifier_chain_learns_from_previous_category(spark):
    """Each insult has only one ``abuse`` label, too few to learn ``abuse`` without the chain."""
    insults = [f"{letter}rumpwit" for letter in "bcdfghjklm"] + [""] * 10
    texts = {n: f"word{n % 7} {insults[n % 20].upper()}! n{n}" for n in range(240)} | {
        240: None
    }
    label_rows = [
        (n, 1, 1 if n < 10 else None) if n % 20 < 10 else (n, 0, 0) for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, insult int, abuse int"
    )
    docs = documents(spark, texts)

    def get_rejected_ids(categories):
        scored_df = classify_toxicity(
            docs, fit_chain(docs, labels_df, categories), reject=["abuse"]
        )
        return set(collect_by_id(scored_df.where("rejected AND doc_id >= 200")))

    assert get_rejected_ids(["insult", "abuse"]) == {
        n for n in range(200, 240) if n % 20 < 10
    }
    assert get_rejected_ids(["abuse"]) == set()


def test_classifier_chain_trains_on_out_of_fold_probabilities(spark, monkeypatch):
    """Random labels can be memorized but cannot be predicted for held-out examples."""
    rng, fit_calls = random.Random(0), []
    label_rows = [(n, rng.randrange(2), 0) for n in range(200)]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, noise int, never int")
    docs = documents(spark, {n: generate_text(n, 60) for n in range(200)})
    fit_link = toxicity._fit_link
    monkeypatch.setattr(
        toxicity, "_fit_link", lambda *args: fit_calls.append(args) or fit_link(*args)
    )
    chain = fit_chain(docs, labels_df, ["noise", "never"])

    true_labels = [noise for _, noise, _ in label_rows]
    predictions = collect_by_id(
        classify_toxicity(docs, chain), "noise_score", "never_score"
    )
    in_sample_scores, never_scores = np.array([predictions[n] for n in range(200)]).T
    out_of_fold_scores = fit_calls[-1][1][:, 0]
    assert (
        np.corrcoef(true_labels, in_sample_scores)[0, 1] > 0.9
        and not never_scores.any()
    )
    assert abs(np.corrcoef(true_labels, out_of_fold_scores)[0, 1]) < 0.25
