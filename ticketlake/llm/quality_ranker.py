"""Rank documents by quality with a Bradley-Terry model.

A document's *strength* is linear in its text features, and one document is preferred to another
with probability sigmoid(difference of strengths). Preferences determine strengths only up to a
constant, so the acceptance threshold is set at a quantile of all strengths in the corpus.
"""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import (
    balanced_sample,
    resolve_binary_labels,
    fetch_sample_texts,
    deterministic_uniform,
    with_derived_columns,
)
from ticketlake.llm.linear import minimize, sigmoid
from ticketlake.llm.texts import (
    RollingHash,
    Words,
    to_list_array,
    search_sorted,
    counts_to_group_ids,
    concat_ranges,
    runs,
    flatten_text_bytes,
    text_udf,
)
from ticketlake.sources.scratch import materialize

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"|<>[]{}/\\=_",
    b"#*$%&@^~+`",
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 8
# Strengths are quantized and clipped so that their histogram is exact and bounded in size.
_STEP = 2**-8
_MAX_STRENGTH = 64


@dataclass(frozen=True)
class QualityRanker:
    """A linear model with feature ``weights`` and a ``centre`` at which the strength is zero."""

    centre: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Return the text's strength (higher is better). A text without words gets the minimum."""
        return text_udf(self._strengths, pa.float64())(text)

    def _strengths(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        strengths = np.where(
            features[:, 0] > 0, (features - self.centre) @ self.weights, -np.inf
        )
        return pa.array(
            np.round(strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH) / _STEP) * _STEP
        )


def build_preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
    pairs_per_doc: int = 8,
) -> DataFrame:
    """Build pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0.

    At most ``max_documents`` labelled documents are sampled, and each is paired with
    ``pairs_per_doc`` random documents of the opposite class. Null labels are ignored. The result is
    empty unless both classes are present.
    """
    labelled = resolve_binary_labels(docs, labels, label_col)
    sample = (
        balanced_sample(labelled, F.col(label_col), max_documents)
        .toArrow()
        .sort_by("doc_id")
    )
    ids = sample["doc_id"].to_numpy().astype(np.int64)
    is_positive = sample[label_col].to_numpy() == 1
    positives = np.repeat(ids[is_positive], pairs_per_doc)
    negatives = np.repeat(ids[~is_positive], pairs_per_doc)
    if not len(positives) or not len(negatives):
        positives = negatives = ids[:0]
    rng = np.random.default_rng(0)
    pairs = {
        "winner": np.concatenate([positives, rng.choice(positives, len(negatives))]),
        "loser": np.concatenate([rng.choice(negatives, len(positives)), negatives]),
    }
    return docs.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 200_000, l2: float = 1e-3
) -> QualityRanker:
    """Fit a ranker on a sample of at most ``max_pairs`` rows of ``winner`` and ``loser`` ids.

    Pairs with a null or unknown id are ignored. With no valid pairs, all texts rank equally.
    """
    pairs = preferences.select("winner", "loser").dropna()
    sampled = pairs.filter(
        deterministic_uniform("winner", "loser") * pairs.count() < max_pairs
    )
    pairs = materialize(
        sampled.orderBy(F.hash("winner", "loser"), "winner").limit(max_pairs)
    )
    ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id")).distinct()
    features_udf = text_udf(_extract_feature_lists, pa.list_(pa.float64()))
    doc_features = fetch_sample_texts(docs, ids).select(
        "doc_id", features_udf("text").alias("features")
    )
    table = doc_features.toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )

    lookups = (
        search_sorted(table["doc_id"].to_numpy(), column.to_numpy())
        for column in pairs.toArrow().columns
    )
    (winners, has_winner), (losers, has_loser) = lookups
    if not (is_valid := has_winner & has_loser).any():
        return QualityRanker(np.zeros(_NUM_FEATURES), np.zeros(_NUM_FEATURES))
    # The minimum scale keeps features with low sample variance from blowing up on unseen data.
    scale = features.std(axis=0) + 0.05
    differences = (features[winners[is_valid]] - features[losers[is_valid]]) / scale

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = differences @ weights
        loss = np.logaddexp(0, -logits).mean() + l2 / 2 * weights @ weights
        return loss, l2 * weights - sigmoid(-logits) @ differences / len(logits)

    return QualityRanker(
        features.mean(axis=0),
        minimize(compute_loss_and_gradient, _NUM_FEATURES) / scale,
    )


class StrengthHistogram(NamedTuple):
    """Document counts (total, labelled good, labelled bad) per strength, in ascending order."""

    strengths: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    def quantile(self, fraction: float) -> float:
        """Return a threshold above the lowest-ranked ``fraction`` of documents, including ties."""
        if not len(self.strengths):
            return 0.0
        index = min(np.searchsorted(self._shares(), fraction), len(self.strengths))
        padded = np.concatenate(
            [self.strengths[:1] - 1, self.strengths, self.strengths[-1:] + 1]
        )
        return float(padded[index : index + 2].mean())

    def best_share(self) -> float:
        """Return the rejection rate that minimizes misclassifications, or 0 with no bad labels."""
        if not self.bad.any():
            return 0.0
        errors = np.concatenate([[0], np.cumsum(self.good - self.bad)])
        best_indices = np.flatnonzero(errors == errors.min())
        # Break ties by the widest gap between strengths, which is safest for unlabelled rows.
        gaps = np.concatenate([[0], np.diff(self.strengths), [0]])
        return float(self._shares()[best_indices[np.argmax(gaps[best_indices])]])

    def _shares(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.documents) / self.documents.sum()])


def compute_strength_histogram(
    docs: DataFrame,
    ranker: QualityRanker,
    labels: DataFrame | None = None,
    label_col: str = "quality",
) -> StrengthHistogram:
    """Count all documents by strength in a single pass, without shuffling the text."""
    scored = docs.select("doc_id", ranker.strength().alias("strength"))
    if labels is None:
        scored = scored.withColumn("label", F.lit(None).cast("int"))
    else:
        binary_labels = resolve_binary_labels(
            docs, labels, label_col
        ).withColumnRenamed(label_col, "label")
        scored = scored.join(binary_labels, "doc_id", "left")
    class_counts = (F.count_if(F.col("label") == value) for value in (1, 0))
    counts = (
        scored.groupBy("strength")
        .agg(F.count("*"), *class_counts)
        .toArrow()
        .sort_by("strength")
    )
    return StrengthHistogram(*(column.to_numpy() for column in counts.columns))


def score_quality(
    docs: DataFrame, ranker: QualityRanker, threshold: float, pass_mark: float = 0.5
) -> DataFrame:
    """Add ``strength``, a ``score`` from 0 to 1, and ``accepted`` if strength meets ``threshold``.

    The score is the probability of being preferred to a fixed baseline, calibrated so that a
    document at the threshold scores ``pass_mark``. Tied documents are accepted or rejected together,
    and a null or blank text scores nearly 0. See ``ticketlake.llm`` for other edge cases.
    """
    baseline = threshold - math.log(pass_mark / (1 - pass_mark))

    def build_score_columns(strength: Column) -> dict[str, Column]:
        score = 1 / (1 + F.exp(baseline - strength))
        return {"strength": strength, "score": score, "accepted": score >= pass_mark}

    return with_derived_columns(docs, ranker.strength(), build_score_columns)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _extract_features(texts).ravel(), np.arange(len(texts) + 1) * _NUM_FEATURES
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract language-independent features.

    The first feature is the scaled log word count, which is zero only for texts without words.
    """
    words = Words.of(texts)
    counts = words.counts()
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    row_ids = counts_to_group_ids(counts)

    def average_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(counts)) / np.maximum(counts, 1)

    repeats_previous = np.ones(len(hashes), bool)
    repeats_previous[runs(row_ids, hashes)[0]] = False
    fractions = [
        average_per_text(repeats_previous),
        average_per_text(word_lengths <= 3),
        average_per_text(word_lengths > 20),
        *(_repeated_window_fraction(words, hashes, width) for width in (1, 2, 5)),
    ]
    log_word_count = np.log1p(counts) / 5
    mean_log_word_length = average_per_text(np.log(word_lengths))
    return np.column_stack(
        [
            log_word_count,
            mean_log_word_length,
            *np.sqrt(fractions),
            np.sqrt(_byte_class_fractions(texts)),
        ]
    )


def _repeated_window_fraction(
    words: Words, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of each text's ``width``-word n-grams that duplicate an earlier one."""
    counts = np.maximum(words.counts() - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ngram_hashes = (RollingHash(hashes).between(starts, starts + width) >> 24).view(
        np.int64
    )
    keys = np.sort(counts_to_group_ids(counts) << 40 | ngram_hashes)
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(counts)
    )
    return duplicate_counts / np.maximum(counts, 1)


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_text_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.bincount(
        counts_to_group_ids(lengths) << 8 | data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    class_counts = np.column_stack(
        [counts[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )
    return class_counts / np.maximum(lengths, 1)[:, None]
