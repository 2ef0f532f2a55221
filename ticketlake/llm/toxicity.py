"""Multi-label toxicity classification with a classifier chain (Read et al., 2009).

Each category has a logistic regression model whose features are the text's terms and the predicted
probabilities of all preceding categories. In-sample predictions are overconfident, so later
classifiers are trained on out-of-fold probabilities, which match what they see at inference time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import (
    balanced_sample,
    resolve_binary_labels,
    fetch_sample_texts,
    valid_utf8_text,
    with_derived_columns,
)
from ticketlake.llm.linear import SPARSE_ROW_TYPE, SparseRows, minimize, sigmoid
from ticketlake.llm.texts import (
    Words,
    to_list_array,
    search_sorted,
    hash_spans,
    splitmix64,
    counts_to_group_ids,
    runs,
    text_udf,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Word prefixes of these lengths are also used as terms, so that inflected forms share weights.
_STEM_BYTES = (4, 5, 7)
# Term frequency is scaled down in longer texts, where incidental matches are likelier, and capped.
_SHORT_TEXT_WORDS = 200
_MAX_TERM_FREQUENCY = 3


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic model with a weight per sorted term, one per preceding category, and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def chances(self, rows: SparseRows, earlier: np.ndarray) -> np.ndarray:
        features = rows.renumbered(*search_sorted(self.terms, rows.columns))
        return sigmoid(
            features.times(self.weights) + earlier @ self.earlier_weights + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> pa.Array:
        features = _terms(texts)
        probs = np.empty((len(texts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.chances(features, probs)])
        probs[features.counts == 0] = 0
        return to_list_array(probs.ravel(), np.arange(len(texts) + 1) * len(self.links))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 9_000,
    num_folds: int = 4,
    max_terms: int = 2_000,
    l2: float = 1.0,
) -> ClassifierChain:
    """Fit a classifier chain on ``categories``, which are 0/1 columns of ``labels``, in order.

    The training sample has at most ``max_examples`` documents, with an equal quota for each label
    combination. Each classifier uses the ``max_terms`` most discriminative terms for its category.
    Null labels are ignored per category, and a category with no positive examples always scores 0.
    """
    stratum = F.concat(
        *(F.zeroifnull(category).cast("string") for category in categories)
    )
    sample = balanced_sample(
        resolve_binary_labels(docs, labels, *categories), stratum, max_examples
    )
    featurize = text_udf(lambda texts: _terms(texts).to_arrow(), SPARSE_ROW_TYPE)
    # Assign duplicate texts to the same fold to prevent label leakage.
    fold = F.pmod(F.xxhash64("text"), num_folds)
    examples = fetch_sample_texts(docs, sample).select(
        fold,
        featurize(valid_utf8_text()),
        *(F.col(c).cast("double") for c in categories),
    )
    fold_ids, rows, *targets = examples.toArrow().columns
    fold_ids, rows, targets = (
        np.array(fold_ids),
        SparseRows.from_arrow(rows),
        np.array(targets),
    )

    classifiers = []
    prev_probs = np.empty((len(fold_ids), 0))
    for target in targets:
        labelled = ~np.isnan(target)
        classifiers.append(_fit_link(rows, prev_probs, target, labelled, max_terms, l2))
        if len(classifiers) == len(categories):
            break
        oof_probs = np.empty(len(target))
        for held_out in (fold_ids == fold_id for fold_id in range(num_folds)):
            classifier = _fit_link(
                rows, prev_probs, target, labelled & ~held_out, max_terms, l2
            )
            oof_probs[held_out] = classifier.chances(
                rows.rows(held_out), prev_probs[held_out]
            )
        prev_probs = np.column_stack([prev_probs, oof_probs])
    return ClassifierChain(tuple(categories), tuple(classifiers))


def classify_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``<category>_score`` probability column per category and a ``rejected`` flag.

    A document is rejected if any category in ``reject`` (default: all) scores above ``threshold``.
    Null texts and texts without words score 0 in every category. No shuffle is required.
    See ``ticketlake.llm`` for how other edge cases are handled.
    """
    reject_indices = [
        chain.categories.index(category) for category in reject or chain.categories
    ]

    def build_output_columns(probs: Column) -> dict[str, Column]:
        scores = {
            f"{category}_score": probs[i] for i, category in enumerate(chain.categories)
        }
        max_score = F.array_max(F.array(*(probs[i] for i in reject_indices)))
        return scores | {"rejected": max_score > threshold}

    predict = text_udf(chain.predict, pa.list_(pa.float64()))
    return with_derived_columns(docs, predict(valid_utf8_text()), build_output_columns)


def _fit_link(
    rows: SparseRows,
    earlier: np.ndarray,
    truth: np.ndarray,
    chosen: np.ndarray,
    max_terms: int,
    l2: float,
) -> CategoryClassifier:
    """Fit one category's classifier on the examples selected by the ``chosen`` mask.

    Each term is scaled by its log-count ratio (Wang and Manning, 2012). This reduces regularization
    on rare but predictive terms, which many spuriously frequent terms would otherwise outweigh.
    """
    terms, ratios = _select_discriminative_terms(
        rows, chosen & (truth == 1), chosen & (truth == 0), max_terms
    )
    earlier, truth = earlier[chosen], truth[chosen]
    if not truth.any():
        return CategoryClassifier(terms, ratios, np.zeros(earlier.shape[1]), -math.inf)
    rows = rows.renumbered(*search_sorted(terms, rows.columns)).rows(chosen)
    dense = np.column_stack([earlier, np.ones(len(truth))])
    scales = np.concatenate([ratios, np.full(dense.shape[1], ratios.max(initial=1))])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        term_weights, dense_weights = np.split(params * scales, [len(terms)])
        logits = rows.times(term_weights) + dense @ dense_weights
        errors = sigmoid(logits) - truth
        gradient = np.concatenate(
            [rows.transposed_times(errors, len(terms)), errors @ dense]
        )
        value = (
            np.logaddexp(0, logits).sum() - logits @ truth + l2 / 2 * params @ params
        )
        return value, gradient * scales + l2 * params

    term_weights, dense_weights = np.split(
        minimize(loss, len(scales)) * scales, [len(terms)]
    )
    return CategoryClassifier(
        terms, term_weights, dense_weights[:-1], float(dense_weights[-1])
    )


def _select_discriminative_terms(
    rows: SparseRows, is_positive: np.ndarray, is_negative: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms most associated with the positive class, and their log-count ratios.

    Benign terms get no weight, so padding a text with them cannot offset toxic terms.
    """
    terms, n_pos = np.unique(rows.rows(is_positive).columns, return_counts=True)
    neg_terms = np.sort(rows.rows(is_negative).columns)
    n_neg = np.searchsorted(neg_terms, terms, side="right") - np.searchsorted(
        neg_terms, terms
    )
    prior = (is_positive.sum() + 1) / (is_positive.sum() + is_negative.sum() + 2)
    precision = (n_pos + prior) / (n_pos + n_neg + 1)
    scores = n_pos * np.log(precision / prior) + n_neg * np.log(
        (1 - precision) / (1 - prior)
    )
    ratios = np.log(precision / (1 - precision) * (1 - prior) / prior)
    eligible = np.flatnonzero((ratios > 0) & (n_pos > 1))
    top_indices = np.sort(
        eligible[np.argsort(-scores[eligible], kind="stable")[:max_terms]]
    )
    return terms[top_indices], ratios[top_indices]


def _terms(texts: pa.Array) -> SparseRows:
    """Return scaled term frequencies, indexed by 32-bit hashes of lowercased words and stems."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    doc_id_bits = counts_to_group_ids(words.counts()) << 32
    keys = [doc_id_bits | (words.hashes() >> 32).view(np.int64)]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        stems = splitmix64(
            hash_spans(
                words.data, words.starts[long_words], words.starts[long_words] + size
            )
        )
        keys.append(doc_id_bits[long_words] | (stems >> 32).view(np.int64))
    keys = np.sort(np.concatenate(keys))
    run_starts, term_freqs = runs(keys)
    doc_ids = keys[run_starts] >> 32
    length_norm = np.sqrt(
        _SHORT_TEXT_WORDS / np.maximum(words.counts(), _SHORT_TEXT_WORDS)
    )
    values = np.minimum(term_freqs * length_norm[doc_ids], _MAX_TERM_FREQUENCY)
    counts = np.bincount(doc_ids, minlength=len(texts))
    return SparseRows(keys[run_starts].astype(np.int32), values, counts)
