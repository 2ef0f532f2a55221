"""Language identification using multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), whose elastic-net penalty leaves most of them exactly zero. The probabilities are
then calibrated by temperature scaling on a holdout set.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import (
    balanced_sample,
    document_id,
    fetch_sample_texts,
    valid_utf8_text,
    with_derived_columns,
)
from ticketlake.llm.linear import SPARSE_ROW_TYPE, SparseRows, softmax
from ticketlake.llm.texts import (
    to_struct_array,
    counts_to_offsets,
    chunks,
    runs,
    flatten_text_bytes,
    text_udf,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
# N-grams are hashed to this many bits, bounding model size and the data collected to the driver.
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# Every nth example of each language is held out to fit the temperature.
_CALIBRATION_STRIDE = 5
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-weight learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: SparseRows, labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit and return the weight matrix, with one row per feature and one column per class."""
        linear_acc = np.zeros(shape, np.float32)
        squared_acc = np.zeros(shape, np.float32)
        offsets = counts_to_offsets(examples.counts)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(labels)):
                entries = slice(offsets[example_idx], offsets[example_idx + 1])
                features = examples.columns[entries]
                values = examples.values[entries]
                old_squared = squared_acc[features]
                weights = self._leader(linear_acc[features], old_squared)
                errors = softmax(values @ weights)
                errors[labels[example_idx]] -= 1
                gradients = np.outer(values, errors)
                squared_acc[features] = new_squared = old_squared + gradients**2
                sigma = (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha
                linear_acc[features] += gradients - sigma * weights
        return self._leader(linear_acc, squared_acc)

    def _leader(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        soft_thresholded = linear_acc.clip(-self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sparse classifier storing only ``features`` with nonzero weight, one per ``weights`` row."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, rows: SparseRows) -> np.ndarray:
        feature_index = np.full(_NUM_FEATURES, -1, np.int32)
        feature_index[self.features] = np.arange(len(self.features))
        reindexed = rows.renumbered(
            columns := feature_index[rows.columns], columns >= 0
        )
        return np.column_stack([reindexed.times(weights) for weights in self.weights.T])

    def predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows = _compute_tf_idf(texts, self.idf)
            has_features = rows.counts > 0
            probabilities = softmax(self.margins(rows)[has_features] / self.temperature)
            predictions[has_features] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_features] = probabilities.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = 6_000,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the labelled documents that contain at least one letter.

    Document frequencies are computed over all of them. The weights are fitted on a sample of at
    most ``max_examples``, with an equal quota per language. With no training examples, the model
    has no languages.
    """
    labelled = docs.filter(
        F.col(label_col).isNotNull() & valid_utf8_text().rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled)
    ids = labelled.select(
        F.col(label_col).cast("string").alias("lang"), document_id().alias("doc_id")
    )
    sample = balanced_sample(ids.distinct(), F.col("lang"), max_examples)
    featurize = text_udf(
        lambda texts: _compute_tf_idf(texts, idf).to_arrow(), SPARSE_ROW_TYPE
    )
    table = (
        fetch_sample_texts(labelled, sample)
        .select("lang", featurize(valid_utf8_text()))
        .toArrow()
    )
    languages, labels = np.unique(table[0].to_numpy(), return_inverse=True)
    examples = SparseRows.from_arrow(table[1])

    index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = (index_in_language + 1) % _CALIBRATION_STRIDE == 0
    training = examples.rows(~is_holdout)
    is_seen = np.bincount(training.columns, minlength=_NUM_FEATURES) > 0
    training = training._replace(columns=(np.cumsum(is_seen) - 1)[training.columns])
    weights = optimiser.fit(
        training, labels[~is_holdout], (is_seen.sum(), len(languages))
    )
    is_nonzero = weights.any(axis=1)
    make_model = partial(
        LanguageModel,
        tuple(languages),
        idf,
        np.flatnonzero(is_seen)[is_nonzero],
        weights[is_nonzero],
    )
    if not is_holdout.any():
        return make_model()
    return make_model(
        _fit_temperature(
            make_model().margins(examples.rows(is_holdout)), labels[is_holdout]
        )
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. No shuffle is required. See ``ticketlake.llm``
    for other edge cases.
    """
    prediction = text_udf(model.predict, _PREDICTION_TYPE)(valid_utf8_text())
    return with_derived_columns(
        docs, prediction, lambda row: {f.name: row[f.name] for f in _PREDICTION_TYPE}
    )


def _fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimises cross-entropy.

    Labels are Laplace-smoothed; otherwise an error-free sample would drive the temperature to zero.
    """
    n_examples, n_classes = margins.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)

    def cross_entropy(temperature: float) -> float:
        return -(targets * np.log(softmax(margins / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.02, 50, 400), key=cross_entropy))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts. An extra feature holds the document total."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for chunk in chunks(batch[0]):
                totals += np.bincount(
                    _count_ngrams(batch[0][chunk]).columns, minlength=len(totals)
                )
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch(
            {"feature": seen_features, "documents": totals[seen_features]}
        )

    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_document_frequencies, "feature bigint, documents bigint"
    )
    features, doc_frequencies = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    counts = np.bincount(
        features.to_numpy(), doc_frequencies.to_numpy(), _NUM_FEATURES + 1
    )
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency."""
    rows = _count_ngrams(texts)
    values = (1 + np.log(rows.values, dtype=np.float32)) * idf[rows.columns]
    return rows._replace(
        values=values / np.repeat(np.sqrt(rows.row_sums(values**2)), rows.counts)
    )


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text of a chunk. Texts without letters give empty rows."""
    code_points, row_ids = _extract_letter_code_points(texts)
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]
        hashes *= np.uint32(0x9E3779B1)
        in_same_text = row_ids[offset:] == row_ids[: len(hashes)]
        keys.append(
            (row_ids[offset:] << _FEATURE_BITS | hashes >> 32 - _FEATURE_BITS)[
                in_same_text
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = runs(keys)
    features_per_text = np.bincount(
        keys[run_starts] >> _FEATURE_BITS, minlength=len(texts)
    )
    return SparseRows(keys[run_starts] % _NUM_FEATURES, counts, features_per_text)


def _extract_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lower-cased, zero-delimited words, and their row indices."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    code_points = np.frombuffer(
        flatten_text_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    categories = np.zeros(unique_code_points[-1] + 1, np.uint8)
    categories[unique_code_points] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in unique_code_points
    ]
    categories = categories[code_points]
    text_starts = counts_to_offsets(lengths)[:-1]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))

    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    keep_mask &= np.repeat(np.logical_or.reduceat(is_letter, text_starts), lengths)
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    return (code_points * in_word)[keep_mask], row_ids[keep_mask]
