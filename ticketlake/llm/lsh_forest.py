"""MinHash signatures for an LSH forest, and similarity search over one block within a task.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). In
each tree a document's *label* is a sequence of MinHash values. Two documents of similarity s share
a prefix of d values with probability s**d. A tree is stored as its sorted labels, so that all
documents with a given prefix form a contiguous range.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlake.llm.texts import (
    RollingHash,
    Words,
    counts_to_offsets,
    search_sorted,
    splitmix64,
    counts_to_group_ids,
    concat_ranges,
    runs,
)

# Each label is packed into one integer. The target recall never requires a prefix shorter than
# ``trunk_depth``, so those values are hashed together. Each deeper level appends a few bits.
_SUBTREE_LEVELS = 3
_BITS_PER_LEVEL = 6
SUBTREE_BITS = _SUBTREE_LEVELS * _BITS_PER_LEVEL
_MAX_PREFIX_LENGTH = 16


class DocumentSignature(NamedTuple):
    """A text's sorted, distinct shingle hashes, and its label in each tree."""

    shingles: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class LshForest:
    """Similarity and recall settings of an LSH forest, used to compute document signatures.

    Two documents match if their sets of ``shingle_words`` consecutive lower-cased words have a
    Jaccard similarity of at least ``threshold``. Even a match at the threshold is found with
    probability ``target_recall``. More ``trees`` reach that recall with longer prefixes, and
    therefore with fewer false positive candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.recall(1, self.threshold) < self.target_recall
        ):
            raise ValueError(
                "these trees can't reach the target recall at this threshold"
            )

    def recall(self, depth: int, similarity: float) -> float:
        """Return the probability that two documents share a ``depth``-value prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def trunk_depth(self) -> int:
        depths = range(1, _MAX_PREFIX_LENGTH + 1)
        return max(
            d for d in depths if self.recall(d, self.threshold) >= self.target_recall
        )

    def least_overlap(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap for a match, given the sum of the two set sizes."""
        return np.ceil(combined_sizes * self.threshold / (1 + self.threshold) - 1e-7)

    def sign(self, texts: pa.Array) -> list[DocumentSignature]:
        """Compute the signature of each text.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = Words.of(pc.utf8_lower(texts))
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        offsets = counts_to_offsets(counts)
        shingles = RollingHash(words.hashes()).between(
            starts, starts + np.repeat(widths, counts)
        )
        labels = np.zeros((len(texts), self.trees), np.int64)
        labels[counts > 0] = self._labels(
            shingles.astype(np.uint32), offsets[:-1][counts > 0]
        )
        sorted_shingles = map(np.sort, np.split(shingles, offsets[1:-1]))
        return [
            DocumentSignature(hashes[runs(hashes)[0]], row)
            for hashes, row in zip(sorted_shingles, labels)
        ]

    def _labels(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        height = self.trunk_depth + _SUBTREE_LEVELS
        seeds = splitmix64(np.arange(1, 1 + (height + 1) * self.trees, dtype=np.uint64))
        # Shingles are already hashed, so multiplying by an odd factor is an adequate permutation.
        factors = seeds[self.trees :].astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
        )
        levels = minhashes.reshape(height, self.trees, len(starts)).astype(np.uint64)
        labels = seeds[: self.trees, None]
        for level in levels[:-_SUBTREE_LEVELS]:
            labels = splitmix64(labels + level)
        for level in levels[-_SUBTREE_LEVELS:]:
            labels = (
                labels << _BITS_PER_LEVEL | splitmix64(level) >> 64 - _BITS_PER_LEVEL
            )
        return labels.view(np.int64).T


class BlockIndex:
    """An in-memory LSH forest index over a bounded block of documents and their shingles."""

    def __init__(self, forest: LshForest, signatures: list[DocumentSignature]):
        self._forest = forest
        self._trunk_depth = forest.trunk_depth
        labels = np.concatenate([signature.labels for signature in signatures])
        order = np.argsort(labels)
        self._labels = labels[order]
        self._residents = order // forest.trees

        self._sizes = np.array([len(signature.shingles) for signature in signatures])
        shingles = np.concatenate([signature.shingles for signature in signatures])
        self._vocabulary, columns = np.unique(shingles, return_inverse=True)
        self._bits = self._bit_rows(
            counts_to_group_ids(self._sizes), columns, len(signatures)
        )

    def partners(self, query: DocumentSignature, end_index: int) -> np.ndarray:
        """Return the indices of the documents before ``end_index`` that match ``query``."""
        min_overlap = self._forest.least_overlap(self._sizes + len(query.shingles))
        eligible = min_overlap <= np.minimum(self._sizes, len(query.shingles))
        eligible[end_index:] = False
        candidates = self._candidates(query, eligible, min_overlap)
        if not len(candidates):
            return candidates
        columns, in_vocabulary = search_sorted(self._vocabulary, query.shingles)
        intersection = self._bits[candidates] & self._bit_rows(
            0, columns[in_vocabulary], 1
        )
        return candidates[
            np.bitwise_count(intersection).sum(axis=1) >= min_overlap[candidates]
        ]

    def _candidates(
        self, query: DocumentSignature, eligible: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Shorten the matched prefix in all trees until the target recall is reached.

        A resident that wasn't met yet could be linked with no less than a similarity that follows
        from the two sizes. The search ends once even that link would have shown surely enough.
        """
        min_similarity = min_overlap / (self._sizes + len(query.shingles) - min_overlap)
        unseen = eligible.copy()
        for dropped_levels in range(_SUBTREE_LEVELS + 1):
            suffix_mask = (1 << dropped_levels * _BITS_PER_LEVEL) - 1
            starts = np.searchsorted(self._labels, query.labels & ~suffix_mask)
            ends = np.searchsorted(
                self._labels, query.labels | suffix_mask, side="right"
            )
            unseen[self._residents[concat_ranges(starts, ends - starts)]] = False
            depth = self._trunk_depth + _SUBTREE_LEVELS - dropped_levels
            recall = self._forest.recall(depth, min_similarity[unseen].min(initial=1))
            if recall >= self._forest.target_recall:
                break
        return np.flatnonzero(eligible & ~unseen)

    def _bit_rows(
        self, rows: np.ndarray | int, columns: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Encode shingle sets as bitsets with one bit per vocabulary entry."""
        width = len(self._vocabulary) // 64 + 1
        bits = np.zeros(num_rows * width, np.uint64)
        np.add.at(
            bits, rows * width + columns // 64, 1 << (columns % 64).astype(np.uint64)
        )
        return bits.reshape(num_rows, width)
