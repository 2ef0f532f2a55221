"""Check the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import positions_to_intervals, split_words
from ticketlake.llm.linear import minimize
from ticketlake.llm.suffix_arrays import compute_lcp_array, build_suffix_array
from ticketlake.llm.texts import RollingHash, Words, chunks, merge_intervals

_TEXTS = st.lists(st.none() | st.text("ab\0é \n\x0b\x1c\xa0", max_size=40), max_size=6)


@given(_TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_rolling_hash_depends_on_content_and_order_but_not_position():
    starts = np.array([0, 4, 2])
    rolling_hash = RollingHash(np.array([1, 2, 3, 2, 1, 2, 3], np.uint64))
    first_hash, repeated_hash, reversed_hash = rolling_hash.between(starts, starts + 3)
    assert first_hash == repeated_hash != reversed_hash


def test_chunks_cover_every_row_once_with_bounded_size():
    texts = pa.array([None, "x" * 5_000, *["y" * 100] * 50, ""])
    text_chunks = [texts[rows] for rows in chunks(texts, size=1_000)]
    assert pa.concat_arrays(text_chunks) == texts and max(map(len, text_chunks)) <= 7


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
@settings(deadline=None)
def test_merged_intervals_are_maximal(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert merge_intervals(starts, starts + lengths) == positions_to_intervals(covered)


@given(
    st.binary(max_size=60) | st.text("a\0b", max_size=60).map(str.encode),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    text, limit = pattern * repeats, 25
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected

    def compute_lcp(left, right):
        return max(
            n
            for n in range(limit + 1)
            if text[left : left + n] == text[right : right + n]
        )

    expected_lcp = [0, *map(compute_lcp, expected, expected[1:])][: len(text)]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def compute_loss_and_gradient(point):
        return curvature @ (point - optimum) ** 2, 2 * curvature * (point - optimum)

    assert np.allclose(minimize(compute_loss_and_gradient, 3), optimum, atol=1e-3)
