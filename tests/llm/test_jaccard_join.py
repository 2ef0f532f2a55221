"""Tests that the Jaccard join finds the same links and clusters as an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_rows
from ticketlake.llm import jaccard_join as joining
from ticketlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_clusters,
    jaccard_join,
)
from ticketlake.llm.lsh_forest import LshForest


def _build_corpus_with_clusters() -> dict[int, str | None]:
    """Build a corpus with several kinds of near-duplicate cluster.

    It contains a loosely connected cluster, a transitive chain with dissimilar endpoints,
    exact duplicates, a shared passage and edge cases.
    """
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain = [generate_text(3, 200)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 3, seed))
    texts = [replace_random_words(base, seed % 5, seed) for seed in range(70)] + chain
    texts += [f"{passage} {generate_text(seed, seed % 25)}" for seed in range(100, 140)]
    texts += [
        None,
        "",
        "",
        " ",
        "zwei Worte",
        "ZWEI\nworte",
        "zwei",
        generate_text(4, 5_000),
    ]
    texts += [
        replace_random_words(texts[-1], 50, 0),
        *(generate_text(seed, 40) for seed in range(200, 220)),
    ]
    return {(n * 37) % 1_009: text for n, text in enumerate(texts)}


CORPUS = _build_corpus_with_clusters()


def test_clusters_and_links_match_brute_force(spark):
    expected = brute_force.compute_jaccard_clusters(CORPUS, 5, 80)
    assert len({n_links for _, n_links in expected.values()}) > 10
    assert (
        collect_by_id(jaccard_join(documents(spark, CORPUS)), "class_id", "n_links")
        == expected
    )


@pytest.mark.usefixtures("tiny_slices")
def test_counts_links_exactly_once_across_blocks(spark):
    forest = LshForest(shingle_words=3, threshold=0.7, trees=48)
    result_df = jaccard_join(documents(spark, CORPUS), forest, block_documents=4)
    assert collect_by_id(
        result_df, "class_id", "n_links"
    ) == brute_force.compute_jaccard_clusters(CORPUS, 3, 70)


@pytest.mark.usefixtures("tiny_slices")
def test_clusters_match_brute_force_when_skipping_connected_pairs(spark):
    expected = {
        n: row[:1]
        for n, row in brute_force.compute_jaccard_clusters(CORPUS, 5, 80).items()
    }
    result_df = find_jaccard_clusters(documents(spark, CORPUS), block_documents=4)
    assert collect_by_id(result_df, "class_id") == expected


def test_single_bridge_document_merges_two_large_clusters(spark):
    words = generate_text(11, 240).split()
    base_texts = [" ".join(words[:200]), " ".join(words[36:236])]
    texts = {n: f"{base_texts[n % 2]} tail{n}" for n in range(80)} | {
        99: " ".join(words[18:218])
    }
    assert {
        row[0] for row in brute_force.compute_jaccard_clusters(texts, 5, 80).values()
    } == {0}
    result_df = find_jaccard_clusters(documents(spark, texts), block_documents=4)
    assert collect_by_id(result_df, "class_id") == dict.fromkeys(texts, (0,))


def test_large_cluster_has_bounded_text_replication(spark, monkeypatch):
    assignment_counts = []
    original_search = joining._search

    def counting_search(assignments_df, texts, forest):
        assignment_counts.append(assignments_df.count())
        return original_search(assignments_df, texts, forest)

    monkeypatch.setattr(joining, "_search", counting_search)
    texts = {n: replace_random_words(generate_text(9, 300), 1, n) for n in range(1_200)}
    result_df = find_jaccard_clusters(documents(spark, texts), block_documents=16)
    assert collect_by_id(result_df, "class_id") == dict.fromkeys(texts, (0,))
    assert sum(assignment_counts) <= 3 * len(texts)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = generate_text(7, 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[:10])
    rows = [
        (3, " ".join(words)),
        (2, at_threshold),
        (4, below_threshold),
        (4, below_threshold),
        (5, None),
        (6, ""),
    ]
    rows += [(None, below_threshold), (None, generate_text(8, 9))]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_lsh_prefix_collision_rate_matches_expected_probability():
    forest = LshForest(shingle_words=1)
    collision_rates = []
    for seed in range(200):
        words = [f"w{seed}x{n}" for n in range(100)]
        left, right = forest.sign(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        collision_rates.append(np.mean(left.labels >> 18 == right.labels >> 18))
    assert np.mean(collision_rates) == pytest.approx(0.8**forest.trunk_depth, abs=0.02)


def test_higher_target_recall_shortens_prefix():
    depths = [
        LshForest(target_recall=recall).trunk_depth for recall in (0.9, 0.999, 0.99999)
    ]
    assert depths == [11, 7, 5]
    with pytest.raises(ValueError, match="target recall"):
        LshForest(trees=2)
