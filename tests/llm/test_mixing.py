"""Tests that sources meet their targets and each document is sampled at its source's rate."""

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, documents
from tests.support import collect_sorted_rows
from ticketlake.llm.mixing import assign_cyclic_weights, expand_copies, plan_mix


def _make_sized_documents(
    spark, sizes: dict[str | None, list[int]], partitions: int = 3
):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    doc_rows = [
        (n, "mot " * size, None, source) for n, (source, size) in enumerate(rows)
    ]
    return documents(spark, doc_rows, partitions)


def _make_weights_df(spark, **weights: float):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a10", "a2", "￿", "🙂", None]
    weights_df = assign_cyclic_weights(
        _make_sized_documents(spark, dict.fromkeys(sources, [1, 1])), [1, 2, 3]
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1]))


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {
        "tiny": [10],
        "small": [50, 50],
        "large": [79] * 10,
        "blank": [0],
        "unlisted": [100],
    }
    weights_df = _make_weights_df(
        spark, tiny=2.0, small=1.0, large=1.0, blank=1.0, absent=9.0
    )
    plan_pdf = plan_mix(_make_sized_documents(spark, sizes), weights_df).toPandas()
    by_source = plan_pdf.groupby("source")
    expected_targets = {
        "tiny": 30,
        "small": 300,
        "large": 670,
        "blank": 0,
        "unlisted": 0,
    }
    assert by_source.target.max().to_dict() == pytest.approx(expected_targets)
    expected_copies = {"tiny": 3, "small": 6, "large": 8, "blank": 0, "unlisted": 0}
    assert by_source.copies.sum().to_dict() == expected_copies


@pytest.mark.usefixtures("tiny_slices")
def test_deep_sampling_tree_meets_target_without_size_bias(spark):
    sizes = {"hot": [1, 5, 25] * 1_000}
    plan_pdf = plan_mix(
        _make_sized_documents(spark, sizes),
        _make_weights_df(spark, hot=1.0),
        1.3,
        fan_in=8,
    ).toPandas()
    assert set(plan_pdf.copies) == {1, 2}
    assert abs((plan_pdf["size"] * plan_pdf.copies).sum() - 1.3 * 31_000) <= 25 / 2
    assert np.allclose(plan_pdf.groupby("size").copies.mean(), 1.3, atol=0.045)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    sizes = {"a": list(range(60)), "b": [7] * 40}
    weights_df = _make_weights_df(spark, a=3.0, b=1.0)
    baseline, repartitioned, reseeded = (
        collect_by_id(
            plan_mix(
                _make_sized_documents(spark, sizes, partitions), weights_df, seed=seed
            ),
            "copies",
        )
        for partitions, seed in [(1, 0), (4, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_expand_copies_returns_one_numbered_row_per_copy(spark):
    plan_df = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 3)], "doc_id bigint, copies int"
    )
    assert collect_sorted_rows(expand_copies(plan_df), "doc_id", "copy_no") == [
        (2, 1),
        (3, 1),
        (3, 2),
        (3, 3),
    ]
