"""A region with many leaves spreads over tasks without losing or repeating a pair."""

from collections import Counter

import pytest

from tripwire.llm.ngram_join import leaf_pairs


@pytest.mark.parametrize("block_leaves", [4, 1000])
def test_pairs_of_a_large_region(spark, block_leaves):
    size = lambda leaf: 10 + leaf % 7
    rows = [(region, leaf, size(leaf), size(leaf), [size(leaf) - 5, 5]) for region, n in ((1, 60), (2, 3), (3, 1)) for leaf in range(n)]
    leaves = spark.createDataFrame(rows, "region long, leaf long, smallest long, largest long, corner array<long>")
    found = leaf_pairs(leaves, 80, block_leaves).select("region", "leaf", "leaf2", "block", "block2").collect()
    near = lambda a, b: 180 * min(a, b) >= 80 * (a + b) and 100 * min(a, b) >= 80 * max(a, b)
    expected = {(r, a, b) for r, a, *_ in rows for q, b, *_ in rows if r == q and a < b and near(size(a), size(b))}
    assert len(found) == len(expected) and {tuple(x)[:3] for x in found} == expected
    tasks = Counter((x.block, x.block2) for x in found if x.region == 1)
    assert len(tasks) > 100 and max(tasks.values()) < 100 if block_leaves == 4 else len(tasks) == 1


def test_no_leaves(spark):
    assert leaf_pairs(spark.createDataFrame([], "region long, leaf long, smallest long, largest long, corner array<long>"), 80).count() == 0
