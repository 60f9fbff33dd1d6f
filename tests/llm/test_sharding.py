"""The shard tree against a descent by hand, and what moves when it changes."""

import math

import pytest
from pyspark.sql import functions as F

from tripwire.llm import sharding

TREE = [[[1, 2], [1]], [[1, 1, 3]], [[2]]]


def descend(draws, tree):
    """``draws(level, node)`` is a number between 0 and 1."""
    racks = [(r, rack) for r, region in enumerate(tree) for rack in region]
    shards = [(k, w) for k, (_, rack) in enumerate(racks) for w in rack]
    time = lambda level, n, weight: -math.log(draws(level, n)) / weight
    region = min(range(len(tree)), key=lambda r: time("region", r, sum(map(sum, tree[r]))))
    rack = min((k for k, (r, _) in enumerate(racks) if r == region), key=lambda k: time("rack", k, sum(racks[k][1])))
    return min((s for s, (k, _) in enumerate(shards) if k == rack), key=lambda s: time("shard", s, shards[s][1]))


def test_every_level_is_chosen_by_its_own_draw(spark):
    rows = spark.range(2000).withColumnRenamed("id", "k")
    hashes = [F.shiftrightunsigned(F.xxhash64("k", F.lit(level), F.lit(n)), 11).alias(f"{level}{n}") for level in ("region", "rack", "shard") for n in range(7)]
    for r in sharding.assign_shards(rows, "k", TREE).select("shard", *hashes).collect():
        assert r.shard == descend(lambda level, n: (r[f"{level}{n}"] + 0.5) / 2**53, TREE)


def test_rows_move_only_in_changed_subtrees(spark):
    rows = spark.range(22_000).withColumnRenamed("id", "k")
    region = F.udf(lambda s: [0, 0, 0, 1, 1, 1, 2, 3][s], "int")
    placed = sharding.assign_shards(rows, "k", TREE)
    placed = sharding.assign_shards(placed, "k", [*TREE, [[1]]], "opened")
    placed = sharding.assign_shards(placed, "k", [TREE[0], [[1, 4, 3]], TREE[2]], "heavier").cache()
    assert 0 < placed.where("opened != shard").count() == placed.where("opened = 7").count()
    moved = placed.where("heavier != shard")
    assert moved.count() > 0 and moved.where(region("heavier") != 1).count() == 0
    sizes = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert all(abs(sizes[k] - 2000 * w) < 200 for k, w in enumerate([1, 2, 1, 1, 1, 3, 2]))


def test_places_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    rows = [(k % 300 if k % 7 else None, 1, 2, 3) for k in range(1000)]
    table = spark.createDataFrame(rows, "k long, _block int, block int, at int")
    placed = sharding.number_rows(sharding.assign_shards(table, "k", TREE), "k")
    assert placed.columns == ["k", "_block", "block", "at", "shard", "slot"] and placed.count() == 1000
    slots = placed.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("d"), F.max("slot").alias("m"))
    assert slots.where("n != d OR m != n - 1").count() == 0
    assert placed.groupBy("k").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.number_rows(sharding.assign_shards(table.limit(0), "k", TREE), "k").count() == 0


@pytest.mark.parametrize("tree", [[], [[]], [[[]]], [[[1, 0]]], [[[1]], []]])
def test_trees_without_weight_are_refused(spark, tree):
    with pytest.raises(ValueError):
        sharding.assign_shards(spark.range(1), "id", tree)
