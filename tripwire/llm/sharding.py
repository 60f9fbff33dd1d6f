"""Assigns rows to shards by a weighted hash tree of regions, racks and shards.

A row descends the tree.  At each node it draws a waiting time for every child from
a hash of both, a heavier child's being shorter, and goes on to the earliest: to a
region, to a rack of that region, to a shard of that rack.  So each node gets rows in
proportion to its weight, and if weights change below a node, rows move only into,
out of or within that node.  A shard in a region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm import text as tx

#: Weights of the shards in each rack of each region.
Tree = Sequence[Sequence[Sequence[float]]]

#: Rows that get their places in a shard together.
BLOCK_ROWS = 20_000


def _draw(key: str, level: str, weights: dict[int, float]) -> Column:
    """The child with the shortest waiting time: exponential with the child's weight as its rate."""
    chance = "(shiftrightunsigned(xxhash64({key}, '{level}', {child}), 11) + 0.5D) / 9007199254740992D"
    times = [
        F.expr(f"named_struct('time', -ln({chance.format(key=key, level=level, child=child)}) / {float(weight)}D, 'child', {child})")
        for child, weight in weights.items()
    ]
    return F.least(*times)["child"] if len(times) > 1 else F.lit(next(iter(weights)))


def assign_shards(rows: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """Add the shard (from 0, in the tree's order) that each row's ``key`` belongs to.

    Every weight must be positive, and every rack and region hold something.  A null
    key is a key like any other.  An existing column called ``name`` is replaced."""
    racks = [rack for region in tree for rack in region]
    if not racks or not all(tree) or not all(racks) or min(w for rack in racks for w in rack) <= 0:
        raise ValueError("every region needs a rack, every rack a shard, and every shard a positive weight")
    below, shards, k = [], [], 0
    for region in tree:
        below.append({len(shards) + n: sum(rack) for n, rack in enumerate(region)})
        for rack in region:
            shards.append({k + n: weight for n, weight in enumerate(rack)})
            k += len(rack)
    at, held = tx.unused(rows, "at"), tx.quoted([key])[0]
    regions = {n: sum(racks.values()) for n, racks in enumerate(below)}
    found = rows.withColumn(at, _draw(held, "region", regions))
    for level, children in (("rack", below), ("shard", shards)):
        found = found.withColumn(at, F.coalesce(*[F.when(F.col(at) == n, _draw(held, level, c)) for n, c in enumerate(children)]))
    return found.withColumn(name, F.col(at)).drop(at)


def number_rows(rows: DataFrame, key: str, group: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Groups are cut into blocks by a hash of ``key``; a block's first number is the
    sum of the blocks before it, so no task sorts a whole group.  Rows with an equal
    key get different numbers, in no fixed order."""
    blocks = rows.count() // BLOCK_ROWS + 1
    block, start = tx.unused(rows, "block"), tx.unused(rows, "start")
    cut = rows.withColumn(block, F.pmod(F.xxhash64(key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(group, block).agg(F.count("*").alias("rows"))
    starts = sizes.select(group, block, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(start))
    place = F.row_number().over(Window.partitionBy(group, block).orderBy(key)) - 1
    return cut.join(starts, [group, block]).select(*tx.quoted([c for c in rows.columns if c != name]), (F.col(start) + place).alias(name))


def document_shards(spark: SparkSession, base_dir: str, regions: int = 2, racks: int = 2, shards: int = 4) -> DataFrame:
    """Shard and place of every document, and its shard if one more were opened in a region of its own."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = [[[1] * shards] * racks] * regions
    placed = assign_shards(assign_shards(docs, "doc_id", tree), "doc_id", [*tree, [[1]]], "grown_shard")
    return number_rows(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
