"""A Merkle manifest: one digest that vouches for every row of a dataset.

Rows are the leaves of one binary tree per group, and the groups' roots those of a
last tree.  Nodes are labelled by the range of leaf ranks that they cover.  A label
tells all relatives: an ancestor's range contains the node's, and what a parent's
range has beyond the node's own is the sibling's.

Levels are handled in strides of ``STRIDE``.  Within a stride, up to 2 ** STRIDE
neighbours and their ancestors form one bucket; each bucket's top is then a leaf of
the next stride, whose ancestors reach it by a join on the bucket that contains it.
So no key is ever shared by more rows than a bucket has, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.session import materialize

#: Levels that are built together.
STRIDE = 10
#: Rows that are ranked together.
RANKED_ROWS = 20_000

_PARENTS = """
    transform(sequence(0, (size({0}) - 1) div 2), i -> sha2(concat({0}[2 * i], coalesce(get({0}, 2 * i + 1), '')), 256))
"""
#: From each level in ``steps``, the sibling with its side: what the parent's range has before or after the node's own.
_SIBLINGS = """
    transform(steps, k -> CASE
        WHEN shiftleft(shiftright({0}, k + 1), k + 1) < shiftleft(shiftright({0}, k), k)
            THEN concat('<', levels[k][shiftright({0}, k) - 1])
        WHEN least(shiftleft(shiftright({0}, k + 1) + 1, k + 1), size(nodes)) > least(shiftleft(shiftright({0}, k) + 1, k), size(nodes))
            THEN concat('>', levels[k][shiftright({0}, k) + 1])
        ELSE '' END)
"""


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of all values as text, each with its length in bytes before it; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""

    def up(below: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(F.startswith(sibling, F.lit("<")), F.concat(other, below)).otherwise(F.concat(below, other)), 256)

    return F.aggregate(path, digest, up)


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.substring(x, 2, 64)), ""), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the rank in the tree from 0, and ``leaves``, the tree's number of leaves."""
    order = ["key", "digest"]
    parts = leaves.count() // RANKED_ROWS + 1
    cut = materialize(leaves.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("tree", "part").agg(F.count("*").alias("rows")).select(
        "tree", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(tree).alias("leaves")
    )
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return cut.join(starts, ["tree", "part"]).withColumn("place", F.col("start") + rank).drop("part", "start")


def _climb(nodes: DataFrame) -> DataFrame:
    """(tree, row, digest, path, root) of every node of (tree, place, leaves, digest, row)."""
    buckets = (
        nodes.groupBy("tree", "leaves", F.shiftright("place", STRIDE).alias("bucket"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
        .withColumn("steps", F.expr(f"filter(sequence(0, {STRIDE - 1}), k -> shiftleft(1L, k) < leaves)"))
        .withColumn("levels", F.expr(f"aggregate(steps, array(nodes.digest), (up, k) -> concat(up, array({_PARENTS.format('element_at(up, -1)')})))"))
    )
    buckets = materialize(buckets)
    if buckets.where(f"leaves > {1 << STRIDE}").isEmpty():
        reached = buckets.select("*", F.lit(None).cast("array<string>").alias("above"), F.expr("element_at(levels, -1)[0]").alias("root"))
    else:
        tops = buckets.select(
            "tree",
            F.col("bucket").alias("place"),
            F.expr(f"shiftright(leaves - 1, {STRIDE}) + 1").alias("leaves"),
            F.expr("element_at(levels, -1)[0]").alias("digest"),
            F.col("bucket").alias("row"),
        )
        above = _climb(tops).select("tree", F.col("row").alias("bucket"), F.col("path").alias("above"), "root")
        reached = buckets.join(above, ["tree", "bucket"])
    path = f"concat({_SIBLINGS.format('i')}, coalesce(above, array()))"
    found = F.expr(f"transform(nodes, (x, i) -> struct(x.row AS row, x.digest AS digest, {path} AS path))")
    return reached.select("tree", "root", F.inline(found))


def build_manifest(rows: DataFrame, key: str, group: str, digest: Column) -> DataFrame:
    """The place of every row in the manifest.

    A group's leaves are ordered by ``key``, rows with an equal key by digest, and
    groups by ``group``; nulls come first and are values like any other.  A node is
    the SHA-256 of its two children's digests, or of its only child's.

    Returns the columns of ``rows`` as the struct ``row``, and leaf (the row's
    digest), subroot (of its group), root, and path: the siblings from the leaf to
    the root, each after ``<`` or ``>`` for its side, empty where there is none.
    An empty table has no rows and no root.
    """
    # text before which a null sorts, as joins and ranges need a value
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), F.struct("*").alias("row"))
    grown = _climb(_ranked(leaves))
    groups = materialize(grown.groupBy("tree").agg(F.first("root").alias("digest")))
    roots = groups.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("row"))
    last = _climb(_ranked(roots)).select(F.col("row").alias("tree"), "root", F.col("path").alias("rest"))
    return grown.withColumnRenamed("root", "subroot").join(last, "tree").select(
        "row", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("path")
    )


def verified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, and which documents it still vouches for after
    n_chars of some was raised by one."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    n_chars = F.col("n_chars")
    found = leaf(F.when(tampered, n_chars + 1).otherwise(n_chars))
    rows = docs.select("doc_id", "lang", leaf(n_chars).alias("leaf"), F.when(tampered, found).alias("changed"))
    manifest = build_manifest(rows, "doc_id", "lang", F.col("leaf"))
    folded = manifest.select("row.doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                             fold(F.coalesce("row.changed", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
