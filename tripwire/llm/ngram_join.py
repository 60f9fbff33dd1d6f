"""Exact similarity join of documents on word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  The join returns the connected groups of linked documents, so a
group of a million copies costs a million rows, not a million squared.

How links are found without comparing all documents:

1. n-grams are hashed into ``m`` groups (ranges of the hash).  The threshold
   bounds how many n-grams a linked pair can differ in; ``m`` exceeds that
   bound, so at least one group holds the same n-grams in both.  The documents
   that share such a group, and no others, lie in one region of the search
   space; regions with the same first document are one.  A linked pair shares
   more than one group, usually: ``need`` says how many at least, and documents
   with fewer groups in common with others are out of the search.
2. Inside a region the documents' group counts are points of an R-tree, packed
   in the order of size and counts into leaves of bounded size.  Two sets share
   at most the sum of the smaller counts, coordinate by coordinate; that bound
   discards pairs of leaves by their corner points, then pairs of documents.
3. Surviving pairs are verified on the n-grams themselves.

Equal sets are collapsed first.  Every step is exact: no pair at or above the
threshold is lost, and none below it links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm import text as tx
from tripwire.operators.graph import link_components
from tripwire.session import materialize, stored

#: Coordinates of an R-tree point.
DIMENSIONS = 64
#: Documents and n-grams a leaf holds at most (a single larger document has a leaf of its own).
LEAF_DOCUMENTS = 256
LEAF_GRAMS = 500_000
#: Leaves of a region that meet those of another block in one task.
BLOCK_LEAVES = 64

#: Bits of a region key that are moved.  Different keys that become equal only add
#: documents to bound: sets are linked by their n-grams, never by their keys.
KEY_BITS = 48

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_EDGES = (np.arange(1, DIMENSIONS, dtype=np.uint64) * np.uint64((1 << 64) // DIMENSIONS)).astype(np.uint64)


def _gram_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text of a batch."""
    data, offsets = tx.to_bytes(batch.column("text"))
    data = tx.LOWER[data]
    start, end, doc = tx.runs(_WORD[data], offsets)
    words = tx.hash_spans(data, start, end)
    cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1))
    return [tx.shingles(words[a:b], size) for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=None)
def _size_classes(percent: int) -> list[tuple[int, int, int, np.ndarray]]:
    """(smallest, largest, spare, group edges) of each class of set sizes.

    A pair belongs to the class of its larger set.  ``spare`` groups more than
    the pigeonhole needs let documents skip their empty groups."""
    found, low = [], 1
    while low < 1 << 31:
        high = max(low, low * 27 // 20)
        differ = (100 - percent) * 2 * high // (100 + percent)
        spare = 1 + differ // 8 if differ else 0
        found.append((low, high, spare, differ + 1 + spare))
        low = high + 1
    return found


@lru_cache(maxsize=256)
def _group_edges(groups: int) -> np.ndarray:
    return np.array([(k << 64) // groups for k in range(1, groups)], np.uint64)


def _region_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each hash group: equal for two sets if the group holds the same n-grams in both.
    With each key, how many keys of its size class a set must share to be linked."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(grams), dtype=np.uint64)])
    keys, needs, n = [], [], len(grams)
    for label, (low, high, spare, groups) in enumerate(_size_classes(percent)):
        if 100 * n < percent * low:
            break
        if n > high or groups == 1:
            continue  # sets that may not differ at all are equal, and collapsed already
        at = np.concatenate([[0], np.searchsorted(grams, _group_edges(groups)), [n]])
        held = np.diff(at)
        own = tx.mix((total[at[1:]] - total[at[:-1]]) + tx.mix(np.arange(groups, dtype=np.uint64) + np.uint64(label << 32)))
        empty, need = np.count_nonzero(held == 0), 1
        if empty <= spare:
            own = own[held > 0]
            need = groups - empty - (100 - percent) * (n + min(high, 100 * n // percent)) // (100 + percent)
        keys.append(own)
        needs.append(np.full(len(own), need, np.int32))
    return (np.concatenate(keys), np.concatenate(needs)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int32))


def _sums(sets: list[np.ndarray]) -> np.ndarray:
    """Two checksums for each set; equal sets have equal ones."""
    return np.array([(np.sum(tx.mix(s)), np.sum(tx.mix(s ^ np.uint64(0x5DEECE66D)))) for s in sets], np.uint64).view(np.int64)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            sets = _gram_sets(batch, size)
            sums = _sums(sets)
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "sum1", "sum2"])

    return run


def _regions(size: int, percent: int):
    """The region keys of each set; a task returns those of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in tx.slices(batches):
            sets = _gram_sets(batch, size)
            found = {s: grams for s, grams in zip(_sums(sets)[:, 0].tolist(), sets) if len(grams) and s not in seen}
            seen.update(found)
            if found:
                keys, needs = zip(*(_region_keys(grams, percent) for grams in found.values()))
                owner = np.repeat(np.array(list(found), np.int64), list(map(len, keys)))
                columns = [pa.array(owner), pa.array((np.concatenate(keys) >> np.uint64(64 - KEY_BITS)).view(np.int64)), pa.array(np.concatenate(needs))]
                yield pa.record_batch(columns, ["sum1", "key", "need"])

    return run


class _Groups:
    """Which documents are known to be linked."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.of[self.of == self.of[b]] = self.of[a]


def _links(ids, sets, counts, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked documents of a leaf or of two.  Documents
    that are connected already aren't compared again."""
    sizes = np.array([len(s) for s in sets])
    groups, found = _Groups(len(sets)), []
    for i in range(len(sets)):
        others = np.arange(i + 1, len(sets))
        others = others[groups.of[others] != groups.of[i]]
        if not len(others):
            continue
        shared = np.minimum(counts[i], counts[others]).sum(1)
        others = others[(100 + percent) * shared >= percent * (sizes[i] + sizes[others])]
        for j in others:
            if groups.of[i] == groups.of[j]:
                continue
            small, large = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
            at = np.searchsorted(large, small)
            both = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                groups.join(i, j)
                found.append((ids[i], ids[j]))
    return found


_NODE = pa.schema(
    [
        ("a", pa.int64()), ("b", pa.int64()), ("region", pa.int64()), ("leaf", pa.int64()), ("smallest", pa.int64()),
        ("largest", pa.int64()), ("corner", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("grams", pa.binary()),
    ]
)
_NODE_DDL = "a long, b long, region long, leaf long, smallest long, largest long, corner array<long>, ids array<long>, ends array<long>, grams binary"


def _counts(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([np.diff(np.concatenate([[0], np.searchsorted(s, _EDGES), [len(s)]])) for s in sets], np.int64).reshape(-1, DIMENSIONS)


def _pack(size: int, percent: int):
    """Packs consecutive documents of a region into leaves, links each leaf's
    documents, and returns the leaves of regions that may go on elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents():
            for batch in tx.slices(batches):
                yield from zip(batch.column("region").to_pylist(), batch.column("doc_id").to_pylist(), _gram_sets(batch, size))

        def closed(region, ids, sets, alone: bool):
            counts = _counts(sets)
            rows = [{"a": x, "b": y} for x, y in _links(ids, sets, counts, percent)]
            if not alone:
                sizes = [len(s) for s in sets]
                rows.append(
                    {
                        "region": region, "leaf": min(ids), "smallest": min(sizes), "largest": max(sizes), "corner": counts.max(0).tolist(),
                        "ids": ids, "ends": np.cumsum(sizes).tolist(), "grams": np.concatenate(sets).tobytes(),
                    }
                )
            return pa.RecordBatch.from_pylist(rows, schema=_NODE)

        region, ids, sets, held, alone = None, [], [], 0, False
        for now, doc, grams in documents():
            if ids and (now != region or len(ids) >= LEAF_DOCUMENTS or held + len(grams) > LEAF_GRAMS):
                # the first region of a task may have begun in another, and a cut one goes on
                yield closed(region, ids, sets, alone and now != region)
                alone = now != region
                ids, sets, held = [], [], 0
            region = now
            ids.append(doc)
            sets.append(grams)
            held += len(grams)
        if ids:
            yield closed(region, ids, sets, False)

    return run


def _join_leaves(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                sets = []
                for side in ("", "2"):
                    sets += np.split(np.frombuffer(row["grams" + side], np.uint64), row["ends" + side][:-1])
                found = _links(row["ids"] + row["ids2"], sets, _counts(sets), percent)
                yield pa.record_batch([pa.array([x for x, _ in found], pa.int64()), pa.array([y for _, y in found], pa.int64())], ["a", "b"])

    return run


def leaf_pairs(leaves: DataFrame, percent: int, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Pairs of leaves of one region that may hold linked documents, by their corner points.

    A region with more than ``block_leaves`` leaves is cut into blocks, and every two
    blocks meet under a key of their own, so its pairs spread over many tasks."""
    large = stored(leaves.groupBy("region").agg(F.ceil(F.count("*") / block_leaves).cast("int").alias("blocks")).where("blocks > 1"), "regions")
    cut = leaves.join(large, "region", "left").na.fill(1, ["blocks"]).withColumn("own", F.expr("cast(pmod(xxhash64(leaf), blocks) AS int)"))
    each = F.explode(F.expr("sequence(0, blocks - 1)"))
    one = cut.select("*", each.alias("block2")).withColumnRenamed("own", "block").drop("blocks")
    two = cut.select("*", each.alias("block")).withColumnRenamed("own", "block2").drop("blocks")
    keys = ["region", "block", "block2"]
    return one.join(two.select(*keys, *[F.col(c).alias(f"{c}2") for c in leaves.columns if c != "region"]), keys).where(
        f"""leaf < leaf2 AND 100 * largest >= {percent} * smallest2 AND 100 * largest2 >= {percent} * smallest
        AND {100 + percent} * aggregate(zip_with(corner, corner2, (x, y) -> least(x, y)), 0L, (s, x) -> s + x) >= {percent} * (smallest + smallest2)"""
    )


def similar_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents whose word n-gram sets are similar.

    ``docs`` has unique ``doc_id`` and ``text``; further columns are ignored.
    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A document with fewer than ``size`` words has its whole word sequence
    as its only n-gram.  A link needs 100 * intersection >= ``percent`` * union.

    Returns doc_id, n_shingles (distinct n-grams) and component_id (smallest
    doc_id reachable by links, its own if none).  Null, empty and blank texts
    have no n-gram and link with nothing; a null doc_id is returned unlinked.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = materialize(
        texts.mapInArrow(_describe(size), "doc_id long, n_shingles long, sum1 long, sum2 long")
    )
    full = sets.where(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"))
    first = full.groupBy("n_shingles", "sum1", "sum2").agg(F.min("doc_id").alias("first_id"))

    # the keys are by far the largest table here: they are never stored, and move once
    keys = texts.where("doc_id IS NOT NULL").mapInArrow(_regions(size, percent), "sum1 long, key long, need int")
    holders = Window.partitionBy("key")
    shared = keys.select("*", F.min("sum1").over(holders).alias("region"), F.max("sum1").over(holders).alias("last"))
    shared = shared.where("region != last").drop("last").distinct()
    # of the keys that a linked pair shares, the first in this order is never among the last need - 1 of either
    place = F.row_number().over(Window.partitionBy("sum1", "need").orderBy(F.desc("region"), F.desc("key")))
    regions = shared.withColumn("place", place).where("place >= need").select("sum1", "region").distinct()

    searched = materialize(first.join(regions, "sum1").select(F.col("first_id").alias("doc_id"), "region", "n_shingles"))
    points = texts.join(searched, "doc_id").repartitionByRange("region", "n_shingles", "doc_id").sortWithinPartitions("region", "n_shingles", "doc_id")
    nodes = materialize(points.mapInArrow(_pack(size, percent), _NODE_DDL))

    pairs = leaf_pairs(nodes.where("leaf IS NOT NULL").drop("a", "b"), percent)
    across = pairs.select("ids", "ends", "grams", "ids2", "ends2", "grams2").mapInArrow(_join_leaves(percent), "a long, b long")
    linked = link_components(nodes.where("a IS NOT NULL").select("a", "b").unionByName(across))

    group = first.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "n_shingles", "sum1", "sum2", F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.join(group, ["n_shingles", "sum1", "sum2"], "left").select(
        "doc_id", "n_shingles", F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, component_id, doc_id)").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_groups(spark.read.parquet(f"{base_dir}/documents.parquet"), size=3, percent=90)
