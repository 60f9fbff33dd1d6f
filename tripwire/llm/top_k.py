"""Exact nearest vectors by distributed selection.

All vectors are scored against a block of queries, but no scores are sorted or
moved: each task counts its scores in a few bins per query.  The summed counts
tell which bin holds the k-th best score; the next pass splits that bin, until
it is one score wide.  A last pass returns only the scores that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries scored together, and bins for each in one pass.
QUERY_BLOCK = 2048
BINS = 64
#: Vectors scored together by a task.
ROWS = 2048


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row of numbers per list, cut or filled with zeros to ``width``."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[column < width], column[column < width]] = values[column < width]
    return out


class _Block:
    """A block of queries and what is known of their k-th best scores."""

    def __init__(self, ids: np.ndarray, vectors: list[list[int]], largest: float):
        self.ids = ids
        self.vectors = _matrix(pa.array(vectors, pa.list_(pa.int64())), max(map(len, vectors)))
        bound = np.ceil(np.sqrt((self.vectors**2).sum(1)) * largest).astype(np.int64) + 1
        self.low, self.width, self.above = -bound, 2 * bound + 1, np.zeros(len(ids), np.int64)

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Vector ids, and the score of each query (row) with each vector; its own is the lowest."""
        ids = batch.column("vec_id").to_numpy()
        score = np.rint(self.vectors @ _matrix(batch.column("vector"), self.vectors.shape[1]).T).astype(np.int64)
        score[self.ids[:, None] == ids[None, :]] = np.iinfo(np.int64).min
        return ids, score


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _histogram(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        step = -(-block.width // BINS)
        total = np.zeros((len(block.ids), BINS), np.int64)
        row = np.arange(len(block.ids))[:, None] * BINS
        for batch in _parts(batches):
            _, score = block.scores(batch)
            inside = (score >= block.low[:, None]) & (score < (block.low + block.width)[:, None])
            cell = row + (score - block.low[:, None]) // step[:, None]
            total += np.bincount(cell[inside], minlength=total.size).reshape(total.shape)
        query, column = np.nonzero(total)
        yield pa.record_batch([pa.array(query, pa.int64()), pa.array(column, pa.int64()), pa.array(total[query, column])], ["query", "bin", "n"])

    return run


def _select(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in _parts(batches):
            ids, score = block.scores(batch)
            keep = score > np.maximum(block.low, np.iinfo(np.int64).min + 1)[:, None]
            for q in np.flatnonzero((score == block.low[:, None]).any(1)):
                tied = np.flatnonzero(score[q] == block.low[q])
                keep[q, tied[np.argsort(ids[tied], kind="stable")[: k - block.above[q]]]] = True
            query, column = np.nonzero(keep)
            yield pa.record_batch([pa.array(block.ids[query]), pa.array(ids[column]), pa.array(score[query, column])], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have a unique vec_id and ``vector``, an array of longs below
    2^26 or so, whose products sum up exactly.  A query isn't its own neighbour;
    equal scores go to the smaller vec_id; with fewer than ``k`` others a query
    gets them all.  Vectors of different length are compared on their common
    positions.  Rows with a null id or vector take no part.

    Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL"
    vectors, queries = vectors.where(usable).select("vec_id", "vector"), queries.where(usable).select("vec_id", "vector")
    largest = vectors.agg(F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x))"))).first()[0] or 0.0
    blocks, found = queries.count() // QUERY_BLOCK + 1, []
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).collect()
        if not rows:
            continue
        block = _Block(np.array([r.vec_id for r in rows]), [r.vector for r in rows], largest)
        best_first = Window.partitionBy("query").orderBy(F.desc("bin"))
        while block.width.max() > 1:
            shared = spark.sparkContext.broadcast(block)
            counts = vectors.mapInArrow(_histogram(shared), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
            counts = counts.join(spark.createDataFrame([(i, int(a)) for i, a in enumerate(block.above)], "query long, above long"), "query")
            reached = counts.withColumn("upto", F.sum("n").over(best_first) + F.col("above"))
            bins = reached.where(f"upto >= {k} AND upto - n < {k}").select("query", "bin", F.expr("upto - n").alias("above")).collect()
            step = -(-block.width // BINS)
            missing = np.ones(len(rows), bool)
            for r in bins:  # one row for each query of the block
                missing[r.query] = False
                block.low[r.query] += r.bin * step[r.query]
                block.above[r.query] = r.above
            block.width = np.where(missing, 1, step)
            block.low[missing] = np.iinfo(np.int64).min + 1  # fewer than k others: take all
        found.append(vectors.mapInArrow(_select(spark.sparkContext.broadcast(block), k), "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return union.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, on components in steps of 1/1024."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").where("embedding IS NOT NULL")
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    vectors = rows.where(finite).select("vec_id", F.expr("transform(embedding, x -> floor(1024 * double(x)))").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
