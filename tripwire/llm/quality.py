"""Text quality classifier: an additive model with pairwise interactions.

The model adds one looked-up number per feature and one per pair of features,
so a prediction is a few vectorised additions and every table can be read as a
curve.  The tables are learned by boosting: each round visits the features in
turn and adds a shallow tree on that feature alone, then the same for pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import text as tx

_KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "blank": b" \t\r\v\f",
    "newline": b"\n",
    "stop": b".,;:?'\"-()",
    "sign": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "other": range(128, 256),
}
FEATURES = [*_KINDS, "bytes", "words", "word_length", "distinct_words", "compression", "distinct_lines", "longest_word"]

_CLASS = np.full(256, len(_KINDS), np.uint8)
for _k, _bytes in enumerate(_KINDS.values()):
    _CLASS[list(_bytes)] = _k
_WORD = np.ones(256, bool)
_WORD[list(b" \t\n\r\v\f")] = False
_LINE = np.ones(256, bool)
_LINE[10] = False


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each whole text; a null text counts as empty."""
    data, offsets = tx.to_bytes(texts)
    n = len(texts)
    size = np.maximum(np.diff(offsets), 1)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(doc * (len(_KINDS) + 1) + _CLASS[data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
    start, end, of = tx.runs(_WORD[data], offsets)
    words = np.bincount(of, minlength=n)
    longest = np.zeros(n)
    np.maximum.at(longest, of, end - start)
    distinct = []
    for is_inside, (first, last, owner) in ((_WORD, (start, end, of)), (_LINE, tx.runs(_LINE[data], offsets))):
        hashes = tx.hash_spans(data, first, last)
        cuts = np.searchsorted(owner, np.arange(n + 1))
        distinct.append([len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in zip(cuts[:-1], cuts[1:])])
    raw = data.tobytes()
    packed = np.array([len(zlib.compress(raw[a:b], 1)) for a, b in zip(offsets[:-1], offsets[1:])])
    columns = [*(kinds[:, : len(_KINDS)] / size[:, None]).T, np.diff(offsets), words, np.bincount(of, end - start, n) / np.maximum(words, 1)]
    return np.column_stack([*columns, distinct[0], packed / size, distinct[1], longest]).astype(float)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Best values for the cells of a table (of one or two axes) that a tree of ``depth`` splits can give."""
    total, mass = gradient.sum(), weight.sum()
    value = np.full(gradient.shape, total / (mass + 1.0))
    if not depth:
        return value
    best = (total**2 / (mass + 1.0) + 1e-9, None, None)
    for axis in range(gradient.ndim):
        other = tuple(x for x in range(gradient.ndim) if x != axis)
        left, held = np.cumsum(gradient.sum(other))[:-1], np.cumsum(weight.sum(other))[:-1]
        if len(left):
            gain = left**2 / (held + 1.0) + (total - left) ** 2 / (mass - held + 1.0)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], axis, k + 1)
    if best[1] is None:
        return value
    halves = [_tree(g, w, depth - 1) for g, w in zip(np.split(gradient, [best[2]], best[1]), np.split(weight, [best[2]], best[1]))]
    return np.concatenate(halves, best[1])


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table for each, and tables for pairs."""

    base: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(self.edges)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = self.bins(rows)
        logit = np.full(len(rows), self.base)
        for k, table in enumerate(self.single):
            logit += table[at[k]]
        for (a, b), table in self.pairs.items():
            logit += table[at[a], at[b]]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 120, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boost one shallow tree per feature and round; then, on what is left, one per pair.

    The ``pairs`` pairs are those whose coarse table explains most of the
    remaining error.  With no rows, or one label only, the tables stay flat.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for x in rows.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(rows)
    logit = np.full(len(labels), model.base)

    def boost(cell: np.ndarray, table: np.ndarray, depth: int) -> None:
        chance = 1 / (1 + np.exp(-logit))
        error = np.bincount(cell, labels - chance, table.size).reshape(table.shape)
        weight = np.bincount(cell, chance * (1 - chance), table.size).reshape(table.shape)
        step = rate * _tree(error, weight, depth)
        table += step
        logit[:] += step.ravel()[cell]

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            boost(at[k], table, 2)
    error = labels - 1 / (1 + np.exp(-logit))
    gains = {}
    for a in range(len(edges)):
        for b in range(a):
            cell = (at[a] * 8 // (len(edges[a]) + 1)) * 8 + at[b] * 8 // (len(edges[b]) + 1)
            gains[a, b] = (np.bincount(cell, error, 64) ** 2 / (np.bincount(cell, minlength=64) + 5.0)).sum()
    for a, b in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[a, b] = np.zeros((len(edges[a]) + 1, len(edges[b]) + 1))
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            boost(at[a] * table.shape[1] + at[b], table, 3)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the classifier on labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1, null
    is ignored).  The sample is bounded: the ``max_rows`` labels with the smallest
    hash of their id.  Only its numeric features reach the driver.
    """
    sample = (
        labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            rows = np.column_stack([features(batch.column("text")), batch.column("label").to_numpy()])
            yield pa.record_batch([pa.array(list(rows), pa.list_(pa.float64()))], ["row"])

    # at most max_rows ids, so the sample is small enough to send to every task
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label").mapInArrow(run, "row array<double>")
    rows = np.array(sorted(tuple(r.row) for r in found.collect())).reshape(-1, len(FEATURES) + 1)
    return fit(rows[:, :-1], rows[:, -1])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Score every whole text of ``docs``.

    Returns the columns of ``docs`` other than its text and the names used here,
    then score (0 to 1, higher: better text) and predicted (1 from 0.5 on).  A
    null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c.lower() not in {"text", "score", "predicted"}]
    schema = tx.result_schema(docs, rest, "score double, predicted int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            score = shared.value.score(features(batch.column("text")))
            yield pa.record_batch(
                [*[batch.column(c) for c in rest], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [*rest, "score", "predicted"]
            )

    return docs.select(*tx.quoted(rest), "text").mapInArrow(run, schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones.

    Held-out documents (a third, by a checksum of the id) serve to measure accuracy."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    model = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
