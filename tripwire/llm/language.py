"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
sample text.  A sample of the right language explains the text with few long
phrases, any other needs many short ones.  A suffix automaton of each sample
finds the longest phrase at every position in one step per symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm import text as tx

UNDETERMINED = "und"
#: Texts are parsed in blocks of so many symbols, all blocks of a batch side by side.
BLOCK = 1024

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_AT = (1 << 29) - 1  # the low bits of a transition hold its target, the high bits the phrases that it ends


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of lower-cased texts with one blank for each run of other bytes."""
    if not len(data):
        return data, offsets
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, 32).astype(np.uint8)[keep], kept[offsets]


def _automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``sample``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


class CrossParser:
    """Counts the phrases that each language's sample needs for a text."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        seen = np.unique(np.frombuffer(b"".join(samples.values()), np.uint8))
        self.width = len(seen) + 1
        self.symbol = np.full(256, len(seen), np.int32)  # the last symbol occurs in no sample
        self.symbol[seen] = np.arange(len(seen))
        self.bits = np.array([np.log2(len(samples[x]) + 1) for x in self.languages])
        tables, self.roots, at = [], [], 0
        for name in self.languages:
            steps = _automaton(samples[name])
            root = np.full(self.width, at + (2 << 29), np.int32)  # an unseen symbol ends a phrase and is one
            for c, to in steps[0].items():
                root[self.symbol[c]] = at + to * self.width + (1 << 29)
            table = np.tile(root, (len(steps), 1))
            for state, targets in enumerate(steps):
                for c, to in targets.items():
                    table[state, self.symbol[c]] = at + to * self.width
            tables.append(table.ravel())
            self.roots.append(at)
            at += table.size
        if at > _AT:
            raise ValueError("the language samples are too long; lower sample_bytes")
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int32)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases by language and text."""
        lengths = np.diff(offsets)
        blocks = -(-lengths // BLOCK)
        text = np.repeat(np.arange(len(lengths)), blocks)
        begin = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        size = np.minimum(offsets[text + 1] - begin, BLOCK)
        order = np.argsort(-size, kind="stable")
        begin, size, text = begin[order], size[order], text[order]
        symbols = self.symbol[data]
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(text), 1)
        count = np.ones(state.shape, np.int32)
        active = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
        for t, n in enumerate(active):
            to = self.table[state[:, :n] + symbols[begin[:n] + t]]
            count[:, :n] += to >> 29
            state[:, :n] = to & _AT
        total = np.zeros((len(self.languages), len(lengths)), np.int64)
        for k in range(len(self.languages)):
            total[k] = np.bincount(text, count[k], len(lengths))
        return total


def learn_samples(docs: DataFrame, documents: int = 60, sample_bytes: int = 30_000) -> dict[str, bytes]:
    """Sample text of each language of the labelled ``docs`` (doc_id, text, lang).

    The sample is bounded: the ``documents`` documents of each language with the
    smallest hash of their id, cut at ``sample_bytes`` symbols in total."""
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    found: dict[str, set[str]] = {}
    for row in known.where(F.col("doc_id").isin(ids)).select("lang", F.lower("text").alias("text")).collect():
        found.setdefault(row.lang, set()).add(row.text)
    samples = {}
    for lang, texts in found.items():
        data, _ = _symbols(*tx.to_bytes(pa.array(["\n".join(sorted(texts, key=lambda x: (len(x), x)))])))
        if _LETTER[data].any():
            samples[lang] = data[:sample_bytes].tobytes()
    return samples


def identify_languages(docs: DataFrame, samples: dict[str, bytes], keep_text: bool = False) -> DataFrame:
    """The language of every whole text of ``docs``.

    Returns the columns of ``docs`` other than any of the names used here (and
    other than text, unless ``keep_text``), then lang_pred, score (0 to 1, the winner's share of the
    likelihood) and phrase_length (mean letters the winner explains at once).
    A null text, a text without a letter, and any text when there are no samples
    is ``und`` with score 0.  Equal counts go to the first language by name.
    """
    spark = docs.sparkSession
    parser = spark.sparkContext.broadcast(CrossParser(samples))  # bounded by the samples
    rest = [c for c in docs.columns if c.lower() not in {"text", "lang_pred", "score", "phrase_length", "has_letter"}]
    rest += ["text"] * keep_text
    schema = tx.result_schema(docs, rest, "lang_pred string, score double, phrase_length double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = parser.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in tx.slices(batches):
            data, offsets = _symbols(*tx.to_bytes(pc.utf8_lower(batch.column("text"))))
            known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (len(model.languages) > 0)
            best, score, length = np.full(len(known), len(model.languages)), np.zeros(len(known)), np.zeros(len(known))
            if known.any():
                count = model.phrases(data, offsets)
                cost = count * model.bits[:, None]
                best = np.where(known, cost.argmin(0), best)
                share = 1 / np.exp2(np.maximum(cost.min(0) - cost, -500)).sum(0)
                score = np.where(known, share, 0.0)
                length = np.where(known, np.diff(offsets) / np.maximum(count.min(0), 1), 0.0)
            yield pa.record_batch(
                [*[batch.column(c) for c in rest], pa.array(names[best], pa.string()), pa.array(score), pa.array(length)],
                [*rest, "lang_pred", "score", "phrase_length"],
            )

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(*tx.quoted([c for c in rest if c != "text"]), "text", letter).mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    Held-out documents (a fifth, by a checksum of the id) serve to measure accuracy."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    samples = learn_samples(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), samples)
