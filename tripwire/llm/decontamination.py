"""Finds and removes benchmark passages in training text.

Each shard of training text gets an FM-index over its words: the Burrows-Wheeler
transform of the word sequence in a wavelet tree.  All test phrases are searched
at once, backwards, one rank per word; matches are located through sampled
suffix positions and merged into spans.

Words that occur in no test phrase can't be part of a match, so they end a
sequence instead of being indexed, and sequences shorter than the shortest
phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import text as tx

#: Bytes of benchmark text searched at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 8_000_000
#: Bytes of training text in one index: every index is searched for every phrase.
SHARD_BYTES = 2_000_000
#: Every so many text positions keep their place in the suffix order.
SAMPLE = 8

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


class FmIndex:
    """Full-text index of a sequence of symbols from 1 on."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        text = np.append(symbols, 0)  # a smallest end mark
        n = len(text)
        rank, width = text.astype(np.int64), 1
        while True:
            after = np.zeros(n, np.int64)
            after[: max(n - width, 0)] = rank[width:] + 1
            key = rank * (n + alphabet + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if rank[order[-1]] == n - 1:
                break
            width *= 2
        self.first = np.searchsorted(np.sort(text), np.arange(alphabet + 2))
        self.sampled = np.where(order % SAMPLE == 0, order, -1)
        column, self.levels = text[order - 1], []
        for bit in reversed(range(max(int(alphabet).bit_length(), 1))):
            one = (column >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(one)]), n - int(one.sum())))
            column = np.concatenate([column[~one], column[one]])
        self.start = self._descend(np.arange(alphabet + 1), np.zeros(alphabet + 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            at = np.where(symbol >> bit & 1, zeros + ones[at], at - ones[at])
        return at

    def _back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Suffixes before ``at`` that a symbol precedes, as a place in the suffix order."""
        return self.first[symbol] + self._descend(symbol, at) - self.start[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (rows filled up at the front)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        for k in range(phrases.shape[1]):
            go = np.flatnonzero((lengths > k) & (low < high))
            if not len(go):
                break
            symbol = phrases[go, -1 - k]
            low[go], high[go] = self._back(symbol, low[go]), self._back(symbol, high[go])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each place in the suffix order."""
        found, steps, going = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(going):
            known = self.sampled[rows[going]]
            found[going[known >= 0]] = known[known >= 0] + steps
            going = going[known < 0]
            at, symbol = rows[going], np.zeros(len(going), np.int64)
            for bit, ones, zeros in self.levels:
                one = ones[at + 1] - ones[at]
                symbol |= one << bit
                at = np.where(one, zeros + ones[at], at - ones[at])
            rows = rows.copy()
            rows[going] = self.first[symbol] + at - self.start[symbol]
            steps += 1
        return found


def _words(texts: pa.Array):
    data, offsets = tx.to_bytes(texts)
    data = tx.LOWER[data]
    start, end, doc = tx.runs(_WORD[data], offsets)
    return start - offsets[doc], end - offsets[doc], doc, tx.hash_spans(data, start, end)


@dataclass
class Phrases:
    """Windows of benchmark words, as numbers of the words that occur in them."""

    vocabulary: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(ids: list[str], texts: list[str], window: int) -> Phrases:
        _, _, doc, words = _words(pa.array(texts, pa.string()))
        vocabulary, code = np.unique(words, return_inverse=True)
        rows, lengths, items = [], [], []
        for k, item in enumerate(ids):
            own = code[np.searchsorted(doc, k) : np.searchsorted(doc, k, "right")] + 2
            size = min(window, len(own))
            for at in range(len(own) - size + 1 if size else 0):
                rows.append(np.concatenate([np.zeros(window - size, np.int64), own[at : at + size]]))
                lengths.append(size)
                items.append(item)
        return Phrases(vocabulary, np.array(rows, np.int64).reshape(-1, window), np.array(lengths, np.int64), np.array(items, object))

    def matches(self, doc: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and phrase of every match in a shard's words."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(words):
            return none, none
        maybe = np.zeros(1 << 20, bool)
        maybe[self.vocabulary >> np.uint64(44)] = True
        some = np.flatnonzero(maybe[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, words[some]), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words[some]
        place, code = some[known], at[known] + 2
        if not len(place):
            return none, none
        fresh = np.concatenate([[True], (np.diff(place) > 1) | (np.diff(doc[place]) != 0)])
        run = np.cumsum(fresh) - 1
        long = np.bincount(run)[run] >= self.lengths.min()
        place, code, fresh = place[long], code[long], fresh[long]
        if not len(place):
            return none, none
        gaps = np.flatnonzero(fresh)
        index = FmIndex(np.insert(code, gaps, 1), len(self.vocabulary) + 1)
        low, high = index.search(self.phrases, self.lengths)
        count = high - low
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        return np.insert(place, gaps, -1)[index.locate(rows)], phrase


def _search(shared, kept: list[str], last: bool, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in tx.slices(batches, size=SHARD_BYTES):
            start, end, doc, words = _words(batch.column("text"))
            first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            at, phrase = phrases.matches(doc, words)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + phrases.lengths[phrase], -1)
            hit = np.cumsum(change[:-1]) > 0
            spans, items = batch.column("hit_words").to_pylist(), batch.column("items").to_pylist()
            for k, flat in enumerate(spans):
                for a, b in zip(flat[::2], flat[1::2]):
                    hit[first[k] + a : first[k] + b] = True
            found = [set(x) for x in items]
            for k, item in set(zip(doc[at].tolist(), phrases.items[phrase].tolist())):
                found[k].add(item)
            texts = batch.column("text")
            for k in range(batch.num_rows) if hit.any() else ():
                own = np.flatnonzero(np.diff(np.concatenate([[False], hit[first[k] : first[k + 1]], [False]]).astype(np.int8)))
                spans[k] = own.tolist()
            if last and keep_text and hit.any():
                texts = texts.to_pylist()
                for k, flat in enumerate(spans):
                    if flat:
                        raw, cut = texts[k].encode(), [0]
                        for a, b in zip(flat[::2], flat[1::2]):
                            cut += [int(start[first[k] + a]), int(end[first[k] + b - 1])]
                        texts[k] = b"".join(raw[a:b] for a, b in zip(cut[::2], [*cut[1::2], len(raw)])).decode()
                texts = pa.array(texts, pa.string())
            columns = [*[texts if c == "text" else batch.column(c) for c in kept], pa.array(np.diff(first), pa.int64())]
            yield pa.record_batch([*columns, pa.array(spans, pa.list_(pa.int64())), pa.array([sorted(x) for x in found], pa.list_(pa.string()))], [*kept, "n_words", "hit_words", "items"])

    return run


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep_text: bool = True) -> DataFrame:
    """Find every passage of ``benchmark`` (item_id, text) in ``docs`` and cut it out.

    Words are runs of ASCII digits, letters (in lower case) and non-ASCII bytes.
    Every ``window`` consecutive words of an item are a phrase; an item with
    fewer words is one, an item without words has none.

    Returns the columns of ``docs`` other than the names used here, text without
    the matched passages (unless ``keep_text`` is false), n_words, hit_words
    (merged spans as alternating first and end word numbers), items (ids of the
    items found), n_hit (words in the spans), n_items and contaminated.  A null
    text stays null and has no words.

    The benchmark is sent to all tasks in blocks of about ``BLOCK_BYTES``.
    """
    made = {"n_words", "hit_words", "items", "n_hit", "n_items", "contaminated"}
    rest = [c for c in docs.columns if c.lower() not in made]
    spark, out = docs.sparkSession, docs.select(*tx.quoted(rest))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(Phrases.of([r.item_id for r in rows], [r.text for r in rows], window))
        kept = [c for c in rest if c != "text" or keep_text or k < blocks - 1]
        if not k:
            out = out.withColumns({"hit_words": F.expr("cast(array() as array<long>)"), "items": F.expr("cast(array() as array<string>)")})
        out = out.mapInArrow(
            _search(shared, kept, k == blocks - 1, keep_text), tx.result_schema(docs, kept, "n_words long, hit_words array<long>, items array<string>")
        )
    return out.withColumns(
        {
            "n_hit": F.expr("aggregate(hit_words, struct(0L AS sum, -1L AS sign), (s, x) -> struct(s.sum + s.sign * x AS sum, -s.sign AS sign), s -> s.sum)"),
            "n_items": F.size("items").cast("long"),
            "contaminated": F.size("items") > 0,
        }
    )


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a checksum of the items found."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = remove_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
