"""Ranked full-text search over bit-sliced Bloom signatures.

Documents are indexed in blocks.  A block is a table of bits with one column per
document; every term of a document sets its column's bit in a few rows.  The rows
of a query term, ANDed, tell at once which documents of the block may have it: all
that do, and a few that don't.  A term that occurs more often is also entered at
higher levels, so that each further slice adds to the bound of its count.

Weighted sums of these slices bound every document's score from above.  The best
bounds are rescored first; the k-th best of those true scores is a bar, and every
document whose bound reaches it is rescored from its text.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm import text as tx
from tripwire.session import materialize, new_work_dir, stored

#: Documents in a block, at most.
BLOCK_DOCS = 1024
#: Bits in a block, at most, if it has more than one document.
BLOCK_BITS = 1 << 24
#: Terms of documents that are sorted into blocks together.
BUFFER_TERMS = 2_000_000
#: Rows that a term sets, and rows per term of the documents with most terms: one in a hundred absent terms seems present.
HASHES, ROWS_PER_TERM = 3, 12
#: Queries, and bytes of them, searched at once.
QUERY_ROWS, QUERY_BYTES = 1_000, 1_000_000
#: Query terms whose slices are held at once.
TERMS_AT_ONCE = 4096

#: Counts from which a term is entered at the next level: 1, 2, 3, 4, 6, 8, 12, 16 and so on.
LEVELS = np.array([1] + [m << e for e in range(30) for m in (2, 3)], np.int64)

_INDEX = "ids array<long>, lengths array<long>, height int, bits binary, terms binary, holders binary"
_TERM = np.zeros(256, bool)
_TERM[48:58] = _TERM[65:91] = _TERM[97:123] = _TERM[128:] = True


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term: runs of ASCII letters (in lower case), digits and non-ASCII characters."""
    data, offsets = tx.to_bytes(texts)
    start, end, doc = tx.runs(_TERM[data], offsets)
    return doc, tx.hash_spans(tx.LOWER[data], start, end)


def _rows(terms: np.ndarray, level: np.ndarray | int, height: int) -> np.ndarray:
    """The rows of a block that stand for each term at a level."""
    key = tx.mix(terms + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    return np.stack([tx.mix(key + np.uint64(k)) % np.uint64(height) for k in range(HASHES)], axis=-1).astype(np.int64)


def _blocks(ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> Iterator[dict]:
    """Blocks of documents with similar numbers of terms; ``doc`` numbers the ids and is sorted."""
    entries = np.searchsorted(LEVELS, count, "right")
    size = np.bincount(doc, entries, len(ids)).astype(np.int64)
    kind = np.ceil(np.log2(np.maximum(size, 16))).astype(np.int64)
    for k in np.unique(kind).tolist():
        height, members = ROWS_PER_TERM << k, np.flatnonzero(kind == k)
        width = max(1, min(BLOCK_DOCS, BLOCK_BITS // height))
        for at in range(0, len(members), width):
            own = members[at : at + width]
            column = np.full(len(ids), -1)
            column[own] = np.arange(len(own))
            mine = np.flatnonzero(column[doc] >= 0)
            bits = np.zeros((height, len(own)), bool)
            for level in range(entries[mine].max(initial=0)):
                some = mine[entries[mine] > level]
                bits[_rows(term[some], level, height), column[doc[some]][:, None]] = True
            terms, holders = np.unique(term[mine], return_counts=True)
            packed = np.packbits(bits, axis=1).tobytes()
            yield {"ids": ids[own].tolist(), "lengths": lengths[own].tolist(), "height": height, "bits": packed, "terms": terms.tobytes(), "holders": holders.tobytes()}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("height", pa.int32()), *[(c, pa.binary()) for c in ("bits", "terms", "holders")]])
    held, docs = [], 0

    def flush():
        parts = [np.concatenate(x) for x in zip(*held)]
        for block in _blocks(*parts):
            yield pa.RecordBatch.from_pylist([block], schema)

    for batch in tx.slices(batches):
        doc, terms = _terms(batch.column("text"))
        order, lengths = np.lexsort((terms, doc)), np.bincount(doc, minlength=batch.num_rows)
        doc, terms = doc[order], terms[order]
        first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(terms, prepend=0) != 0))
        held.append((batch.column("doc_id").to_numpy(), lengths, doc[first] + docs, terms[first], np.diff(first, append=len(doc))))
        docs += batch.num_rows
        if sum(len(x[2]) for x in held) > BUFFER_TERMS:
            yield from flush()
            held, docs = [], 0
    if held:
        yield from flush()


def build_index(docs: DataFrame) -> DataFrame:
    """Signature blocks of ``docs`` (doc_id, text), written to the shared folder.

    Terms are runs of ASCII letters and digits, with A-Z in lower case, and of all
    characters beyond ASCII.  Documents without a term, with a null text or with a
    null doc_id are left out.  A block also lists its terms and how many of its
    documents have each."""
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return materialize(known.mapInArrow(_index, _INDEX))


@dataclass
class Queries:
    """A bounded set of queries with what the corpus says about their terms."""

    ids: list
    terms: np.ndarray  # distinct terms of all queries, sorted
    flat: np.ndarray  # places in ``terms`` of each query's terms, repeats included
    query: np.ndarray  # query number of each of them, ascending
    documents: int = 0
    length: int = 0
    weights: np.ndarray | None = None
    bar: np.ndarray | None = None

    @staticmethod
    def of(ids: list, texts: list[str]) -> Queries:
        query, words = _terms(pa.array(texts, pa.string()))
        terms, flat = np.unique(words, return_inverse=True)
        return Queries(ids, terms, flat, query)

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``terms`` holds a query term, and the place of that."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else np.zeros(0, np.int64)
        return known, at[known]

    def norms(self, lengths: list[int]) -> np.ndarray:
        """How much documents of such lengths damp a term's count; in integers of any size, as the product outgrows 64 bits."""
        return np.array([25 + 75 * n * self.documents // self.length for n in lengths], np.int64)

    def bounds(self, block: dict) -> np.ndarray:
        """An upper bound of the score for each query and document of a block."""
        docs, height = len(block["ids"]), block["height"]
        bits = np.frombuffer(block["bits"], np.uint8).reshape(height, -1)
        norm, total = self.norms(block["lengths"]), np.zeros((len(self.ids), docs), np.int64)
        held = np.zeros(len(self.terms), bool)
        held[self.places(np.frombuffer(block["terms"], np.uint64))[1]] = True
        for low in range(0, len(self.terms), TERMS_AT_ONCE):
            here = low + np.flatnonzero(held[low : low + TERMS_AT_ONCE])
            gain, going, slices = np.zeros((len(here), docs), np.int64), np.arange(len(here)), np.uint8(255)
            for level in range(len(LEVELS) - 1):
                slices = slices & np.bitwise_and.reduce(bits[_rows(self.terms[here[going]], level, height)], axis=1)
                some = slices.any(axis=1)
                going, slices = going[some], slices[some]
                if not len(going):
                    break
                more = saturated(LEVELS[level + 1] - 1, norm) - saturated(LEVELS[level] - 1, norm)
                gain[going] += np.unpackbits(slices, axis=1, count=docs) * more
            gain *= self.weights[here][:, None]
            row = np.full(len(self.terms), -1)
            row[here] = np.arange(len(here))
            mine = np.flatnonzero(row[self.flat] >= 0)
            starts = np.flatnonzero(np.diff(self.query[mine], prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(mine)]):
                for at in range(a, b, TERMS_AT_ONCE):
                    total[self.query[mine[a]]] += gain[row[self.flat[mine[at : min(b, at + TERMS_AT_ONCE)]]]].sum(axis=0)
        return total


def saturated(count, norm):
    """What a term's count adds for each unit of its weight, in billionths of a thousandth."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _holders(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.terms), np.int64)
        for batch in batches:
            for terms, holders in zip(batch.column("terms"), batch.column("holders")):
                at, place = shared.value.places(np.frombuffer(terms.as_buffer(), np.uint64))
                total[place] += np.frombuffer(holders.as_buffer(), np.int64)[at]
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some, pa.int64()), pa.array(total[some])], ["term", "holders"])

    return run


def _bound(shared, k: int | None):
    """The ``k`` best bounds of each query in a task, or all that reach the query's bar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best = shared.value, [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for number in range(batch.num_rows):
                block = batch.slice(number, 1).to_pylist()[0]
                bounds, ids = queries.bounds(block), np.array(block["ids"])
                query, doc = np.nonzero(bounds >= (1 if k else queries.bar[:, None]))
                found = [query, ids[doc], bounds[query, doc]]
                if not k:
                    yield pa.record_batch([pa.array(x) for x in found], ["query", "doc_id", "bound"])
                    continue
                best = [np.concatenate(x) for x in zip(best, found)]
                order = np.lexsort((-best[2], best[0]))
                place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
                best = [x[order[place < k]] for x in best]
        yield pa.record_batch([pa.array(x) for x in best], ["query", "doc_id", "bound"])

    return run


def _rescore(shared):
    """True scores of the asked queries for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for batch in tx.slices(batches):
            doc, terms = _terms(batch.column("text"))
            cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            norm, found = queries.norms(np.diff(cuts).tolist()), []
            for k, (doc_id, asked) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("queries").to_pylist())):
                _, place = queries.places(terms[cuts[k] : cuts[k + 1]])
                gain = queries.weights * saturated(np.bincount(place, minlength=len(queries.terms)), norm[k])
                total = np.zeros(len(queries.ids), np.int64)
                np.add.at(total, queries.query, gain[queries.flat])
                found += [(q, doc_id, int(total[q])) for q in asked if total[q] > 0]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["query", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """The ``k`` best documents for the text of every item.

    ``docs`` has doc_id and text, ``items`` item_id and text; ``index`` is that of
    the same documents, if one is built already.  A term weighs the more the fewer
    documents have it; its count in a document has diminishing returns, the sooner
    the shorter the document is.  Repeated terms of an item count repeatedly.

    Returns item_id, rank (from 1), doc_id and score; only scores above 0, equal
    ones by doc_id.  Items or documents without a term match nothing.  Rows with a
    null id take no part; repeated rows are ranked one by one.

    Items are searched in blocks of about ``QUERY_ROWS``, each written on its own.
    """
    spark, index = docs.sparkSession, build_index(docs) if index is None else index
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    corpus = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    asked = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("string"))
    size = asked.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = max(size[0] // QUERY_ROWS, (size[1] or 0) // QUERY_BYTES) + 1
    folder = new_work_dir(spark, "search")
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        _search_block(texts, index, Queries.of([r.item_id for r in rows], [r.text for r in rows]), corpus, k).join(
            spark.createDataFrame([(q, r.item_id) for q, r in enumerate(rows)], f"query long, item_id {dict(items.dtypes)['item_id']}"), "query"
        ).select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/{number}")
    return spark.read.parquet(*[f"{folder}/{number}" for number in range(blocks)])


def _search_block(texts: DataFrame, index: DataFrame, queries: Queries, corpus, k: int) -> DataFrame:
    spark = texts.sparkSession
    queries.documents, queries.length = corpus[0], corpus[1] or 1
    shared = spark.sparkContext.broadcast(queries)
    holders = np.zeros(len(queries.terms), np.int64)
    for r in index.mapInArrow(_holders(shared), "term long, holders long").groupBy("term").agg(F.sum("holders").alias("n")).collect():
        holders[r.term] = r.n  # one row for each term of the block's queries
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    def scores(pairs: DataFrame, shared) -> DataFrame:
        wanted = stored(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "rescored")
        return texts.join(wanted, "doc_id").mapInArrow(_rescore(shared), "query long, doc_id long, score long")

    shared = spark.sparkContext.broadcast(queries)
    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"))
    first = index.mapInArrow(_bound(shared, k), "query long, doc_id long, bound long").withColumn("place", F.row_number().over(by_bound))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = scores(first.where(F.col("place") <= k), shared).withColumn("rank", F.row_number().over(by_score))
    queries.bar = np.ones(len(queries.ids), np.int64)
    for r in ranked.where(F.col("rank") == k).collect():  # one row for each query of the block
        queries.bar[r["query"]] = r.score
    shared = spark.sparkContext.broadcast(queries)
    reached = index.mapInArrow(_bound(shared, None), "query long, doc_id long, bound long")
    return scores(reached, shared).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
