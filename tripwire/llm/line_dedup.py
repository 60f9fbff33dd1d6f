"""Removes lines that recur across documents, such as banners and licence notes.

Lines are parsed like log messages.  A tree of fixed depth sorts them by their
number of tokens and their leading tokens.  In a leaf, the tokens of a line that
most other wordings have at the same place are the constant part of its template
and all others variable fields, however many documents hold one wording.  Lines
of a template that many documents hold are dropped, but for the first document's.
A long line is no coincidence: two documents that hold it are enough.

The tree is never held in memory: leaves and templates are keys of counts, which
Spark sums up before it moves them, so one line in a third of all documents costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import text as tx
from tripwire.session import materialize, stored

#: Leading tokens that lead to a leaf.
DEPTH = 3

_TOKEN = np.ones(256, bool)
_TOKEN[[9, 10, 11, 12, 13, 32]] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, bool)  # ASCII letters, and first bytes of characters that are letters mostly
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0xE2), *range(0xE3, 0xEE)]] = True
_STARTS = (np.arange(256) & 0xC0) != 0x80  # of characters in UTF-8
_FIELD = np.uint64(0x2A)  # stands for a token with a digit, which is variable in a line with enough words


def _count(marked: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many bytes of each span are marked."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[last] - total[first]


def _tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each token: a run of bytes other than white space, or one
    character of a script that is written without spaces (Chinese, Japanese, Thai,
    Lao, Tibetan, Burmese, Khmer), where a run would be a whole sentence."""
    first, last, _ = tx.runs(_TOKEN[data], offsets)
    at = np.flatnonzero(data >= 0xE0)
    lead, second = data[at], data[np.minimum(at + 1, max(len(data) - 1, 0))]
    alone = (lead >= 0xE3) & (lead <= 0xE9)
    alone |= (lead == 0xE0) & (second >= 0xB8)
    alone |= (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x9E, 0x9F])
    alone |= (lead == 0xF0) & (second >= 0xA0)
    if not alone.any():
        return first, last
    cuts = np.union1d(at[alone], at[alone] + np.where(lead[alone] == 0xF0, 4, 3))
    cuts = np.setdiff1d(cuts, np.union1d(first, last), assume_unique=True)
    return np.union1d(first, cuts), np.union1d(last, cuts)


def _parse(batch: pa.RecordBatch, long_line: int):
    """Of each line of a batch that has a token: text number, start and end, leaf, hash, and its tokens;
    of each token, whether it stands for a field.  A line with fewer words than tokens with a digit,
    such as a row of numbers, has no fields: it is compared as it is, and has a leaf of its own.  The hash of a long line is odd, that of any other even."""
    data, offsets = tx.to_bytes(batch.column("text"))
    start, end, doc = tx.runs(data != 10, offsets)
    first, last = _tokenize(data, offsets)
    tokens = tx.hash_spans(data, first, last)
    cuts = np.searchsorted(first, np.append(start, len(data)))
    count = np.diff(cuts)
    some = count > 0
    start, end, doc, low, count = start[some], end[some], doc[some], cuts[:-1][some], count[some]
    of = np.repeat(np.arange(len(low)), count)
    field = _count(_DIGIT[data], first, last) > 0
    word = ~field & (_count(_LETTER[data], first, last) > 0)
    exact = np.bincount(of, word, len(low)) < np.bincount(of, field, len(low))
    field &= ~exact[of]
    tokens[field] = _FIELD
    place = np.arange(len(tokens)) - np.repeat(low, count)
    placed = tx.mix(tokens + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    leaf = count.astype(np.uint64)
    for k in range(DEPTH):
        leaf = tx.mix(leaf + np.where(count > k, tokens[np.minimum(low + k, max(len(tokens) - 1, 0))], np.uint64(0)))
    line = tx.mix(np.add.reduceat(placed, low) + count.astype(np.uint64)) if len(low) else leaf
    constant = np.where(field, 0, _count(_STARTS[data], first, last))
    long = np.add.reduceat(constant, low) >= long_line if len(low) else np.zeros(0, bool)
    line = (line & ~np.uint64(1)) | long.astype(np.uint64)
    return data, offsets, doc, start, end, np.where(exact, line, leaf), line, low, count, placed, field


def _lines(long_line: int):
    """Each different line of each text once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            _, _, doc, _, _, leaf, line, *_ = _parse(batch, long_line)
            order = np.lexsort((line, doc))
            own = order[(np.diff(doc[order], prepend=-1) != 0) | (np.diff(line[order], prepend=0) != 0)]
            ids = batch.column("doc_id").to_numpy()[doc[own]]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(leaf[own].view(np.int64)), pa.array(line[own].view(np.int64))], ["doc_id", "leaf", "line"])

    return run


def _tokens(long_line: int):
    """The number of tokens of the wanted lines of each text, and those that are no fields, placed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            _, _, doc, _, _, _, line, low, count, placed, field = _parse(batch, long_line)
            wanted = [set(x) for x in batch.column("lines").to_pylist()]
            found = [k for k, (d, h) in enumerate(zip(doc.tolist(), line.view(np.int64).tolist())) if h in wanted[d]]
            own = [slice(low[k], low[k] + count[k]) for k in found]
            tokens = [placed[x][~field[x]].view(np.int64).tolist() for x in own]
            columns = [pa.array(line[found].view(np.int64)), pa.array(count[found], pa.int64()), pa.array(tokens, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["line", "length", "tokens"])

    return run


def recurring_lines(docs: DataFrame, lines: DataFrame, min_documents: int, min_constants: int, min_share: float, long_line: int) -> DataFrame:
    """(line, first_id): every line of a recurring template, and the first document that has one."""
    counted = lines.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    counted = materialize(counted)
    busy = counted.groupBy("leaf").agg(F.sum("n").alias("in_leaf")).where(F.col("in_leaf") >= min_documents)
    worded = materialize(counted.join(busy, "leaf", "left_semi"))

    wanted = worded.groupBy("first_id").agg(F.collect_set("line").alias("lines")).withColumnRenamed("first_id", "doc_id")
    tokens = docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(_tokens(long_line), "line long, length long, tokens array<long>").distinct()
    # so many constant tokens a template needs, as those with a digit may vary
    need = F.greatest(F.lit(min_constants), F.ceil(min_share * F.col("length")) - F.col("length") + F.size("tokens"))
    placed = materialize(worded.join(tokens, "line").withColumn("need", need.cast("int")).where("size(tokens) >= need"))
    each = placed.select("leaf", "line", "n", "first_id", "need", F.explode("tokens").alias("token"))
    shared = each.groupBy("leaf", "token").agg(F.count("*").alias("wordings"), F.sum("n").alias("seen"))
    shared = shared.where((F.col("wordings") > 1) & (F.col("seen") >= min_documents)).drop("seen")
    # the tokens of a template are in all its wordings, so they come before its fields in each
    generalised = (
        each.join(shared, ["leaf", "token"])
        .groupBy("leaf", "line", "n", "first_id", "need")
        .agg(F.sort_array(F.collect_list(F.struct("wordings", "token")), asc=False).alias("common"))
        .where("size(common) >= need")
        .withColumn("constant", F.expr("filter(common, x -> x.wordings >= common[need - 1].wordings)"))
        .withColumn("template", F.expr("aggregate(constant, 0L, (s, x) -> s ^ xxhash64(x.token))"))
    )
    generalised = materialize(generalised.select("leaf", "template", "line", "n", "first_id"))
    # a document can have several wordings, so their sum only bounds the number of documents
    templates = generalised.groupBy("leaf", "template").agg(F.min("first_id").alias("first"), F.sum("n").alias("most"), F.max("n").alias("least"))
    templates = templates.where(F.col("most") >= min_documents)
    open_ones = generalised.join(templates.where(F.col("least") < min_documents), ["leaf", "template"]).select("leaf", "template", "line")
    holders = lines.select("line", "doc_id").join(stored(open_ones, "wordings"), "line").select("leaf", "template", "doc_id").distinct()
    held = holders.groupBy("leaf", "template").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
    recurring = templates.where(F.col("least") >= min_documents).select("leaf", "template", "first").unionByName(
        templates.join(held, ["leaf", "template"]).select("leaf", "template", "first")
    )
    varied = generalised.join(recurring, ["leaf", "template"]).select("line", F.col("first").alias("first_id"))
    same = counted.where((F.col("n") >= min_documents) | ((F.col("n") > 1) & (F.col("line") % 2 != 0)))
    return same.select("line", "first_id").unionByName(varied).groupBy("line").agg(F.min("first_id").alias("first_id"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10, min_constants: int = 6, min_share: float = 0.7, long_line: int = 80) -> DataFrame:
    """Drop lines whose template occurs in ``min_documents`` documents or more, and
    long lines that are the same in two or more.

    ``docs`` has unique ``doc_id`` and ``text``.  Tokens with a digit are variable
    fields, but in lines that have more of them than words: those recur only if
    they are the same to the letter.  A line without further variable fields recurs if it is the same in so
    many documents, or in two if its constant tokens have ``long_line`` characters (80 are about 17 English words); other templates also need ``min_constants`` constant tokens
    and ``min_share`` of all tokens constant or with a digit, so that prose that begins alike
    stays.  The document with the smallest doc_id keeps its lines of a template.
    Blank lines are never dropped.

    Returns the columns of ``docs`` (text without the dropped lines) and n_lines
    and n_dropped, lines with a token before and dropped.  A null text stays null
    and has no lines; a document with a null doc_id stays as it is.
    """
    kept = [c for c in docs.columns if c.lower() not in {"n_lines", "n_dropped"}]
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = materialize(known.mapInArrow(_lines(long_line), "doc_id long, leaf long, line long"))
    recurring = recurring_lines(known, lines, min_documents, min_constants, min_share, long_line)
    drop = tx.unused(docs, "drop")
    drops = lines.join(recurring, "line").where("doc_id != first_id").groupBy("doc_id").agg(F.collect_set("line").alias(drop))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            data, offsets, doc, start, end, _, line, *_ = _parse(batch, long_line)
            total = np.bincount(doc, minlength=batch.num_rows)
            gone, texts = np.zeros(batch.num_rows, np.int64), batch.column("text")
            drops = batch.column(drop).to_pylist()
            if any(drops):
                texts, cuts = texts.to_pylist(), np.searchsorted(doc, np.arange(batch.num_rows + 1))
                for k in (k for k, x in enumerate(drops) if x):
                    own = slice(cuts[k], cuts[k + 1])
                    out = np.isin(line[own].view(np.int64), drops[k])
                    raw, at, parts = data[offsets[k] : offsets[k + 1]].tobytes(), 0, []
                    for a, b in zip(start[own][out] - offsets[k], end[own][out] - offsets[k]):
                        parts.append(raw[at:a])
                        at = b + 1  # with its line end
                    texts[k] = b"".join([*parts, raw[at:]]).decode()
                    gone[k] = out.sum()
                texts = pa.array(texts, pa.string())
            yield pa.record_batch([*[texts if c == "text" else batch.column(c) for c in kept], pa.array(total), pa.array(gone)], [*kept, "n_lines", "n_dropped"])

    return docs.select(*tx.quoted(kept)).join(drops, "doc_id", "left").mapInArrow(run, tx.result_schema(docs, kept, "n_lines long, n_dropped long"))


def documents_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
