"""Turns raw documents into tokenized training text, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written as Parquet in the shared work folder and read again as the next one's
input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.byte_bpe import tokenize
from tripwire.llm.decontamination import remove_benchmark
from tripwire.llm.language import UNDETERMINED, identify_languages, learn_samples
from tripwire.llm.line_dedup import drop_recurring_lines
from tripwire.llm.ngram_join import similar_groups
from tripwire.llm.text import quoted
from tripwire.session import new_work_dir


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text in one, so that no operator meets a name of its own."""
    return docs.select("doc_id", "text", F.struct(*quoted([c for c in docs.columns if c != "text"])).alias("row"))


def unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the text that an operator returned."""
    changed = {"text": F.col("text")} | changed
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no learned language: without a letter, or such that the best
    sample explains less than two letters at once.  A missing lang is filled in."""
    found = identify_languages(packed(docs), learn_samples(docs), keep_text=True)
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("phrase_length") >= F.least(F.lit(2), F.length("text"))))
    return unpacked(known, docs, lang=F.coalesce("row.lang", "lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that hold nothing else."""
    return unpacked(drop_recurring_lines(packed(docs)).where("n_dropped = 0 OR n_dropped < n_lines"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word sequences."""
    groups = similar_groups(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*quoted(docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    return unpacked(remove_benchmark(packed(docs), spark.read.parquet(f"{base_dir}/benchmark.parquet")), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents to token ids."""
    return tokenize(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("tokenization", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
