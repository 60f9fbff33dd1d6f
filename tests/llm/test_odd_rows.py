"""Every operator and pipeline stage on empty tables, and on rows with nulls,
repeated texts, very long texts and extra columns whose names the operators use."""

import pytest

import corpus_pipeline
from tripwire.llm import byte_bpe, decontamination, language, line_dedup, ngram_join, personal_data, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, items long, spans int, shard int, line int, region int"
TEXTS = [None, "", " \n\t ", "12 34", "One short line.", "One short line.", "word " * 40_000, "x" * 150_000, "Ünï ©ode 漢字\n" * 20]


def rows():
    return [(k, x, None if k % 2 else "en", None, None, "s", None, 1, 2, 3, 4) for k, x in enumerate(TEXTS)]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame(rows() if request.param == "odd" else [], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, "One short line."), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def same_rows(docs, result):
    got = sorted(r.doc_id for r in result.collect())
    assert got == sorted(r.doc_id for r in docs.collect())


def test_operators_keep_every_row(spark, docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality")
    same_rows(docs, quality.score_quality(docs, quality.learn_quality(docs, labels)))
    same_rows(docs, language.identify_languages(docs, language.learn_samples(docs)))
    same_rows(docs, language.identify_languages(docs, {}))
    same_rows(docs, line_dedup.drop_recurring_lines(docs, min_documents=2))
    same_rows(docs, ngram_join.similar_groups(docs))
    same_rows(docs, byte_bpe.tokenize(docs))
    same_rows(docs, decontamination.remove_benchmark(docs, benchmark))
    same_rows(docs, personal_data.find_personal_data(docs, personal_data.learn_spans(docs)))


def test_stages_take_each_others_rows(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "tokenization":
            assert docs.dtypes == before.dtypes
    got = {r.doc_id: r for r in docs.collect()}
    if got:
        assert set(got) == {4, 6, 8}  # texts without a word of a language and the second copy are gone
        assert got[4].text == "." and got[8].text == TEXTS[8] and got[6].n_tokens > 0
        assert {(r.score, r["items"], r.spans, r.shard) for r in got.values()} == {("s", None, 1, 2)}
