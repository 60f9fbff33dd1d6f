"""The manifest against one built node by node, on trees of one to many strides."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tripwire.llm import merkle

SCHEMA = "doc_id long, lang string, path string, place long, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        other = place ^ 1
        found.append(("<" if other < place else ">") + level[other] if other < len(level) else "")
        place >>= 1
    return found


def brute_force(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(r[1], []).append(leaf_of(r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of(groups[g]) for g in order}
    top = levels_of([trees[g][-1][0] for g in order])
    return sorted(
        (leaf, trees[g][-1][0], top[-1][0], siblings(trees[g], k) + siblings(top, n))
        for n, g in enumerate(order)
        for k, leaf in enumerate(groups[g])
    )


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]])


@pytest.mark.parametrize("stride", [2, 10])
def test_manifest_equals_brute_force(spark, monkeypatch, stride):
    monkeypatch.setattr(merkle, "STRIDE", stride)
    monkeypatch.setattr(merkle, "RANKED_ROWS", 20)
    counts = {None: 1, "": 2, "de": 37, "en": 64, "zz": 5, "é": 3}
    rows = [(n * 100 + k, lang, "x", 7, None) for n, (lang, count) in enumerate(counts.items()) for k in range(count)]
    rows += [rows[5], rows[5], (None, "en", None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = merkle.build_manifest(table, "doc_id", "lang", merkle.row_digest([F.col("doc_id"), F.col("lang")]))
    found = got.select("leaf", "subroot", "root", "path", merkle.fold(F.col("leaf"), F.col("path")), merkle.siblings_digest(F.col("path")), "row.path").collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in found) == brute_force(rows)
    assert all(r[4] == r[2] for r in found)
    assert all(r[5] == digest(*[x[1:] for x in r[3]]) for r in found)
    assert {r[6] for r in found} == {"x", None}


def test_single_row_is_its_own_root(spark):
    table = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    row = merkle.build_manifest(table, "doc_id", "lang", merkle.row_digest([F.col("doc_id")])).first()
    assert row.leaf == row.subroot == row.root == digest("1:1") and row.path == []


def test_empty_table_has_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert merkle.build_manifest(table, "doc_id", "lang", merkle.row_digest([F.col("doc_id")])).count() == 0


def test_changed_document_is_found(spark, tmp_path):
    docs = [(k, None if k == 7 else f"text {k}", "en", "web", None if k % 5 == 0 else k) for k in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in merkle.verified_documents(spark, str(tmp_path)).collect()}
    import zlib

    for k, *_, n_chars in docs:
        tampered = zlib.crc32(str(k).encode()) % 7 == 0 and n_chars is not None
        assert got[k].verified != tampered and (got[k].folded_root == got[k].root) != tampered
