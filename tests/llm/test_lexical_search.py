"""Ranked search against scores of every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripwire.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    docs = [(d, Counter(terms(text))) for d, text in docs if d is not None]
    docs = [(d, c) for d, c in docs if c]
    length = sum(sum(c.values()) for _, c in docs)
    found = []
    for item, text in items:
        if item is None:
            continue
        scores = []
        for d, c in docs:
            norm, total = 25 + 75 * sum(c.values()) * len(docs) // length, 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * sum(t in x for _, x in docs) + 1)))
                total += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm))
            scores.append((-total, d))
        found += [(item, n + 1, d, -s) for n, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(found)


def rows():
    rng = random.Random(4)
    words = "river Stone lamp apple green ünï walk 7 cloud table".split() + [f"w{k}" for k in range(80)]
    texts = [" ".join(rng.choices(words, [3 if k < 10 else 1 for k in range(90)], k=rng.choice([1, 5, 40, 300]))) for _ in range(150)]
    texts += ["", None, "?! --", "river " * 5000, texts[3], texts[3], "Ünï\x00ünï"]
    docs = [*enumerate(texts), (None, "river"), (3, texts[3])]
    items = [(f"i{k}", " ".join(rng.choices(words, k=n))) for k, n in enumerate([1, 2, 8, 30, 30])]
    return docs, [*items, ("none", None), ("blank", " . "), ("unknown", "zzz"), ("twice", "river river lamp"), (None, "river")]


@pytest.mark.parametrize("query_rows", [1000, 3])
def test_search_equals_scores_of_all(spark, monkeypatch, query_rows):
    monkeypatch.setattr(lexical_search, "QUERY_ROWS", query_rows)
    docs, items = rows()
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, query int")
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = sorted(tuple(r) for r in lexical_search.search(table, asked, k=7).collect())
    assert got == brute_force(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_bounds_are_never_below_the_score():
    docs, items = rows()
    docs = [(d, t or "") for d, t in docs if d is not None]
    batch = pa.record_batch([pa.array([d for d, _ in docs]), pa.array([t for _, t in docs])], ["doc_id", "text"])
    blocks = [b.to_pylist()[0] for b in lexical_search._index(iter([batch]))]
    assert sum(len(b["ids"]) for b in blocks) == len(docs) and len(blocks) > 2
    queries = lexical_search.Queries.of([i for i, _ in items], [t or "" for _, t in items])
    queries.documents, queries.length, queries.weights = len(docs), sum(len(terms(t)) for _, t in docs), np.full(len(queries.terms), 1000)
    for block in blocks:
        bounds = queries.bounds(block)
        for column, doc in enumerate(block["ids"]):
            count = Counter(terms(dict(docs)[doc]))
            norm = queries.norms([sum(count.values())])[0]
            for row, (_, text) in enumerate(items):
                assert bounds[row, column] >= sum(1000 * int(lexical_search.saturated(count[t], norm)) for t in terms(text))
