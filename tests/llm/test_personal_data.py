"""Added spans of personal data against a plain Python version, and the lists of known identifiers."""

import re

import pytest
from pyspark.sql import functions as F

from tripwire.llm import personal_data as pd


def test_added_spans_never_touch_strict_ones(spark):
    # made-up addresses and keys
    parts = ["ann@mail.example.com", "10.1.2.3", "deadbeef00", "+1 (415) 555-0199", "v2.0.1", "x9-10.0.0.1-y", "4111 1111 1111 1111", "é", "a1b2c3d4@", "plain words"]
    texts = [" ".join(parts[(k * step) % len(parts)] for k in range(40)) for step in (1, 3, 7, 9)]
    docs = spark.createDataFrame([(k, x, "kept", 5, 6) for k, x in enumerate(texts)], "doc_id long, text string, strict string, more int, _digits int")
    everything = pd.SpanClassifier({"at": 0.0}, 9.0)
    found = pd.find_personal_data(docs, everything)
    assert found.columns == ["doc_id", "strict", "more", "_digits", "spans"]
    strict = {r.doc_id: r.spans for r in pd.find_personal_data(docs, None).collect()}
    for r in found.collect():
        own = strict[r.doc_id]
        candidates = [(m.start(), m.end(), 4, m[0]) for m in re.finditer(r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z._+-]*[0-9@])[A-Za-z0-9@._+-]{6,}", texts[r.doc_id])]
        apart = [x for x in candidates if not any(s.start < x[1] and x[0] < s.end for s in own)]
        assert apart and len(apart) < len(candidates)
        assert [tuple(s) for s in r.spans] == sorted([*map(tuple, own), *apart], key=lambda s: (s[0], s[2]))
        assert (r.strict, r.more, r["_digits"]) == ("kept", 5, 6)


@pytest.mark.parametrize("match, vote", [
    ("GB82WEST12345698765432", 1), ("DE89370400440532013000", 1), ("DE8937040044053201300", 0), ("ghp_abcdefghijklmnop1234", 1),
    ("someone1@gmail.com", 1), ("someone1@gmailxcom", 0), ("2024-01-31", -1), ("release-2024", 0),
])
def test_list_votes(spark, match, vote):
    x = spark.range(1).select(F.struct(F.lit(match).alias("match"), F.lit("").alias("before")).alias("x"))
    assert x.select(F.expr(pd.LABELERS["lists"])).first()[0] == vote
