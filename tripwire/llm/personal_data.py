"""Finds personal data in text by weak supervision, in Spark SQL only.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  For everything else that looks like an identifier nobody has labels,
so three labelers vote: one on its shape, one by lists of known prefixes and
endings, one on the words before it.  Expectation-maximisation estimates from
their agreement alone how far each can be trusted.  The resulting probabilities
train a classifier on features of the span, which adds spans to the strict ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import text as tx
from tripwire.session import materialize

KINDS = ("email", "ip", "card", "phone", "other")

# An address can only begin where a run of its characters does, or where the last match ended.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "other": r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z._+-]*+[0-9@])[A-Za-z0-9@._+-]{6,}+",
}
_DIGITS = "regexp_replace({x}, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s + CASE
    WHEN i % 2 = 1 THEN cast(substr({_DIGITS}, -i, 1) AS int)
    ELSE cast(substr({_DIGITS}, -i, 1) AS int) * 2 - if(substr({_DIGITS}, -i, 1) >= '5', 9, 0) END) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": "{x} RLIKE '^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]|$)){{4}}$'",
    "card": f"if(length({_DIGITS}) BETWEEN 14 AND 19, {_LUHN}, false)",
    "phone": f"length({_DIGITS}) BETWEEN 10 AND 15",
    "other": "true",
}
_DIGIT = "text RLIKE '[0-9]'"
_GATE = {"email": "contains(text, '@')", "ip": _DIGIT, "card": _DIGIT, "phone": f"contains(text, '+') AND {_DIGIT}", "other": f"(contains(text, '@') OR {_DIGIT})"}
_SPAN = "struct<start:int,kind:int,end:int,match:string,before:string>"

#: How published access keys begin: cloud, code hosting, chat, payment, mail and package services, and web tokens.
KEY_PREFIXES = (
    "AKIA", "ASIA", "AIza", "ya29.", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "xoxa-", "xoxr-", "xapp-",
    "sk_live_", "sk_test_", "pk_live_", "pk_test_", "rk_live_", "whsec_", "sk-", "hf_", "npm_", "pypi-", "dop_v1_", "shpat_", "key-", "SG.", "eyJ",
)
#: Length of the bank account numbers (IBAN) of each country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21, "CR": 22, "CY": 28, "CZ": 24,
    "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27,
    "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "XK": 20,
}
#: Mail services that give addresses to private persons.
MAIL_SERVICES = (
    "gmail.com", "googlemail.com", "outlook.com", "hotmail.com", "live.com", "msn.com", "yahoo.com", "ymail.com", "aol.com", "icloud.com", "me.com",
    "proton.me", "protonmail.com", "gmx.de", "gmx.net", "web.de", "t-online.de", "orange.fr", "free.fr", "laposte.net", "wanadoo.fr", "libero.it",
    "mail.ru", "yandex.ru", "qq.com", "163.com", "126.com", "btinternet.com", "comcast.net", "verizon.net", "zoho.com", "fastmail.com",
)
_KEY = "^(" + "|".join(x.replace(".", "[.]") for x in KEY_PREFIXES) + ")[-_.A-Za-z0-9]{12,}$"
_IBAN = "^(" + "|".join(f"{land}[0-9]{{2}}[0-9A-Z]{{{n - 4}}}" for land, n in IBAN_LENGTHS.items()) + ")[.]?$"
_MAIL = "@(" + "|".join(x.replace(".", "[.]") for x in MAIL_SERVICES) + ")[.]?$"

_CUES = "(mail|phone|tel|call|fax|card|visa|account|iban|token|key|secret|password|passwd|ssn|passport|address|contact|login|user)"
_HARMLESS = "(version|licen[cs]e|page|chapter|section|figure|table|release|copyright|year|isbn|volume|by-nc|by-sa)"
#: Votes of the labelers on a candidate ``x``: 1 personal, -1 not, 0 no opinion.
LABELERS = {
    "shape": "CASE WHEN x.match RLIKE '@[A-Za-z0-9-]+[.]' OR x.match RLIKE '^[0-9a-f]{32,}$' THEN 1 WHEN x.match RLIKE '^[0-9.-]+$' "
    "OR x.match RLIKE '^[A-Za-z.-]+[0-9]{1,3}[.]?$' THEN -1 ELSE 0 END",
    "lists": f"CASE WHEN x.match RLIKE '{_KEY}' OR x.match RLIKE '{_IBAN}' OR lower(x.match) RLIKE '{_MAIL}' THEN 1 "
    "WHEN x.match RLIKE '^(19|20)[0-9]{2}([-.][0-9]{1,2}){0,2}[.]?$' THEN -1 ELSE 0 END",
    "context": f"CASE WHEN lower(x.before) RLIKE '{_CUES}[^a-z]*$' THEN 1 WHEN lower(x.before) RLIKE '{_HARMLESS}[^a-z]*$' THEN -1 ELSE 0 END",
}
#: Features of a candidate, all in a few steps, so that equal ones can be counted together.
FEATURES = {
    "digits": f"least(length({_DIGITS.format(x='x.match')}) div 4, 5)",
    "length": "least(length(x.match) div 8, 5)",
    "at": "if(contains(x.match, '@'), 1, 0)",
    "hex": "if(x.match RLIKE '^[0-9a-f]{24,}$', 1, 0)",
    "cue": f"if(lower(x.before) RLIKE '{_CUES}[^a-z]*$', 1, 0)",
}


def _scan(array: str, step: str) -> str:
    """Running totals of ``array``: in pass k, ``step`` joins ``x`` with ``y``, the total 2**k
    places before it.  Takes n log n steps, where appending one total after another copies n * n."""
    passes = f"sequence(0, cast(floor(log2(greatest(size({array}), 1))) AS int))"
    return f"aggregate({passes}, {array}, (a, k) -> transform(a, (x, i) -> if(i < shiftleft(1, k), x, transform(array(a[i - shiftleft(1, k)]), y -> {step})[0])))"


def _found(kind: str) -> Column:
    """Spans of ``kind`` in the column text, leftmost first, without overlap.

    The text is cut at the matches; running totals of the lengths of the pieces are
    the positions, in characters.  A match that isn't valid is passed over whole."""
    pattern = "'" + _PATTERNS[kind].replace("\\", "\\\\") + "'"
    before = "right(p.gap[i], 24)" if kind == "other" else "''"
    # a one-element array holds what the steps share, so that it is computed once
    ends = _scan("transform(p.match, (m, i) -> length(p.gap[i]) + length(m))", "x + y")
    return F.expr(
        f"""if({_GATE[kind]}, transform(
            transform(array(struct(split(text, {pattern}, -1) AS gap, regexp_extract_all(text, {pattern}, 0) AS match)), p -> struct(p.gap, p.match, {ends} AS ends)),
            p -> filter(transform(p.match, (m, i) -> named_struct('start', p.ends[i] - length(m), 'kind', {KINDS.index(kind)}, 'end', p.ends[i], 'match', m, 'before', {before})),
                x -> {_VALID[kind].format(x="x.match")}))[0], cast(array() AS array<{_SPAN}>))"""
    )


def _apart(more: str, strict: str) -> str:
    """The spans ``more`` that overlap none of ``strict``.

    In one line by position, a span of ``more`` stands at its end and so after all strict
    ones that begin before that; it is apart if none of them reaches beyond its start."""
    line = f"""array_sort(concat(
        transform({strict}, x -> struct(x.start AS at, 1 AS strict, x.end AS reach, x AS span)),
        transform({more}, x -> struct(x.end AS at, 0 AS strict, 0 AS reach, x AS span))))"""
    reach = _scan("transform(p, x -> x.reach)", "greatest(x, y)")
    return f"""transform(transform(array({line}), p -> struct(p AS line, {reach} AS reach)),
        p -> transform(filter(transform(p.line, (x, i) -> struct(x.span, x.strict = 0 AND p.reach[i] <= x.span.start AS apart)), x -> x.apart), x -> x.span))[0]"""


def _prepared(docs: DataFrame, others: list[str]) -> DataFrame:
    return docs.select(*others, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _exploded(docs: DataFrame) -> DataFrame:
    return _prepared(docs, []).where(_GATE["other"]).select(F.explode(_found("other")).alias("x"))


def label_probabilities(patterns: list[tuple[tuple[int, ...], int]], prior: float = 0.5, rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal data for each combination of votes.

    ``patterns`` counts the combinations; there are 3 to the power of the
    labelers at most.  Each labeler is right in some share of its votes, taken as
    independent of the others; it is estimated from the votes alone, and held
    between 0.55 and 0.99.  ``prior`` is the chance before any vote."""
    labelers = range(len(patterns[0][0]) if patterns else 0)
    right, chance = [0.8] * len(labelers), {}
    for _ in range(rounds):
        for votes, _ in patterns:
            yes, no = prior, 1 - prior
            for share, vote in zip(right, votes):
                yes *= share if vote > 0 else 1 - share if vote else 1
                no *= share if vote < 0 else 1 - share if vote else 1
            chance[votes] = yes / (yes + no)
        for k in labelers:
            cast = sum(n for v, n in patterns if v[k])
            agreed = sum(n * (chance[v] if v[k] > 0 else 1 - chance[v]) for v, n in patterns if v[k])
            right[k] = min(max((agreed + 4) / (cast + 5), 0.55), 0.99)
    return chance


@dataclass
class SpanClassifier:
    """Logistic regression on the features of a candidate span."""

    weights: dict[str, float]
    base: float

    def condition(self, threshold: float) -> str:
        """SQL condition on a candidate ``x``."""
        score = " + ".join(f"{w!r}D * ({FEATURES[name]})" for name, w in self.weights.items())
        return f"1 / (1 + exp(-({self.base!r}D + {score}))) >= {threshold}D"


def learn_spans(docs: DataFrame) -> SpanClassifier | None:
    """Fit the span classifier on the candidates of all ``docs``; None if they hold nothing to tell apart.

    Candidates are counted by votes and features, so the fit sees a table whose
    size is bounded by the steps of the features, not by the documents."""
    names = [*LABELERS, *FEATURES]
    votes = _exploded(docs).select(*[F.expr(f"cast({q} AS int)").alias(n) for n, q in (LABELERS | FEATURES).items()])
    counted = materialize(votes.groupBy(*names).count().coalesce(1))
    patterns = [(tuple(r[n] for n in LABELERS), r["sum(count)"]) for r in counted.groupBy(*LABELERS).sum("count").collect()]
    chance = label_probabilities(patterns)
    if not chance or min(chance.values()) > 0.5 or max(chance.values()) < 0.5:
        return None
    known = F.lit(0.5)
    for combination, p in chance.items():
        known = F.when(F.expr(" AND ".join(f"{n} = {v}" for n, v in zip(LABELERS, combination))), F.lit(p)).otherwise(known)
    rows = counted.withColumn("p", known)
    rows = rows.select(*FEATURES, F.lit(1.0).alias("label"), (F.col("p") * F.col("count")).alias("n")).unionByName(
        rows.select(*FEATURES, F.lit(0.0).alias("label"), ((1 - F.col("p")) * F.col("count")).alias("n"))
    )
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.coalesce(1))
    model = LogisticRegression(weightCol="n", regParam=0.001, maxIter=25).fit(table)
    return SpanClassifier(dict(zip(FEATURES, map(float, model.coefficients))), float(model.intercept))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier | None, threshold: float = 0.9) -> DataFrame:
    """Spans of personal data in every whole text of ``docs``.

    Returns the columns of ``docs`` other than text and ``spans``, then spans: an
    array of (start, end, kind, match) by start and kind; positions count
    characters, the end is exclusive, and kind is a position in ``KINDS``.  The
    strict kinds are always complete; the classifier adds spans of the kind
    ``other`` where none of them lies.  A null text counts as empty."""
    others = tx.quoted([c for c in docs.columns if c.lower() not in {"text", "spans"}])
    strict, more = tx.unused(docs, "strict"), tx.unused(docs, "more")
    found = _prepared(docs, others).withColumn(strict, F.concat(*[_found(k) for k in KINDS[:4]]))
    spans = F.col(strict)
    if classifier:
        found = found.withColumn(more, _found("other")).withColumn(more, F.expr(f"filter({more}, x -> {classifier.condition(threshold)})"))
        spans = F.concat(strict, F.expr(f"if(size({more}) = 0, {more}, {_apart(more, strict)})"))
    return found.select(*others, F.transform(F.array_sort(spans), lambda x: F.struct(x.start, x.end, x.kind, x.match)).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, learn_spans(docs))
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    listed = f"array_join(transform({{}}, x -> concat({names}[x.kind], ':', x.start, ':', x.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, x -> x.kind = {k})) AS long)").alias(f"n_{kind}") for k, kind in enumerate(KINDS[:4])],
        F.sha2(F.expr(listed.format("filter(spans, x -> x.kind < 4)")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
        F.expr("cast(size(filter(spans, x -> x.kind = 4)) AS long)").alias("n_added"),
    )
