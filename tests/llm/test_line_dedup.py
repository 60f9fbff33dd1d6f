"""Recurring lines on made-up texts whose templates are known."""

import random

from tripwire.llm import line_dedup

# the first three words lead to a leaf of the tree, so fields come after them
TEMPLATES = [
    "Welcome back dear {} to our small shop of fine old things",
    "Posted this morning by {} in the news of our small town",
    "You are reading the weekly letter of {} and all her good friends",
    "Please write to {} if you find a mistake on this page here",
]


def test_documents_are_counted_not_wordings(spark):
    name = lambda k: f"{chr(97 + k // 26)}{chr(97 + k % 26)}x"
    greeting = "Hello and welcome {} to our little shop on the corner"
    texts = ["\n".join(greeting.format(name(k)) for k in range(12)), "A line of its own.\n" + greeting.format(name(50)), "Nothing here."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_recurring_lines(table).orderBy("doc_id").collect()] == texts
    dropped = line_dedup.drop_recurring_lines(table, min_documents=2).orderBy("doc_id").collect()
    assert [r.n_dropped for r in dropped] == [0, 1, 0] and dropped[1].text == "A line of its own.\n"


def test_equals_brute_force_on_known_templates(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    documents, holders = [], [set() for _ in TEMPLATES]
    for doc in range(120):
        lines = []
        for kind, chance in enumerate([0.5, 0.12, 0.06, 0.03]):
            for _ in range(rng.choice([1, 1, 6]) if rng.random() < chance else 0):
                lines.append((kind, TEMPLATES[kind].format(word())))
                holders[kind].add(doc)
        lines += [(None, " ".join(word() for _ in range(8))) for _ in range(3)]
        rng.shuffle(lines)
        documents.append(lines)
    assert {len(h) >= 10 for h in holders} == {True, False}
    recurring = {k: min(h) for k, h in enumerate(holders) if len(h) >= 10}
    expected = ["".join(text + "\n" for kind, text in lines if recurring.get(kind, doc) == doc) for doc, lines in enumerate(documents)]
    rows = [(k, "".join(text + "\n" for _, text in lines), 1, 2) for k, lines in enumerate(documents)]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, drop int, _drop int")).orderBy("doc_id").collect()
    assert [r.text for r in got] == expected
    assert {(r["drop"], r["_drop"]) for r in got} == {(1, 2)}


def test_long_lines_recur_from_the_second_document_on(spark):
    line = "This is a line with a good number of common words"
    table = spark.createDataFrame([(k, f"{line}\nown {'abc'[k]}") for k in range(3)], "doc_id long, text string")
    assert line_dedup.drop_recurring_lines(table).where("n_dropped > 0").count() == 0
    assert line_dedup.drop_recurring_lines(table, long_line=30).where("n_dropped > 0").count() == 2
