"""Text operators against brute-force versions and held-out labels, on small made-up texts."""

import base64
import hashlib
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripwire.llm import byte_bpe, decontamination, language, line_dedup, ngram_join, personal_data, quality, top_k, warc

WORDS = "river stone lamp apple green walk seven cloud table under north paper quiet round sugar train".split()
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(5, 80)) + "." if k % 2 else "&&& ".join(prose(rng, 30).upper().split()) for k in range(300)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(k, k % 2 if k % 7 else None) for k in range(200)], "doc_id long, quality int")
    model = quality.learn_quality(table, labels)
    got = {r.doc_id: (r.score, r.predicted) for r in quality.score_quality(table, model).collect()}
    assert all(got[k][1] == k % 2 == (got[k][0] >= 0.5) for k in range(200, 300))


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "en", "ber", "ung"]}
    rows = []
    for k in range(120):
        lang = ("aa", "bb")[k % 2]
        words = ["".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(60)]
        rows.append((k, " ".join(words), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.learn_samples(table.where("doc_id < 60"), sample_bytes=2000)
    assert set(samples) == {"aa", "bb"}
    found = language.identify_languages(table, samples)
    assert found.where("lang_pred != lang OR score <= 0.5 OR score > 1").count() == 0


def test_phrases_are_the_longest_that_occur():
    rng, sample = random.Random(3), b"abracadabra alakazam"
    parser = language.CrossParser({"x": sample})
    for _ in range(50):
        text = bytes(rng.choice(b"abrcdlkzm q") for _ in range(rng.randint(1, 60)))
        at = count = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample:
                size += 1
            at, count = at + size, count + 1
        unseen = text[:1] not in sample  # the first phrase is counted before its first symbol
        got = parser.phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0, 0]
        assert count <= got <= count + text.count(b"q") + unseen


def test_recurring_lines_go_but_for_the_first(spark):
    rng = random.Random(4)
    texts = [f"{prose(rng, 12)}\nShared banner line\nPage {k} of 30\n\n{prose(rng, 9)}" for k in range(12)]
    texts += [f"Hello dear reader {name} we hope you enjoy this issue" for name in WORDS]
    got = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs(spark, texts)).collect()}
    assert got[0].text == texts[0]
    for k in range(1, 12):
        lines = texts[k].split("\n")
        assert got[k].text.split("\n") == [lines[0], "", lines[4]]
        assert (got[k].n_lines, got[k].n_dropped) == (4, 2)
    assert [got[k].text for k in range(12, 28)] == [texts[12], *[""] * 15]  # the name is a variable field


def test_long_lines_recur_from_the_second_document_on(spark):
    rng = random.Random(14)
    passage, short = prose(rng, 55), prose(rng, 5)
    texts = [f"{prose(rng, 9)}\n{passage}\n{short}" for _ in range(3)]
    got = [r.text for r in line_dedup.drop_recurring_lines(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], *[x.replace(f"{passage}\n", "") for x in texts[1:]]]


def test_different_lines_of_numbers_or_without_spaces_stay(spark):
    rng = random.Random(15)
    places = "北京 上海 天津 重庆 广州 深圳 成都 武汉 西安 南京 杭州 苏州".split()
    numbers = [f"{k + 1900}\n| {rng.random()} | {rng.random()} |\n0 0 0 0 0 0 0 {k}" for k in range(12)]
    texts = [f"{x}\n{y}在2019年{y}\n第{k}页\n7 7" for k, (x, y) in enumerate(zip(numbers, places))]
    got = [r.text for r in line_dedup.drop_recurring_lines(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], *[x.rsplit("\n", 2)[0] + "\n" for x in texts[1:]]]  # only page and equal numbers recur


def test_frequent_and_rare_wordings_are_one_template(spark):
    banner = "Hello dear reader {} we hope you enjoy this {} issue"
    often = [banner.format(name, day) for name in WORDS[:2] for day in ("Monday", "Friday") for _ in range(12)]
    rare = [banner.format(name, "Sunday") for name in WORDS[2:7]]
    got = [r.text for r in line_dedup.drop_recurring_lines(docs(spark, often + rare)).orderBy("doc_id").collect()]
    assert got == [often[0], *[""] * 52]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_all_pairs(spark, size, percent):
    rng, texts = random.Random(size), []
    for _ in range(25):
        words = prose(rng, rng.choice([1, 2, 4, 12, 60, 200])).split()
        for _ in range(rng.randint(1, 8)):
            copy = words[:]
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS).upper()
            texts.append(" ".join(copy))
    sets = []
    for x in texts:
        w = x.translate(LOWER).split()
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))})
    root = list(range(len(texts)))

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {tuple(r) for r in ngram_join.similar_groups(docs(spark, texts), size, percent).collect()}
    assert got == {(k, len(s), find(k)) for k, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_keep_a_region_key_in_common(percent):
    def kept(grams):
        keys, needs = ngram_join._region_keys(np.sort(grams), percent)
        return {k for need in set(needs.tolist()) for k in sorted(keys[needs == need].tolist(), reverse=True)[need - 1 :]}

    rng = np.random.default_rng(3)
    for n in [*range(4, 60), *rng.integers(60, 4000, 150)]:
        union = rng.integers(0, 1 << 64, n, np.uint64)
        differ = (100 - percent) * n // 100
        only_a = rng.integers(0, differ + 1)
        a, b = union[: n - (differ - only_a)], np.concatenate([union[: n - differ], union[n - (differ - only_a) :]])
        assert differ == 0 or kept(a) & kept(b), n


def test_more_leaves_than_one(spark):
    base = prose(random.Random(5), 150, [f"w{k}" for k in range(400)]).split()
    texts = [" ".join([*base[:k % 150], f"x{k}", *base[k % 150 :]]) for k in range(700)]
    got = ngram_join.similar_groups(docs(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}


ODD_TEXTS = ["", "   a  b\n\n c\t\t", "x\x1cy \x1f z\x85  q", "日本語 123४५", "a" * 3000, " " * 500 + "x", "🙂 don't WE'LL", "\x00 é²½", "1" * 999]


def test_tokens_equal_the_reference_encoder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    tokens = byte_bpe.read_ranks(path)
    bpe = byte_bpe.ByteBpe(tokens, byte_bpe.serialise_model(tokens))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(6)
    texts = ODD_TEXTS + ["".join(rng.choice("abé ñ.'s\n12ß漢") for _ in range(80)) for _ in range(200)]
    ids = bpe.encode(texts)
    assert ids == [struct.pack(f"<{len(x)}I", *x) for x in map(other.encode_ordinary, texts)]
    assert [bpe.decode(x).decode() for x in ids] == texts


@pytest.mark.parametrize("block", [8_000_000, 200])
def test_benchmark_passages_are_found_and_cut(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(7)
    items = [prose(rng, n) for n in (30, 14, 10, 4, 1)] + [None, "...", ""]
    items[4] = "unique"
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(40)]
    for k in range(0, 40, 3):
        words = items[k % 5].split()
        texts[k] += ", " + " ".join(words[: rng.randint(1, len(words))]).title() + "! " + prose(rng, 5)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.remove_benchmark(docs(spark, texts), benchmark).collect()}
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").translate(LOWER))
    for k, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for item, own in enumerate(map(split, items)):
            size = min(10, len(own))
            for a in range(len(words) - size + 1 if size else 0):
                if any(words[a : a + size] == own[b : b + size] for b in range(len(own) - size + 1)):
                    hit |= set(range(a, a + size))
                    ids.add(str(item))
        r = found[k]
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == (len(words), len(hit), sorted(ids), bool(hit))
        assert split(r.text) == [w for at, w in enumerate(words) if at not in hit]


def test_strict_personal_data_equals_plain_patterns(spark):
    # made-up addresses and numbers
    texts = [
        "mail a.b+c@mail.example.com, d@e or x@y.zz._q@w.example.org!", "é 10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 41111111111111111111", "call +1 (415) 555-0199 or +12 34 or +44 20 7946 0958.",
        "1 " * 3000 + "@" * 50, "a" * 20_000 + "@example.com", "",
    ]
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    for r in personal_data.find_personal_data(docs(spark, texts), None).collect():
        expected = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, texts[r.doc_id]) if ok(m[0]))
        assert [(s.start, s.kind, s.end) for s in r.spans] == expected


def test_labelers_teach_the_classifier(spark):
    # made-up keys
    keys = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(40)]
    texts = [f"the token = {k} was left here" for k in keys] + [f"see version 2.{k}.1-beta{k} for more" for k in range(40)]
    table = docs(spark, texts)
    found = personal_data.find_personal_data(table, personal_data.learn_spans(table)).collect()
    assert [[s.match for s in r.spans] for r in sorted(found)] == [[k] for k in keys] + [[]] * 40


def test_agreement_shows_who_is_right():
    chance = personal_data.label_probabilities([((1, 1, 1), 50), ((1, 1, -1), 10), ((-1, -1, -1), 50), ((-1, -1, 1), 10), ((0, 0, 0), 5)])
    assert chance[1, 1, -1] > 0.9 > 0.1 > chance[-1, -1, 1] and chance[0, 0, 0] == 0.5


def test_top_k_equals_a_full_sort(spark):
    rng = np.random.default_rng(8)
    rows = rng.integers(-50, 50, (300, 6))
    rows[40:140] = rows[40]  # a hundred equal vectors tie
    table = [(k, v.tolist()) for k, v in enumerate(rows)] + [(300, None), (301, [])]
    vectors = spark.createDataFrame(table, "vec_id long, vector array<long>").repartition(5)
    got = sorted(map(tuple, top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()))
    expected = []
    rows = np.vstack([rows, np.zeros((1, 6), int)])
    ids = [*range(300), 301]
    for q in range(0, 301, 20):
        if q < 300:
            order = sorted((k for k in range(301) if k != q), key=lambda k: (-int(rows[q] @ rows[k]), ids[k]))[:7]
            expected += [(q, n + 1, ids[k], int(rows[q] @ rows[k])) for n, k in enumerate(order)]
    assert got == expected
    few = vectors.where("vec_id < 4")
    assert Counter(r.query_id for r in top_k.top_k(few, few, 7).collect()) == dict.fromkeys(range(4), 3)


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://a.example/ü\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 300_000), (6, "v", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    warc.write_archives(table, str(tmp_path / "a"))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert got == {
        1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
        5: (300_000, "response", None), 6: (12, "response", None),
    }


def test_digests_are_those_of_the_payloads(spark, tmp_path):
    rng = random.Random(11)
    texts = [None, "", *["".join(rng.choice("aé漢\r\n ") for _ in range(rng.randint(0, 400))) for _ in range(60)]] * 2
    write = spark.createDataFrame([(k, None, x) for k, x in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(write, str(tmp_path / "a"))
    payloads = [(x or "").encode() for x in texts]
    last = {x: k for k, x in enumerate(payloads)}
    expected = [
        (k, len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), "response" if last[x] == k else "revisit", None if last[x] == k else last[x])
        for k, x in enumerate(payloads)
    ]
    assert sorted(map(tuple, warc.read_archives(spark, str(tmp_path / "a")).collect())) == expected
    warc.write_archives(write.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_one_record_is_read_without_the_package():
    records = [(k, warc.warc_record(k, None, os.urandom(20_000), None)) for k in range(200)]
    package, got = warc._package(records) + b"\n", []

    def read(at, n):
        got.append(n)
        return package[at : at + n]

    found = warc.read_records(read, len(package))
    assert next(found) == records[0][1]
    assert max(got) < 70_000 and sum(got) < len(package) / 20
    assert [next(found) for _ in range(199)] == [x for _, x in records[1:]]


def test_zip64_directory():
    name, data = b"a.txt", b"hello"
    local = struct.pack("<4s5H3I2H", b"PK\3\4", 45, 0, 0, 0, 0, 0, 5, 5, 5, 0) + name + data
    extra = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    full = 0xFFFFFFFF
    entry = struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 0, 0, 0, 0, 0, full, full, 5, 28, 0, 0, 0, 0, full) + name + extra
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = struct.pack("<4sIQI", b"PK\6\7", 0, len(local) + len(entry), 1)
    file = local + entry + end64 + locator + struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    member = warc.zip_members(lambda at, n: file[at : at + n], len(file))["a.txt"]
    assert file[member.start : member.start + member.size] == data
