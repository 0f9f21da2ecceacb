"""Corpus operators on random made-up rows, compared with their rules written out in plain Python."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from plantflow.llm import classifier, contamination, licenses, lines, personal, warc

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_patterns():
    draw = random.Random(5)
    pieces = ["@", ".", "-", " ", "+", "(", "%", "a", "Zq", "é", "\n", "0", "1", "255", "256", "12.7", "10.0.0.1", "4111 1111 1111 1111", "x@y.z", "٣"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        want = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if passes(kind, m[0])]
        assert personal.pattern_spans(text) == want, text


def test_contamination(spark):
    draw = random.Random(6)

    def text(most):
        return draw.choice([" ", ", ", "\n"]).join(draw.choice(["a", "B", "b", "É", "é", "7", "İ"]) for _ in range(draw.randint(0, most)))

    items = [(f"i{n}", text(16)) for n in range(12)] + [("none", None), ("i0", "B a")]
    documents = [(n, text(60)) for n in range(60)] + [(60 + n, f"{text(30)} {items[n][1]} {text(30)}") for n in range(12)] + [(99, None)]
    want = set()
    for doc_id, body in documents:
        words, hit, found = WORD.findall(lowered(body)), set(), set()
        for item_id, passage in items:
            item = WORD.findall(lowered(passage))
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        want.add((doc_id, len(words), len(hit), len(found), ",".join(sorted(found)), len(hit) > 0 and 20 * len(hit) >= len(words)))
    got = contamination.contamination(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert {(r.doc_id, r.n_words, r.n_hit, r.n_items, ",".join(r["items"]), r.contaminated) for r in got.collect()} == want


def test_license_names(spark):
    draw = random.Random(7)
    pieces = "MIT mit License license, general public GENERAL apache-license x LİCENSE CC BY-NC 4.0 4 creative commons attribution".split()
    documents = [(n, " ".join(draw.choices(pieces, k=draw.randint(0, 40)))) for n in range(300)] + [(999, None)]
    references = {tuple(WORD.findall(lowered(x))): label for x, label in licenses.REFERENCES.items()}
    want = {}
    for doc_id, text in documents:
        words = WORD.findall(lowered(text))
        named = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in named}
        for i in range(len(words)):
            whole = [x for x in references if tuple(words[i : i + len(x)]) == x]
            labels |= {references[max(whole, key=len)]} if whole else set()
        places = [i for i, _ in named]
        want[doc_id] = len(words), len(places), min(places, default=None), max(places, default=None), sorted({x for _, x in named}), sorted(labels)
    got = licenses.license_scan(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r["labels"]) for r in got} == want


def test_archived_payloads(spark):
    draw = random.Random(8)
    bodies = [None, "", "x" * 999, "x" * 1000, "é" * 499, "é" * 500, "<p>" * 5000]
    pages = [(n, draw.choice(["http://a/", None]), draw.choice(bodies)) for n in draw.sample(range(10_000), 200)]
    want = set()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        last = max(i for i, _, other in pages if (other or "") == (html or ""))
        revisit = len(payload) >= 1000 and last != page_id
        want.add((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    got = warc.read_records(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got.collect()} == want


def test_samples_stay_bounded_with_many_copies(spark):
    copies = spark.range(40_000).select(F.lit("one text").alias("text"), F.lit("en").alias("lang"))
    others = spark.range(5_000).select(F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    sample, standing = classifier.sampled(copies.union(others), "lang", 1_000)
    assert 850 < sample.count() < 1_150 and 4.5 < standing["en"] < 5.5


def test_removal_of_lines_keeps_columns_of_its_own_names(spark):
    rows = spark.createDataFrame([(1, "some line here", "mine"), (2, "some line here\nand more words", "yours")], "doc_id long, text string, removed string")
    assert {tuple(r) for r in lines.without_repeats(rows).collect()} == {(1, "some line here", "mine"), (2, "and more words", "yours")}
