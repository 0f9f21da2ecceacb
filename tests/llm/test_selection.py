"""Resampling, ranked search and passage removal on small made-up rows, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from plantflow.llm import mixing, repeated_passages
from plantflow.llm.ranked_search import ranked_search
from plantflow.llm.repeated_passages import without_repeated_passages
from plantflow.llm.resampling import resampled

from .test_operators import ODD, documents, sentences

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


LONG = "Ünder-score_and " + "x" * 300 + " Über 9lives " * 12


@pytest.mark.parametrize("seed", [42, 7])
def test_resampling_matches_plain_python(spark, seed):
    rows = [*enumerate([*sentences(1, 60, 30), LONG]), *[(i, x) for i, x in ODD if i is not None]]
    target = [(0, x) for x in [*sentences(1, 3, 30), LONG, None]]
    features = {i: [zlib.crc32(" ".join(w[k : k + n]).encode()) % 97 for n in (1, 2, 3) for k in range(len(w) - n + 1)]
                for i, w in ((i, terms(x)) for i, x in rows)}
    have = Counter(b for x in features.values() for b in x)
    want = Counter(zlib.crc32(" ".join(w[k : k + n]).encode()) % 97 for w in (terms(x) for _, x in target) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    s, t = sum(have.values()) + 97, sum(want.values()) + 97
    gain = [math.floor(1000 * math.log((want[b] + 1) * s / ((have[b] + 1) * t))) for b in range(97)]
    scores = {}
    for i, x in features.items():
        chance = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / (1 << 32)
        weight = sum(gain[b] for b in x)
        scores[i] = (len(x), weight, weight + math.floor(-1000 * math.log(-math.log(chance))))
    fit = sorted((i for i, x in rows if len(terms(x)) >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(fit[: 30 * len(fit) // 100])}
    got = resampled(documents(spark, rows), documents(spark, target), percent=30, seed=seed, buckets=97)
    assert rows_of(got) == sorted(((i, *x, ranks.get(i)) for i, x in scores.items()), key=repr)


def test_resampling_of_odd_tables(spark):
    none = documents(spark, [])
    assert resampled(none, none).collect() == []
    got = {r.doc_id: r for r in resampled(documents(spark, [*ODD, (None, LONG)]), none, percent=100).collect()}
    assert got[900].n_features == got[901].weight == got[905].n_features == 0
    assert got[None].score is None and got[None].rank is None


def ranked(rows, items, k):
    counts = [(i, Counter(terms(x))) for i, x in rows]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(x for _, c in counts for x in c)
    for item, text in set(items):
        weight = {x: math.floor(1000 * math.log((2 * n + 2) / (2 * held[x] + 1))) for x in set(terms(text))}
        found = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * n // total
            score = sum(w * (10**9 * c[x] // (1000 * c[x] + 8 * length)) for x, w in weight.items() if x in c)
            if score and i is not None:
                found.append((-score, i))
        yield from ((item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(found)[:k]))


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    rows = [*enumerate(sentences(3, 300, 25)), *ODD, (5, "one two"), (1000, LONG), (1001, LONG)]
    items = [*[(i, x) for i, x in enumerate(sentences(4, 40, 6))], (50, "one, TWO two"), (50, "one, TWO two"), (51, None), (52, "?"), (None, LONG), (53, "absent")]
    frame = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    want = sorted(ranked(rows, items, 4), key=repr)
    assert rows_of(ranked_search(documents(spark, rows), frame, 4)) == want
    monkeypatch.setattr("plantflow.llm.ranked_search.ITEM_BYTES", 700)  # items in several passes
    assert rows_of(ranked_search(documents(spark, rows), frame, 4)) == want
    assert ranked_search(documents(spark, []), frame).collect() == ranked_search(documents(spark, rows), frame.limit(0)).collect() == []


def without_passages(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for _, x in rows]
    windows = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    for (i, _), w in zip(rows, words, strict=True):
        gone = {k + j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(35)}
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("many", [10_000, 2])
def test_repeated_passages_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    draw, own = random.Random(3), sentences(5, 30, 80)
    passages = sentences(6, 4, 50)
    texts = [f"{x}\n{draw.choice(passages)} {' '.join(y.split()[: draw.randrange(30, 40)])}" for x, y in zip(own, reversed(own), strict=True)]
    texts += ["a b " * 60, "only once " * 17, own[0].upper(), " ".join(own[3].split()[:34]), passages[0] + " end " + passages[0]]
    rows = [*enumerate(texts), *ODD, (0, texts[0]), (None, texts[1])]
    got = without_repeated_passages(documents(spark, rows))
    assert rows_of(got.select("doc_id", "n_words", "n_removed", "kept")) == sorted(without_passages(rows), key=repr)
    assert all(r.n_removed == sum(x.end - x["first"] for x in r.removed) for r in got.collect())
    assert without_repeated_passages(documents(spark, [])).collect() == []


def test_deep_suffixes_need_equal_words_all_the_way():
    words = np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 6, 9, 2, 3, 4, 5, 9])
    assert repeated_passages.deep_suffixes(words, np.array([0, 1, 6, 7, 12]), 4).tolist() == [True, True, True, False, True]
    assert repeated_passages.deep_suffixes(words, np.array([0, 1, 6, 7, 12]), 5).tolist() == [False, True, False, False, True]


def test_mixing_meets_its_targets(spark):
    draw = np.random.default_rng(1)
    members = [(i, int(draw.integers(10, 500)), draw.dirichlet([6, 1.5, 0.4]).tolist()) for i in range(2000)]
    frame = spark.createDataFrame([*members, (-1, 0, [0.4, 0.3, 0.3])], "doc_id long, n_tokens long, domains array<double>")
    wanted = np.array([0.9, 0.08, 0.02])
    prices = mixing.fitted_prices(frame, wanted, 1e-4)
    domains, tokens = np.array([x for *_, x in members]), np.array([n for _, n, _ in members])
    rates = np.maximum(0, 1 - domains @ prices)
    got = (rates * tokens) @ domains
    assert np.abs(got / got.sum() - wanted).max() < 0.01 and abs(got.sum() / tokens.sum() - 1) < 0.01
    nearer = np.maximum(0, 1 - domains @ mixing.fitted_prices(frame, wanted, 0.05))
    assert np.abs(nearer - 1).max() < np.abs(rates - 1).max()
