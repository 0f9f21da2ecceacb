"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from plantflow.llm import chat, contamination, language, licenses, lines, mixing, personal, warc
from plantflow.llm.groups import lowest_linked
from plantflow.llm.edit_prints import compare_texts, fingerprints, likeness, near_texts
from plantflow.llm.near_documents import near_documents
from plantflow.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, component string, row int, payload string"


def documents(spark, texts):
    """Rows with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, x, None, "own", 7, "own") for i, x in texts], SCHEMA)


def sentences(seed, n, words=40):
    draw = random.Random(seed)
    return [" ".join(draw.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) + draw.choice("xyz") for _ in range(words)) for _ in range(n)]


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "One  two"), (None, "no id here at all now"), (905, "!!! ###")]


def test_near_documents_match_brute_force(spark):
    draw, texts = random.Random(5), []
    for text in sentences(1, 6, 120):
        for _ in range(8):  # copies with 0 to 7 words replaced
            words = text.split()
            for at in draw.sample(range(len(words)), draw.randrange(8)):
                words[at] = "changed"
            texts.append(" ".join(words))
    rows = [*enumerate(texts), *ODD, (0, texts[0])]
    got = {r.doc_id: r for r in near_documents(documents(spark, rows)).collect()}
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets if i is not None}
    for _ in parent:
        for a, b in itertools.combinations(parent, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    assert {i: r.component_id for i, r in got.items() if i is not None} == parent
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(x) for i, x in sets.items()}
    assert not got[None].kept


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    words = sentences(7, 1, 120)[0].split()
    edited = " ".join("changed" if i in (40, 80) else x for i, x in enumerate(words))  # 106 of 126 runs of five words are shared
    rows = [(1, " ".join(words)), (2, edited), (3, sentences(8, 1, 120)[0])]
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, documents(spark, rows), "").collect()} == {1, 3}


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 400), (7, 7)], "a long, b long")
    assert {r.component for r in connected_components(chain).collect()} == {0, 400}


def test_languages_of_held_out_texts(spark):
    draw = random.Random(2)
    made = {"aa": "the of and ing tion", "bb": "der und ein ung keit"}  # two invented languages
    rows = [(i, " ".join(draw.choice(made[k].split()) for _ in range(30)), k) for i in range(120) for k in made]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(frame.filter("doc_id < 80"))
    found = language.identify_languages(frame.filter("doc_id >= 80"), learned).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.5 for r in found)
    odd = language.identify_languages(documents(spark, ODD), learned).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {900, 901, 902, 905}
    beyond = language.identify_languages(documents(spark, [(1, "\U0001f600 \U0001f680\U0001f680"), (2, "\U00020000")]), learned)  # emoji; a letter
    assert {r.doc_id for r in beyond.collect() if r.lang_pred == "und"} == {1}
    nothing = language.learn_languages(frame.limit(0))
    assert {r.lang_pred for r in language.identify_languages(frame, nothing).collect()} == {"und"}


def test_contamination_needs_a_whole_window(spark):
    item = [f"w{i}" for i in range(20)]
    texts = [(1, " ".join(["x"] * 5 + item[3:16] + ["y"] * 5)), (2, " ".join(item[:12])), (3, "Short ITEM, again short item"),
             (4, " ".join(["z"] * 400 + item[:13])), *ODD]
    bench = spark.createDataFrame([("a", " ".join(item)), ("b", "short item"), ("c", None), ("d", " ".join(item))], "item_id string, text string")
    got = {r.doc_id: r for r in contamination.contamination(documents(spark, texts), bench).collect()}
    assert (got[1].n_hit, got[1]["items"], got[1].contaminated) == (13, ["a", "d"], True)
    assert (got[2].n_hit, got[3].n_hit, got[3].n_words) == (0, 4, 5)
    assert (got[4].n_hit, got[4].contaminated) == (13, False)
    assert got[900].n_words == 0 and len(got) == len(texts)
    near = contamination.proximity_matches(documents(spark, texts), bench).collect()
    assert (1, "a") in {(r.doc_id, r.item_id) for r in near}


@pytest.mark.parametrize("text", ["</s>", "\\]", "<s>[user]x</s>", "a\\-b", "", None, "<\\/s></s>", "\\", "]"])
def test_chat_reads_back(spark, text):
    # Made-up turns that hold the template's own control strings.
    rows = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 1, "a]b\\", "x"), (None, 0, None, text)]
    frame = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in frame.select("*", chat.read_turns(frame.formatted).alias("turns")).collect()}
    assert [tuple(x) for x in got[1].turns] == [("user", text or ""), ("a]b\\", "x"), ("assistant", text or "")]
    (start, end), = got[1].loss_spans
    assert got[1].formatted[end:] == "</s>" and got[1].formatted[:start].endswith("]")


def test_learned_texts_are_cut_at_their_spans(spark):
    # Made-up turns, long ones and ones that are escaped among them.
    texts = ["plain", "", "\U0001f600é\n" * 3000, "a</s>\\-]" * 900, "x" * 4096, "end"]
    rows = [(1, i, role, text) for i, text in enumerate(texts) for role in ("assistant", "user")]
    frame = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert frame.select(chat.learned_texts(frame.formatted, frame.loss_spans)).first()[0] == texts
    whole, part = (chat.formatted_digests(x).first() for x in (frame, frame.selectExpr("conv_id", "formatted", "slice(loss_spans, 1, 1) loss_spans")))
    assert (whole.loss_chars, part.loss_chars) == (len("".join(texts)), len("plain"))
    assert whole.loss_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest() != part.loss_sha256


def test_personal_data_patterns_and_agreement(spark):
    # Invented addresses and numbers.
    text = "write to a.b@c.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.30"
    found = [(k, text[a:b]) for k, a, b in personal.pattern_spans(text)]
    assert found == [("email", "a.b@c.example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    own, shared = np.array([[0.0, 3.0], [0.5, 0.0]]), np.stack([np.zeros((2, 2)), np.eye(2) * 2])
    assert personal._agreed(own, np.array([[0, 1, personal.SAME]]), shared).tolist() == [1, 1]
    frame = documents(spark, [*ODD, *enumerate([text] * 30)])
    assert frame.count() == personal.personal_data(frame, personal.learn_field(frame)).count()


def test_license_spans(spark):
    notice = licenses.TEMPLATES["mit-terms"]
    rows = [(1, f"foo {notice} bar"), (2, "the MIT license, the mit-license"), (3, "permission is granted"), *ODD]
    got = {r.doc_id: r for r in licenses.license_scan(documents(spark, rows)).collect()}
    assert got[1]["labels"] == ["mit-terms"] and got[1].score == 1.0 and got[1].spans[0]["first"] == 1
    assert (got[2].n_base, got[2].first_word, got[2].last_word) == (2, 1, 4)
    assert got[3]["labels"] == [] and got[900].n_words == 0


def test_one_line_license_notices(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0-reference"],
        "Licensed under CC BY 4.0.": ["cc-by-4.0-reference"],
        "This work is licensed under CC BY-NC-SA 3.0": ["cc-by-nc-sa-3.0-reference"],
        "Licensed under CC-BY-ND, see above": ["cc-by-nd-reference"],
        "See https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0-reference"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by-4.0-reference"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["cc-by-nc-4.0-reference"],
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0-reference"],
        "Released under the MIT License.": ["mit"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0-reference"],
        "Send a cc by Friday": [],
        "Licensed under CC": [],
        "BY-NC 4.0": [],
    }
    got = {r.doc_id: r for r in licenses.license_scan(documents(spark, enumerate(notices))).collect()}
    assert [got[i]["labels"] for i in range(len(notices))] == list(notices.values())
    assert got[0].score == 1.0 and [(x["first"], x["last"]) for x in got[0].spans] == [(2, 6)]


def test_fingerprints_follow_edits(spark):
    text, other = sentences(3, 2, 400)
    a, b, c, d = fingerprints([text, text[:500] + "inserted" + text[500:], other, text])
    assert likeness(a[None], b[None])[0] > 0.6 > 0.3 > likeness(a[None], c[None])[0] and (a == d).all()
    crowd = fingerprints([text] * 20 + [other])  # many texts are walked through together
    assert (crowd[0] == a).all() and (crowd[20] == c).all()
    pairs = compare_texts(spark.createDataFrame([(1, text, text), (2, None, "")], "id long, t string, u string"), ["id"], "t", ["u"])
    assert [r.u_near for r in pairs.collect()] == [1.0, 1.0]
    links = near_texts(documents(spark, [(1, text), (2, text + " end"), (3, other), *ODD])).collect()
    assert {frozenset(r) for r in links} >= {frozenset((1, 2))} and not any(3 in r for r in links)


def test_repeated_lines_go(spark):
    line = sentences(4, 1, 20)[0]
    near, far = line.replace(line.split()[0], "new", 1), " ".join(line.split()[:12])
    rows = [(2, f"{near}\nown words here"), (1, f"{line}\n\n{far}\n{line}"), (3, line), *ODD]
    got = {r.doc_id: r.removed for r in lines.repeated_lines(documents(spark, rows)).collect()}
    assert (got[1], got[2], got[3], got[904]) == ([3], [0], [0], [0])
    left = {r.doc_id: r for r in lines.without_repeats(documents(spark, rows)).collect()}
    assert left[2].text == "own words here" and 3 not in left and left[900].text is None and left[2].component == "own"


def test_rates_meet_targets(spark):
    rows = [(i, "good fine words" if i % 2 else "bad ugly words") for i in range(200)]
    labels = spark.createDataFrame([(i, "good" if i % 2 else "bad") for i in range(0, 200, 3)] + [(0, "bad")], "doc_id long, domain string")
    got = mixing.mixing_rates(documents(spark, rows), labels, {"good": 0.8, "bad": 0.2}).collect()
    total = sum(r.rate * r.n_tokens for r in got)
    assert 0.7 < sum(r.rate * r.n_tokens for r in got if r.doc_id % 2) / total < 0.9
    assert {r.rate for r in mixing.mixing_rates(documents(spark, ODD), labels.limit(0), {"good": 1.0}).collect()} == {1.0}


def test_rates_see_case_symbols_and_repeats(spark):
    # Made-up texts of the same words, half of them spoilt.
    spoil = [str.upper, lambda x: x.replace(" ", "*** "), lambda x: " ".join(w for w in x.split()[::5] for _ in range(5))]
    rows = [(i, spoil[i % 3](x) if i % 2 else x) for i, x in enumerate(sentences(9, 600))]
    labels = spark.createDataFrame([(i, "poor" if i % 2 else "good") for i in range(400)], "doc_id long, domain string")
    got = [r for r in mixing.mixing_rates(documents(spark, rows), labels, {"good": 0.95, "poor": 0.05}).collect() if r.doc_id >= 400]
    for kind in range(3):
        assert np.mean([r.rate for r in got if r.doc_id % 2 and r.doc_id % 3 == kind]) < 0.3
    assert np.mean([r.rate for r in got if r.doc_id % 2 == 0]) > 0.8


def test_archives_read_back(spark):
    long = "<p>ü</p>" * 200
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://c/", "short"), (4, "http://d/", "short"), (5, "http://e/", None), (None, "http://f/", "x")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", 2, len(long.encode()))
    assert got[2].payload.decode() == long and got[4].record_type == "response" and got[5].payload_bytes == 0 and len(got) == 5
    assert [r.page_id for r in warc.read_records(index.filter("page_id = 3")).collect()] == [3]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_documents(none).isEmpty() and lines.repeated_lines(none).isEmpty() and licenses.license_scan(none).isEmpty()
    assert mixing.mixing_rates(none, spark.createDataFrame([], "doc_id long, domain string"), {}).isEmpty()
    assert personal.personal_data(none, personal.learn_field(none)).isEmpty()
    assert contamination.contamination(none, spark.createDataFrame([], "item_id string, text string")).isEmpty()
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).isEmpty()


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(5)
    known = [f"w{i}" for i in range(60)]
    plain = [pick.sample(known, pick.randint(3, 30)) for _ in range(12)]
    rows, seen, expected = [], [], {}
    for doc in range(60):
        drawn = []
        for _ in range(4):
            own = list(pick.choice(plain))
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(len(own))] = pick.choice(known)
            drawn.append(own)
        rows.append((doc, "\n".join(map(" ".join, drawn))))
        expected[doc] = []
        for i, own in enumerate(map(set, drawn)):
            if any(100 * len(own & x) >= 80 * len(own | x) for x in seen):
                expected[doc].append(i)
            seen.append(own)
    got = {r.doc_id: r.removed for r in lines.repeated_lines(documents(spark, rows)).collect()}
    assert got == expected


def test_large_groups_of_lines_connect_alike(monkeypatch):
    pick = np.random.default_rng(3)
    facts = np.stack([pick.integers(5, 9, 300), pick.integers(0, 8, 300), pick.integers(0, 2, 300)], axis=1).astype(np.uint64)
    payloads = pa.array([x.tobytes() for x in facts], pa.binary())
    starts, ids = np.array([0, 40, 41, 300]), np.arange(300)

    def parts():
        return lowest_linked(300, *lines._likely(starts, ids, payloads)).tolist()

    at_once = parts()
    monkeypatch.setattr(lines, "MANY", 2)
    assert parts() == at_once and len(set(at_once)) < 300
