"""Personal data and secrets in documents: exact patterns and a skip-chain random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A conditional random
field over the tokens that hold a digit or @ adds what they miss.  Neighbouring tokens
share potentials, and so do distant ones that repeat or have the same digits.  Messages passed over
these links, which form loops, bring a document's labels into agreement.  The field is fitted by pseudo-likelihood to
labels that the patterns and some well-known forms of keys and passwords give to a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.classifier import fit, sampled
from plantflow.llm.words import slices
from plantflow.sources.workspace import written

KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ("", *KINDS)
NEXT, PREVIOUS, SAME = range(3)  # how two tokens are linked
SHAPES, SWEEPS = 1 << 12, 10

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"\bAKIA[0-9A-Z]{16}\b|\b(?:password|passwd|secret|token|api_key)\s*[=:]\s*\"?[^\s\"]{8,}\"?")
_MARKED = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, by kind and start; those that fail a kind's check are dropped."""
    found: list[Span] = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _tokens(text: str) -> list[tuple[int, int]]:
    """Runs without white space that hold a digit or @."""
    found, at = [], 0
    while m := _MARKED.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        end = _SPACE.search(text, m.end())
        at = end.start() if end else len(text)
        found.append((start, at))
    return found


def _shape(text: str, start: int, end: int) -> list[int]:
    """Features of a token: its form, its length, how many digits it has, and the word before it."""
    token = text[start:end]
    form = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", re.sub("[A-Z]+", "A", token)))
    before = text[max(0, start - 20) : start].split()[-1:] or [""]
    facts = (f"form {form[:12]}", f"length {min(len(token), 40) // 4}", f"digits {min(sum(x.isdigit() for x in token), 20) // 2}",
             f"mixed {bool(re.search('[0-9][A-Za-z]', token))}", f"before {before[0].lower()}")
    return sorted({xxhash.xxh32_intdigest(x) % SHAPES for x in facts})


def _links(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Links of tokens: next to each other, or the same letters and digits as the last such token before."""
    found = [(i, i + 1, NEXT) for i in range(len(tokens) - 1) if tokens[i + 1][0] - tokens[i][1] <= 1]
    last: dict[str, int] = {}
    for i, (start, end) in enumerate(tokens):
        token = re.sub(r"[\W_]", "", text[start:end])
        digits = re.sub("[^0-9]", "", token)
        for key in {token, digits if len(digits) >= 6 else token}:
            if key in last:
                found.append((last[key], i, SAME))
            last[key] = i
    return found


@dataclass(frozen=True)
class Field:
    own: np.ndarray  # of each feature, for each label
    shared: np.ndarray  # for each kind of link, of each two labels


def learn_field(documents: DataFrame, most: int = 4_000) -> Field:
    """Fit to about `most` documents that have a digit or @."""
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, order in zip(batch["text"].to_pylist(), batch["order"].to_pylist(), strict=True):
                tokens = _tokens(text)
                known = pattern_spans(text) + [("secret", *m.span()) for m in _SECRET.finditer(text)]
                labels = [next((LABELS.index(k) for k, a, b in known if a < end and start < b), 0) for start, end in tokens]
                around: list[set[int]] = [set(_shape(text, *x)) for x in tokens]
                for i, j, kind in _links(text, tokens):
                    around[i].add(SHAPES + kind * len(LABELS) + labels[j])
                    around[j].add(SHAPES + (PREVIOUS if kind == NEXT else kind) * len(LABELS) + labels[i])
                rows += [(label, sorted(x), [1.0] * len(x), order + i) for i, (label, x) in enumerate(zip(labels, around, strict=True))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["label", "at", "x", "order"]), schema=pa.schema(
                [("label", pa.int32()), ("at", pa.list_(pa.int32())), ("x", pa.list_(pa.float64())), ("order", pa.int64())]))

    texts = documents.select(F.col("text").cast("string")).filter(F.col("text").rlike("[0-9@]")).withColumn("all", F.lit("all"))
    chosen = sampled(texts, "all", most)[0].select("text", F.shiftright(F.xxhash64("text"), 1).alias("order"))
    rows = written(chosen.mapInArrow(featured, "label int, at array<int>, x array<double>, order long"), "tokens")
    weights = fit(rows, list(LABELS), SHAPES + 3 * len(LABELS), rate=1.0, l1=0.01, l2=0.01).weights
    shared = weights[SHAPES:-1].reshape(3, len(LABELS), len(LABELS))  # label there, label here
    return Field(np.vstack([weights[:SHAPES], weights[-1]]), np.stack([(shared[PREVIOUS] + shared[NEXT].T) / 2, (shared[SAME] + shared[SAME].T) / 2]))


def _agreed(own: np.ndarray, links: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Likeliest label of each token after messages have passed over all links, both ways, several times."""
    if not len(links):
        return own.argmax(1)
    from_, to = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    table = shared[np.minimum(links[:, 2], 1)]
    table = np.concatenate([table, table.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(from_)), len(links))
    messages = np.zeros((len(from_), own.shape[1]))
    for _ in range(SWEEPS):
        belief = own.copy()
        np.add.at(belief, to, messages)
        rest = (belief[from_] - messages[back])[:, :, None] + table
        top = rest.max(1)
        new = top + np.log(np.exp(rest - top[:, None, :]).sum(1))
        messages = (messages + new - new.max(1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, to, messages)
    return belief.argmax(1)


def personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """Spans of personal data and secrets in each whole text.

    Returns one row per row of `documents`: doc_id, base and spans, arrays of (kind, start, end) in code
    points, by kind and start.  `base` holds what the patterns find; `spans` also what the field adds where no
    pattern matched.  A null text is empty.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                texts = [x or "" for x in part["text"].to_pylist()]
                base = [pattern_spans(x) for x in texts]
                places, own, links = [], [], []
                for i, text in enumerate(texts):
                    tokens = _tokens(text)
                    links += [(a + len(places), b + len(places), kind) for a, b, kind in _links(text, tokens)]
                    places += [(i, *x) for x in tokens]
                    own += [field.own[_shape(text, *x)].sum(0) + field.own[-1] for x in tokens]
                spans = [list(x) for x in base]
                labels = _agreed(np.array(own), np.array(links, dtype=np.int64).reshape(-1, 3), field.shared) if own else []
                for (i, a, b), label in zip(places, labels, strict=True):
                    if label and not any(x < b and a < y for _, x, y in base[i]):
                        spans[i].append((LABELS[label], a, b))
                ordered = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in sorted(own, key=lambda x: (KINDS.index(x[0]), x[1]))]
                           for own in (*base, *spans)]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.record_batch([part["doc_id"], pa.array(ordered[: len(texts)], kind), pa.array(ordered[len(texts) :], kind)],
                                      names=["doc_id", "base", "spans"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(found, f"doc_id long, base {spans}, spans {spans}")
