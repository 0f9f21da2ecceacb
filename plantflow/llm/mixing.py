"""Rates at which to take documents so that domains get target shares of the tokens.

Domains are soft: a classifier fitted to a labelled table gives each document a probability of
each domain.  The rates solve a least-squares problem by projected gradient: they stay
nonnegative and as near to one as they can, while the expected tokens of each domain meet its target.  Each domain has
a price, and a document's rate follows from the prices alone.  So a step needs only sums over all documents, which
never leave their tasks.

The classifier reads words without case and punctuation.  Text that is shouted, strewn with symbols
or repeats itself is often made of ordinary words, so it also reads how much of each a whole text holds.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.classifier import Model, fit, sampled
from plantflow.llm.words import NOT_ALPHANUMERIC, slices, word_hashes
from plantflow.sources.workspace import written

WORD_FEATURES = 1 << 16
#: Bounds between levels of a share; each level of each of the three shares is a feature, of this value.
LEVELS, STYLE = np.array([0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8]), 3.0
FEATURES = WORD_FEATURES + 3 * (len(LEVELS) + 1)
#: The fit ends when no domain misses its tokens by more than this share of all.
MOST_ERROR = 1e-6


@cache
def _kinds() -> np.ndarray:
    """Of each code point: 1 for a small letter or one without case, 2 for a capital, 3 for punctuation and symbols, else 0."""
    kinds = {"Lu": 2, "Lt": 2} | {x: 1 for x in ("Ll", "Lm", "Lo")} | {x: 3 for x in ("Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po", "Sm", "Sc", "Sk", "So")}
    return np.array([kinds.get(unicodedata.category(chr(x)), 0) for x in range(0x110000)], dtype=np.uint8)


def _styles(texts: list[str | None], words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Three features of each text: the levels of capitals among letters, symbols among signs and words that repeat the last."""
    texts = [x or "" for x in texts]
    kinds = _kinds()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    ends = np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])

    def counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    small, capital, symbol = (counts(kinds == x, ends) for x in (1, 2, 3))
    again = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
    again[bounds[:-1][np.diff(bounds) > 0]] = False
    shares = np.stack([capital / np.maximum(small + capital, 1), symbol / np.maximum(small + capital + symbol, 1),
                       counts(again, bounds) / np.maximum(np.diff(bounds), 1)], axis=1)
    return WORD_FEATURES + np.arange(3) * (len(LEVELS) + 1) + np.searchsorted(LEVELS, shares, side="right")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of batches with the features of all words, each text's first word as an offset, and each text's style."""
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            words, bounds = word_hashes(part["text"], NOT_ALPHANUMERIC)
            yield part, (words >> np.uint64(48)).astype(np.int64), bounds, _styles(part["text"].to_pylist(), words, bounds)


def learn_domains(documents: DataFrame, labelled: DataFrame, most: int = 6_000) -> Model:
    """Fit a word classifier to documents that `labelled` (doc_id, domain) names; `most` bounds their number."""
    sample, standing = sampled(labelled.select("doc_id", "domain"), "domain", most)
    labels = list(standing)
    place = {x: i for i, x in enumerate(labels)}
    if not labels:
        return Model([], np.zeros((FEATURES + 1, 0)))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, bounds, styles in _words(batches):
            rows = []
            for domain, order, a, b, style in zip(part["domain"].to_pylist(), part["order"].to_pylist(), bounds[:-1], bounds[1:], styles, strict=True):
                at, n = np.unique(words[a:b], return_counts=True)
                if len(at):
                    rows.append((place[domain], np.append(at, style).astype(np.int32), np.append(n / np.sqrt(b - a), [STYLE] * len(style)), order))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["label", "at", "x", "order"]), schema=pa.schema(
                [("label", pa.int32()), ("at", pa.list_(pa.int32())), ("x", pa.list_(pa.float64())), ("order", pa.int64())]))

    texts = documents.select("doc_id", F.col("text").cast("string")).join(written(sample, "labelled"), "doc_id")
    rows = texts.withColumn("order", F.xxhash64("doc_id", "text")).mapInArrow(featured, "label int, at array<int>, x array<double>, order long")
    model = fit(written(rows, "domains"), labels, FEATURES, epochs=8, rate=2.0, l1=0.01, l2=0.01)
    model.weights[-1] += model.temperature * np.log(list(standing.values()))  # the sample is more even than the table
    return model


def memberships(documents: DataFrame, model: Model) -> DataFrame:
    """row (the hash of doc_id and text), doc_id, n_tokens and the probability of each domain."""
    table = model.weights[:-1].astype(np.float32)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, bounds, styles in _words(batches):
            sizes = np.diff(bounds)
            sums, full = np.zeros((len(part), len(model.labels))), np.flatnonzero(sizes)
            if len(full):
                sums[full] = np.add.reduceat(table[words], bounds[full], axis=0, dtype=np.float64) / np.sqrt(sizes[full])[:, None]
                sums[full] += STYLE * table[styles[full]].sum(1, dtype=np.float64)
            yield pa.record_batch([part["row"], part["doc_id"], pa.array(sizes), pa.array(list(model.probabilities(sums)), pa.list_(pa.float64()))],
                                  names=["row", "doc_id", "n_tokens", "domains"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    return rows.mapInArrow(predicted, "row long, doc_id long, n_tokens long, domains array<double>")


def _rates(domains: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Rates at given prices of the domains: one less a document's price, projected onto what is not negative."""
    return np.maximum(0.0, 1.0 - domains @ prices)


def _totals(members: DataFrame, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain at the rates of these prices, and how they fall as each price rises."""
    n = len(prices)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((n + 1, n))
        for rows in batches:
            if len(rows):
                domains, tokens = np.stack(rows["domains"].to_numpy()), rows["n_tokens"].to_numpy()
                rates = _rates(domains, prices)
                sums[0] += (rates * tokens) @ domains
                sums[1:] += (domains * (tokens * (rates > 0))[:, None]).T @ domains
        yield pd.DataFrame({"at": range(sums.size), "tokens": sums.ravel()})

    rows = members.select("n_tokens", "domains").mapInPandas(summed, "at int, tokens double").groupBy("at").agg(F.sum("tokens")).collect()
    sums = np.array([x for _, x in sorted(map(tuple, rows))]).reshape(n + 1, n)
    return sums[0], sums[1:]


def fitted_prices(members: DataFrame, wanted: np.ndarray, pull: float, steps: int = 30) -> np.ndarray:
    """Prices at which the expected tokens of each domain meet its share, by projected gradient steps.

    A step moves the prices along the error, divided by the curvature, so a few passes over the documents suffice.
    """
    prices = np.zeros(len(wanted))
    present, _ = _totals(members, prices)
    if not wanted.sum() or not present.sum():
        return prices
    goal, slack = wanted / wanted.sum() * present.sum(), pull * np.maximum(present, 1.0)
    for _ in range(steps):
        now, curvature = _totals(members, prices)
        error = now - goal - slack * prices
        if np.abs(error).max() <= MOST_ERROR * present.sum():
            break
        prices = prices + np.linalg.solve(curvature + np.diag(slack), error)
    return prices


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], pull: float = 1e-4) -> DataFrame:
    """The rate at which to take each document: row, doc_id, n_tokens, domains, rate.

    `targets` gives each domain's share of the tokens; domains without one have target 0.  Of all rates that meet the
    targets, these are nearest to one.  A larger `pull` keeps them nearer still and misses the targets by more: no text is
    surely free of a domain, so a target of 0 would leave few documents.  If nothing is labelled or no
    document has a token, all rates are one.  Null and empty texts have no tokens, and a rate that moves no target.
    """
    model = learn_domains(documents, labelled)
    members = written(memberships(documents, model), "memberships")
    prices = fitted_prices(members, np.array([targets.get(x, 0.0) for x in model.labels]), pull) if model.labels else np.zeros(0)

    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(rate=_rates(np.stack(rows["domains"].to_numpy()), prices) if len(rows) else 1.0)

    return members.mapInPandas(rated, "row long, doc_id long, n_tokens long, domains array<double>, rate double")


def labelled_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of a table of judgements: toxic, else good or poor by quality; rows without both are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max(domain).alias("domain")).filter("domain is not null")


#: Shares of the tokens that a training corpus should have.
TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}
