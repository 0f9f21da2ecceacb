"""Language identification from TF-IDF weighted character n-grams.

N-grams of one to three letters, the end of a word counting as one, are hashed
to 65,536 features.  A feature's weight in a text is its share of the text's
n-grams times its inverse document frequency, which is counted over all texts
to learn from.  The classifier is fitted to a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.llm.classifier import Model, fit, sampled
from plantflow.llm.words import slices
from plantflow.sources.workspace import written

FEATURES = 1 << 16
#: Brings the weights of a text's features near one, where the penalties are meant to work.
SCALE = 30.0
#: Bytes of text read at once, characters of a long text, and n-grams whose weights are looked up together.
TEXT_BYTES, PIECE, LOOKED_UP = 500_000, 1 << 20, 1 << 17
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(x).isalpha() for x in range(0x110000)])


def _pieces(text: str) -> Iterator[str]:
    """A long text cut after characters that are no letters, where no n-gram runs on."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and text[end - 1].isalpha():
            end += 1
        yield text[start:end]
        start = end


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all n-grams of each text in order, and each text's first one as an offset."""
    if len(texts) == 1 and texts[0] and len(texts[0]) > PIECE:
        features = np.concatenate([_ngrams([x])[0] for x in _pieces(texts[0])])
        return features, np.array([0, len(features)])
    return _ngrams(texts)


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    lowered = [f"{x.lower()}  " if x else "  " for x in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0)
    at = np.flatnonzero(letter)
    first, second, third = codes[at], codes[at + 1], codes[np.minimum(at + 2, len(codes) - 1)]
    third = np.where(second, third, 0)
    pair = first * np.uint32(0x9E3779B1) + second + np.uint32(1)
    triple = (pair ^ pair >> np.uint32(15)) * np.uint32(0x85EBCA77) + third + np.uint32(2)
    features = np.stack([(x ^ x >> np.uint32(13)) * np.uint32(0xC2B2AE3D) >> np.uint32(16) for x in (first, pair, triple)], axis=1).astype(np.uint16)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lowered])])
    return features.ravel(), np.searchsorted(at, bounds) * 3


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start, stop in slices(batch["text"], TEXT_BYTES):
            part = batch.slice(start, stop - start)
            yield part, *ngrams(part["text"].to_pylist())


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, counts = 0, np.zeros(FEATURES, dtype=np.int64)
    for part, features, first in _parts(batches):
        texts += len(part)
        for a, b in zip(first[:-1], first[1:], strict=True):
            own = np.zeros(FEATURES, dtype=bool)
            own[features[a:b]] = True
            counts += own
    if texts:
        block = np.arange(0, FEATURES, 1 << 12)
        yield pa.record_batch([pa.array(block, pa.int32()), pa.array([texts] * len(block), pa.int64()),
                               pa.array([counts[x : x + (1 << 12)].tolist() for x in block], pa.list_(pa.int64()))],
                              names=["block", "texts", "counts"])


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Of each feature, over all texts; one number per feature is all that reaches the driver."""
    def total(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "texts": [rows["texts"].sum()],
                             "counts": [np.sum(np.stack(rows["counts"].to_numpy()), axis=0)]})

    schema = "block int, texts long, counts array<long>"
    counted = texts.select("text").mapInArrow(_document_counts, schema).groupBy("block").applyInPandas(total, schema).toPandas()
    out = np.ones(FEATURES)
    for block, n, counts in counted.itertuples(index=False):
        out[block : block + (1 << 12)] = np.log((1 + n) / (1 + np.asarray(counts))) + 1
    return out


@dataclass(frozen=True)
class LanguageModel:
    model: Model
    table: np.ndarray  # what each occurrence of a feature adds to the logits, before division by their number


def learn_languages(texts: DataFrame, most: int = 8_000) -> LanguageModel:
    """Fit to the texts that have a `lang`; `most` bounds the classifier's sample."""
    texts = texts.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter("text is not null and lang is not null")
    idf = inverse_document_frequencies(texts)
    sample, labels = sampled(texts, "lang", most)
    labels = list(labels)
    place = {x: i for i, x in enumerate(labels)}

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, features, first in _parts(batches):
            rows = []
            for lang, order, a, b in zip(part["lang"].to_pylist(), part["order"].to_pylist(), first[:-1], first[1:], strict=True):
                at, n = np.unique(features[a:b], return_counts=True)
                if len(at):
                    rows.append((place[lang], at.astype(np.int32), n / n.sum() * idf[at] * SCALE, order))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["label", "at", "x", "order"]), schema=pa.schema(
                [("label", pa.int32()), ("at", pa.list_(pa.int32())), ("x", pa.list_(pa.float64())), ("order", pa.int64())]))

    if not labels:
        return LanguageModel(Model([], np.zeros((FEATURES + 1, 0))), np.zeros((FEATURES, 0), dtype=np.float32))
    rows = sample.withColumn("order", F.xxhash64("text")).mapInArrow(featured, "label int, at array<int>, x array<double>, order long")
    model = fit(written(rows, "languages"), labels, FEATURES)
    return LanguageModel(model, (model.weights[:-1] * idf[:, None] * SCALE).astype(np.float32))


def _summed(table: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The sum of the features' rows, a bounded number of them at a time."""
    return sum(table[features[i : i + LOOKED_UP]].sum(0, dtype=np.float64) for i in range(0, len(features), LOOKED_UP))


def identify_languages(documents: DataFrame, learned: LanguageModel, columns: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score`, the likeliest learned language of the whole text and its probability.

    A text that is null or has no letter gets the language `und` and score 0, as does every text if
    nothing was learned.  `columns` are returned besides, all by default; those of these two names
    are replaced.
    """
    names = [c for c in columns or documents.columns if c.lower() not in ("lang_pred", "score")]
    kept = [F.col(f"`{c}`") for c in names]
    texts = documents.select(*kept, F.col("text").cast("string").alias("text to read"))
    text, model, table = len(names), learned.model, learned.table

    schema = T.StructType([*texts.schema.fields[:text], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(text), TEXT_BYTES):
                part = batch.slice(start, stop - start)
                features, first = ngrams(part.column(text).to_pylist())
                langs, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                full = np.flatnonzero(np.diff(first)) if model.labels else []
                if len(full):
                    sums = np.stack([_summed(table, features[a:b]) for a, b in zip(first[full], first[full + 1], strict=True)])
                    chances = model.probabilities(sums / np.diff(first)[full, None])
                    for i, best in zip(full, chances.argmax(1), strict=True):
                        langs[i] = model.labels[best]
                    scores[full] = chances.max(1)
                yield pa.RecordBatch.from_arrays([*part.columns[:text], pa.array(langs), pa.array(scores)], names=schema.names)

    return texts.mapInArrow(predicted, schema)
