"""Choose documents that read like a target corpus, by importance resampling of hashed word n-grams.

Every run of one to three words is a feature and falls into one of 10,000 buckets by its CRC.  A bucket
that is commoner in the target than in the documents has a positive gain.  A document's weight is the sum of
its features' gains, and a draw without replacement takes the highest weights after Gumbel noise is added.

Texts are brought to single spaces first.  An overlapped search, whose lookahead asks for the space before a
word, then gives the span of up to three words from each word on, and the features are the parts of these spans.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantflow.llm.groups import packed
from plantflow.llm.words import LOWER, NOT_ALPHANUMERIC, slices
from plantflow.sources.workspace import written

BUCKETS, LEAST_WORDS, PERCENT, SEED = 10_000, 20, 5, 42
#: Bytes with A-Z lower-cased and all that stands between words made a space.
_PLAIN = np.where(NOT_ALPHANUMERIC, ord(" "), LOWER).astype(np.uint8).tobytes()
_UP_TO_THREE = regex.compile(rb"(?= ([^ \n]++(?: [^ \n]++){0,2}+))")
#: Bytes of a word that are checked together with those of other words; the rest of a longer word is checked alone.
_TOGETHER = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> np.uint32(1) ^ (table & np.uint32(1)) * np.uint32(0xEDB88320)
    return table


_CRC = _crc_table()


def _checked(crc: np.ndarray, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Continue CRC-32 sums with the bytes from each start to its end."""
    size = end - start
    order = np.argsort(-size, kind="stable")
    state, first, size = ~crc[order], start[order], size[order]
    for step in range(min(_TOGETHER, size[0] if len(size) else 0)):
        n = np.searchsorted(-size, -step)  # so many have a byte here
        now = state[:n]
        state[:n] = _CRC[(now ^ raw[first[:n] + step]) & np.uint32(255)] ^ now >> np.uint32(8)
    out = np.empty_like(state)
    out[order] = ~state
    for i in order[: np.searchsorted(-size, -_TOGETHER)]:
        out[i] = zlib.crc32(raw[start[i] + _TOGETHER : end[i]].tobytes(), int(out[i]))
    return out


def ngram_sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all features, text by text, with each text's first one as an offset, and each text's number of words."""
    plain = [b" ".join([b"", *(x.as_buffer().to_pybytes().translate(_PLAIN).split() if x.is_valid else ())]) for x in texts.cast(pa.large_string())]
    joined = b"\n".join(plain)
    span = np.fromiter(map(methodcaller("span", 1), _UP_TO_THREE.finditer(joined, overlapped=True)), dtype=np.dtype((np.int64, 2)))
    raw, start, last = np.frombuffer(joined, dtype=np.uint8), span[:, 0], span[:, 1]
    own = np.searchsorted(np.cumsum([len(x) + 1 for x in plain]), start, side="right")
    counts = np.bincount(own, minlength=len(plain))
    left = np.cumsum(counts)[own] - np.arange(len(own))  # words from here to the end of the text
    crc, at, sums, texts_of = np.zeros(len(own), dtype=np.uint32), start, [], []
    for size in (1, 2, 3):
        full = left >= size
        end = np.where(left > size, np.roll(start, -size) - 1, last) if size < 3 else last
        crc[full] = _checked(crc[full], raw, at[full], end[full])
        sums.append(crc[full])
        texts_of.append(own[full])
        at = end
    order = np.argsort(np.concatenate(texts_of), kind="stable")
    features = np.maximum(counts, 0) + np.maximum(counts - 1, 0) + np.maximum(counts - 2, 0)
    return np.concatenate(sums)[order], np.concatenate([[0], np.cumsum(features)]), counts


def _bucketed(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                sums, first, words = ngram_sums(batch["text"].slice(start, stop - start))
                features = (sums % np.uint32(buckets)).astype(_kind(buckets))
                yield pa.record_batch([batch["doc_id"].slice(start, stop - start), pa.array(words), packed(features, first)],
                                      names=["doc_id", "n_words", "features"])

    return run


def _kind(buckets: int) -> np.dtype:
    return np.min_scalar_type(buckets - 1)


def hashed_features(documents: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words and features (the bucket of each, as bytes) of every row, written to the shared folder."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(texts.mapInArrow(_bucketed(buckets), "doc_id long, n_words long, features binary"), "features")


def bucket_totals(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the whole corpus fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for x in batch["features"]:
                totals += np.bincount(np.frombuffer(x.as_buffer(), dtype=_kind(buckets)), minlength=buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(totals)), pa.array(totals[totals > 0])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    totals = features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in totals.collect():  # one row for each bucket at most
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much commoner each bucket is in the target, each count raised by one."""
    odds = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def _weighed(gain: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), dtype=_kind(len(gain))) for x in batch["features"]]
            yield pa.record_batch([batch["doc_id"], batch["n_words"], pa.array([len(x) for x in own], pa.int64()),
                                   pa.array([int(gain[x].sum()) for x in own], pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def resampled(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
              buckets: int = BUCKETS) -> DataFrame:
    """Draw `percent` of the documents that have `least_words`, those whose n-grams are commoner in the target first.

    Returns one row per row of `documents`: doc_id, n_features, weight, score (the weight with noise that `seed` and
    doc_id decide) and rank, 1 for the highest score and null for documents not drawn.  Equal scores go by doc_id.
    Words are runs of ASCII letters and digits and of characters beyond ASCII, in lower case for A-Z.  Null and empty
    texts have no features and weight 0.  Rows without doc_id have no score and are never drawn.  With an empty target
    all documents are weighed against even odds.
    """
    features = hashed_features(documents, buckets)
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    gain = gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    scored = (features.mapInArrow(_weighed(gain), "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    return _drawn(scored.withColumn("fit", (F.col("n_words") >= least_words) & F.col("score").isNotNull()), percent)


def _drawn(scored: DataFrame, percent: int) -> DataFrame:
    """Number the fit rows by score over the whole sorted table, a partition at a time, up to their share."""
    placed = written(scored.orderBy(F.desc("fit"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()), "scores")
    part = F.shiftright("place", 33)  # the id holds the partition above 33 bits for the row
    everything = Window.partitionBy()
    parts = placed.groupBy(part.alias("part")).agg(F.count(F.when(F.col("fit"), 1)).alias("n")).select(
        "part", (F.sum("n").over(everything.orderBy("part")) - F.col("n")).alias("before"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("most"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(parts, "part").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (rank <= F.col("most")), rank).alias("rank"))
