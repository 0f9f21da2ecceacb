"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document's set holds its distinct runs of five words.  Documents with equal
sets form a class, and one signature stands for the class.  The first 24 symbols
of 16 bits are cut into 6 chunks of 4.  Two signatures that differ in at most 11
of the 24 symbols must agree in some chunk but for one symbol (pigeonhole), so
each chunk is indexed four times, each time with another symbol left out.  At a
similarity of 0.85 a pair differs in more than 11 symbols about once in 20,000
pairs, and more similar pairs do so less.

Classes that share an index key are compared by 64 symbols of 4 bits, which
leaves families of likely copies.  Only members of families have their full sets
compared, and links come from these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.groups import Shared, fixed_width, linked, packed, spanning_links
from plantflow.llm.words import distinct, mixed, shingle_hashes, slices, word_hashes
from plantflow.operators.components import connected_components
from plantflow.sources.workspace import written

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS, SYMBOLS = 6, 4, 64
#: Of the 64 short symbols, so many may differ in a likely copy: five standard deviations over the mean at 0.8.
MOST_DIFFERENT = 28

_RANDOM = np.random.default_rng(20240229)
_FLIPS = _RANDOM.integers(0, 1 << 32, SYMBOLS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_EQUAL_HALVES = np.array([(x >> 4 == 0) + (x & 15 == 0) for x in range(256)], dtype=np.uint8)

SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                    ("signature", pa.binary())])


def _signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """24 symbols of 16 bits, then 64 of 4 bits, as 80 bytes for each text; zeros for a text without shingles."""
    out = np.zeros((len(first) - 1, 80), dtype=np.uint8)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    half = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.empty((len(full), SYMBOLS), dtype=np.uint32)
    for k in range(SYMBOLS):
        low[:, k] = np.minimum.reduceat((half ^ _FLIPS[k]) * _FACTORS[k], first[full])
    spread = low * np.uint32(0x9E3779B1)
    spread ^= spread >> np.uint32(15)
    spread *= np.uint32(0x85EBCA77)
    n = CHUNKS * CHUNK_SYMBOLS
    out[full, : 2 * n] = (spread[:, :n] >> np.uint32(16)).astype("<u2").view(np.uint8).reshape(len(full), -1)
    short = (spread >> np.uint32(12)).astype(np.uint8) & 15
    out[full, 2 * n :] = short[:, 0::2] << 4 | short[:, 1::2]
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            shingles, first = shingle_hashes(*word_hashes(part["text"]), SHINGLE_WORDS)
            counts, digests = [], []
            for a, b in zip(first[:-1], first[1:], strict=True):
                own = distinct(shingles[a:b])
                counts.append(len(own))
                digests.append(np.array([own.sum(), mixed(own).sum()], dtype=np.uint64).tobytes())
            signatures = _signatures(shingles, first)
            yield pa.record_batch([part["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   packed(signatures.ravel(), np.arange(len(part) + 1) * 80)], schema=SIGNED)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = CHUNKS * CHUNK_SYMBOLS
    for batch in batches:
        if not len(batch):
            continue
        signatures = fixed_width(batch["signature"], 80)
        symbols = np.ascontiguousarray(signatures[:, : 2 * n]).view("<u2").astype(np.uint64)
        short = np.ascontiguousarray(signatures[:, 2 * n :])
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_SYMBOLS):
                key = np.full(len(batch), chunk * CHUNK_SYMBOLS + left_out, dtype=np.uint64)
                for k in range(CHUNK_SYMBOLS):
                    if k != left_out:
                        key = mixed((key << np.uint64(16)) + symbols[:, chunk * CHUNK_SYMBOLS + k])
                yield pa.record_batch([pa.array(key.view(np.int64)), batch["id"],
                                       packed(short.ravel(), np.arange(len(batch) + 1) * 32)], names=["key", "id", "payload"])


def _likely(starts: np.ndarray, ids: np.ndarray, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    short = fixed_width(payloads, 32)
    a, b = spanning_links(starts, lambda i, j: _EQUAL_HALVES[short[i] ^ short[j]].sum(1) >= SYMBOLS - MOST_DIFFERENT)
    return ids[a], ids[b]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            shingles, first = shingle_hashes(*word_hashes(part["text"]), SHINGLE_WORDS)
            sets = [distinct(shingles[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([part["key"], part["id"], pa.array(sets, pa.binary())], names=["key", "id", "payload"])


def _similar(percent: int):
    """Links of sets whose common part holds at least `percent` of their union, enough to connect all that do."""

    def work(starts: np.ndarray, ids: np.ndarray, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [(np.zeros(0, dtype=np.int64),) * 2]
        for first, last in zip(starts[:-1], starts[1:], strict=True):
            n = last - first
            if n < 2:
                continue
            shared = Shared([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in payloads[first:last]])
            part = np.arange(n)
            for i in range(n - 1):
                if (part == part[i]).all():
                    break
                others = np.flatnonzero(shared.similar(i, percent) & (part != part[i]))
                joined, which = np.unique(part[others], return_index=True)
                if len(joined):
                    found.append((np.full(len(joined), i) + first, others[which] + first))
                    part[np.isin(part, joined)] = part[i]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return ids[a], ids[b]

    return work


def near_documents(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word runs share at least `percent` of their union.

    Returns one row per row of `documents`: doc_id, n_shingles, component_id (the smallest
    doc_id that it can reach over links) and kept, true for the document of that id.  Words are
    runs of anything but ASCII white space, in lower case for A-Z.  A text of fewer than five words
    has one run, its whole sequence.  Null and empty texts and texts without words have none and are
    linked with nothing.  Rows of one doc_id count as one document; a null doc_id is never kept.
    `percent` should be 80 at least: the index is laid out for that.
    """
    signed = written(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(_signed, "doc_id long, n_shingles long, digest binary, signature binary"), "signatures")
    classes = written(signed.filter("n_shingles > 0").groupBy("n_shingles", "digest")
                      .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    keyed = classes.filter("id is not null").select("id", "signature").mapInArrow(_keyed, "key long, id long, payload binary")
    families = written(connected_components(linked(keyed, _likely)), "families")
    members = families.select(F.col("node").alias("id"), F.col("component").alias("key")).hint("merge")  # they grow with the documents
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(members, "id")
    links = linked(texts.mapInArrow(_sets, "key long, id long, payload binary"), _similar(percent))
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    named = (classes.select("n_shingles", "digest", "id").join(groups, "id", "left")
             .select("n_shingles", "digest", F.coalesce("component", "id").alias("component")))
    found = signed.select("doc_id", "n_shingles", "digest").join(named, ["n_shingles", "digest"], "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
