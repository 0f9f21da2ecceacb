"""Document fingerprints that stay alike under edits, by random walks over characters.

Each text is walked through by one shared table of random bits: step j writes down the
characters it stands on and moves on or stays, as the bit of j and that character says.  After an
insertion or deletion two walks soon fall into step again, so texts that few edits part have
embeddings that few places part.  A fingerprint keeps 128 places of the embedding.  Each slot
takes the place of the smallest of its own random ranks so far, so that texts of any two lengths are
sampled at places they share as often as their lengths allow.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.groups import fixed_width, linked, packed, spanning_links
from plantflow.llm.words import slices
from plantflow.sources.workspace import written

SLOTS, PERIOD = 128, 4096
#: Bytes of text, in all columns, that are walked through together.
TEXT_BYTES = 6_000_000
#: With fewer texts left to walk through, each is finished alone.
FEW = 12
#: Slots in each key by which likely copies meet, and the number of keys.
BAND_SLOTS, BANDS = 4, 32


@cache
def _moves() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2, PERIOD * 256, dtype=np.uint8)


@cache
def _sampled() -> tuple[list[int], list[int]]:
    """Steps at which a slot takes a new value, in order, and the slots."""
    found = []
    for slot in range(SLOTS):
        draw, step, rank = random.Random(slot), 0, 1.0
        while step < 1 << 40:
            found.append((step, slot))
            rank *= 1 - draw.random()
            step += 1 + int(math.log(1 - draw.random()) / math.log1p(-rank)) if rank < 1 else 1
    steps, slots = zip(*sorted(found), strict=True)
    return list(steps), list(slots)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """A row of 128 bytes for each text; zeros for one that is null or empty."""
    texts = [x or "" for x in texts]
    sizes = np.array([len(x) for x in texts], dtype=np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = (codes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    kinds = np.concatenate([kinds, np.zeros(4, dtype=np.uint8)])
    ends = np.cumsum(sizes)
    out, moves, (steps, slots) = np.zeros((len(texts), SLOTS), dtype=np.uint8), _moves(), _sampled()
    rows = np.flatnonzero(sizes)
    at, end = (ends - sizes)[rows], ends[rows]
    step = turn = 0

    def sample(rows: np.ndarray, at: np.ndarray, end: np.ndarray, slot: int) -> None:
        value = np.full(len(rows), 17, dtype=np.uint32)
        for k in range(4):
            value = value * np.uint32(0x01000193) + np.where(at + k < end, kinds[np.minimum(at + k, len(kinds) - 1)], 0)
        out[rows, slot] = np.where(at < end, (value ^ value >> np.uint32(15)) % np.uint32(255) + np.uint32(1), out[rows, slot])

    while len(rows) > FEW:
        while steps[turn] == step:
            sample(rows, at, end, slots[turn])
            turn += 1
        at = at + moves[((step % PERIOD) << 8) + kinds[np.minimum(at, end - 1)].astype(np.int64)]
        step += 1
        if step % 64 == 0:
            left = at < end
            rows, at, end = rows[left], at[left], end[left]
    table = moves.tobytes()
    for row, place, last in zip(rows.tolist(), at.tolist(), end.tolist(), strict=True):
        own, now, next_ = kinds[place:last].tobytes(), step, turn
        i, n = 0, len(own)
        while i < n:
            while steps[next_] == now:
                sample(np.array([row]), np.array([place + i]), np.array([last]), slots[next_])
                next_ += 1
            for now in range(now, steps[next_]):
                i += table[(now % PERIOD) << 8 | own[i]]
                if i >= n:
                    break
            now += 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of slots in which fingerprints agree."""
    return (a == b).mean(1)


def compare_texts(rows: DataFrame, keys: list[str], text: str, others: list[str]) -> DataFrame:
    """Fingerprints of a column of texts and of others, and how alike each of them is to the first.

    Returns the key columns, `<column>_print` (hexadecimal) for all and `<column>_near` (0 to 1) for the others.
    A null text counts as empty, and two empty texts are fully alike.
    """
    names = [text, *others]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch[text], TEXT_BYTES, *[batch[c] for c in others]):
                part = batch.slice(start, stop - start)
                # Texts that stand in several columns or rows are walked through once.
                every = pa.concat_arrays([pc.fill_null(part[c], "") for c in names]).dictionary_encode()
                found = fingerprints(every.dictionary.to_pylist())
                prints = found[every.indices.to_numpy()].reshape(len(names), len(part), SLOTS)
                yield pa.RecordBatch.from_arrays(
                    [*[part[k] for k in keys], *[pa.array([x.tobytes().hex() for x in p]) for p in prints], *[pa.array(likeness(prints[0], p)) for p in prints[1:]]],
                    names=[*keys, *[f"{c}_print" for c in names], *[f"{c}_near" for c in others]])

    schema = ", ".join([*[f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys], *[f"{c}_print string" for c in names], *[f"{c}_near double" for c in others]])
    return rows.select(*keys, *[F.col(c).cast("string").alias(c) for c in names]).mapInArrow(compared, schema)


def near_texts(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Links ``a``, ``b`` of documents whose fingerprints agree in at least `least` of their slots.

    Documents meet if they agree in all four slots of one of 32 bands, and are compared in full there.
    Links are enough to connect all that match within a band.  Null and empty texts link with nothing.
    """
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"], TEXT_BYTES):
                part = batch.slice(start, stop - start)
                prints = fingerprints(part["text"].to_pylist())
                bands = np.ascontiguousarray(prints[:, : BANDS * BAND_SLOTS]).view(np.uint32).astype(np.int64)
                for k in range(BANDS):
                    yield pa.record_batch([pa.array(bands[:, k] * BANDS + k), part["id"], packed(prints.ravel(), np.arange(len(part) + 1) * SLOTS)],
                                          names=["key", "id", "payload"])

    def alike(starts: np.ndarray, ids: np.ndarray, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        prints = fixed_width(payloads, SLOTS)
        a, b = spanning_links(starts, lambda i, j: likeness(prints[i], prints[j]) >= least)
        return ids[a], ids[b]

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).filter("text != ''")
    return written(linked(texts.mapInArrow(banded, "key long, id long, payload binary"), alike).distinct(), "near-texts")
