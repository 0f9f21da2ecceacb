"""Lines that repeat earlier ones, exactly or nearly: an exact set-similarity join.

A line's set holds its distinct words.  Words are ordered by rarity over the whole corpus,
counted in a table of fixed size.  Two sets that share at least 80 % of their union share a word among the rarest fifth
of each (the prefix), so lines meet by prefix words only.  Length, position and a 128-bit
summary of the set rule out most others there.  The rest forms families, within which the full sets are
compared.  Lines are told apart by the 64-bit hashes of all their words.  Sets hold 32 bits of each, so two sets may
look equal and still differ in a word, which the comparison takes into account.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.groups import Shared, fixed_width, linked, lowest_linked, packed, spanning_links
from plantflow.llm.words import mixed, slices, word_hashes
from plantflow.operators.components import connected_components
from plantflow.sources.workspace import written

COUNTERS, BLOCK = 1 << 20, 1 << 14
PERCENT = 80
#: Lines of a group that are compared all at once, and pairs compared in one step.
MANY, PAIRS = 4096, 1 << 18


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for start, stop in slices(batch["text"]):
            words, _ = word_hashes(batch["text"].slice(start, stop - start))
            counts += np.bincount((words & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    if counts.any():
        blocks = np.arange(0, COUNTERS, BLOCK)
        yield pa.record_batch([pa.array(blocks, pa.int32()), packed(counts, np.arange(len(blocks) + 1) * BLOCK)], names=["block", "counts"])


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How frequent the words of each counter are over all texts, in steps of a quarter power of two."""
    def total(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(BLOCK, dtype=np.int64)
        for x in rows["counts"]:
            counts += np.frombuffer(x, dtype=np.int64)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "steps": [(4 * np.log2(counts + 1)).astype(np.uint8).tobytes()]})

    out = np.zeros(COUNTERS, dtype=np.uint8)
    counted = documents.select(F.col("text").cast("string")).mapInArrow(_counted, "block int, counts binary")
    for block, steps in counted.groupBy("block").applyInPandas(total, "block int, steps binary").collect():
        out[block : block + BLOCK] = np.frombuffer(steps, dtype=np.uint8)
    return out


def _split(rarity: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                split = pc.split_pattern(pc.fill_null(part["text"], ""), "\n")
                own = pc.list_parent_indices(split).to_numpy()
                number = np.arange(len(own)) - np.searchsorted(own, own)
                words, bounds = word_hashes(pc.list_flatten(split))
                step = rarity[(words & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                line = np.repeat(np.arange(len(own), dtype=np.uint64), np.diff(bounds))
                key, at = np.unique(line << np.uint64(40) | step << np.uint64(32) | words >> np.uint64(32), return_index=True)
                line, tokens = (key >> np.uint64(40)).astype(np.int64), key.astype(np.uint32)
                bounds = np.searchsorted(line, np.arange(len(own) + 1))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                digest = np.zeros(len(own), dtype=np.uint64)
                if len(full):
                    digest[full] = mixed(np.add.reduceat(mixed(words[at]), bounds[full]) + sizes[full].astype(np.uint64))
                ids, rows = (part[c].take(pa.array(own)) for c in ("doc_id", "row"))
                order = np.lexsort((number, rows.to_numpy(), pc.fill_null(ids, -(1 << 63)).to_numpy(), digest))
                first = np.concatenate([[True], digest[order][1:] != digest[order][:-1]]) if len(order) else order
                keep = np.zeros(len(own), dtype=bool)
                keep[order[first]] = True
                keep &= sizes > 0
                held = packed(tokens[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(np.where(keep, sizes, 0))]))
                yield pa.record_batch([ids, rows, pa.array(number, pa.int32()), pa.array(digest.view(np.int64), mask=sizes == 0),
                                       pc.if_else(pa.array(keep), held, pa.scalar(None, pa.binary()))],
                                      names=["doc_id", "row", "line", "digest", "tokens"])

    return run


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of each line's prefix: the line's size, the word's place and the set's summary."""
    for batch in batches:
        if not len(batch):
            continue
        offsets = np.frombuffer(batch["tokens"].buffers()[1], dtype=np.int32)[batch["tokens"].offset :][: len(batch) + 1] // 4
        tokens = np.frombuffer(batch["tokens"].buffers()[2], dtype=np.uint32)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        sizes = np.diff(offsets)
        bit = (tokens * np.uint32(0x9E3779B1) >> np.uint32(25)).astype(np.uint64)
        flag = np.uint64(1) << (bit & np.uint64(63))
        low, high = (np.bitwise_xor.reduceat(np.where(bit >> np.uint64(6) == half, flag, np.uint64(0)), offsets[:-1]) for half in (0, 1))
        prefix = sizes - -(-sizes * PERCENT // 100) + 1
        line = np.repeat(np.arange(len(batch)), prefix)
        place = np.arange(len(line)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
        facts = np.stack([sizes[line].astype(np.uint64) | place.astype(np.uint64) << np.uint64(32), low[line], high[line]], axis=1)
        for start in range(0, len(line), 100_000):
            end = min(start + 100_000, len(line))
            yield pa.record_batch([pa.array(tokens[offsets[line[start:end]] + place[start:end]].astype(np.int64)), batch["digest"].take(pa.array(line[start:end])),
                                   packed(facts[start:end].ravel(), np.arange(end - start + 1) * 3)], names=["key", "id", "payload"])


def _likely(starts: np.ndarray, ids: np.ndarray, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the lines of each group that pass the length, position and summary filters.

    Sorted by length, a line meets only the lines up to a quarter longer.  Groups of over `MANY` lines are compared
    line by line, which skips those already connected.
    """
    facts = np.ascontiguousarray(fixed_width(payloads, 24)).view(np.uint64)
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) << 32
    length = (facts[:, 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.argsort(group + length, kind="stable")
    facts, ids, size = facts[order], ids[order], length[order]
    place, low, high = (facts[:, 0] >> np.uint64(32)).astype(np.int64), facts[:, 1].copy(), facts[:, 2].copy()
    after = size - place

    def match(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        both = size[i] + size[j]
        most = np.minimum(place[i], place[j]) + np.minimum(after[i], after[j])
        out = (100 + PERCENT) * most >= PERCENT * both
        i, j, both = i[out], j[out], both[out]
        apart = np.bitwise_count(low[i] ^ low[j]).astype(np.int64) + np.bitwise_count(high[i] ^ high[j])  # at most the words that only one has
        out[out] = (100 + PERCENT) * apart <= (100 - PERCENT) * both
        return out

    row = np.arange(len(size))
    others = np.searchsorted(group + size, group + size * 100 // PERCENT, "right") - row - 1
    large = np.diff(starts) > MANY
    others[np.repeat(large, np.diff(starts))] = 0
    found = [spanning_links(starts[g : g + 2], match) for g in np.flatnonzero(large)]
    before = np.concatenate([[0], np.cumsum(others)])
    edges = np.unique(np.searchsorted(before, np.arange(0, before[-1] + PAIRS, PAIRS)).clip(max=len(size)))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        i = np.repeat(row[first:last], others[first:last])
        j = np.arange(before[first], before[last]) - before[i] + i + 1
        near = match(i, j)
        found.append((i[near], j[near]))
    lowest = lowest_linked(len(size), *(np.concatenate([row[:0], *x]) for x in zip(*found, strict=True))) if found else row
    return ids, ids[lowest]


def _repeats(starts: np.ndarray, ids: np.ndarray, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each line that an earlier one of its family matches, with one such line."""
    found = []
    for first, last in zip(starts[:-1], starts[1:], strict=True):
        rows = [x.as_buffer() for x in payloads[first:last]]
        order = sorted(range(last - first), key=lambda i: tuple(np.frombuffer(rows[i], dtype=np.int64, count=3)))
        shared = Shared([np.frombuffer(rows[i], dtype=np.uint32, offset=24) for i in order])
        for i in range(1, len(order)):
            near = np.flatnonzero(shared.similar(i, PERCENT)[:i])
            if 100 * (shared.sizes[i] - 1) < PERCENT * (shared.sizes[i] + 1):  # too short for sets that look equal but are not
                near = [j for j in near if rows[order[j]][24:] != rows[order[i]][24:]]
            if len(near):
                found.append((first + order[i], first + order[near[0]]))
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return ids[a], ids[b]


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines to remove from each document: all that match an earlier line.

    Lines match if their sets of words share at least 80 % of their union.  A line is earlier if its document has the
    smaller doc_id, null being smallest, or if it comes first there.  Words are runs of anything but ASCII white
    space, in lower case for A-Z; lines without words are never removed.  Returns doc_id, row (the
    hash of doc_id and text, which tells rows of one doc_id apart), n_lines and removed (line numbers
    from 0, sorted).  Rows that repeat doc_id and text have one row here, which holds for each of them.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    lines = written(rows.mapInArrow(_split(word_rarity(documents)), "doc_id long, row long, line int, digest long, tokens binary"), "lines")
    firsts = (lines.filter("digest is not null").groupBy("digest")
              .agg(F.min(F.struct("doc_id", "row", "line")).alias("first")))
    firsts = written(firsts, "first-lines")
    sets = lines.filter("tokens is not null")
    families = written(connected_components(linked(sets.select("digest", "tokens").mapInArrow(_prefixes, "key long, id long, payload binary"), _likely)), "line-families")
    members = families.select(F.col("node").alias("digest"), F.col("component").alias("key")).join(firsts, "digest")
    full = (sets.join(members.hint("merge"), "digest").filter(F.struct("doc_id", "row", "line").eqNullSafe(F.col("first")))
            .select("key", F.col("digest").alias("id"), "doc_id", "row", "line", "tokens"))
    near = linked(full.mapInArrow(_placed, "key long, id long, payload binary"), _repeats).select(F.col("a").alias("digest")).distinct()
    known = firsts.join(near.withColumn("near", F.lit(True)), "digest", "left")
    later = F.col("first").isNotNull() & ~F.struct("doc_id", "row", "line").eqNullSafe(F.col("first"))
    removed = F.when(F.coalesce("near", F.lit(False)) | later, F.col("line"))
    return (lines.drop("tokens").join(known, "digest", "left").select("doc_id", "row", "line", removed.alias("removed"))
            .groupBy("doc_id", "row").agg((F.max("line") + 1).cast("long").alias("n_lines"), F.array_sort(F.collect_set("removed")).alias("removed")))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = pc.fill_null(batch["doc_id"], -(1 << 63)).to_pylist()
        places = zip(ids, batch["row"].to_pylist(), batch["line"].to_pylist(), batch["tokens"].to_pylist(), strict=True)
        payloads = [np.array(place, dtype=np.int64).tobytes() + tokens for *place, tokens in places]
        yield pa.record_batch([batch["key"], batch["id"], pa.array(payloads, pa.binary())], names=["key", "id", "payload"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents without lines that match an earlier one, and without documents of which no word is left.

    Documents that had no words before stay as they are.  An `n_chars` column gets the new length; all others stay.
    """
    repeats = repeated_lines(documents).filter(F.size("removed") > 0).select(F.col("row").alias("repeats row"), F.col("removed").alias("repeated lines"))
    row = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    joined = documents.join(repeats.hint("merge"), row == F.col("repeats row"), "left")
    numbered = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("repeated lines", i))
    text = F.when(F.col("repeated lines").isNull(), F.col("text")).otherwise(F.array_join(numbered, "\n"))
    out = joined.withColumn("text", text).filter(F.col("repeated lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("repeated lines").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return out.select([F.col(f"`{c}`") for c in documents.columns])
