"""Link the members of groups without emitting all pairs of a group.

Rows that share a key are compared inside one task with numpy, and only links
that join something new leave it: at most a few per row, however large the
group.  Groups too large for a task are handed on whole and compared block by
block in many tasks, so no group is cut short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.sources.workspace import written

#: By default, groups of up to this many rows report all their links, larger ones a spanning forest.
FEW = 16

#: work(starts, ids, payloads): links within groups, whose first rows `starts` tells (and the end).
Work = Callable[[np.ndarray, np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray]]
Match = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fixed_width(payloads: pa.Array, width: int) -> np.ndarray:
    """Binary values of one length as a matrix of bytes."""
    start = np.frombuffer(payloads.buffers()[1], dtype=np.int32)[payloads.offset] if len(payloads) else 0
    flat = np.frombuffer(payloads.buffers()[2] or b"", dtype=np.uint8)
    return flat[start : start + width * len(payloads)].reshape(-1, width)


def spanning_links(starts: np.ndarray, match: Match, few: int = FEW) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that `match`, enough of them to connect all that do.

    Groups of up to `few` rows are compared together and report all pairs that match.
    """
    sizes = np.diff(starts)
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    end = np.repeat(np.where(sizes <= few, starts[1:], 0), sizes)
    row = np.arange(len(end))
    for apart in range(1, few):
        row = row[row + apart < end[row]]
        if not len(row):
            break
        near = row[match(row, row + apart)]
        found.append((near, near + apart))
    for g in np.flatnonzero(sizes > few):
        first, last = starts[g], starts[g + 1]
        part = np.arange(first, last)  # of each row, the smallest row that it is connected with so far
        for i in range(first, last - 1):
            others = np.arange(i + 1, last)
            others = others[part[i + 1 - first :] != part[i - first]]
            if not len(others):
                continue
            others = others[match(np.full(len(others), i), others)]
            joined, at = np.unique(part[others - first], return_index=True)
            if len(joined):
                found.append((np.full(len(joined), i), others[at]))
                part[np.isin(part, joined)] = part[i - first]
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return a, b


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each of `n` rows, the smallest row that it can reach over the links between `a` and `b`."""
    lowest = np.arange(n)
    while True:
        one, other = lowest[a], lowest[b]
        apart = one != other
        if not apart.any():
            return lowest
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(lowest, np.maximum(one, other), np.minimum(one, other))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]


def _runs(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


OUT = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64()), ("payload", pa.binary())])


def _linked(work: Work, most: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of the groups in sorted batches; groups of over `most` bytes pass through as they are."""

    def links(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        keys, ids = (table[c].to_numpy() for c in ("key", "id"))
        payloads = table["payload"].chunk(0) if table.num_rows else pa.array([], pa.binary())
        a, b = work(_runs(keys), ids, payloads)
        other = a != b
        a, b = a[other], b[other]
        return pa.record_batch([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.binary())], schema=OUT)

    def passed(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch["id"], pa.nulls(len(batch), pa.int64()), batch["key"], batch["payload"]], schema=OUT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows so far of the last group
        key, size, large = None, 0, False
        for batch in batches:
            if not len(batch):
                continue
            keys = batch["key"].to_numpy()
            starts = _runs(keys)
            if keys[0] == key:
                head, rest = batch.slice(0, starts[1]), starts[1]
                held.append(head)
                size += head.nbytes
                if most and size > most:
                    large = True
                if large:
                    yield from map(passed, held)
                    held = []
                if rest == len(batch):
                    continue
            else:
                rest = 0
            whole = batch.slice(rest, starts[-2] - rest)
            if held or len(whole):
                yield links(pa.Table.from_batches([*held, whole]))
            held = [batch.slice(starts[-2])]
            key, size, large = keys[-1], held[0].nbytes, False
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def linked(rows: DataFrame, work: Work, most: int = 32_000_000) -> DataFrame:
    """Links ``a``, ``b`` that `work` finds among rows (key long, id long, payload binary) of one key.

    A group of over `most` bytes is cut into blocks, and each two blocks meet in a task of their own.
    """
    schema = "a long, b long, key long, payload binary"
    rows = rows.select("key", "id", "payload").filter("key is not null and id is not null")
    found = written(rows.repartition("key").sortWithinPartitions("key").mapInArrow(_linked(work, most), schema), "links")
    links, large = found.filter("b is not null").select("a", "b"), found.filter("b is null")
    if large.isEmpty():
        return links
    half = most // 2
    blocks = large.groupBy("key").agg(
        F.greatest(F.lit(2), F.ceil(F.sum(F.length("payload") + 16) / half)).cast("int").alias("blocks"))
    dealt = (large.join(blocks, "key")
             .withColumn("own", F.pmod(F.xxhash64("a"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .filter("own != other")
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                     F.col("a").alias("id"), "payload"))
    more = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_linked(work, None), schema)
    return links.unionByName(more.select("a", "b"))


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of an array, as its bytes, from each bound to the next."""
    data = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Shared:
    """How many values each of several sets (arrays of distinct values) shares with all of them."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(x) for x in sets])
        _, self._token = np.unique(np.concatenate(sets), return_inverse=True)
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self._token, kind="stable")]
        self._at = np.concatenate([[0], np.cumsum(np.bincount(self._token))])
        self._own = np.concatenate([[0], np.cumsum(self.sizes)])

    def similar(self, i: int, percent: int) -> np.ndarray:
        """Whether the common part of set i and each set holds at least `percent` of their union."""
        own = self._token[self._own[i] : self._own[i + 1]]
        many = self._at[own + 1] - self._at[own]
        where = np.repeat(self._at[own] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        common = np.bincount(self._holders[where], minlength=len(self.sizes))
        return 100 * common >= percent * (self.sizes[i] + self.sizes - common)
