"""Remove passages that stand anywhere else in the corpus, by prefix-partitioned suffix trees.

A window of 35 words is repeated if another suffix of the corpus starts with the same words, that is, if the two
suffixes part below an inner node of the suffix tree that is at least 35 words deep.  No task could hold the whole
tree, so suffixes are split into groups of equal content that each fit into memory.

To find its group, each window is represented by the smallest hash among its runs of 12 words.  Equal windows have the
same run at the same place, and neighbouring windows mostly share theirs, so one stretch of text carries about
twelve suffixes into a group.  Groups of one stretch end there.  In each of the others, a task builds the tree of
its suffixes level by level, each twice as deep as the last.  If a run stands in very many places, its group
would be too large: there the prefix is as long as the window itself, and counting suffixes is all that is left.

Documents are packed into compressed blocks first, and places are positions within a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.groups import packed
from plantflow.llm.words import AS_WRITTEN, WHITE_SPACE, mixed, slices, word_hashes
from plantflow.sources.workspace import written

WINDOW_WORDS, RUN_WORDS = 35, 12
#: Stretches of text in a group that still gets a tree, and bytes of text whose trees are built at once.
MANY, TREE_BYTES = 10_000, 4_000_000

KEYED = pa.schema([("key", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("places", pa.binary())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch.slice(start, stop - start))
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["rows"])


def _rows(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all().combine_chunks()


def _words(rows: pa.Table) -> list[list[bytes]]:
    return [x.as_buffer().to_pybytes().split() if x.is_valid else [] for x in rows["text"]]


def _pairs(places: pa.Scalar) -> np.ndarray:
    """(first window, number of windows) of each stretch, from one or several packed lists."""
    held = b"".join(places.as_py() or []) if isinstance(places, pa.ListScalar) else places.as_py()
    return np.frombuffer(held, dtype=np.int32).reshape(-1, 2)


def _stretches(at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut places into runs of neighbours with one value in `own`: where each run begins, and its length."""
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(own) != 0), [True]])) if len(at) else np.zeros(1, dtype=np.int64)
    return edges[:-1], np.diff(edges)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return mixed(out)


def _smallest(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each place, where the smallest of the next `span` hashes stands; the first one if several do."""
    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[b] < hashes[a], b, a)

    at, width = np.arange(len(hashes)), 1
    while width < span:
        step = min(width, span - width)
        at, width = better(at[: len(at) - step], at[step:]), width + step
    return at


def _grouped(keys: np.ndarray, block: int, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each key of a block, with all its stretches."""
    order = np.argsort(keys, kind="stable")
    keys, pairs = keys[order], np.stack([at[order], n[order]], axis=1).astype(np.int32)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, dtype=np.int64)
    return pa.record_batch([pa.array(keys[edges[:-1]].view(np.int64)), pa.array(np.full(len(edges) - 1, block)), pa.array(np.diff(edges)),
                            packed(pairs.ravel(), edges * 2)], schema=KEYED)


def _represented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that share a smallest run, by its hash."""
    for batch in batches:
        for block, packed_rows in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
            words, bounds = word_hashes(_rows(packed_rows)["text"].combine_chunks(), WHITE_SPACE, AS_WRITTEN)
            hashes = _run_hashes(words, RUN_WORDS)
            run = _smallest(hashes, WINDOW_WORDS - RUN_WORDS + 1)
            left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))  # words to the end of the text
            window = np.flatnonzero(left >= WINDOW_WORDS)
            first, n = _stretches(window, run[window])
            yield _grouped(hashes[run[window[first]]], block, window[first], n)


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose key stands in at least two places, with the number of these as `total`."""
    totals = rows.groupBy("key").agg(F.sum("n").alias("total")).filter("total > 1")
    return rows.join(totals.hint("merge"), "key")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each stretch."""
    for batch in batches:
        for block, packed_rows, groups in zip(batch["block"].to_pylist(), batch["rows"], batch["groups"].to_pylist(), strict=True):
            words = [x for own in _words(_rows(packed_rows)) for x in own]
            found = [(g["key"], at, n) for g in groups for at, n in np.frombuffer(g["places"], dtype=np.int32).reshape(-1, 2).tolist()]
            keys, at, n = zip(*found, strict=True)
            texts = [b" ".join(words[i : i + k + WINDOW_WORDS - 1]) for i, k in zip(at, n, strict=True)]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array([block] * len(keys), pa.int64()), pa.array(at, pa.int32()), pa.array(n, pa.int32()),
                                   pa.array(texts, pa.binary()).cast(pa.string())], names=["key", "block", "at", "n", "words"])


def _whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the stretches, by the hash of all its words."""
    for batch in batches:
        for block, packed_rows, groups in zip(batch["block"].to_pylist(), batch["rows"], batch["groups"].to_pylist(), strict=True):
            words, _ = word_hashes(_rows(packed_rows)["text"].combine_chunks(), WHITE_SPACE, AS_WRITTEN)
            pairs = np.concatenate([np.frombuffer(g["places"], dtype=np.int32).reshape(-1, 2) for g in groups])
            window = np.repeat(pairs[:, 0] - np.cumsum(pairs[:, 1]) + pairs[:, 1], pairs[:, 1]) + np.arange(pairs[:, 1].sum())
            yield _grouped(_run_hashes(words, WINDOW_WORDS)[window], block, window, np.ones(len(window), dtype=np.int32))


def deep_suffixes(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Which of the suffixes at `starts` share an inner node of their tree at `depth` words or below.

    `words` are numbers, and `depth` of them follow from each start on.  The nodes of one level are numbered by
    the two nodes, half as deep, that their path is made of.
    """
    node, level = np.unique(words, return_inverse=True)[1].astype(np.uint64), 1
    while level < depth:
        step = min(level, depth - level)
        node, level = np.unique(node[: len(node) - step] << np.uint64(32) | node[step:], return_inverse=True)[1].astype(np.uint64), level + step
    return np.bincount(node[starts].astype(np.int64), minlength=1)[node[starts].astype(np.int64)] > 1


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about `TREE_BYTES` from batches sorted by key, none of which cuts a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= TREE_BYTES:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            yield table.slice(0, last)
            held = table.slice(last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _in_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that stand in several places of their group."""
    for table in _whole_groups(batches):
        if not len(table):
            continue
        split = pc.split_pattern(table["words"].combine_chunks(), " ")
        n, at = table["n"].to_numpy().astype(np.int64), table["at"].to_numpy()
        begin = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])[:-1]
        own = np.repeat(np.arange(len(n)), n)
        turn = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
        deep = deep_suffixes(pc.list_flatten(split).dictionary_encode().indices.to_numpy(), begin[own] + turn, WINDOW_WORDS)
        own, place = own[deep], at[own[deep]] + turn[deep]
        first, length = _stretches(place, own)
        pairs = np.stack([place[first], length], axis=1).astype(np.int32)
        yield pa.record_batch([table["block"].combine_chunks().take(pa.array(own[first])), packed(pairs.ravel(), np.arange(len(first) + 1) * 2)],
                              names=["block", "places"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed_rows, places in zip(batch["rows"], batch["found"], strict=True):
            rows = _rows(packed_rows)
            words, pairs = _words(rows), _pairs(places)
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in words])]).astype(np.int64)
            edges = np.zeros(bounds[-1] + 1, dtype=np.int64)
            np.add.at(edges, pairs[:, 0], 1)
            np.add.at(edges, pairs[:, 0] + pairs[:, 1] + WINDOW_WORDS - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            texts, removed = [], []
            for own, a, b in zip(words, bounds[:-1], bounds[1:], strict=True):
                cut = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
                removed.append([{"first": x, "end": y} for x, y in cut])
                kept, before = [], 0
                for x, y in cut:
                    kept += own[before:x]
                    before = y
                texts.append(b" ".join(kept + own[before:]))
            spans = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([rows["doc_id"].combine_chunks(), pa.array(np.diff(bounds)), pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])),
                                   pa.array(removed, spans), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "removed", "kept"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each text without the words of passages that also stand anywhere else, in the same text or another.

    A passage is 35 consecutive words.  All its occurrences go, the first one too, and each is judged on the texts as
    they were.  Returns one row per row of `documents`: doc_id, n_words, n_removed, removed (stretches of
    words, from `first` on and before `end`, counted from 0) and kept (the other words joined by one space).  Words are
    runs of anything but ASCII white space, compared as they are written.  Null and empty texts have no words;
    shorter texts than a passage stay whole.  Rows that repeat a text of 35 words or more lose all of it.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = written(texts.mapInArrow(_blocks, "rows binary").withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    keyed = "key long, block long, n long, places binary"
    runs = written(blocks.mapInArrow(_represented, keyed), "runs")
    shared = written(_shared(runs).groupBy("block", (F.col("total") > MANY).alias("large"))
                     .agg(F.collect_list(F.struct("key", "places")).alias("groups")), "shared-runs")  # at most a block's runs

    def with_rows(large: bool) -> DataFrame:
        return blocks.join(shared.filter(F.col("large") == large).hint("merge"), "block").select("block", "rows", "groups")

    stretches = with_rows(False).mapInArrow(_texts, "key long, block long, at int, n int, words string")
    found = stretches.repartition("key").sortWithinPartitions("key").mapInArrow(_in_trees, "block long, places binary")
    if not shared.filter("large").isEmpty():
        found = found.unionByName(_shared(with_rows(True).mapInArrow(_whole_windows, keyed)).select("block", "places"))
    found = found.groupBy("block").agg(F.collect_list("places").alias("found"))
    return (blocks.join(found.hint("merge"), "block", "left").select("rows", "found")
            .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, removed array<struct<first:int,end:int>>, kept string"))
