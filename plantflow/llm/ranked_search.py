"""Ranked lexical search of all documents for many items at once, by a dual-tree search.

A document's score for an item sums, over the item's terms, a weight for how rare the term is times an impact
for how often the document has it, damped and set against the document's length.  Items and documents are both
vectors over the items' terms, so a score is a dot product.  Each batch of documents is arranged as a tree whose
nodes hold the greatest value of every coordinate below them, and so are the items.  The dot product of two such
nodes bounds every score between them: if it is under the weakest score that any of the node's items still
keeps, all of these pairs are skipped at once, without losing a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantflow.llm.words import NOT_ALPHANUMERIC, distinct, slices, word_hashes
from plantflow.sources.workspace import written

#: Items are searched for together up to this many bytes of text; more of them take further passes over the documents.
ITEM_BYTES = 1 << 20
ITEM_LEAF, DOCUMENT_LEAF = 8, 64
#: Numbers in the matrix of a batch of documents.
CELLS = 1 << 22
#: Documents and words with repeats are counted besides the terms, under these numbers.
DOCUMENTS, WORDS = -1, -2


@dataclass(frozen=True)
class Tree:
    """Rows of a matrix in an order that keeps similar ones together, and halves of halves of them."""

    order: np.ndarray
    spans: list[tuple[int, int]]
    children: list[tuple[int, int] | None]
    greatest: np.ndarray  # a row for each node

    @classmethod
    def over(cls, rows: np.ndarray, leaf: int) -> Tree:
        order, spans, children, greatest = np.arange(len(rows)), [(0, len(rows))], [], []
        for first, last in spans:  # grows as nodes are split
            own = rows[order[first:last]]
            greatest.append(own.max(0))
            if last - first <= leaf:
                children.append(None)
                continue
            apart = own[:, own.var(0).argmax()]  # the coordinate in which the rows differ most
            order[first:last] = order[first:last][np.argsort(apart, kind="stable")]
            middle = (first + last) // 2
            children.append((len(spans), len(spans) + 1))
            spans += [(first, middle), (middle, last)]
        return cls(order, spans, children, np.stack(greatest))


class Best:
    """The `k` best documents of each item so far; unused places have score 0."""

    def __init__(self, items: np.ndarray, k: int) -> None:
        self.tree = Tree.over(items, ITEM_LEAF)
        self.items = items[self.tree.order]
        self.scores = np.zeros((len(items), k), dtype=items.dtype)
        self.ids = np.full((len(items), k), np.iinfo(np.int64).max)

    def search(self, documents: np.ndarray, ids: np.ndarray) -> None:
        found = Tree.over(documents, DOCUMENT_LEAF)
        documents, ids = documents[found.order], ids[found.order]
        bounds = self.tree.greatest @ found.greatest.T
        waiting = [(0, 0)]
        while waiting:
            item, document = waiting.pop()
            first, last = self.tree.spans[item]
            if bounds[item, document] < max(1, self.scores[first:last, -1].min()):
                continue
            few, many = self.tree.children[item], found.children[document]
            if few is None and many is None:
                self._keep(first, last, documents, ids, *found.spans[document])
                continue
            pairs = [(x, y) for x in few or (item,) for y in many or (document,)]
            waiting += sorted(pairs, key=lambda pair: bounds[pair])  # the likeliest is next

    def _keep(self, first: int, last: int, documents: np.ndarray, ids: np.ndarray, start: int, end: int) -> None:
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[first:last], self.items[first:last] @ documents[start:end].T], axis=1)
        named = np.concatenate([self.ids[first:last], np.broadcast_to(ids[start:end], (last - first, end - start))], axis=1)
        top = np.lexsort((named, -scores), axis=1)[:, :k]
        self.scores[first:last], self.ids[first:last] = np.take_along_axis(scores, top, 1), np.take_along_axis(named, top, 1)


def _terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and for each text and term of the vocabulary in it: the text, the term, how often."""
    words, bounds = word_hashes(texts, NOT_ALPHANUMERIC)
    at = np.searchsorted(vocabulary, words)
    known = np.flatnonzero(vocabulary[np.minimum(at, len(vocabulary) - 1)] == words)
    text = np.searchsorted(bounds, known, side="right") - 1
    pairs, often = np.unique(text * len(vocabulary) + at[known], return_counts=True)
    return np.diff(bounds), pairs // len(vocabulary), pairs % len(vocabulary), often


def _term_counts(documents: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many documents each term stands, with the numbers of documents and words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, words, counts = 0, 0, np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                sizes, _, terms, _ = _terms(batch["text"].slice(start, stop - start), vocabulary)
                n, words, counts = n + int((sizes > 0).sum()), words + int(sizes.sum()), counts + np.bincount(terms, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([DOCUMENTS, WORDS, *held], pa.int64()), pa.array([n, words, *counts[held]], pa.int64())], names=["term", "n"])

    totals = documents.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in totals.collect()}  # one row for each term of the items at most


def _highest(found: DataFrame, k: int, *keys: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def _searched(documents: DataFrame, numbers: list[int], texts: list[str], k: int) -> DataFrame:
    """The best documents of each batch of documents for each item: item, doc_id, score."""
    words, bounds = word_hashes(pa.array(texts), NOT_ALPHANUMERIC)
    vocabulary = distinct(words)
    counts = _term_counts(documents, vocabulary)
    n, total = counts.get(DOCUMENTS, 0), max(1, counts.get(WORDS, 0))
    held = np.array([counts.get(i, 0) for i in range(len(vocabulary))])
    weight = np.floor(1000 * np.log((2 * n + 2) / (2 * held + 1)))
    items = np.zeros((len(texts), len(vocabulary)))
    items[np.repeat(np.arange(len(texts)), np.diff(bounds)), np.searchsorted(vocabulary, words)] = 1
    items *= weight
    if items.sum(1).max() * 10**6 >= 1 << 53:  # beyond this, sums of doubles are no longer exact
        items = items.astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items, k)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                sizes, text, term, often = _terms(part["text"], vocabulary)
                length = np.array([8 * (10 + 90 * int(x) * n // total) for x in sizes])
                impact = 1_000_000_000 * often // (1000 * often + length[text])
                step = max(DOCUMENT_LEAF, CELLS // len(vocabulary))
                for first in range(0, len(part), step):
                    a, b = np.searchsorted(text, [first, first + step])
                    matrix = np.zeros((min(step, len(part) - first), len(vocabulary)), dtype=items.dtype)
                    matrix[text[a:b] - first, term[a:b]] = impact[a:b]
                    best.search(matrix, part["doc_id"].slice(first, step).to_numpy())
        item, place = np.nonzero(best.scores)
        yield pa.record_batch([pa.array(np.array(numbers)[best.tree.order[item]]), pa.array(best.ids[item, place]),
                               pa.array(best.scores[item, place].astype(np.int64))], names=["item", "doc_id", "score"])

    return documents.filter("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, in lower case for A-Z; an item's
    repeated terms count once.  Equal scores go by doc_id.  Null and empty texts have no terms: such items get no
    rows, and such documents are never found.  Rows that repeat both item_id and text are one item.  Documents
    without doc_id count in the statistics but cannot be named, so they are not ranked.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = items.select("item_id", F.col("text").cast("string")).filter(r"text rlike '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]'").distinct()
    asked = written(asked.withColumn("item", F.monotonically_increasing_id()), "searched-items")
    passes = 1 + int(asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // ITEM_BYTES
    found = None
    for turn in range(passes):
        own = asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).select("item", "text").collect()  # about ITEM_BYTES
        if own:
            best = _searched(documents, [r["item"] for r in own], [r["text"] for r in own], k)
            found = best if found is None else found.unionByName(best)
    if found is None:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    # Each task reports k documents for each item; these meet in several tasks first, then in one for each item.
    dealt = _highest(found.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "item", "share")
    return _highest(dealt, k, "item").join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
