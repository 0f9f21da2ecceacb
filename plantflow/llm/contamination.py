"""Benchmark passages in documents, found over a positional inverted index.

Benchmark items are cut into windows of 13 consecutive words.  The index stores the
postings (document, position) of words that are rare in the benchmark, five for each
window.  Counted over the index, the three rarest of each window become its anchors.
Shifted by the anchors' places in their item, the lists are intersected: only starts on
which three anchors agree go on.  There, the document is compared with the item word for
word.  The index holds all letters in lower case, which is quick; the last comparison is
the exact one, in which only A-Z match without regard to case.

Everything here is DataFrame operations.  Tables made from the benchmark are written
first, so that joins with them are broadcast only if their measured size allows it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantflow.sources.workspace import written

WINDOW_WORDS, INDEXED, ANCHORS = 13, 5, 3
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, as they are written; none for null."""
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), _BETWEEN_WORDS), "")


def lowered(found: Column) -> Column:
    """Words with A-Z in lower case, all other letters as they are."""
    return F.transform(found, lambda x: F.translate(x, string.ascii_uppercase, string.ascii_lowercase))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Each different text that has words, as (item, item_words), with the item_ids that have it."""
    found = benchmark.select(F.col("item_id").cast("string").alias("item_id"), lowered(words("text")).alias("item_words"))
    return (found.filter(F.size("item_words") > 0).groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("item", F.xxhash64("item_words")))


def _window_places(items: DataFrame) -> DataFrame:
    """Words of each window of each item: item, window, place (in the item), term.

    An item of fewer than 13 words is one window.
    """
    last = F.greatest(F.lit(0), F.size("item_words") - WINDOW_WORDS)
    placed = items.select("item", "item_words", F.explode(F.sequence(F.lit(0), last)).alias("window"))
    return (placed.select("item", "window", F.posexplode(F.slice("item_words", F.col("window") + 1, WINDOW_WORDS)).alias("place", "term"))
            .select("item", "window", (F.col("place") + F.col("window")).alias("place"), F.lower("term").alias("term")))


def _postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The index of these terms: term, doc_id, position, for documents that have an id."""
    placed = documents.filter("doc_id is not null").select("doc_id", F.posexplode(words("text")).alias("position", "term"))
    return placed.withColumn("term", F.lower("term")).join(terms, "term")


def aligned(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Places where anchors of an item stand in a document: doc_id, item, start, place, needed.

    `start` is where the item would begin in the document, and can lie before it.  `needed` is the
    number of anchors that every window of the item has.
    """
    own = Window.partitionBy("item", "window")
    windows = _window_places(items).withColumn("uses", F.count(F.lit(1)).over(Window.partitionBy("term")))
    rare = (windows.withColumn("rank", F.row_number().over(own.orderBy("uses", F.length("term").desc(), "place")))
            .filter(F.col("rank") <= INDEXED).select("item", "window", "place", "term"))
    rare = written(rare, "benchmark-terms")
    index = written(_postings(documents, written(rare.select("term").distinct(), "indexed-terms")), "postings")
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    anchors = (rare.join(counts, "term", "left").withColumn("absent", F.max(F.col("n").isNull()).over(own))
               .withColumn("rank", F.row_number().over(own.orderBy("n", "place")))
               .withColumn("needed", F.least(F.count(F.lit(1)).over(own), F.lit(ANCHORS)))
               .filter((F.col("rank") <= ANCHORS) & ~F.col("absent"))
               .groupBy("item", "place", "term").agg(F.min("needed").alias("needed")))
    return (index.join(written(anchors, "anchors"), "term")
            .select("doc_id", "item", (F.col("position") - F.col("place")).alias("start"), "place", "needed"))


def _found(likely: Column, own: Column) -> Column:
    """Windows of a likely item that stand in the document's words: (first, last, item_ids) of each."""
    size = F.size(likely["item_words"])
    from_, to = F.greatest(likely["start"], F.lit(0)), F.least(likely["start"] + size, F.size(own))
    length = F.least(F.lit(WINDOW_WORDS), size)
    there = lowered(F.slice(own, from_ + 1, F.greatest(to - from_, F.lit(0))))
    starts = F.when(to - from_ >= length, F.sequence(F.lit(0), to - from_ - length)).otherwise(F.array().cast("array<int>"))
    same = F.filter(starts, lambda i: F.slice(there, i + 1, length) == F.slice(likely["item_words"], from_ - likely["start"] + i + 1, length))
    return F.transform(same, lambda i: F.struct((from_ + i).alias("first"), (from_ + i + length - 1).alias("last"), likely["item_ids"].alias("item_ids")))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in an occurrence of a benchmark window.

    Returns one row per row of `documents`: doc_id, n_words, n_hit (words inside any occurrence),
    n_items (items that have occurring windows), items (their ids, sorted as strings) and
    contaminated, true if at least a twentieth of the words, and one, are hit.  Null and empty texts
    have no words and are clean, as is a row without doc_id, which no posting can name.
    """
    items = written(benchmark_items(benchmark), "benchmark-items")
    starts = (aligned(documents, items).groupBy("doc_id", "item", "start")
              .agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed")).filter("n >= needed"))
    likely = written(starts.join(items, "item").groupBy("doc_id")
                     .agg(F.collect_list(F.struct("start", "item_words", "item_ids")).alias("likely")), "likely")
    # The likely places grow with the documents, so they are never broadcast.
    joined = documents.select("doc_id", "text").join(likely.hint("merge"), "doc_id", "left").select("doc_id", words("text").alias("words"), "likely")
    windows = F.when(F.col("likely").isNotNull(), F.flatten(F.transform("likely", lambda x: _found(x, F.col("words")))))
    found = joined.select("doc_id", F.size("words").cast("long").alias("n_words"), windows.alias("found"))
    hit = F.array_distinct(F.flatten(F.transform("found", lambda x: F.sequence(x["first"], x["last"]))))
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda x: x["item_ids"]))))
    counted = found.select("doc_id", "n_words", F.coalesce(F.size(hit), F.lit(0)).cast("long").alias("n_hit"),
                           F.coalesce(ids, F.array().cast("array<string>")).alias("items"))
    return counted.select("doc_id", "n_words", F.greatest("n_hit", F.lit(0)).alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items",
                          ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def proximity_matches(documents: DataFrame, benchmark: DataFrame, slack: int = 5) -> DataFrame:
    """Places where three anchors of an item stand about as in the item: doc_id, item_id, start.

    The starts that they imply for the item differ by less than twice `slack`.  Such places may be
    edited copies of a passage; exact ones are among them.
    """
    items = written(benchmark_items(benchmark), "benchmark-items")
    block = F.floor(F.col("start") / F.lit(slack))
    near = (aligned(documents, items).withColumn("block", F.explode(F.array(block, block + 1)))
            .groupBy("doc_id", "item", "block").agg(F.countDistinct("place").alias("n"), F.first("needed").alias("needed"), F.min("start").alias("start"))
            .filter("n >= needed"))
    return near.join(items, "item").select("doc_id", F.explode("item_ids").alias("item_id"), "start").distinct()
