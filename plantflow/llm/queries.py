"""Corpus jobs over a folder of Parquet tables, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import contamination, language, licenses, lines, mixing, personal, ranked_search, repeated_passages, resampling, warc
from plantflow.llm import near_documents as near


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each to keep."""
    return near.near_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    documents = _table(spark, folder, "documents").withColumn("held_out", F.expr("pmod(crc32(cast(doc_id as string)), 3) = 1"))
    learned = language.learn_languages(documents.filter("not held_out"))
    return language.identify_languages(documents, learned, ["doc_id", "held_out"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document; the found items as a digest."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licenses.license_scan(_table(spark, folder, "documents"))
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return warc.read_records(warc.write_archives(_table(spark, folder, "pages"))).drop("payload", "url")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines to remove from every document, as they repeat earlier ones exactly or nearly."""
    return lines.repeated_lines(_table(spark, folder, "documents")).withColumn("n_removed", F.size("removed").cast("long"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate at which to take every document for the target shares of good, poor and toxic text."""
    domains = mixing.labelled_domains(_table(spark, folder, "labels"))
    return mixing.mixing_rates(_table(spark, folder, "documents"), domains, mixing.TARGETS).drop("row")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document, as kind:start:end."""
    documents = _table(spark, folder, "documents")
    found = personal.personal_data(documents, personal.learn_field(documents))
    joined = {c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",") for c in ("base", "spans")}
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined["base"], 256).alias("base_sha256"), joined["spans"].alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the rank of those drawn for it."""
    return resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return ranked_search.ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that also stand elsewhere; the kept words as a digest."""
    kept = repeated_passages.without_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
