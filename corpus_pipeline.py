"""From raw documents to a training corpus, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import contamination, language, lines, mixing
from plantflow.llm.near_documents import near_documents
from plantflow.sources.workspace import written

#: Documents of a lower rate would hardly ever be drawn.
LEAST_RATE = 0.05
#: How firmly rates stay near one, so that a doubt about a document does not remove it.
PULL = 0.05
#: Documents are near duplicates if they share at least this percentage of their runs of words.
LEAST_SHARED = 80


def _same(documents: DataFrame, frame: DataFrame) -> DataFrame:
    return frame.select([F.col(f"`{c}`") for c in documents.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is one of those learned, at even odds or better."""
    found = language.identify_languages(docs, language.learn_languages(docs))
    return _same(docs, found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    return lines.without_repeats(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_documents(docs, LEAST_SHARED).filter("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = contamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.filter("contaminated").select("doc_id").distinct().hint("merge"), "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the rate at which to draw them; those of almost no rate go."""
    domains = mixing.labelled_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rates = mixing.mixing_rates(docs, domains, mixing.TARGETS, PULL).select(F.col("row").alias("rated row"), "rate").distinct()
    kept = docs.drop("rate").join(rates.hint("merge"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")) == F.col("rated row"))
    return kept.filter(F.col("rate") >= LEAST_RATE).drop("rated row")


STAGES = [("languages", known_language), ("lines", new_lines), ("near duplicates", one_of_each),
          ("benchmarks", uncontaminated), ("mixing", mixed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made from the documents table, with the rate of each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
