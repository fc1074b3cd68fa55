"""From raw documents to a training mixture, in five stages.

Each stage gets what its predecessor kept, written as a table and read again.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfroll.llm import contamination, language, lines, mixing, simhash
from perfroll.llm.queries import MIXTURE, read, text_form
from perfroll.llm.work import written


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, which ``lang`` then names."""
    return language.keep_identified(docs)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those with nothing else left go."""
    left = lines.drop_repeated_lines(docs, removed="n_removed").where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, radius=3)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share less than a twentieth of their words with the benchmark."""
    return contamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions wanted, with the ``epoch`` each row belongs to."""
    return mixing.mix(docs, {"form": text_form(), "lang": F.col("lang"), "source": F.col("source")}, MIXTURE)


STAGES = [
    ("language", known_languages),
    ("repeated lines", new_lines),
    ("near duplicates", one_of_near_copies),
    ("benchmark text", no_benchmark_text),
    ("mixture", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture made from ``documents`` by all stages."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
