"""From raw documents to a training mixture, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what stays of ``docs``. Between stages
the documents are written as Parquet, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.decontamination import without_leaks
from carestat.llm.jaccard_join import one_of_each_group
from carestat.llm.line_dedup import drop_repeated_lines
from carestat.llm.mixing import mix
from carestat.llm.quality_classifier import accepted
from carestat.llm.tables import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects. It learns from the table ``labels``."""
    return accepted(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that many documents repeat. Only the text and its length change."""
    cleaned = drop_repeated_lines(docs).select(docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles, similarity 0.8."""
    return one_of_each_group(docs)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the table ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Selects documents to the target weights. One taken in two epochs stands there twice."""
    return mix(docs)


STAGES = [
    ("keep_good_texts", keep_good_texts),
    ("drop_common_lines", drop_common_lines),
    ("keep_one_of_near_copies", keep_one_of_near_copies),
    ("drop_leaked_documents", drop_leaked_documents),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
