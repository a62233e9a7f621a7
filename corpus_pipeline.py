"""From raw documents to token ids: the corpus pipeline.

Every stage takes (spark, docs, folder), where ``folder`` holds the raw tables, and
works on all documents that the stage before it kept.  Results are stored in
between, so a lost executor repeats a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.llm import byte_bpe, decontamination, language, quality, simhash
from portlake.llm.queries import rank_file
from portlake.storage import stored

#: Documents whose language is less certain than this go.
MIN_LANGUAGE_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.quality(docs.select("lang", "text", F.struct("*").alias("row"))).filter("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the languages that the labelled ones have.

    Without any labelled document no language is known, and none is rejected.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    return language.without_foreign(docs, model, language.lowest_fits(docs, model), MIN_LANGUAGE_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, bits=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passages to speak of."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with its text as the ids decode to it."""
    tokens = byte_bpe.encode(docs, rank_file()).drop("text")
    return byte_bpe.decode(tokens, rank_file()).withColumn("text", F.decode("decoded", "UTF-8")).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
