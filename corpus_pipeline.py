"""Prepare a document corpus for training: drop toxic texts and near copies, drop benchmark passages, mask personal data, mix sources.

Each stage takes the session, the documents that the stage before it kept, and the folder of the other tables. Its result is
written as a table, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.llm.decontamination import without_contaminated
from giftwise.llm.jaccard_join import one_of_each_group
from giftwise.llm.mixture import mixed_documents
from giftwise.llm.personal_data import mask_personal_data
from giftwise.llm.toxicity import fit_lexicon, score_toxicity
from giftwise.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a lexicon learned from the labels does not reject."""
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, lexicon).filter("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of which less than a twentieth stands in benchmark items."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, with the number of each copy."""
    return mixed_documents(docs)


STAGES = [
    ("drop toxic texts", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("drop benchmark passages", drop_contaminated),
    ("mask personal data", mask_private),
    ("mix sources", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
