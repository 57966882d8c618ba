"""The corpus operators applied to the tables of a folder, with results small enough to compare: ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language,
    mixture,
    nearest,
    personal_data,
    substring_dedup,
    suffix_dedup,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Which of so many parts a row belongs to, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % folds


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return jaccard_join.link_similar_texts(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(documents.filter(_fold("doc_id", 4) != 2), F.col("doc_id"))
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return language.predict_language(documents.select("doc_id", held_out, "text"), model)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.fit_lexicon(documents, _table(spark, folder, "labels").filter(_fold("doc_id", 5) != 0))
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    scored = toxicity.score_toxicity(documents.select("doc_id", held_out, "text"), lexicon)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_counts_without_repeated_lines(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document, and of what is left once lines that it repeats are removed.

    vocabulary: a rank file; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(_table(spark, folder, "documents"), token_counts.read_ranks(path))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several documents with the same text stays, for each document."""
    marked = exact_dedup.mark_copies(_table(spark, folder, "documents"))
    return marked.withColumnRenamed("text_digest", "text_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier in the corpus."""
    return suffix_dedup.remove_earlier_strings(_table(spark, folder, "documents")).drop("kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: the number of spans of the base kinds, their digest, and all spans as kind:begin:end."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base: Column = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(named(base), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    mixed = mixture.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
