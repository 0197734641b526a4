"""Queries that run the corpus operators on a data directory with production settings.

A directory contains `documents.parquet` and, if needed, `labels.parquet` and `benchmark.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, zeroifnull

from windsock.llm.decontamination import flag_contaminated
from windsock.llm.frames import text_digest, text_or_empty
from windsock.llm.jaccard import similarity_classes
from windsock.llm.lines import dedup_lines
from windsock.llm.mixing import assign_cyclic_weights, mix_sources
from windsock.llm.quality import QualityModel, fit_quality_model, grade_quality
from windsock.llm.sharding import assign_shards, stored_size_bytes
from windsock.llm.tokens import count_tokens
from windsock.llm.toxicity import fit_tagger_on_labels, tag_toxicity
from windsock.sources.inputs import input_path

NUM_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_REPEATS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a three-grade model on the labels: low quality (0), good but toxic (1) and good (2)."""
    grade = col("quality") * (2 - zeroifnull("toxic"))
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    ratings = labels.select("doc_id", grade.alias("grade"))
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), ratings, grades=3
    )


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Sample 150% of the word count with cyclic source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_MAX_REPEATS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(docs, NUM_SHARDS, group=col("digest"), size=col("size"))
    # `grown_shard` is null: only key-based sharding can predict a row's shard after adding one.
    return sharded.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines (within one edit per ten characters of an earlier line)."""
    return dedup_lines(_read_texts(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be good quality."""
    return grade_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    ).drop("text")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree (5-word shingles, Jaccard 0.8)."""
    return similarity_classes(_read_texts(spark, data_dir)).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(_read_texts(spark, data_dir), tokenizer_file).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix and its source's target."""
    mixed = build_production_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, training without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    tagger = fit_tagger_on_labels(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return tag_toxicity(docs, tagger).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
