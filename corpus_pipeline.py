"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents`, `labels` and `benchmark` as `NAME.parquet`. Each stage consumes the
full output of the previous stage and keeps only the `documents` columns of its input. Null texts
are treated as empty strings, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from windsock.llm.decontamination import flag_contaminated
from windsock.llm.jaccard import drop_near_duplicates
from windsock.llm.mixing import explode_copies
from windsock.llm.quality import grade_quality
from windsock.llm.queries import (
    NUM_SHARDS,
    build_production_mix,
    train_quality_model,
    read_table,
)
from windsock.llm.sharding import assign_shards
from windsock.session import create_session
from windsock.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents, using a classifier trained on the `sf_dir` labels."""
    graded_df = grade_quality(docs.select(COLUMNS), train_quality_model(spark, sf_dir))
    return graded_df.filter("keep").select(COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per similarity class."""
    return drop_near_duplicates(docs.select(COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in `sf_dir`."""
    flagged_df = flag_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or duplicate documents so each source, including null, meets its target word count."""
    return explode_copies(build_production_mix(docs.select(COLUMNS))).select(COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a unique `slot` in it. Copies of a document share a shard."""
    return assign_shards(docs.select(COLUMNS), NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_sound),
    ("ngram_jaccard_join", keep_one_per_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    sharded_df = run(create_session("corpus pipeline"), args.data_dir)
    sharded_df.write.partitionBy("shard").parquet(args.output_dir)


if __name__ == "__main__":
    main()
