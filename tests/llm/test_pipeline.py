"""Test the pipeline stages on a corpus with injected defects, edge-case rows and empty tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import collect_multiset, create_df, collect_tuples
from windsock.sources.scratch import materialize


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    for name, df in {
        "documents": create_documents_df(spark, doc_rows),
        "labels": create_df(
            spark, {"doc_id": "bigint", "quality": "int", "toxic": "int"}, label_rows
        ),
        "benchmark": create_df(
            spark, {"item_id": "bigint", "text": "string"}, benchmark_rows
        ),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        conflicting_columns = dict.fromkeys(
            ["keep", "contaminated", "copies", "shard"], lit("mine")
        )
        docs = materialize(
            stage(spark, docs.withColumns(conflicting_columns), data_dir), name
        )
        yield docs


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a corpus with known defects and return its directory.

    It contains 200 high-quality texts, 40 low-quality texts, two exact duplicates and one
    near duplicate of text 0, and one text contaminated with a benchmark item.
    """
    rng = random.Random(1)
    benchmark_text, texts = random_text(rng, 30), [
        random_text(rng, 100) for _ in range(200)
    ]
    texts += [
        " ".join(f"{word.upper()}!!" for word in words(rng, 100)) for _ in range(40)
    ]
    texts += [
        texts[0],
        texts[0],
        f"{texts[0]} more",
        f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}",
    ]
    rows = [(n, text, "abbb"[n % 4]) for n, text in enumerate(texts)]
    labels = [(n, int(n < 200), 0) for n in range(0, 240, 2)]
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), rows, labels, [(1, benchmark_text)]
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    *filtered_dfs, mixed_df, sharded_df = run_stages(spark, docs, planted_dir)
    for result, extra_ids in zip(
        filtered_dfs, ([240, 241, 242, 243], [243], []), strict=True
    ):
        assert collect_multiset(result) == collect_multiset(
            docs.filter((col("doc_id") < 200) | col("doc_id").isin(extra_ids))
        )
    assert collect_multiset(mixed_df, "source") == {("a",): 100, ("b",): 200}
    assert mixed_df.dtypes == list(DOCUMENT_SCHEMA.items()) and collect_multiset(
        sharded_df, *DOCUMENT_SCHEMA
    ) == collect_multiset(mixed_df)
    assert (
        len(collect_multiset(sharded_df, "shard", "slot")) == 300
        and len(collect_multiset(sharded_df, "doc_id", "shard")) == 200
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, planted_dir, name, stage):
    docs = create_documents_df(spark, edge_case_rows())
    result = Counter(collect_tuples(stage(spark, docs, planted_dir), *DOCUMENT_SCHEMA))
    assert result and result.keys() <= collect_multiset(docs).keys()
    if name in ("benchmark_decontamination", "sharding"):
        assert result == collect_multiset(docs)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert result.columns == [*DOCUMENT_SCHEMA, "shard", "slot"] and result.isEmpty()
