"""Test production settings on the sample tables against SQL, brute force and held-out labels."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.test_sharding import assert_valid_shard_assignment
from tests.support import assert_matches_sql, collect_multiset, collect_tuples
from windsock.llm import queries
from windsock.llm.queries import is_held_out, read_table


@pytest.mark.parametrize("query", [queries.line_dedup, queries.jaccard_join])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)


def test_balanced_shards_produces_valid_assignment(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    sharded_df = queries.balanced_shards(spark, sample_dir).join(docs, "doc_id")
    rows = collect_tuples(sharded_df, "text", "size", "shard", "slot")
    assert len(rows) == docs.count() and all(
        len(row[0].encode()) + 1 == row[1] for row in rows
    )
    assert_valid_shard_assignment(rows, 8)


def test_token_counts_match_library(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = Counter()
    for doc_id, text in collect_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        num_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        expected[doc_id, len(text.encode()), num_tokens, num_tokens > 2048] += 1
    assert collect_multiset(queries.token_counts(spark, sample_dir)) == expected


def test_decontamination_flags_verbatim_matches_with_few_false_positives(
    spark, sample_dir
):
    benchmark_items = [
        text
        for (text,) in collect_tuples(
            read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    docs = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    verbatim_match_ids = {
        (doc_id,)
        for doc_id, text in docs
        if any(item in text for item in benchmark_items)
    }
    flagged_ids = collect_multiset(
        queries.decontamination(spark, sample_dir).where("contaminated"), "doc_id"
    )
    assert verbatim_match_ids <= flagged_ids.keys() and 0 < len(
        flagged_ids
    ) <= 1.25 * len(verbatim_match_ids)


def test_source_mix_meets_target_sizes(spark, large_sample_dir):
    mixed_pdf = queries.source_mix(spark, large_sample_dir).toPandas()
    source_totals = mixed_pdf.groupby("source").agg({"taken": "sum", "target": "max"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.01
    )
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()


def held_out_accuracy(
    spark,
    data_dir,
    query,
    prediction_col: str,
    label_col: str,
    label_filter: str = "true",
):
    """Return per-class accuracy on the held-out labels that match `label_filter`."""
    labels_df = (
        read_table(spark, data_dir, "labels").where(is_held_out()).where(label_filter)
    )
    predictions_pdf = query(spark, data_dir).join(labels_df, "doc_id").toPandas()
    return list(
        (predictions_pdf[prediction_col] == predictions_pdf[label_col])
        .groupby(predictions_pdf[label_col])
        .mean()
    )


def test_held_out_quality_accuracy(spark, large_sample_dir):
    eval_args = queries.quality_grades, "keep", "quality"
    low_quality_accuracy, high_quality_accuracy = held_out_accuracy(
        spark, large_sample_dir, *eval_args
    )
    assert low_quality_accuracy >= 0.97 and high_quality_accuracy >= 0.99


def test_held_out_toxicity_accuracy(spark, large_sample_dir):
    # Exclude low-quality documents: some are labelled toxic but no longer contain any toxic words.
    eval_args = queries.toxicity, "predicted", "toxic", "quality = 1"
    clean_accuracy, toxic_accuracy = held_out_accuracy(
        spark, large_sample_dir, *eval_args
    )
    assert clean_accuracy >= 0.97 and toxic_accuracy >= 0.97


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    baseline_result, flipped_result = (
        queries.toxicity(spark, str(data_dir)) for data_dir in (sample_dir, tmp_path)
    )
    assert collect_multiset(baseline_result, "doc_id", "score") == collect_multiset(
        flipped_result, "doc_id", "score"
    )
