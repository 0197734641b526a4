"""Test joins against a table that matches few documents and is too large to broadcast."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql.functions import expr, format_string, lit

from tests.llm.corpus import create_documents_df, without_broadcasts
from tests.support import collect_multiset
from windsock.llm import frames
from windsock.llm.frames import attach, attach_sparse, text_digest


@pytest.fixture
def docs(spark):
    texts = [f"text {n}" for n in range(5000)] + ["text 10"] * 20 + [None]
    conflicting_columns = ["key", "passes", "hashed", "block", "words", "found", "a.b"]
    return create_documents_df(spark, texts).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )


@pytest.fixture
def table(spark):
    text = format_string("text %d", "id")
    return spark.range(0, 6000, 10).select(
        text_digest(text).alias("key"), expr("id AS found")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_prefilter_passes_only_candidate_rows_to_join(spark, docs, table, how):
    expected_df = attach(docs, text_digest(), table, how)
    with without_broadcasts(spark), mock.patch.object(
        frames, "attach", wraps=attach
    ) as attach_spy:
        result_df = attach_sparse(docs, text_digest(), table, "found", how)
        assert result_df.dtypes == expected_df.dtypes
        assert sorted(result_df.collect()) == sorted(expected_df.collect())
    assert 520 <= attach_spy.call_args.args[0].count() < 550


def test_saturated_prefilter_does_not_change_result(spark, docs, table):
    expected = collect_multiset(attach(docs, text_digest(), table), "doc_id", "found")
    with without_broadcasts(spark), mock.patch.object(frames, "_MAX_BLOCK_BITS", 0):
        result_df = attach_sparse(docs, text_digest(), table, "found")
        assert collect_multiset(result_df, "doc_id", "found") == expected


def test_empty_lookup_table_matches_nothing(spark, docs, table):
    with without_broadcasts(spark):
        result_df = attach_sparse(docs, text_digest(), table.limit(0), "found")
        assert collect_multiset(result_df, "found") == {(None,): docs.count()}
