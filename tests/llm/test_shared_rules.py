"""Contract tests for how all operators handle empty tables, extra columns and invalid UTF-8."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, expr, lit

from tests.llm.corpus import create_documents_df, random_text
from tests.support import collect_multiset, create_df
from windsock.llm.decontamination import flag_contaminated
from windsock.llm.fingerprints import with_fingerprints
from windsock.llm.jaccard import drop_near_duplicates, similarity_classes
from windsock.llm.lines import dedup_lines
from windsock.llm.mixing import mix_sources
from windsock.llm.quality import QualityModel, grade_quality
from windsock.llm.sharding import assign_shards
from windsock.llm.tokens import count_tokens
from windsock.llm.toxicity import Tagger, tag_toxicity

TEXT = random_text(random.Random(1), 80)
OPERATORS = {
    "fingerprint": with_fingerprints,
    "shard slot": lambda docs: assign_shards(docs, 3),
    "n_lines repeated_lines similar_lines": dedup_lines,
    "expected_grade tail_probability keep": lambda docs: grade_quality(
        docs, QualityModel(np.zeros(2**18), np.zeros(1))
    ),
    "class_id n_links": similarity_classes,
    "n_tokens": lambda docs: count_tokens(
        docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ),
    "contaminated n_items item_id coverage": lambda docs: flag_contaminated(
        docs,
        create_df(
            docs.sparkSession, {"item_id": "bigint", "text": "string"}, [(1, TEXT)]
        ),
    ),
    "size source_size target copies": lambda docs: mix_sources(
        docs, {"web": 1}, share=0.5
    ),
    "score spans": lambda docs: tag_toxicity(
        docs, Tagger(np.zeros(2**20), np.zeros((2, 2)))
    ),
}
# Intermediate column names used by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "KEY key_ computed member group before n line hash values seeds rows first a.b"
)


@pytest.mark.parametrize("results", OPERATORS)
def test_empty_input_returns_empty_result(spark, results):
    docs = create_documents_df(spark, [])
    result = OPERATORS[results](docs)
    assert set(result.columns) == {*docs.columns, *results.split()}
    assert result.collect() == []


@pytest.mark.parametrize("results", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output(spark, results):
    docs = create_documents_df(spark, [TEXT, TEXT, f"{TEXT}s", None, TEXT])
    malformed_text = concat("text", expr("if(doc_id = 4, string(X'FFC3'), '')"))
    extra_columns = [*INTERNAL_COLUMN_NAMES.split(), *results.split()]
    input_df = docs.withColumn("text", malformed_text).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    result = OPERATORS[results](input_df)
    assert Counter(result.columns) == Counter(input_df.columns)
    assert collect_multiset(result, "doc_id") == collect_multiset(docs, "doc_id")
    for row in result.drop("text").collect():
        assert {name for name in extra_columns if row[name] == "mine"} == set(
            INTERNAL_COLUMN_NAMES.split()
        )


def test_drop_near_duplicates_preserves_all_columns(spark):
    extra_columns = [*INTERNAL_COLUMN_NAMES.split(), "class_id", "copies"]
    docs = create_documents_df(spark, [TEXT, TEXT]).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    assert drop_near_duplicates(docs).collect() == docs.take(1)
