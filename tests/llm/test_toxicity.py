"""Test the toxicity tagger's marginals and held-out accuracy. All insults are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, random_text, words
from tests.support import collect_dicts, create_df, collect_tuples
from windsock.llm.toxicity import (
    fit_tagger,
    fit_tagger_on_labels,
    forward_backward,
    tag_toxicity,
)

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["zorkwit", "quxhead", "wyxxer"]


def extract_toxic_spans(row) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a corpus and a tagger fitted on it.

    Every fifth document contains insults. The first 400 are labelled, two of them incorrectly.
    """
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        doc_words = words(rng, rng.randint(20, 120))
        for _ in range(rng.randint(1, 3) * (doc_id % 5 == 0)):
            doc_words.insert(rng.randrange(len(doc_words)), rng.choice(INSULTS))
        texts.append(" ".join(doc_words))
    labels = [(n, int((n % 5 == 0) != (n in (10, 11)))) for n in range(400)] + [
        (500, None)
    ]
    docs = create_documents_df(spark, texts)
    return docs, fit_tagger_on_labels(docs, create_df(spark, LABEL_SCHEMA, labels))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 1, (2, 2))
    sequence_starts = [0, 4, 5]
    expected = np.zeros((2, 2, 11))
    for tags in product((0, 1), repeat=11):
        prev_tags = [
            0 if pos in sequence_starts else tags[pos - 1] for pos in range(11)
        ]
        weight = np.exp(np.dot(log_odds, tags) + transitions[prev_tags, tags].sum())
        expected[prev_tags, tags, range(11)] += weight
    pairwise_marginals, log_normalizer = forward_backward(
        log_odds, transitions, np.array(sequence_starts)
    )
    assert np.allclose(pairwise_marginals * np.exp(log_normalizer), expected)


def test_predicts_labels_and_spans_for_held_out_documents(labelled):
    docs, tagger = labelled
    for row in collect_dicts(tag_toxicity(docs.filter("doc_id >= 400"), tagger)):
        assert (row["score"] >= 0.5) == (row["doc_id"] % 5 == 0)
        assert " ".join(extract_toxic_spans(row)).split() == re.findall(
            "|".join(INSULTS), row["text"]
        )


def test_handles_edge_case_rows_and_tags_end_of_long_text(spark, labelled):
    rows = [
        *edge_case_rows(),
        (7, f"{edge_case_rows()[9][1]} 😀 Zorkwit!"),
        (8, "quxhead"),
        (9, "wyxxer"),
    ]
    result = collect_dicts(
        tag_toxicity(create_documents_df(spark, rows).coalesce(1), labelled[1])
    )
    expected = [[]] * len(edge_case_rows()) + [["Zorkwit"], ["quxhead"], ["wyxxer"]]
    assert [extract_toxic_spans(row) for row in result] == expected
    assert [row["score"] for row in result[:3]] == [0, 0, 0]
    assert all(0 <= row["score"] <= 1 for row in result)


def test_learns_context_from_span_annotations(spark):
    rng = random.Random(2)
    phrases = ["utter turnip", "utter silence", "boiled turnip"]
    texts = [
        f"{random_text(rng, 9)} {phrases[n % 3]} {random_text(rng, 9)}"
        for n in range(330)
    ]
    spans = [
        (n, [m.span() for m in re.finditer(phrases[0], texts[n])]) for n in range(300)
    ]
    annotations_df = spark.createDataFrame(
        spans, "doc_id long, spans array<struct<s: int, e: int>>"
    )
    docs = create_documents_df(spark, texts)
    tagged_rows = collect_dicts(
        tag_toxicity(docs.filter("doc_id >= 300"), fit_tagger(docs, annotations_df))
    )
    assert [extract_toxic_spans(row) for row in tagged_rows] == [
        ["utter turnip"],
        [],
        [],
    ] * 10


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)], [(1, 1), (2, 0)]])
def test_tags_nothing_with_insufficient_training_data(spark, labels):
    docs = create_documents_df(spark, ["zorkwit again", None, "?"])
    tagger = fit_tagger_on_labels(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert all(
        score < 0.5 for (score,) in collect_tuples(tag_toxicity(docs, tagger), "score")
    )
