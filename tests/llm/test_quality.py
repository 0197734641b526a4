"""Test the ordinal quality model on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, words
from tests.support import create_df, collect_tuples
from windsock.llm.quality import fit_quality_model, grade_quality
from windsock.llm.training import sample_labelled_texts, minimize

RATING_SCHEMA = {"doc_id": "bigint", "grade": "int"}


def generate_text_for_grade(rng: random.Random, grade: int) -> str:
    """Generate synthetic text with fewer noisy words ("WORD!!") as the grade rises from 0 to 3."""
    noise_rate = (3 - grade) / 3
    return " ".join(
        f"{w.upper()}!!" if rng.random() < noise_rate else w for w in words(rng, 150)
    )


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(1)
    docs = create_documents_df(
        spark, [generate_text_for_grade(rng, doc_id % 4) for doc_id in range(1000)]
    )
    ratings = [(doc_id, doc_id % 4) for doc_id in range(800)] + [
        (None, 1),
        (900, None),
        (901, 7),
    ]
    return docs, fit_quality_model(
        docs, create_df(spark, RATING_SCHEMA, ratings), grades=4
    )


def test_model_predicts_held_out_grades(graded):
    docs, model = graded
    assert (np.diff(model.thresholds) > 0).all()
    result = grade_quality(docs.where("doc_id >= 800"), model, min_grade=2).toPandas()
    assert (result.expected_grade.round() == result.doc_id % 4).mean() >= 0.95
    assert (result.keep == (result.doc_id % 4 >= 2)).mean() >= 0.95
    assert (result.keep == (result.tail_probability >= 0.5)).all()


def test_grading_uses_full_text(spark, graded):
    rng = random.Random(2)
    clean_prefix = " ".join(generate_text_for_grade(rng, 3) for _ in range(10))
    texts = [
        clean_prefix,
        " ".join(
            [clean_prefix, *(generate_text_for_grade(rng, 0) for _ in range(200))]
        ),
    ]
    result = grade_quality(create_documents_df(spark, texts), graded[1], min_grade=2)
    assert collect_tuples(result, "keep") == [(True,), (False,)]


def test_grades_are_in_range_and_blank_texts_get_lowest_grade(spark, graded):
    result = grade_quality(create_documents_df(spark, edge_case_rows()), graded[1])
    for text, expected_grade, tail_probability, keep in collect_tuples(
        result, "text", "expected_grade", "tail_probability", "keep"
    ):
        assert 0 <= expected_grade <= 3 and 0 <= tail_probability <= 1
        assert (text or "").strip() or (expected_grade, tail_probability, keep) == (
            0,
            0,
            False,
        )


def test_grade_distribution_is_uniform_without_ratings(spark):
    docs = create_documents_df(spark, ["some words"])
    model = fit_quality_model(docs, create_df(spark, RATING_SCHEMA, []), grades=4)
    assert model.tails(["some words"])[0] == pytest.approx([0.75, 0.5, 0.25], abs=0.01)
    with pytest.raises(ValueError, match="min_grade"):
        grade_quality(docs, model, min_grade=4)


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    texts = [f"{doc_id:010}" for doc_id in range(100)] + ["x" * 1000]
    docs = create_documents_df(spark, texts)
    ratings_df = create_df(spark, RATING_SCHEMA, [(n, 1) for n in range(500)])
    char_limited_sample = sample_labelled_texts(
        docs, [ratings_df], "grade", max_rows=200, max_chars=205
    )
    assert len(char_limited_sample[0]) == 20 and set(char_limited_sample[0]) < set(
        texts
    )
    assert (
        sample_labelled_texts(docs.repartition(7), [ratings_df], "grade", 200, 205)
        == char_limited_sample
    )
    assert (
        len(
            sample_labelled_texts(
                docs, [ratings_df], "grade", max_rows=9, max_chars=9999
            )[0]
        )
        == 9
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 1000.0])
    optimum = np.array([2.0, -1.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 3, 50
    )
    assert solution == pytest.approx(optimum, abs=0.01)
