"""Test the multiset hash against a pure Python reference and check its algebraic properties."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    get_physical_plan,
    random_text,
)
from tests.support import create_df, collect_tuples
from windsock.llm.fingerprints import (
    fingerprint,
    group_fingerprints,
    estimate_similarity,
    update_fingerprint,
    with_fingerprints,
)


def reference_fingerprint(text: str | None) -> str:
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    lane_sums = (
        sum(2 * digest[lane] - 255 for digest in digests) for lane in range(64)
    )
    return "".join(f"{total % 2**32:08x}" for total in lane_sums)


def test_matches_reference_without_python_udf_or_shuffle(spark):
    result_df = with_fingerprints(create_documents_df(spark, edge_case_rows()))
    assert collect_tuples(result_df, "fingerprint") == [
        (reference_fingerprint(row[1]),) for row in edge_case_rows()
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_ignores_order_and_blank_lines_but_not_duplicate_lines(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "ab\nb"]
    actual = collect_tuples(create_documents_df(spark, texts), fingerprint())
    assert actual[0] == actual[1] and len(set(actual)) == 4


def test_incremental_update_matches_full_recompute(spark):
    edits = [("a\nb\nb\nc", "b\nc", "d"), ("a", "a", None), (None, "", "x\ny")]
    edits_df = create_df(
        spark, {"old": "string", "removed": "string", "added": "string"}, edits
    )
    expected = [(reference_fingerprint(text),) for text in ("a\nb\nd", "", "x\ny")]
    assert (
        collect_tuples(
            edits_df, update_fingerprint(fingerprint("old"), "removed", "added")
        )
        == expected
    )


def test_group_fingerprint_matches_concatenated_texts(spark):
    rows = [(1, "a\nb", "x"), (2, "c", "x"), (3, None, "x"), (4, "c\na\nb", None)]
    docs = with_fingerprints(create_documents_df(spark, rows))
    expected = reference_fingerprint("a\nb\nc")
    assert dict(collect_tuples(group_fingerprints(docs, "source"))) == {
        "x": expected,
        None: expected,
    }
    assert collect_tuples(group_fingerprints(docs.limit(0))) == [("0" * 512,)]


def test_estimated_similarity_approximates_paragraph_jaccard(spark):
    rng = random.Random(1)
    rows = []
    for shift in (0, 10, 25, 50) * 25:
        lines = [random_text(rng, 5) for _ in range(50 + shift)]
        rows.append(
            ("\n".join(lines[:50]), "\n".join(lines[shift:]), (50 - shift) / len(lines))
        )
    rows += [("", None, 1.0), ("", "a", 0.0)]
    pairs_df = create_df(
        spark, {"a": "string", "b": "string", "jaccard": "double"}, rows
    )
    scores = collect_tuples(
        pairs_df, "jaccard", estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert all(
        0 <= estimate <= 1 and (estimate == 1) == (exact == 1)
        for exact, estimate in scores
    )
    for jaccard in {exact for exact, _ in scores}:
        estimates = [estimate for exact, estimate in scores if exact == jaccard]
        assert sum(estimates) / len(estimates) == pytest.approx(jaccard, abs=0.05)
