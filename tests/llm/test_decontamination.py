"""Test greedy string tiling against brute force, and detection of injected benchmark items."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    without_broadcasts,
    words,
)
from tests.support import collect_multiset, collect_dicts, create_df, collect_tuples
from windsock.llm.decontamination import find_overlaps, flag_contaminated, greedy_tiles

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def reference_greedy_tiles(document, item, min_match: int) -> list[tuple]:
    doc_tokens = [*document, "ours"]
    item_tokens = [*item, "theirs"]
    tiles = []
    while True:
        best = (0, 0, min_match - 1)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                length = 0
                while (
                    doc_tokens[doc_start + length] == item_tokens[item_start + length]
                ):
                    length += 1
                best = (doc_start, item_start, length) if length > best[2] else best
        doc_start, item_start, length = best
        if length < min_match:
            return tiles
        doc_tokens[doc_start : doc_start + length] = ["ours"] * length
        item_tokens[item_start : item_start + length] = ["theirs"] * length
        tiles.append(best)


@pytest.mark.parametrize("min_match", [1, 3])
def test_greedy_tiles_match_brute_force(min_match):
    rng = random.Random(min_match)
    for vocab_size in (1, 2, 3, 6) * 40:
        document, item = (
            rng.choices(range(1, vocab_size + 1), k=rng.randrange(40)) for _ in range(2)
        )
        token_arrays = (np.array(tokens, np.uint64) for tokens in (document, item))
        assert greedy_tiles(*token_arrays, min_match) == reference_greedy_tiles(
            document, item, min_match
        )


def test_finds_all_overlaps_when_items_share_boilerplate(spark):
    rng = random.Random(1)
    boilerplate = words(rng, 12)
    items = [boilerplate + words(rng, count) for count in (0, 6, 12, 13, 20, 30)] + [
        words(rng, 25)
    ]
    texts = []
    for _ in range(90):
        item, doc_tokens = rng.choice(items), words(rng, 5)
        for _ in range(rng.randrange(4)):
            start = rng.choice([0, rng.randrange(len(item))])
            doc_tokens += item[start : start + rng.randint(3, 16)] + words(rng, 3)
        texts.append(doc_tokens)
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            coverage = sum(
                tile[2] for tile in reference_greedy_tiles(text, item, 5)
            ) / len(item)
            expected[doc_id, item_id, coverage] += coverage >= 0.5
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items)))
    )
    with without_broadcasts(spark):
        overlaps_df = find_overlaps(
            create_documents_df(spark, map(" ".join, texts)), benchmark_df
        )
        assert (
            collect_multiset(overlaps_df, "doc_id", "item_id", "coverage")
            == +expected
            != Counter()
        )


def test_finds_reordered_item_with_offsets(spark):
    item = "Alpha beta gamma delta epsilon. Zeta eta theta iota kappa lambda. Mu nu."
    text = "😀 ZETA eta—theta iota kappa lambda; then alpha, beta gamma\ndelta epsilon! Mu nu."
    [overlap] = collect_dicts(
        find_overlaps(
            create_documents_df(spark, [text]),
            create_df(spark, BENCHMARK_SCHEMA, [(7, item)]),
        )
    )
    assert overlap["coverage"] == 11 / 13
    tiles = overlap["tiles"]
    assert [
        (text[tile["start"] : tile["end"]], tile["item_word"]) for tile in tiles
    ] == [
        ("ZETA eta—theta iota kappa lambda", 5),
        ("alpha, beta gamma\ndelta epsilon", 0),
    ]


def test_handles_edge_case_documents_and_items(spark):
    rows = edge_case_rows()
    duplicate_text = rows[3][1]
    last_line = rows[9][1].rsplit("\n", 1)[1]
    items = [
        (9, duplicate_text),
        (9, duplicate_text),
        (8, duplicate_text),
        (None, last_line),
        (1, None),
        (2, ""),
        (3, "x"),
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected_matches = {4: (True, 2, 8, 1.0), 2**63 - 1: (True, 1, None, 1.0)}
    assert collect_multiset(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ) == Counter(
        (row[0], *expected_matches.get(row[0], (False, 0, None, 0.0))) for row in rows
    )


def test_long_run_of_repeated_tokens_yields_single_tile():
    tiles = greedy_tiles(np.ones(200_000, np.uint64), np.ones(5000, np.uint64), 5)
    assert tiles == [(0, 0, 5000)]


def test_empty_benchmark_flags_nothing(spark):
    docs = create_documents_df(spark, [random_text(random.Random(2), 30)])
    assert collect_tuples(
        flag_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [])), "contaminated"
    ) == [(False,)]
