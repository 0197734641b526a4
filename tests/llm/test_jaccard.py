"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    without_broadcasts,
    words,
)
from tests.support import collect_multiset, create_df, collect_tuples
from windsock.llm import jaccard
from windsock.llm.components import connected_components
from windsock.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)


def reference_similar_pairs(
    texts, similarity: SimilarityConfig
) -> dict[tuple[int, int], float]:
    def extract_ngrams(text):
        tokens = (text or "").lower().split()
        n = similarity.ngram
        return {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, 1))
        }

    pairs = combinations(enumerate(map(extract_ngrams, texts)), 2)
    scores = {(i, j): len(a & b) / len(a | b) for (i, a), (j, b) in pairs}
    return {
        pair: score for pair, score in scores.items() if score >= similarity.threshold
    }


def reference_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def build_corpus() -> list[str | None]:
    """Build large near- and exact-duplicate groups, a similarity chain, boilerplate and edge cases."""
    rng = random.Random(1)
    base_tokens = words(rng, 120)
    chain_tokens = words(rng, 400)
    boilerplate = random_text(rng, 60)
    texts = []
    for _ in range(150):
        mutated_tokens = list(base_tokens)
        for _ in range(rng.randint(1, 3)):
            mutated_tokens[rng.randrange(120)] = random_text(rng, 1)
        texts.append(" ".join(mutated_tokens))
    texts += [texts[0]] * 100 + [texts[1].upper().replace(" ", "\n ")]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(3, 60))}" for _ in range(60)
    ]
    for _ in range(30):
        boundary_tokens = words(rng, 54)
        texts += [" ".join(boundary_tokens[:count]) for count in (54, 44, 43)]
    texts += [None, "", " ", "two words", "Two  words", "two other words"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(block_weight=15_000), SimilarityConfig(threshold=0.5, ngram=3)],
)
def test_classes_and_link_counts_match_brute_force(spark, similarity):
    texts = build_corpus()
    edges = reference_similar_pairs(texts, similarity)
    degrees = Counter(node for pair in edges for node in pair)
    expected = [
        (doc_id, class_id, degrees[doc_id])
        for doc_id, class_id in reference_components(range(len(texts)), edges).items()
    ]
    with without_broadcasts(spark):
        result_df = similarity_classes(create_documents_df(spark, texts), similarity)
        assert (
            sorted(collect_tuples(result_df, "doc_id", "class_id", "n_links"))
            == expected
        )


def test_templated_near_duplicates_skip_pairwise_comparison(spark):
    rng = random.Random(2)
    template = words(rng, 60)

    def fill_template(positions: tuple[int, ...]) -> str:
        return " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(template)
        )

    # Cover variants that match each other, match only other texts, or match nothing.
    texts = [
        fill_template(positions)
        for positions in [(59,), (0, 1), (30, 58, 59), (10, 30, 50)] * 40
    ]
    texts += (
        [f"{' '.join(template)} {random_text(rng, 9)}" for _ in range(40)]
        + texts[:9]
        + [fill_template(())]
    )
    similarity = SimilarityConfig(block_weight=5000)
    edges = reference_similar_pairs(texts, similarity)
    degrees = Counter(node for pair in edges for node in pair)
    expected = [
        (doc_id, class_id, degrees[doc_id])
        for doc_id, class_id in reference_components(range(len(texts)), edges).items()
    ]
    with mock.patch.object(
        jaccard, "_join_in_tiles", wraps=jaccard._join_in_tiles
    ) as tiled_join_spy:
        result_df = similarity_classes(create_documents_df(spark, texts), similarity)
    assert (
        sorted(collect_tuples(result_df, "doc_id", "class_id", "n_links")) == expected
    )
    assert tiled_join_spy.call_args.args[1].count() < 15


def test_boilerplate_does_not_merge_unrelated_near_duplicate_families(spark):
    rng = random.Random(3)
    boilerplate = random_text(rng, 80)
    pages = [f"{boilerplate} {random_text(rng, 140)}" for _ in range(200)]
    texts = pages + [f"{page} {random_text(rng, 20)}" for page in pages]
    with mock.patch.object(
        jaccard, "_join_in_tiles", wraps=jaccard._join_in_tiles
    ) as tiled_join_spy:
        result_df = similarity_classes(create_documents_df(spark, texts))
    expected = [(doc_id, doc_id % len(pages), 1) for doc_id in range(len(texts))]
    assert (
        sorted(collect_tuples(result_df, "doc_id", "class_id", "n_links")) == expected
    )
    # A few pages have the same first word after the boilerplate, so they share a rare n-gram.
    assert (
        max(collect_multiset(tiled_join_spy.call_args.args[1], "family").values()) < 10
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_lsh_band_cutoff_meets_false_negative_tolerance_at_threshold(threshold):
    similarity = SimilarityConfig(threshold, tolerance=0.01)
    width = similarity.band_width()
    hash_matches = (
        np.random.default_rng(0).random((50_000, 256 // width, width)) < threshold
    )
    shared_bands = hash_matches.all(axis=2).sum(axis=1)
    min_bands = similarity.fewest_bands(width)
    assert (shared_bands < min_bands).mean() < 0.011 and (
        shared_bands <= min_bands
    ).mean() > 0.009


def test_returns_each_similar_pair_of_distinct_texts_once_with_score(spark):
    texts = list(dict.fromkeys(text or "" for text in build_corpus()))
    expected = Counter(
        (*pair, score)
        for pair, score in reference_similar_pairs(texts, SimilarityConfig()).items()
    )
    assert sum(score == 0.8 for _, _, score in expected) >= 30
    docs = create_documents_df(spark, texts + texts[:50])
    assert (
        collect_multiset(
            find_similar_pairs(docs, SimilarityConfig(block_weight=15_000))
        )
        == expected
    )


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    rows = edge_case_rows()
    long_text = rows[9][1]
    near_duplicates = [(None, rows[5][1].upper(), "web"), (7, long_text[200:], "web")]
    expected = [rows[i] for i in (0, 3, 5, 6, 7, 10, 11)] + near_duplicates[1:]
    result_df = drop_near_duplicates(create_documents_df(spark, rows + near_duplicates))
    assert collect_multiset(result_df, "doc_id", "text", "source") == Counter(expected)


def test_pruning_cutoff_matches_posterior():
    similarity = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = similarity.fewest_matches(64)
    assert posterior(min_matches - 1) < 1e-3 <= posterior(min_matches)
    assert SimilarityConfig(threshold=1).fewest_matches(64) == 64


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(500, 700)]
        + [(800, 800)]
    )
    labels = dict(
        collect_tuples(
            connected_components(
                create_df(spark, {"a": "bigint", "b": "bigint"}, edges), 40
            )
        )
    )
    components = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert components == {frozenset(range(151)), frozenset([*range(500, 700), 999])}
