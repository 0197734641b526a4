"""Test the compiled transducer against the `tokenizers` library and a naive BPE reference."""

from __future__ import annotations

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import collect_tuples
from windsock.llm.tokens import TokenCounter, count_tokens
from windsock.llm.transducer import (
    SPACE,
    NUM_SYMBOLS,
    WORD_END,
    Transducer,
    compute_cumulative_counts,
)

FRAGMENTS = [
    *"' ' 's 't 're 've 'm 'll 'd 'S 'LL s t l e the ing".split(),
    *"0 12 ½ Ⅷ ! ?! ... _ é İ ΟΣ ß ǅ 😀 中 > <| </w>".split(),
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
    *"  \n\t\x00\x1c\x85\xa0᠎​ ﻿",
    *"̸́Å각\U00010d50",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library_counts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def counter(tokenizer_file) -> TokenCounter:
    return TokenCounter(
        json.loads(Path(tokenizer_file).read_text("utf-8")), max_states=20_000
    )


def test_counts_match_library_for_edge_case_rows(spark, tokenizer_file, library_counts):
    result = count_tokens(create_documents_df(spark, edge_case_rows()), tokenizer_file)
    assert [n for (n,) in collect_tuples(result, "n_tokens")] == library_counts(
        r[1] for r in edge_case_rows()
    )


def test_counts_match_library_for_contractions_special_tokens_and_unicode(
    counter, library_counts
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(5000)]
    assert counter.count(texts).tolist() == library_counts(texts)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=30))
def test_counts_match_library_for_arbitrary_text(counter, library_counts, texts):
    assert counter.count(texts).tolist() == library_counts(texts)


def test_counts_match_library_for_words_spanning_many_chunks(counter, library_counts):
    rng = random.Random(2)
    patterns = [
        "a",
        "!",
        "ha",
        "😀",
        "=-",
        "_",
        "".join(rng.choices("etaoinshr", k=777)),
    ]
    texts = [
        prefix + pattern * (3000 // len(pattern))
        for pattern in patterns
        for prefix in ("", "x", "x yz")
    ]
    assert counter.count(texts).tolist() == library_counts(texts)


def test_counts_match_library_for_concatenated_vocabulary_tokens(
    tokenizer_file, counter, library_counts
):
    tokens = sorted(Tokenizer.from_file(tokenizer_file).get_vocab())
    subwords = [t.removesuffix("</w>") for t in tokens if t.isascii()]
    rng = random.Random(3)
    texts = ["".join(rng.choices(subwords, k=rng.randint(1, 3))) for _ in range(10_000)]
    assert counter.count(texts).tolist() == library_counts(texts)


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_naive_bpe_for_random_merges_and_small_chunks(seed):
    rng, merges = random.Random(seed), []
    inner_symbols = [1, 2]
    word_end_symbols = [1 + WORD_END, 2 + WORD_END]
    while len(merges) < 14:
        if (
            pair := (
                rng.choice(inner_symbols),
                rng.choice(inner_symbols + word_end_symbols),
            )
        ) not in merges:
            (inner_symbols if pair[1] in inner_symbols else word_end_symbols).append(
                NUM_SYMBOLS + len(merges)
            )
            merges.append(pair)
    symbols, expected = [], 0
    for _ in range(60):
        word = [
            *rng.choices([1, 1, 2], k=rng.randrange(40)),
            rng.choice([1, 2]) + WORD_END,
        ]
        symbols += word
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(word)) if p in merges
        ]:
            rank, pos = min(candidates)
            word[pos : pos + 2] = [NUM_SYMBOLS + rank]
        expected += len(word)
    chunks = np.array(symbols + [SPACE] * (-len(symbols) % 5)).reshape(-1, 5)
    assert compute_cumulative_counts(Transducer(merges), chunks)[-1] == expected


def test_rejects_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="cannot be compiled"):
        count_tokens(
            create_documents_df(spark, []),
            str(Path(tokenizer_file).with_name("byte_bpe_50k.json")),
        )
