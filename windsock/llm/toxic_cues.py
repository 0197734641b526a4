"""Infer word-level toxic spans from document-level labels (weak supervision)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from windsock.llm.batches import chunk_texts
from windsock.llm.words import Words

Spans = Sequence[tuple[int, int]]

_PREFIX_LENGTHS = (3, 4, 5, 7)
_MIN_LIFT = 6
_MIN_EVIDENCE = 8
_MIN_SHARE = 0.03
_ATTRIBUTION_ROUNDS = 2


def hash_word_cues(words: Words) -> np.ndarray:
    """Hash each word's prefixes (to match inflections) and the full word, one row per cue type."""
    prefix_ends = (
        np.minimum(words.starts + length, words.ends) for length in _PREFIX_LENGTHS
    )
    prefixes = [words.hash_chars(words.starts, ends) for ends in prefix_ends]
    return np.stack(
        [hashes + cue_type for cue_type, hashes in enumerate([*prefixes, words.hashes])]
    )


def infer_spans(texts: Sequence[str], is_toxic: Sequence[int]) -> list[Spans]:
    """Return the offsets of the words that best explain each text's label; none for clean texts.

    A word is a candidate if it, or one of its prefixes, is much more frequent in toxic texts than
    in clean ones. Each toxic text then distributes one unit of attribution across its candidates in
    proportion to their evidence. Words that merely co-occur with toxic ones, for example in a
    heavily duplicated text, receive almost none and are filtered out.
    """
    is_toxic = np.asarray(is_toxic, bool)
    spans = [[] for _ in texts]
    if is_toxic.all() or not is_toxic.any():
        return spans
    text_ids, starts, ends, cues = _extract_words(texts)
    _, unique_idx = np.unique(cues[-1] + text_ids.view(np.uint64), return_index=True)
    evidence = np.stack(
        [
            _compute_log_likelihood_ratios(
                row, unique_idx, is_toxic[text_ids[unique_idx]]
            )
            for row in cues
        ]
    )
    candidates = np.flatnonzero(
        is_toxic[text_ids] & (evidence.max(axis=0) >= _MIN_EVIDENCE)
    )
    best_idx = evidence[:, candidates].argmax(axis=0), candidates
    _, first_idx, cue_ids = np.unique(
        cues[best_idx], return_index=True, return_inverse=True
    )

    cue_idx, text_idx = np.unique(np.stack([cue_ids, text_ids[candidates]]), axis=1)
    scores = evidence[best_idx][first_idx]
    for _ in range(_ATTRIBUTION_ROUNDS):
        scores = np.bincount(
            cue_idx, scores[cue_idx] / np.bincount(text_idx, scores[cue_idx])[text_idx]
        )
    is_toxic_cue = scores >= _MIN_SHARE * np.bincount(cue_idx)
    for word_idx in candidates[is_toxic_cue[cue_ids]]:
        spans[text_ids[word_idx]].append((int(starts[word_idx]), int(ends[word_idx])))
    return spans


def _extract_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the text index, start offset, end offset and cue hashes of every word."""
    parts, text_offset = [], 0
    for batch in chunk_texts(texts):
        words = Words(batch)
        word_idx = np.arange(len(words.hashes))
        parts.append(
            (
                words.text_index + text_offset,
                *words.offsets(word_idx, word_idx),
                hash_word_cues(words),
            )
        )
        text_offset += len(batch)
    return [np.hstack(arrays) for arrays in zip(*parts)]


def _compute_log_likelihood_ratios(
    cues: np.ndarray, unique_idx: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the toxicity log likelihood ratio of each word's cue, or 0 if its lift is too low.

    Only the words at `unique_idx`, deduplicated by text and spelling, are counted. `is_toxic` holds
    their labels.
    """
    unique_cues, cue_ids = np.unique(cues, return_inverse=True)
    class_masks = (is_toxic, ~is_toxic)
    counts = np.stack(
        [
            np.bincount(cue_ids[unique_idx], mask, len(unique_cues))
            for mask in class_masks
        ]
    )
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (len(unique_idx) + 2)
    rates = counts / counts.sum(axis=0) / class_priors
    log_ratios = np.sum(
        counts * np.log(np.where(counts, rates, 1)), axis=0, dtype=np.float32
    )
    return np.where(rates[0] >= _MIN_LIFT * rates[1], log_ratios, 0)[cue_ids]
