"""Tag toxic spans with a linear-chain conditional random field (Lafferty et al. 2001).

Each word is tagged clean or toxic. Hashed features of the word and its neighbours give its emission
score, and a transition matrix links adjacent tags. Forward-backward computes each word's marginal
probability of being toxic, which determines the spans and the document score. The model is fitted
on a bounded sample and has a fixed size. Tagging a corpus takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from windsock.llm.batches import chunk_texts, with_text_columns
from windsock.llm.toxic_cues import Spans, infer_spans, hash_word_cues
from windsock.llm.training import sample_labelled_texts, minimize
from windsock.llm.words import Words, to_list_array, splitmix64

_BUCKET_BITS = 20
# A negative prior makes words clean by default, even with an untrained model.
_PRIOR_LOG_ODDS = -6.0
_MAX_LOG_ODDS = 60.0
_COUNT_THRESHOLD_CANDIDATES = (0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.5)


@dataclass(frozen=True)
class Tagger:
    """CRF with a toxic-tag weight per feature bucket and a 2 x 2 transition matrix, in log space.

    `tipping_point` is the soft count of toxic words at which a document scores 0.5.
    """

    weights: np.ndarray
    transitions: np.ndarray
    tipping_point: float = _COUNT_THRESHOLD_CANDIDATES[0]

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its full text."""
        emissions = self.weights[_extract_features(words)].sum(axis=0, dtype=np.float64)
        pair_probs, _ = forward_backward(
            emissions + _PRIOR_LOG_ODDS, self.transitions, _get_text_starts(words)
        )
        return pair_probs[0, 1] + pair_probs[1, 1]


def fit_tagger(
    docs: DataFrame,
    annotations: DataFrame,
    max_rows: int = 1000,
    max_chars: int = 3_000_000,
) -> Tagger:
    """Fit a tagger on `annotations`: `doc_id` and toxic `spans` (structs of start and end).

    Words that overlap a span are toxic and all others are clean. Documents with and without spans
    are sampled separately, each up to `max_rows` untruncated texts and `max_chars` characters.
    """
    strata = [
        annotations.filter(size("spans") > 0),
        annotations.filter(size("spans") == 0),
    ]
    return _fit_crf(*sample_labelled_texts(docs, strata, "spans", max_rows, max_chars))


def fit_tagger_on_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int = 1000, max_chars: int = 3_000_000
) -> Tagger:
    """Fit a tagger on document-level `labels`, where `toxic` is 1 or 0.

    Training spans are inferred from the sample, which is bounded as in `fit_tagger`. Nulls and
    other label values are excluded. Unless both classes are present, the model tags nothing.
    """
    strata = [labels.filter(col("toxic") == value) for value in (0, 1)]
    texts, is_toxic = sample_labelled_texts(docs, strata, "toxic", max_rows, max_chars)
    return _fit_crf(texts, infer_spans(texts, is_toxic))


def tag_toxicity(docs: DataFrame, tagger: Tagger, threshold: float = 0.5) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 (0.5 at `tagger.tipping_point`) and the toxic `spans`.

    A span is a run of words with probability at least `threshold`, given as [`start`, `end`) in
    code points. Each row is tagged independently on its full text; null or wordless texts score 0.
    """

    def tag_batch(texts: list[str]) -> list:
        words = Words(texts)
        marginals = tagger.marginals(words)
        odds = (_soft_count_toxic_words(words, marginals) / tagger.tipping_point) ** 2
        toxic_idx = np.flatnonzero(marginals >= threshold)
        # Insert an index gap between texts so that spans cannot cross text boundaries.
        gapped_idx = toxic_idx + words.text_index[toxic_idx]
        first_idx = toxic_idx[np.diff(gapped_idx, prepend=-2) > 1]
        last_idx = toxic_idx[np.diff(gapped_idx, append=np.inf) > 1]
        spans = pa.StructArray.from_arrays(
            words.offsets(first_idx, last_idx), ["start", "end"]
        )
        return [
            odds / (1 + odds),
            to_list_array(spans, np.searchsorted(first_idx, words.bounds)),
        ]

    output_schema = "score double, spans array<struct<start: int, end: int>>"
    return with_text_columns(docs, output_schema, tag_batch)


def _soft_count_toxic_words(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Sum squared marginals per text. Squaring stops low probabilities adding up in long texts."""
    return np.bincount(words.text_index, marginals**2, len(words.counts))


def _extract_features(words: Words) -> np.ndarray:
    """Return feature buckets, one row per template: prefixes, word, suffix and both neighbours."""
    suffix = words.hash_chars(np.maximum(words.ends - 3, words.starts), words.ends)
    prev_word = np.roll(words.hashes, 1)
    next_word = np.roll(words.hashes, -1)
    prev_word[_get_text_starts(words)] = next_word[_get_text_starts(words) - 1] = 1
    hashes = np.vstack([hash_word_cues(words), suffix, prev_word, next_word])
    hashes *= splitmix64(np.arange(1, len(hashes) + 1, dtype=np.uint64))[:, None] | 1
    return (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _get_text_starts(words: Words) -> np.ndarray:
    return words.bounds[:-1][words.counts > 0]


def _fit_crf(
    texts: Sequence[str], spans: Sequence[Spans], l2_penalty: float = 0.1
) -> Tagger:
    """Maximise the L2-regularised conditional likelihood of the tags derived from `spans`."""
    spans_iter = iter(spans)
    batches, seen = [], np.zeros(2**_BUCKET_BITS, bool)
    for batch in chunk_texts(texts):
        words = Words(batch)
        tags = _spans_to_tags(words, [next(spans_iter) for _ in batch])
        prev_tags = np.roll(tags, 1)
        prev_tags[_get_text_starts(words)] = 0
        pair_counts = np.bincount(2 * prev_tags + tags, minlength=4)
        batches.append(
            (
                _extract_features(words).astype(np.int32),
                _get_text_starts(words),
                tags,
                pair_counts,
            )
        )
        seen[batches[-1][0]] = True
    bucket_to_index = np.cumsum(seen, dtype=np.int32) - 1
    batches = [(bucket_to_index[features], *rest) for features, *rest in batches]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = params[:-4], params[-4:]
        loss = l2_penalty / 2 * np.sum(params**2)
        gradient = l2_penalty * params
        for features, text_starts, tags, pair_counts in batches:
            log_odds = weights[features].sum(axis=0) + _PRIOR_LOG_ODDS
            pair_probs, log_z = forward_backward(
                log_odds, transitions.reshape(2, 2), text_starts
            )
            loss += log_z - np.sum(log_odds * tags) - np.sum(transitions * pair_counts)
            residuals = pair_probs[0, 1] + pair_probs[1, 1] - tags
            for template in features:
                np.add.at(gradient, template, residuals)
            gradient[-4:] += pair_probs.sum(axis=2).ravel() - pair_counts
        return loss, gradient

    params = minimize(objective, seen.sum() + 4, iterations=30)
    weights = np.zeros(len(seen), np.float32)
    weights[seen] = params[:-4]
    return _calibrate_tagger(Tagger(weights, params[-4:].reshape(2, 2)), texts, spans)


def _calibrate_tagger(
    tagger: Tagger, texts: Sequence[str], spans: Sequence[Spans]
) -> Tagger:
    """Choose the count threshold that misclassifies the fewest texts, taking the lowest on ties."""
    batches = map(Words, chunk_texts(texts))
    counts = [
        count
        for words in batches
        for count in _soft_count_toxic_words(words, tagger.marginals(words))
    ]

    def count_errors(threshold: float) -> int:
        return sum(
            (count >= threshold) != bool(text_spans)
            for count, text_spans in zip(counts, spans)
        )

    return replace(
        tagger, tipping_point=min(_COUNT_THRESHOLD_CANDIDATES, key=count_errors)
    )


def _spans_to_tags(words: Words, spans: Sequence[Spans]) -> np.ndarray:
    """Return 1 for each word that overlaps a span in its text, and 0 otherwise."""
    word_idx = np.arange(len(words.hashes))
    starts, ends = words.offsets(word_idx, word_idx)
    tags = np.zeros(len(word_idx), np.int64)
    for low, high, text_spans in zip(words.bounds, words.bounds[1:], spans):
        for start, end in text_spans:
            first_idx = np.searchsorted(ends[low:high], start, side="right")
            tags[low + first_idx : low + np.searchsorted(starts[low:high], end)] = 1
    return tags


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return P(previous tag, tag) per word as a 2 x 2 x n array, and the log partition function.

    All texts are concatenated into one chain. Words at `text_starts` are always treated as
    following a clean tag, which keeps the texts independent.
    """
    clipped = np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(log_odds), axis=2)
    potentials[:, 1] *= np.exp(clipped)
    potentials[1][:, text_starts] = potentials[0][:, text_starts]
    forward = _compute_incoming_messages(potentials)
    backward = _compute_incoming_messages(potentials.swapaxes(0, 1)[:, :, ::-1])[
        :, ::-1
    ]
    forward[:, text_starts] = [[1], [0]]
    pair_scores = forward[:, None] * potentials
    log_z = (
        np.log(pair_scores.sum(axis=(0, 1))).sum()
        + np.maximum(log_odds - clipped, 0).sum()
    )
    pair_scores *= backward
    return pair_scores / pair_scores.sum(axis=(0, 1)), log_z


def _compute_incoming_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalised message into each 2 x 2 potential in a chain, starting from uniform.

    Uses a parallel prefix scan: multiply adjacent potentials and recurse on the half-length chain,
    so the number of array operations is logarithmic in the text length.
    """
    count = potentials.shape[2]
    messages = np.full((2, count), 0.5)
    if count > 1:
        paired = potentials[:, :, ::2].copy()
        evens = paired[:, :, : count // 2].copy()
        odds = potentials[:, :, 1::2]
        product = evens[:, :1] * odds[0] + evens[:, 1:] * odds[1]
        paired[:, :, : count // 2] = product / product.sum(axis=(0, 1))
        messages[:, ::2] = even_msgs = _compute_incoming_messages(paired)
        odd_msgs = (
            even_msgs[0, : count // 2] * evens[0]
            + even_msgs[1, : count // 2] * evens[1]
        )
        messages[:, 1::2] = odd_msgs / odd_msgs.sum(axis=0)
    return messages
