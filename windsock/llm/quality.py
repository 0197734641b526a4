"""Grade documents by ordinal cumulative-link regression (McCullagh 1980).

A linear model over hashed text features scores each text, and ordered thresholds map the score to
grades: P(grade > k) = sigmoid(score - thresholds[k]). The model is fitted on a bounded sample and
has a fixed size. Scoring a corpus takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from windsock.llm.batches import chunk_texts, with_text_columns
from windsock.llm.training import sample_labelled_texts, minimize
from windsock.llm.words import CharTable, Words, splitmix64

_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
# Scales for word, shape and layout features. Smaller feature groups need less regularisation.
_FEATURE_GROUP_SCALES = np.array([1.0, 3.0, 6.0])


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with one weight per feature bucket and increasing grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: Sequence[str]) -> np.ndarray:
        """Return P(grade >= k) for each text and k = 1, 2, ...; blank texts get zeros."""
        features = _FeatureMatrix(texts)
        tail_probs = _sigmoid(features.scores(self.weights)[:, None] - self.thresholds)
        return tail_probs * features.has_words[:, None]


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_rows: int = 8000,
    max_chars: int = 30_000_000,
    l2_penalty: float = 0.1,
) -> QualityModel:
    """Fit a quality model on `ratings` (`doc_id`, and `grade` from 0 to `grades - 1`).

    Training uses at most `max_rows` untruncated texts and `max_chars` characters in total. Null or
    out-of-range grades and blank texts are excluded. Each grade gets one featureless
    pseudo-example, so all grades are equally likely when there are no ratings. `l2_penalty` is the
    L2 regularisation strength.
    """
    if grades < 2:
        raise ValueError("There must be at least two grades.")
    valid_ratings = ratings.filter(col("grade").between(0, grades - 1))
    texts, labels = sample_labelled_texts(
        docs, [valid_ratings], "grade", max_rows, max_chars
    )
    batches = [
        _FeatureMatrix(batch) for batch in chunk_texts(filter(str.strip, texts), 2**20)
    ]
    labels = [grade for text, grade in zip(texts, labels) if text.strip()]
    targets = np.array([*labels, *range(grades)], np.int64)
    batch_ends = np.cumsum([len(batch.has_words) for batch in batches], dtype=np.int64)

    def build_model(params: np.ndarray) -> QualityModel:
        first_threshold = params[_BUCKETS]
        log_gaps = params[_BUCKETS + 1 :]
        return QualityModel(
            params[:_BUCKETS], np.cumsum([first_threshold, *np.exp(log_gaps)])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        scores = np.concatenate(
            [*(batch.scores(model.weights) for batch in batches), [0] * grades]
        )
        loss, score_grad, threshold_grad = _ordinal_loss(
            scores, targets, model.thresholds
        )
        weight_grad = l2_penalty * model.weights
        for batch, batch_grad in zip(batches, np.split(score_grad, batch_ends)):
            weight_grad += batch.weight_slopes(batch_grad)
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.diff(model.thresholds),
        ]
        return loss + l2_penalty / 2 * np.sum(model.weights**2), np.concatenate(
            [weight_grad, gap_grad]
        )

    return build_model(minimize(objective, _BUCKETS + grades - 1, iterations=60))


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `keep` columns.

    `keep` is true when the tail probability is at least `min_probability`. Each row is scored
    independently on its full text. Null or blank texts get the lowest grade with probability 1.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be between 1 and {len(model.thresholds)}.")

    def grade_batch(texts: list[str]) -> list[np.ndarray]:
        tail_probs = model.tails(texts)
        min_grade_probs = tail_probs[:, min_grade - 1]
        return [
            tail_probs.sum(axis=1),
            min_grade_probs,
            min_grade_probs >= min_probability,
        ]

    output_schema = "expected_grade double, tail_probability double, keep boolean"
    return with_text_columns(docs, output_schema, grade_batch)


def _char_shape(char: str) -> int:
    if char.isalpha():
        return ord("A" if char.isupper() else "a")
    return ord("0") if char.isdigit() else ord(char) % 2**16


_CHAR_SHAPES = CharTable(_char_shape)


class _FeatureMatrix:
    """Sparse text-by-feature matrix of hashed words, word shapes and layout (repeats, line ends).

    Each value is the square root of the feature's relative frequency, normalising for text length.
    """

    def __init__(self, texts: Sequence[str]):
        words = Words(texts, punctuation=True)
        shapes = np.minimum(words.ends - words.starts, 20) // 4
        for position in (
            words.starts,
            (words.starts + words.ends) // 2,
            words.ends - 1,
        ):
            shapes = shapes << 16 | _CHAR_SHAPES(words.codes[position])
        layout = (words.codes[words.ends] == ord("\n")).astype(np.int64)
        text_word_keys = words.hashes + words.text_index.view(np.uint64)
        for lag in (1, 2):
            layout[lag:] |= (text_word_keys[lag:] == text_word_keys[:-lag]) << lag
        hashes = splitmix64(
            np.stack([words.hashes, shapes.view(np.uint64), layout.view(np.uint64)])
        )
        # The two lowest bits of a bucket encode its feature group.
        buckets = (hashes >> 64 - _BUCKET_BITS).view(np.int64) & ~3 | np.arange(3)[
            :, None
        ]
        cells, counts = np.unique(
            words.text_index << _BUCKET_BITS | buckets, return_counts=True
        )
        self.has_words = words.counts > 0
        self._rows = (cells >> _BUCKET_BITS).astype(np.int32)
        self._buckets = (cells & _BUCKETS - 1).astype(np.int32)
        frequencies = counts / words.counts[self._rows]
        self._values = (np.sqrt(frequencies) * _FEATURE_GROUP_SCALES[cells & 3]).astype(
            np.float32
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._buckets] * self._values, len(self.has_words)
        )

    def weight_slopes(self, score_grad: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._buckets, score_grad[self._rows] * self._values, _BUCKETS
        )


def _ordinal_loss(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients for the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[grades] - scores
    upper = edges[grades + 1] - scores
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    lower_grad = _sigmoid(lower) + (1 / gap_factor - 1)
    upper_grad = -_sigmoid(-upper) - (1 / gap_factor - 1)
    edge_grad = np.bincount(grades, lower_grad, len(edges))
    edge_grad += np.bincount(grades + 1, upper_grad, len(edges))
    return loss.sum(), -(lower_grad + upper_grad), edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
