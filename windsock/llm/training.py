"""Shared classifier training utilities: bounded stratified sampling and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, when, xxhash64

from windsock.llm.frames import text_or_empty
from windsock.operators.frames import union_all


def sample_labelled_texts(
    docs: DataFrame,
    strata: Sequence[DataFrame],
    label_col: str,
    max_rows: int,
    max_chars: int,
) -> tuple[list[str], list]:
    """Collect untruncated texts and their labels, up to `max_rows` and `max_chars` per stratum.

    Each stratum is a DataFrame with `doc_id` and `label_col`. Rows are sampled in hash order, so
    the result does not depend on partitioning. Null ids, null labels and duplicates are dropped.
    """
    sampled_labels = union_all(
        stratum.select(
            "doc_id", col(label_col).alias("label"), lit(index).alias("stratum")
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
        for index, stratum in enumerate(strata)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    window = Window.partitionBy("stratum").orderBy(xxhash64("text"), "label")
    length = F.length("text")
    cumulative_chars = F.sum(when(length <= max_chars, length)).over(window)
    within_limits = (row_number().over(window) <= max_rows) & (
        cumulative_chars <= max_chars
    )
    rows = (
        texts.select("stratum", "text", "label")
        .distinct()
        .withColumn("fits", within_limits & (length <= max_chars))
        .filter("fits")
        .collect()
    )
    rows.sort()
    return [row.text for row in rows], [row.label for row in rows]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    iterations: int,
) -> np.ndarray:
    """Minimise a smooth `objective` with L-BFGS from zero. It must return its value and gradient."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history = deque(maxlen=8)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -_deterministic_dot(step, gradient)) > 1e-6 * max(
            1.0, abs(loss)
        ):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            return params
        if _deterministic_dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _deterministic_dot(gradient, gradient) ** 0.5)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(
            _deterministic_dot(step, result) / _deterministic_dot(step, grad_diff)
        )
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= _deterministic_dot(step, grad_diff) / _deterministic_dot(
        grad_diff, grad_diff
    )
    for step, grad_diff in history:
        result += (
            alphas.pop()
            - _deterministic_dot(grad_diff, result)
            / _deterministic_dot(step, grad_diff)
        ) * step
    return result


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product so that rounding does not depend on the core count."""
    return float(np.einsum("i,i", left, right))
