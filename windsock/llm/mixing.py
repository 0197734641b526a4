"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tille 2004).

At a sampling rate of 1.4, each document is included once, and again with probability 0.4. The
flight phase randomly updates these inclusion probabilities, preserving their means and the source's
expected word and document counts, until at most two remain fractional. It runs in blocks of bounded
size, then repeats on the units those blocks leave undecided. The landing phase rounds the last two
per source, so each source misses its target by at most half a document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import count, cycle, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from windsock.llm.frames import (
    attach,
    unique_column_name,
    materialize_lookup_table,
    text_or_empty,
)
from windsock.operators.frames import union_all
from windsock.operators.joins import lookup_join
from windsock.sources.scratch import materialize

MAX_SOURCES = 100_000
Weights = Mapping[str | None, float]

_PROBABILITY_TOLERANCE = 1e-9
_PANEL_SIZE = 128


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling through `pattern`, with sources sorted by code point, nulls last."""
    sources = [
        row.source for row in _collect_per_source(docs.select("source").distinct())
    ]
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def compute_source_targets(
    sizes: Mapping[str | None, int], weights: Weights, share: float, max_repeats: float
) -> dict[str | None, float]:
    """Allocate `share` of the total size by weight, capping each source at `max_repeats` times its size.

    Any excess is redistributed to the other sources. A source without a positive weight gets a
    target of 0. If every source reaches its cap, the mix is smaller than requested.
    """
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        target = min(
            budget * positive_weights[name] / remaining_weight,
            Fraction(max_repeats) * sizes[name],
        )
        targets[name] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - positive_weights[name]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    Targets come from `compute_source_targets`; a null `source` is treated as its own source. `size`
    defaults to `word_count`, and null counts as 0. A source of size 0 contributes no rows. Duplicate
    rows are each counted but sampled together. The sample depends only on the rows and the `seed`.
    At most `MAX_SOURCES` sources are supported, because their totals are collected to the driver.
    """
    if block_rows < 8:
        raise ValueError("A block must have room for at least 8 rows.")
    size = zeroifnull((word_count() if size is None else size).cast("long"))
    key = struct("doc_id", xxhash64("source", text_or_empty()).alias("content"))
    grouped = docs.groupBy(
        col("source").cast("string").alias("source"), key.alias("key")
    )
    units = materialize(
        grouped.agg(F.max(size).alias("size"), F.count("*").alias("rows")), "units"
    )
    totals = _collect_per_source(
        units.groupBy("source").agg(expr("sum(size * rows)"), F.count("*"))
    )
    sizes = {name: total_size for name, total_size, _ in totals}
    targets = compute_source_targets(sizes, weights, share, max_repeats)
    plan = pa.table(
        {
            "source": pa.array(sizes.keys(), pa.string()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(targets.values(), pa.float64()),
            "most_open": pa.array(
                [num_units for _, _, num_units in totals], pa.int64()
            ),
        }
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    joined = lookup_join(
        units, broadcast(docs.sparkSession.createDataFrame(plan)), ["source"]
    )
    max_units = max((num_units for _, _, num_units in totals), default=0)
    sampled = _draw_balanced_sample(
        joined.withColumn("chance", rate - floor(rate)), max_units, seed, block_rows
    )
    copies = (floor(rate) + col("chance")).cast("int").alias("copies")
    copy_counts = sampled.select("key", "size", "source_size", "target", copies)
    return attach(docs, key, materialize_lookup_table(copy_counts, "draws"))


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times to produce the final mix."""
    copy_col = unique_column_name(mixed, "copy")
    return mixed.withColumn(copy_col, explode(array_repeat(lit(0), "copies"))).drop(
        copy_col
    )


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, random_draws: np.ndarray
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, preserving their sum weighted by each `constraints` row.

    Each step moves an evenly spaced panel of undecided units along the null space of `constraints`
    until one of them reaches 0 or 1. `random_draws` holds one uniform value per step, which picks
    the sign of the move. At most one unit per constraint remains undecided.
    """
    probs = np.array(probs, float)
    for draw in random_draws:
        undecided = np.flatnonzero((probs > 0) & (probs < 1))
        if len(undecided) <= len(constraints):
            break
        panel = undecided[:: len(undecided) // _PANEL_SIZE + 1]
        current = probs[panel]
        direction = _balanced_direction(constraints[:, panel], current * (1 - current))
        pos_step = 1 / np.maximum(direction / (1 - current), -direction / current).max()
        neg_step = 1 / np.maximum(-direction / (1 - current), direction / current).max()
        updated = (
            current
            + (pos_step if draw * (pos_step + neg_step) < neg_step else -neg_step)
            * direction
        )
        probs[panel] = np.where(
            updated * (1 - updated) > _PROBABILITY_TOLERANCE, updated, updated > 0.5
        )
    return probs


def _balanced_direction(constraints: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return a direction in the null space of `constraints`.

    It increases the first unit that is free to move and compensates across all units, weighted by
    their `variances`.
    """
    basis = np.zeros(constraints.shape)
    for basis_vector, constraint in zip(basis, constraints):
        residual = constraint - (basis @ (variances * constraint)) @ basis
        if (squared_norm := residual**2 @ variances) > _PROBABILITY_TOLERANCE**2 * (
            constraint**2 @ variances
        ):
            basis_vector += residual / math.sqrt(squared_norm)
    pivot = np.argmax(variances * (basis**2).sum(axis=0) < 0.999)
    direction = -variances * (basis[:, pivot] @ basis)
    direction[pivot] += 1
    return direction


def _run_landing_phase(probs: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Round the undecided units to minimize the error on the last constraint, then on the others."""
    undecided = np.flatnonzero(probs % 1)

    def compute_errors(rounded: tuple[float, ...]) -> list[float]:
        return np.abs(
            constraints[::-1, undecided] @ (rounded - probs[undecided])
        ).tolist()

    sample = probs.copy()
    sample[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=compute_errors
    )
    return sample


def _draw_balanced_sample(
    units: DataFrame, max_units: int, seed: int, block_rows: int
) -> DataFrame:
    """Resolve every unit's `chance` to 0 or 1. No source may have more than `max_units` units."""
    decided = []
    is_undecided = expr("chance > 0 AND chance < 1")
    for level in count():
        num_blocks = ceil(col("most_open") / block_rows)
        seeded_hash = xxhash64("key", lit(seed), lit(level))
        block = pmod(xxhash64(seeded_hash), num_blocks)
        assigned = units.withColumns(
            {"luck": seeded_hash, "block": block, "lands": num_blocks == 1}
        )
        updated = assigned.groupBy("source", "block").applyInArrow(
            _run_block_flight_phase, assigned.schema
        )
        max_units = math.ceil(max_units / block_rows)
        if max_units <= 1:
            return union_all([*decided, updated])
        updated = materialize(updated, "flight")
        decided.append(updated.filter(~is_undecided))
        units = updated.filter(is_undecided).withColumn("most_open", 2 * num_blocks)
        max_units = 2 * max_units


def _run_block_flight_phase(block):
    # Process large documents first, so that small ones are left for the landing phase.
    block = block.sort_by([("size", "descending"), ("luck", "ascending")])
    constraints = block["rows"].to_numpy() * np.stack(
        [np.ones(len(block)), block["size"].to_numpy()]
    )
    random_draws = block["luck"].to_numpy().astype(np.uint32) / 2**32
    probs = run_flight_phase(block["chance"].to_numpy(), constraints, random_draws)
    if block["lands"][0].as_py():
        probs = _run_landing_phase(probs, constraints)
    index = block.schema.get_field_index("chance")
    return block.set_column(index, block.field(index), pa.array(probs, pa.float64()))


def _collect_per_source(df: DataFrame) -> list:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    return rows
