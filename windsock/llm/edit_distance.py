"""Banded bit-parallel edit distance (Myers 1999, Hyyro 2003) and bounds, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    bitwise_not,
    call_function,
    coalesce,
    decode,
    encode,
    get,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from windsock.llm.frames import let

MAX_EDITS = 30
_CHAR_BYTES = 4
_COLUMNS_PER_CHECK = 6
_LONG_BYTES = 4096
_NARROW_BAND = 8
# Up to this many edits, the exact distance is cheaper to compute than its bounds.
_BUILTIN_MAX_EDITS = 100
_SAMPLED_POSITIONS = 4
_SAMPLED_CHARS = 8
_BEAM_WIDTH = 12
# Random matches rarely exceed this length; matching runs between edits rarely exceed 2^5 or 2^9.
_RANDOM_MATCH_LENGTH = 3
_RUN_POWERS = (5, 9)


def encode_fixed_width(text: Column | str) -> Column:
    """Encode text as four bytes per code point so it can be sliced without a scan."""
    return encode(text, "UTF-32")


def low_bytes(text: Column) -> Column:
    """Return the low byte of each code point in valid text. Equal substrings yield equal bytes."""
    low_byte_chars = regexp_replace(
        decode(encode_fixed_width(text), "ISO-8859-1"), "(?s)...(.)", "$1"
    )
    latin1_text = when(text.rlike(r"\A[\x00-\xFF]*+\z"), text).otherwise(low_byte_chars)
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, text.cast("binary")).otherwise(
        encode(latin1_text, "ISO-8859-1")
    )


def char_count(chars: Column) -> Column:
    """Count the code points in text encoded by `encode_fixed_width`."""
    return shiftright(F.length(chars), 2)


def fixed_width_substring(chars: Column, start: Column, count: Column | int) -> Column:
    """Return `count` code points of fixed-width text from the zero-based index `start`."""
    return substring(chars, start * _CHAR_BYTES + 1, count * _CHAR_BYTES)


def bounded_levenshtein(
    first: Column, second: Column, edits: Column, fewest: bool = True
) -> Column:
    """Return the Levenshtein distance, or null if it exceeds `edits`, which can be any size.

    Spark's built-in function is quadratic in the length, so it is used for long texts only when the
    lower bound and a narrow-band search are both inconclusive. If `fewest` is false, an upper bound
    is also accepted: the result is null for the same inputs, but may overestimate the distance.
    """
    banded_distance = edit_distance(
        encode_fixed_width(first), encode_fixed_width(second), _NARROW_BAND
    )
    is_expensive = edits > _BUILTIN_MAX_EDITS
    fast_paths = [when(octet_length(first) > _LONG_BYTES, banded_distance)]
    if not fewest:
        fast_paths.append(
            when(is_expensive, distance_upper_bound(first, second, edits))
        )
    distance = coalesce(*fast_paths, call_function("levenshtein", first, second, edits))
    return when(
        ~is_expensive | (distance_lower_bound(first, second) <= edits),
        let(distance, lambda value: when(value.between(0, edits), value)),
    )


def distance_lower_bound(first: Column, second: Column) -> Column:
    """Return a lower bound on the edit distance from the excess character counts in `first`.

    The bound holds for any character set, so only characters sampled at a few offsets are counted.
    """

    def compute_bound(first: Column, second: Column, length: Column) -> Column:
        def count_occurrences(text: Column, char: Column) -> Column:
            removed_bytes = octet_length(text) - octet_length(replace(text, char))
            return (removed_bytes / greatest(octet_length(char), lit(1))).cast("int")

        def add_excess(total: Column, char: Column) -> Column:
            return total + greatest(
                count_occurrences(first, char) - count_occurrences(second, char), lit(0)
            )

        positions = sequence(
            lit(0), length, (length / _SAMPLED_POSITIONS).cast("int") + 1
        )
        samples = transform(
            positions, lambda pos: substring(first, pos + 1, _SAMPLED_CHARS)
        )
        return aggregate(
            array_distinct(split(array_join(samples, ""), "")),
            greatest(F.length(second) - length, lit(0)),
            add_excess,
        )

    return _let_all([first, second, F.length(first)], compute_bound)


def distance_upper_bound(first: Column, second: Column, edits: Column) -> Column:
    """Return an upper bound on the edit distance, or null if no alignment within `edits` is found.

    For each edit count, tracks the furthest row reached on each diagonal of the DP matrix and
    extends it over matching text (Ukkonen 1985). Only a beam around the best diagonal is kept, so
    the running time is linear.
    """
    texts = [
        encode_fixed_width(first),
        encode_fixed_width(second),
        split(first, ""),
        split(second, ""),
    ]
    surplus = F.length(second) - F.length(first)
    return when(
        F.abs(surplus) <= edits,
        _let_all([*texts, surplus, edits], _diagonal_beam_search),
    )


def _diagonal_beam_search(
    first: Column,
    second: Column,
    ours: Column,
    theirs: Column,
    surplus: Column,
    edits: Column,
) -> Column:
    def extend_match(row: Column, diagonal: Column, matched: int = 0) -> Column:
        pos = row + matched if matched else row
        if matched == _RANDOM_MATCH_LENGTH:
            return pos + _common_prefix_length(first, second, pos, pos + diagonal)
        chars_match = get(ours, pos) == get(theirs, pos + diagonal)
        return call_function(
            "if", chars_match, extend_match(row, diagonal, matched + 1), pos
        )

    def make_state(rows: Column, min_diag: Column, distance: Column) -> Column:
        return struct(
            rows.alias("rows"), min_diag.alias("lowest"), distance.alias("distance")
        )

    def is_done(state: Column) -> Column:
        return get(state["rows"], surplus - state["lowest"]) >= char_count(first)

    def furthest_row_after_edit(rows: Column, index: Column) -> Column:
        return greatest(
            get(rows, index - 1), greatest(get(rows, index), get(rows, index + 1)) + 1
        )

    def advance(state: Column, distance: Column) -> Column:
        def expand_beam(rows: Column, min_diag: Column, max_diag: Column) -> Column:
            indices = sequence(min_diag - prev_min_diag, max_diag - prev_min_diag)
            starts = transform(indices, lambda i: furthest_row_after_edit(rows, i))
            ends = transform(starts, lambda row, i: extend_match(row, min_diag + i))
            return make_state(ends, min_diag, distance)

        def search_around(best_diag: Column) -> Column:
            remaining = edits - distance
            min_diag = greatest(
                -distance,
                prev_min_diag - 1,
                surplus - remaining,
                best_diag - _BEAM_WIDTH,
            )
            max_diag = least(
                distance,
                prev_min_diag + size(state["rows"]),
                surplus + remaining,
                best_diag + _BEAM_WIDTH,
            )
            return _let_all([state["rows"], min_diag, max_diag], expand_beam)

        prev_min_diag = state["lowest"]
        width = _long_literal(2 * _BEAM_WIDTH + 1)
        scores = transform(state["rows"], lambda row, i: (2 * row + i) * width + i)
        best_diag = prev_min_diag + (array_max(scores) % width).cast("int")
        return when(is_done(state), state).otherwise(let(best_diag, search_around))

    return aggregate(
        sequence(lit(0), edits),
        make_state(array(lit(-1)), lit(0), lit(-1)),
        advance,
        lambda state: when(is_done(state), state["distance"]),
    )


def _let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    if not values:
        return body()
    return let(values[0], lambda value: _let_all(values[1:], partial(body, value)))


def edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance of two fixed-width texts, or null if it exceeds `max_edits`.

    One machine word holds the deltas between adjacent cells in a band of `2 * max_edits + 1`
    diagonals, and a few bitwise operations advance the band by one column. The scan skips the
    common prefix and stops once the distance on the last cell's diagonal exceeds `max_edits`.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}.")
    # Each column reference copies its value out of the row, so read both inputs once here.
    return let(
        array(first, second),
        lambda pair: _bit_parallel_distance(pair[0], pair[1], max_edits),
    )


def _bit_parallel_distance(first: Column, second: Column, max_edits: int) -> Column:
    band_mask = 2 ** (2 * max_edits + 1) - 1
    upper_band_mask = 2**max_edits - 1
    surplus = char_count(second) - char_count(first)
    last_diagonal_bit = call_function(
        "shiftleft", _long_literal(1), surplus + max_edits
    )

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def build_match_mask(column: Column, char: Column) -> Column:
        bits = (
            when(
                fixed_width_substring(second, column + (bit - max_edits), 1) == char,
                _long_literal(2**bit),
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )
        return reduce(lambda left, right: left.bitwiseOR(right), bits)

    def advance(state: Column, column: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return carry_bits.bitwiseOR(match_mask).bitwiseOR(vertical_neg)

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            next_vertical_pos = diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                bitwise_not(shifted_zero.bitwiseOR(horizontal_pos))
            )
            cost = (diagonal_zero.bitwiseAND(last_diagonal_bit) == 0).cast("int")
            next_vertical_neg = shifted_zero.bitwiseAND(horizontal_pos)
            return make_state(
                next_vertical_pos.bitwiseAND(band_mask),
                next_vertical_neg,
                state["distance"] + cost,
            )

        match_mask = let(
            fixed_width_substring(first, column, 1),
            lambda char: build_match_mask(column, char),
        )
        return let(let(match_mask, compute_diagonal_zero), compute_next_state)

    def advance_batch(state: Column, start: Column) -> Column:
        end = least(start + _COLUMNS_PER_CHECK, char_count(first))
        next_state = aggregate(sequence(start, end - 1), state, advance)
        return when(
            (state["distance"] <= max_edits) & (start < end), next_state
        ).otherwise(state)

    prefix_length = _common_prefix_length(first, second, lit(0), lit(0))
    distance = aggregate(
        sequence(prefix_length, char_count(first), lit(_COLUMNS_PER_CHECK)),
        make_state(
            _long_literal(band_mask - upper_band_mask),
            _long_literal(upper_band_mask),
            F.abs(surplus),
        ),
        advance_batch,
        lambda state: when(state["distance"] <= max_edits, state["distance"]),
    )
    return when(F.abs(surplus) <= max_edits, distance)


def _common_prefix_length(
    first: Column, second: Column, ours: Column, theirs: Column
) -> Column:
    """Count the leading code points shared by `first[ours:]` and `second[theirs:]` by binary search."""
    remaining = char_count(first) - ours

    def substrings_match(offset: Column | int, count: Column | int) -> Column:
        return fixed_width_substring(
            first, ours + offset, count
        ) == fixed_width_substring(second, theirs + offset, count)

    def extend_prefix(matched: Column, power: Column) -> Column:
        step = least(call_function("shiftleft", lit(1), power), remaining - matched)
        return when(substrings_match(matched, step), matched + step).otherwise(matched)

    short_run_powers = (
        when(~substrings_match(0, 2**power), power - 1) for power in _RUN_POWERS
    )
    max_power = coalesce(*short_run_powers, log2(remaining + 1).cast("int"))
    return aggregate(sequence(max_power, lit(0), lit(-1)), lit(0), extend_prefix)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
