"""Document fingerprints based on a homomorphic multiset hash, using built-in Spark functions.

A paragraph is a non-empty line. Its SHA-512 digest is read as a vector of 64 odd integers between
-255 and 255, and a fingerprint is the hex-encoded sum of those vectors modulo 2^32. Fingerprints
therefore ignore paragraph order, count duplicates, and can be updated incrementally without reading
the other paragraphs. Accidental collisions are negligible, but deliberate ones are possible: the
hash is not secure against forgery.

The lanes are much wider than the values added to them, so a fingerprint is also a random projection
of the paragraph counts. `estimate_similarity` uses this to estimate the overlap between two texts.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    conv,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from windsock.llm.frames import unique_column_name, let, text_or_empty

LANES = 64
_LANE_MASK = 2**32 - 1
_SIGN_BIT = 2**31


def fingerprint(text: Column | str = "text") -> Column:
    """Hash a text's paragraphs to 512 hex digits. Null or empty text yields all zeros."""
    return _lanes_to_hex(_sum_paragraph_hashes(text))


def with_fingerprints(
    docs: DataFrame, text: str = "text", into: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column. Rows are hashed independently, without a shuffle."""
    return docs.withColumn(into, fingerprint(text))


def update_fingerprint(
    current: Column | str, removed: Column | str, added: Column | str
) -> Column:
    """Update `current` by subtracting the paragraphs in `removed` and adding those in `added`."""
    deltas = zip_with(
        _sum_paragraph_hashes(added),
        _sum_paragraph_hashes(removed),
        lambda new, old: new - old,
    )
    return _lanes_to_hex(
        zip_with(_hex_to_lanes(current), deltas, lambda lane, delta: lane + delta)
    )


def group_fingerprints(fingerprinted: DataFrame, *key: str) -> DataFrame:
    """Return the `fingerprint` of the combined texts per `key`, or of the whole table without a key.

    This can compare two copies of a corpus regardless of how their rows are ordered or split.
    Partial aggregation runs before the shuffle, so hot keys add no extra cost.
    """
    lanes_col = unique_column_name(fingerprinted, "lanes")
    sums = (F.sum(col(lanes_col)[lane].cast("decimal(10, 0)")) for lane in range(LANES))
    lanes = transform(
        array(*sums), lambda total: (zeroifnull(total) % 2**32).cast("long")
    )
    parsed = fingerprinted.select(*key, _hex_to_lanes("fingerprint").alias(lanes_col))
    return parsed.groupBy(*key).agg(_lanes_to_hex(lanes).alias("fingerprint"))


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate paragraph-level Jaccard similarity from two fingerprints, to within about 0.1.

    The result is 1 only for equal fingerprints, never negative, and null if either input is null.
    """

    def sum_elementwise(pair: Column, term_fn) -> Column:
        terms = zip_with(pair[0], pair[1], lambda x, y: term_fn(x.cast("double"), y))
        return aggregate(terms, lit(0.0), lambda acc, value: acc + value)

    def tanimoto(pair: Column) -> Column:
        dot_product = greatest(sum_elementwise(pair, operator.mul), lit(0.0))
        squared_distance = sum_elementwise(pair, lambda x, y: (x - y) * (x - y))
        return let(
            squared_distance,
            lambda sq_dist: when(sq_dist == 0, 1.0).otherwise(
                1 - sq_dist / (dot_product + sq_dist)
            ),
        )

    return let(array(_hex_to_lanes(first), _hex_to_lanes(second)), tanimoto)


def _sum_paragraph_hashes(text: Column | str) -> Column:
    def sum_lane(words: Column, shift: int) -> Column:
        return aggregate(
            words,
            lit(0).cast("long"),
            lambda total, word: total + shiftright(word, shift).bitwiseAND(255),
            lambda total: 2 * total - 255 * size(words).cast("long"),
        )

    def sum_word_lanes(digests: Column, index: Column) -> Column:
        return let(
            transform(digests, lambda digest: _extract_word(digest, index)),
            lambda words: array(*(sum_lane(words, shift) for shift in (24, 16, 8, 0))),
        )

    def sum_all_lanes(digests: Column) -> Column:
        return flatten(
            transform(
                _index_sequence(LANES // 4),
                lambda index: sum_word_lanes(digests, index),
            )
        )

    paragraphs = array_remove(split(text_or_empty(text), "\n"), "")
    return let(
        transform(paragraphs, lambda paragraph: sha2(paragraph, 512).cast("binary")),
        sum_all_lanes,
    )


def _lanes_to_hex(lanes: Column) -> Column:
    digits = transform(
        lanes, lambda lane: lpad(F.hex(lane.bitwiseAND(_LANE_MASK)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _hex_to_lanes(hex_fingerprint: Column | str) -> Column:
    """Decode a hex fingerprint into an array of signed integers."""

    def extract_signed_word(digits: Column, index: Column) -> Column:
        return _extract_word(digits, index).bitwiseXOR(_SIGN_BIT) - _SIGN_BIT

    column = (
        col(hex_fingerprint) if isinstance(hex_fingerprint, str) else hex_fingerprint
    )
    return let(
        column.cast("binary"),
        lambda digits: transform(
            _index_sequence(LANES), lambda index: extract_signed_word(digits, index)
        ),
    )


def _extract_word(digits: Column, index: Column) -> Column:
    """Parse the 32-bit word at `index` from hex digits. Binary input can be sliced without a scan."""
    return conv(substring(digits, index * 8 + 1, 8).cast("string"), 16, 10).cast("long")


def _index_sequence(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))
