"""Remove duplicate and near-duplicate lines using only built-in Spark functions.

Identical lines are deduplicated on a 128-bit hash, so even a line that appears in every document
enters the edit distance join only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from windsock.llm.edit_join import EditLimit, find_similar_line_pairs
from windsock.llm.frames import (
    attach,
    broadcast_if_small,
    let,
    materialize_lookup_table,
    text_or_empty,
)
from windsock.operators.frames import with_settings
from windsock.sources.scratch import materialize

# Every step materializes its result, so Spark need not keep shuffle files until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def dedup_lines(
    docs: DataFrame, limit: EditLimit = EditLimit(), block_lines: int = 256
) -> DataFrame:
    """Remove from `text` every exact or near duplicate of an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id` (nulls first), then by position. The earlier
    line counts even if it is also removed. Blank lines are always kept, and a null text stays null.
    Rows with the same id and text are one document and get the same result. Adds the original text's
    `n_lines` and the zero-based positions of its `repeated_lines` and `similar_lines`.
    """
    lines = _explode_lines(docs)
    with with_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        first_seen = _find_first_occurrences(lines)
        similar = find_similar_line_pairs(
            _get_distinct_lines(lines, first_seen), limit, block_lines, every_pair=False
        )
    duplicates = lines.join(first_seen, ["hash", "check"])
    removals = materialize(
        duplicates.filter("place > first")
        .select("place.*", lit(True).alias("exact"))
        .unionByName(similar.select("place.*", lit(False).alias("exact")).distinct()),
        "removed-lines",
    )

    def collect_positions(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("position"))))

    removals_by_doc = removals.groupBy(col("document").alias("key")).agg(
        collect_positions(col("exact")).alias("repeated_lines"),
        collect_positions(~col("exact")).alias("similar_lines"),
    )
    joined = attach(
        docs, _document_key(), broadcast_if_small(removals_by_doc, removals.count())
    )
    removed_positions = concat("repeated_lines", "similar_lines")

    def rebuild_text(text_lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(text_lines) - 1), removed_positions
        )
        return array_join(
            transform(kept_positions, lambda position: get(text_lines, position)), "\n"
        )

    empty_array = array().cast("array<int>")
    text_lines = split("text", "\n")
    return joined.withColumns(
        {
            "text": when(removed_positions.isNull(), col("text")).otherwise(
                let(text_lines, rebuild_text)
            ),
            "n_lines": when(col("text") != "", size(text_lines)).otherwise(0),
            "repeated_lines": coalesce("repeated_lines", empty_array),
            "similar_lines": coalesce("similar_lines", empty_array),
        }
    )


def similar_lines(
    docs: DataFrame, limit: EditLimit = EditLimit(), block_lines: int = 256
) -> DataFrame:
    """Return `line`, `earlier_line` and edit `distance` for each pair of distinct but similar lines."""
    lines = _explode_lines(docs)
    with with_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        pairs = find_similar_line_pairs(
            _get_distinct_lines(lines, _find_first_occurrences(lines)),
            limit,
            block_lines,
        )
    return pairs.select("line", "earlier_line", "distance").distinct()


def _document_key() -> Column:
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its location (`place`) and both halves of its hash."""
    return (
        docs.select(_document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("position", "line"))
        .filter(col("line").rlike(r"\S"))
        .select(
            struct("document", "position").alias("place"),
            "line",
            xxhash64("line").alias("hash"),
            xxhash64(lit(1), "line").alias("check"),
        )
    )


def _find_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the hashes and `first` location of each line that occurs more than once."""
    grouped = lines.groupBy("hash", "check").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    return materialize_lookup_table(grouped.filter("n > 1").drop("n"), "first-lines")


def _get_distinct_lines(lines: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Return each distinct `line` with its `length`, first location (`place`) and a `line_no`.

    `line_no` increases with `place`. Files are sorted by length, so a length range can be read
    without scanning the rest.
    """
    numbered = (
        lines.join(first_seen, ["hash", "check"], "left")
        .filter("first IS NULL OR place = first")
        .select("place", "line")
        .repartitionByRange("place")
        .dropDuplicates(["place"])
        .sortWithinPartitions("place")
        .withColumn("line_no", monotonically_increasing_id())
        .withColumn("length", length(make_valid_utf8("line")))
    )
    return materialize(numbered.sortWithinPartitions("length"), "distinct-lines")
