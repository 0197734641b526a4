"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    sha2,
    shiftright,
    substring,
    transform,
    unhex,
    xxhash64,
)

from windsock.sources.scratch import materialize

BROADCAST_ROWS_CONF = "spark.windsock.llm.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
# A Bloom filter has up to 2^20 blocks of four 64-bit words, or 32 MiB in total.
_MAX_BLOCK_BITS = 20
_BLOOM_BLOCK_WORDS = 4


def text_or_empty(column: Column | str = "text") -> Column:
    """Return `column` with nulls replaced by an empty string."""
    return coalesce(column, lit(""))


def text_digest(column: Column | str = "text") -> Column:
    """Return a 16-byte digest of the text, so joins and aggregations need not shuffle the text."""
    return unhex(substring(sha2(text_or_empty(column), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), body)[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Mark `table` for broadcast if its row count is within the limit. Assumes short, fixed-width rows.

    The limit is the session setting named by `BROADCAST_ROWS_CONF`. A larger table is shuffled.
    """
    return broadcast(table) if rows <= _get_broadcast_limit(table) else table


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize fixed-width `rows` for joining to a larger table.

    A small result is broadcast. Otherwise adaptive query execution can split skewed join keys.
    """
    materialized = materialize(rows, label)
    return broadcast_if_small(materialized, materialized.count())


def attach(
    docs: DataFrame, key: Column, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns of `table` to `docs`, joining the `key` expression to its `key` column."""
    join_key = unique_column_name(docs, "key")
    value_cols = [column for column in table.columns if column != "key"]
    keyed = docs.withColumn(join_key, key).drop(*value_cols)
    return keyed.join(table.withColumnRenamed("key", join_key), join_key, how).drop(
        join_key
    )


def attach_sparse(
    docs: DataFrame, key: Column, table: DataFrame, label: str, how: str = "left"
) -> DataFrame:
    """Left or inner join like `attach`, optimized for a fixed-width `table` that few `docs` match.

    If the table is too large to broadcast, `docs` is prefiltered with a Bloom filter of bounded
    size, and only possible matches are shuffled. The result is exact regardless of the false
    positive rate. In that case a left join reads `docs` twice.
    """
    lookup = materialize(table, label)
    count = lookup.count()
    if count <= _get_broadcast_limit(lookup):
        return attach(docs, key, broadcast(lookup), how)
    flag_col = unique_column_name(docs, "passes")
    flagged = _with_bloom_filter_flag(docs, key, lookup, count, flag_col)
    joined = attach(flagged.filter(flag_col).drop(flag_col), key, lookup, how)
    if how == "inner":
        return joined
    value_cols = [column for column in lookup.columns if column != "key"]
    unmatched = flagged.filter(~col(flag_col)).drop(flag_col, *value_cols)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )


def _with_bloom_filter_flag(
    docs: DataFrame, key: Column, table: DataFrame, count: int, output_col: str
) -> DataFrame:
    """Flag rows whose `key` may be among the `count` keys in `table`.

    Uses a split block Bloom filter, in which each key sets one bit per word of its block.
    """
    num_blocks = 2 ** min((count // 8).bit_length(), _MAX_BLOCK_BITS)
    hash_col, block_col, words_col = (
        unique_column_name(docs, name) for name in ("hashed", "block", "words")
    )
    block_index = shiftright(hash_col, 6 * _BLOOM_BLOCK_WORDS).bitwiseAND(
        num_blocks - 1
    )
    masks = [
        expr(f"shiftleft(1L, int(shiftright({hash_col}, {6 * word}) & 63))")
        for word in range(_BLOOM_BLOCK_WORDS)
    ]
    bloom_filter = (
        table.select(xxhash64("key").alias(hash_col))
        .groupBy(block_index.alias(block_col))
        .agg(array(*map(bit_or, masks)).alias(words_col))
    )
    bit_checks = (
        col(words_col)[word].bitwiseAND(mask) != 0 for word, mask in enumerate(masks)
    )
    return (
        docs.withColumn(hash_col, xxhash64(key))
        .join(broadcast(bloom_filter), block_index == col(block_col), "left")
        .withColumn(output_col, coalesce(least(*bit_checks), lit(False)))
        .drop(hash_col, block_col, words_col)
    )
