"""Detect benchmark contamination in documents using greedy string tiling (Wise 1993).

Tiling repeatedly marks the longest run of unmarked words shared by a document and a benchmark
item. Tiles may appear in any order, so an item is detected even if its passages were reordered or
spread out.

Documents and items are joined on seeds, the hashes of their `min_match`-word n-grams. A Bloom
filter of bounded size prefilters the documents, so those with no candidate seed are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windsock.llm.batches import with_text_columns
from windsock.llm.frames import attach, attach_sparse, text_digest
from windsock.llm.words import RollingHash, Words, to_list_array
from windsock.operators.joins import lookup_join
from windsock.sources.scratch import materialize

_MAX_FILTER_BITS = 27
_SEEDS_PER_PACK = 2**19
_OVERLAP_SCHEMA = (
    "key binary, item_no long, coverage double,"
    " tiles array<struct<start: int, end: int, item_word: int, words: int>>"
)


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `coverage` and `tiles` for each document and matching item (`item_id`, `text`).

    A document matches an item if tiles of `min_match` words or more cover at least `threshold` of
    the item's words. Case and punctuation are ignored. Texts that are null or too short for a tile
    never match, and benchmark items are deduplicated. Each tile has `start` and `end` code point
    offsets in the document, the index of its first `item_word`, and its length in `words`.
    """
    overlaps_df = materialize(
        _compute_overlaps(docs_df, benchmark_df, min_match, threshold), "overlaps"
    )
    return attach(
        docs_df.select("doc_id", "text"), text_digest(), overlaps_df, "inner"
    ).drop("text")


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a `contaminated` flag and `n_items`, the number of matches as defined by `find_overlaps`.

    `item_id` and `coverage` describe the item with the highest coverage, with ties broken by lowest
    id. Clean documents have a null `item_id` and a coverage of 0.
    """
    best_match = F.min(struct((-col("coverage")).alias("lack"), "item_id"))
    summary_df = (
        _compute_overlaps(docs_df, benchmark_df, min_match, threshold)
        .groupBy("key")
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    flagged_df = attach_sparse(docs_df, text_digest(), summary_df, "contaminated")
    defaults = {"contaminated": False, "n_items": 0, "coverage": 0.0}
    return flagged_df.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in defaults}
    )


def greedy_tiles(
    doc_hashes: np.ndarray, item_hashes: np.ndarray, min_match: int
) -> list[tuple]:
    """Tile two arrays of word hashes. Return (document start, item start, length), longest first.

    Ties are broken by earliest position in the item, then in the document. Each tile length is
    found by binary search, with one rolling-hash (Karp-Rabin) pass per step.
    """
    doc_state = _TilingState(doc_hashes)
    item_state = _TilingState(item_hashes)
    doc_state.keep_shared(item_state, min_match)
    tiles, max_length = [], len(item_hashes)
    while True:
        min_length = min_match - 1
        max_length = min(max_length, doc_state.longest(), item_state.longest())
        while min_length < max_length:
            length = (min_length + max_length + 1) // 2
            if set(item_state.windows(length)[1].tolist()).isdisjoint(
                doc_state.windows(length)[1].tolist()
            ):
                max_length = length - 1
            else:
                min_length = length
        if max_length < min_match:
            return tiles
        tiles += _mark_matches(doc_state, item_state, max_length)
        max_length -= 1


def _compute_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return `coverage` and `tiles` for each text digest (`key`) and matching `item_id`."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError("Need min_match >= 1 and 0 < threshold <= 1.")

    def extract_seeds(texts: list[str]) -> list[pa.Array]:
        seeds, offsets = Words(texts).ngrams(min_match)
        return [to_list_array(seeds.view(np.int64), offsets)]

    def extract_candidate_seeds(texts: list[str]) -> list[pa.Array]:
        seeds, offsets = Words(texts).ngrams(min_match)
        hit_indices = _probe_bloom_filter(bloom_filter, seeds)
        return [
            to_list_array(
                seeds[hit_indices].view(np.int64), np.searchsorted(hit_indices, offsets)
            )
        ]

    distinct_items_df = benchmark_df.select(
        "item_id", make_valid_utf8("text").alias("text")
    ).distinct()
    item_seeds_df = with_text_columns(
        distinct_items_df, "seeds array<long>", extract_seeds
    )
    items_df = materialize(
        item_seeds_df.withColumn("item_no", monotonically_increasing_id()), "items"
    )
    seed_index_df = materialize(
        _build_seed_index(items_df, min_match, threshold), "seed-index"
    )
    seed_count = seed_index_df.count()
    bloom_filter = _build_bloom_filter(seed_index_df, seed_count)
    candidates_df = materialize(
        with_text_columns(
            docs_df.select("text"), "seeds array<long>", extract_candidate_seeds
        )
        .where(size("seeds") > 0)
        .select(
            text_digest().alias("key"), make_valid_utf8("text").alias("text"), "seeds"
        )
        .dropDuplicates(["key"]),
        "suspects",
    )
    # Hash items into bounded-size buckets so each text is shuffled once per bucket, not per item.
    item_bucket = pmod(xxhash64("item_no"), lit(seed_count // _SEEDS_PER_PACK + 1))
    schema = StructType.fromDDL(_OVERLAP_SCHEMA)
    return (
        candidates_df.select("key", explode(array_distinct("seeds")).alias("seed"))
        .join(seed_index_df, "seed")
        .select("key", "item_no")
        .distinct()
        .join(items_df, "item_no")
        .groupBy("key", item_bucket)
        .agg(collect_list(struct("item_no", "text")).alias("items"))
        .join(candidates_df, "key")
        .select("key", "text", "items")
        .mapInArrow(
            partial(
                _tile_candidate_batches, min_match, threshold, to_arrow_schema(schema)
            ),
            schema,
        )
        .join(items_df, "item_no")
        .select("key", "item_id", "coverage", "tiles")
    )


def _build_seed_index(
    items_df: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Build an inverted index from seed to item, pruning each item's most widely shared seeds.

    The pruned seeds together cover less than the threshold, so no overlap is missed. Pruning keeps
    a boilerplate phrase from joining every document that contains it to every item.
    """
    seeds_df = items_df.select("item_no", posexplode("seeds").alias("position", "seed"))
    seed_counts_df = lookup_join(seeds_df, seeds_df.groupBy("seed").count(), ["seed"])
    sorted_seeds = sort_array(collect_list(struct("position", "seed", "count")))
    item_seeds_df = seed_counts_df.groupBy("item_no").agg(sorted_seeds.alias("seeds"))
    word_count = size("seeds") + (min_match - 1)

    def get_max_seed_frequency(word_position: Column) -> Column:
        first_seed = greatest(word_position - (min_match - 1), lit(1))
        return array_max(
            F.slice("seeds", first_seed, word_position - first_seed + 1)["count"]
        )

    sorted_frequencies = sort_array(
        transform(sequence(lit(1), word_count), get_max_seed_frequency), asc=False
    )
    cutoff = get(
        sorted_frequencies, greatest((word_count * threshold).cast("int") - 1, lit(0))
    )
    return (
        item_seeds_df.select("item_no", "seeds", cutoff.alias("cutoff"))
        .select("item_no", "cutoff", inline("seeds"))
        .where("count <= cutoff")
        .select("seed", "item_no")
        .distinct()
    )


def _build_bloom_filter(seed_index_df: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter (int64 array, at most 16 MiB), setting a bit per 32-bit seed half."""
    bit_count = 2 ** min(seed_count.bit_length() + 9, _MAX_FILTER_BITS)
    seed_halves = explode(F.array("seed", shiftright("seed", 32))).alias("half")
    bitset_words = (
        seed_index_df.select(seed_halves)
        .groupBy(shiftright(col("half").bitwiseAND(bit_count - 1), 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(bit_count // 64, np.int64)
    bloom_filter[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""

    def is_bit_set(seed_halves: np.ndarray) -> np.ndarray:
        return (
            bloom_filter[seed_halves >> 6 & len(bloom_filter) - 1] >> (seed_halves & 63)
            & 1
            == 1
        )

    hit_indices = np.flatnonzero(is_bit_set(seeds.view(np.int64)))
    return hit_indices[is_bit_set(seeds.view(np.int64)[hit_indices] >> 32)]


def _tile_candidate_batches(
    min_match: int,
    threshold: float,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlaps = []
        for key, text, items in zip(*batch.columns):
            items = items.as_py()
            words = Words([text.as_py(), *(item["text"] for item in items)])
            doc_hashes, *hashes_per_item = np.split(words.hashes, words.bounds[1:-1])
            for item, item_hashes in zip(items, hashes_per_item):
                tiles = sorted(greedy_tiles(doc_hashes, item_hashes, min_match))
                coverage = sum(length for _, _, length in tiles) / len(item_hashes)
                if coverage >= threshold:
                    spans = [
                        (*words.offsets(doc_start, doc_start + n - 1), item_start, n)
                        for doc_start, item_start, n in tiles
                    ]
                    overlaps.append((key.as_py(), item["item_no"], coverage, spans))
        yield pa.RecordBatch.from_struct_array(pa.array(overlaps, pa.struct(schema)))


class _TilingState:
    """The word hashes of a document or item, with a mask of the words that are still unmarked."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.free = np.ones(len(words), bool)
        self._hash = RollingHash(words)

    def longest(self) -> int:
        """Return the length of the longest unmarked run."""
        marked = np.flatnonzero(~self.free)
        return int(np.diff(marked, prepend=-1, append=len(self.free)).max()) - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all unmarked windows of `length` words."""
        unmarked = np.flatnonzero(self.free)
        ends = unmarked[length - 1 :]
        starts = unmarked[: len(ends)][ends - unmarked[: len(ends)] == length - 1]
        return starts, self._hash(starts, starts + length)

    def keep_shared(self, other: _TilingState, length: int) -> None:
        """Mark every word that is not in a window of `length` words shared with `other`."""
        starts, hashes = self.windows(length)
        shared_starts = starts[np.isin(hashes, other.windows(length)[1])]
        self.free[:] = False
        self.free[shared_starts[:, None] + np.arange(length)] = True

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is still unmarked.

        Existing tiles are at least `length` words long, so checking both endpoints is enough.
        """
        return self.free[start] and self.free[start + length - 1]


def _mark_matches(
    doc_state: _TilingState, item_state: _TilingState, length: int
) -> list[tuple]:
    """Greedily mark non-overlapping matches of `length` words and return them as tiles."""
    starts_by_hash = defaultdict(list)
    for doc_start, window_hash in zip(
        *(array[::-1].tolist() for array in doc_state.windows(length))
    ):
        starts_by_hash[window_hash].append(doc_start)
    tiles = []
    for item_start, window_hash in zip(
        *(array.tolist() for array in item_state.windows(length))
    ):
        while starts_by_hash[window_hash] and item_state.is_free(item_start, length):
            doc_start = starts_by_hash[window_hash].pop()
            doc_slice = slice(doc_start, doc_start + length)
            item_slice = slice(item_start, item_start + length)
            if (
                doc_state.is_free(doc_start, length)
                and (doc_state.words[doc_slice] == item_state.words[item_slice]).all()
            ):
                doc_state.free[doc_slice] = item_state.free[item_slice] = False
                tiles.append((doc_start, item_start, length))
    return tiles
