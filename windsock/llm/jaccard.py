"""Self-join on the Jaccard similarity of word n-grams, with Bayesian pruning of candidates.

When m of n MinHash values match, a uniform prior gives a Beta(m + 1, n - m + 1) posterior for the
similarity. A candidate pair is pruned once its probability of reaching the threshold falls below
`tolerance`, and the rest are verified on their n-gram sets (Satuluri and Parthasarathy 2012).

1. Deduplicate identical texts, so any number of exact copies is processed as one text.
2. Filter out texts with too many unique MinHash values. Unique values cannot match, so every pair
   with such a text would be pruned. This removes most texts, with or without boilerplate.
3. Connect the rest through shared LSH bands into candidate groups (`family`), and compare only within
   a group. Each text skips its most frequent bands, so boilerplate does not merge unrelated groups.
4. In very large groups, keep one representative of texts that differ only by unique n-grams, such
   as a date or a name in a template. These are equally similar to every other text.
5. Prune and verify each group in tiles of bounded size. A tile returns a count and a label per
   text, so the pairs in a large group of near duplicates are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from windsock.llm.batches import with_text_columns
from windsock.llm.components import connected_components, find_component_roots
from windsock.llm.frames import (
    attach,
    attach_sparse,
    unique_column_name,
    materialize_lookup_table,
    text_digest,
)
from windsock.llm.words import Words, to_list_array, sizes_to_offsets, splitmix64
from windsock.operators.joins import lookup_join
from windsock.sources.scratch import materialize

_NUM_HASHES = 256
_NUM_PREFILTER_HASHES = 64
_HASHES_PER_STEP = 32
# A linked pair must share this fraction of its bands, so each text can skip about that many.
_SHARED_BAND_FRACTION = 0.2
# Per-text block weight on top of its n-gram count. This bounds the pairs in a tile of short texts.
_TEXT_WEIGHT = 512
# At this many blocks or more, a group's tiles cost more than searching it for equivalent texts.
_LARGE_GROUP_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The criteria for linking two texts as near duplicates, and the accepted false negative rate.

    Words are split on whitespace and are case-insensitive, and n-grams are compared by their 64-bit
    hashes. A text shorter than `ngram` words is one n-gram, so all blank and null texts are linked.
    There are no false positives. A pair exactly at the threshold is missed with a probability of a few
    times `tolerance`, and more similar pairs far less often. A tile holds two blocks of `block_weight`.
    """

    threshold: float = 0.8
    ngram: int = 5
    tolerance: float = 1e-7
    block_weight: int = 2**19

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1 and self.ngram >= 1):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < tolerance < 1 and ngram >= 1."
            )

    def fewest_matches(self, num_hashes: int) -> int:
        """Return the smallest m with P(similarity >= threshold | m of `num_hashes`) >= `tolerance`."""
        # The upper tail of the Beta posterior equals the lower tail of a binomial distribution.
        return min(
            _binomial_lower_bound(num_hashes + 1, self.threshold, self.tolerance),
            num_hashes,
        )

    def fewest_bands(self, width: int) -> int:
        """Return the minimum number of bands of `width` hashes a linked pair shares, within tolerance."""
        return _binomial_lower_bound(
            _NUM_HASHES // width, self.threshold**width, self.tolerance
        )

    def band_width(self) -> int:
        """Return the largest band width at which a linked pair still shares enough bands."""
        valid_widths = (
            width
            for width in range(1, _HASHES_PER_STEP + 1)
            if self.fewest_bands(width)
            >= _SHARED_BAND_FRACTION * (_NUM_HASHES // width)
        )
        return max(valid_widths, default=1)


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, adding `class_id` and `n_links` to each row.

    `class_id` is the lowest `doc_id` in the row's connected component (null if no row has one).
    `n_links` counts the other rows it is linked to, including identical texts and duplicate rows.
    """
    clusters = _find_duplicate_clusters(docs, similarity).selectExpr(
        "key", "first.doc_id AS class_id", "n_links"
    )
    return attach(
        docs, text_digest(), materialize_lookup_table(clusters, "classes")
    ).withColumns(
        {"class_id": coalesce("class_id", "doc_id"), "n_links": zeroifnull("n_links")}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster, only once even if it is duplicated."""
    first_col = unique_column_name(docs, "first")
    representatives = _find_duplicate_clusters(docs, similarity).select(
        "key", col("first").alias(first_col)
    )
    joined = attach(
        docs, text_digest(), materialize_lookup_table(representatives, "classes")
    )
    first = col(first_col)
    is_first = first["doc_id"].eqNullSafe(col("doc_id")) & (
        first["key"] == text_digest()
    )
    # Only linked rows can be duplicates, so all other rows skip the shuffle.
    deduplicated = joined.filter(is_first).dropDuplicates(["doc_id", "text"])
    return joined.filter(first.isNull()).unionByName(deduplicated).drop(first_col)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` once for each linked pair of distinct texts.

    A text is identified by its lowest `doc_id`. A group of n near duplicates produces up to n^2 / 2
    rows, so prefer `similarity_classes` on a raw corpus.
    """

    def build_pairs(
        tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ) -> pa.Table:
        text_ids = tile["text_no"].to_numpy()
        return pa.table(
            {"text_no": text_ids[left], "other_no": text_ids[right], "jaccard": jaccard}
        )

    texts = _get_distinct_texts(docs, similarity)
    signed = _compute_signatures(docs, texts, similarity)
    ids = texts.select("text_no", "doc_id")
    schema = "text_no long, other_no long, jaccard double"
    return (
        _join_in_tiles(
            signed,
            _find_candidate_groups(signed, similarity),
            similarity,
            build_pairs,
            schema,
        )
        .join(ids, "text_no")
        .join(ids.toDF("other_no", "other_id"), "other_no")
        .select(array_sort(array("doc_id", "other_id")).alias("ids"), "jaccard")
        .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "jaccard")
    )


def _binomial_lower_bound(trials: int, probability: float, tolerance: float) -> int:
    """Return the largest k with P(X < k) < `tolerance`, where X ~ Binomial(trials, probability)."""
    tails = accumulate(
        math.comb(trials, m) * probability**m * (1 - probability) ** (trials - m)
        for m in range(trials)
    )
    return sum(tail < tolerance for tail in tails)


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `key`, `n_links` and the cluster's `first` row per text with an exact or near duplicate."""
    texts = _get_distinct_texts(docs, similarity)
    links = _compute_links(_compute_signatures(docs, texts, similarity), similarity)
    labels = connected_components(links.select("text_no", "root")).withColumnRenamed(
        "node", "text_no"
    )
    link_counts = (
        links.groupBy("text_no")
        .agg(F.sum("links").alias("links"))
        .join(labels, "text_no")
    )
    members = texts.join(link_counts, "text_no", "left").select(
        "key",
        "doc_id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "text_no").alias("component"),
    )
    members = materialize(members.filter("n_links > 0"), "members")
    first = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias(
        "first"
    )
    return lookup_join(members, members.groupBy("component").agg(first), ["component"])


def _get_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's digest `key`, lowest id, `copies`, prefilter `values` and `text_no`."""

    def compute_prefilter_hashes(texts: list[str]) -> list[pa.Array]:
        return [
            _rows(
                _compute_minhashes(
                    *_extract_ngrams(texts, similarity), _NUM_PREFILTER_HASHES
                ).view(np.int64)
            )
        ]

    keyed = docs.select("doc_id", "text", text_digest().alias("key"))
    grouped = (
        with_text_columns(keyed, "values array<long>", compute_prefilter_hashes)
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("values").alias("values"),
        )
    )
    return materialize(
        grouped.withColumn("text_no", monotonically_increasing_id()), "texts"
    )


def _prefilter_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the texts that share enough prefilter hashes with other texts to possibly match one."""
    max_unique_hashes = _NUM_PREFILTER_HASHES - similarity.fewest_matches(
        _NUM_PREFILTER_HASHES
    )
    non_candidates = (
        texts.select("text_no", explode("values").alias("value"))
        .groupBy("value")
        .agg(F.min("text_no").alias("text_no"), F.count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("text_no")
        .count()
        .filter(col("count") > max_unique_hashes)
    )
    return texts.join(non_candidates, "text_no", "left_anti").select(
        "key", "text_no", "copies"
    )


def _compute_signatures(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the n-gram set, full MinHash signature and LSH band keys of each candidate text."""
    width = similarity.band_width()

    def compute_batch_signatures(texts: list[str]) -> list[pa.Array]:
        ngrams, offsets = _extract_ngrams(texts, similarity)
        minhashes = _compute_minhashes(ngrams, offsets, _NUM_HASHES)
        bands = splitmix64(minhashes[:, : _NUM_HASHES - _NUM_HASHES % width]).reshape(
            len(texts), -1, width
        )
        ngram_sets = [
            np.unique_counts(text_ngrams).values
            for text_ngrams in np.split(ngrams, offsets[1:-1])
        ]
        sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
        return [
            to_list_array(
                np.concatenate(ngram_sets).view(np.int64), sizes_to_offsets(sizes)
            ),
            sizes + _TEXT_WEIGHT,
            _rows(minhashes.astype(np.int32)),
            _rows(bands.sum(axis=2).view(np.int64)),
        ]

    candidates = _prefilter_candidates(texts, similarity)
    candidate_docs = attach_sparse(
        docs.select("text"), text_digest(), candidates, "suspects", "inner"
    )
    deduplicated = candidate_docs.dropDuplicates(["text_no"])
    schema = "ngrams array<long>, weight long, values array<int>, bands array<long>"
    return materialize(
        with_text_columns(deduplicated, schema, compute_batch_signatures).drop("text"),
        "signed",
    )


def _select_rare_bands(signed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's shared bands, excluding the most frequent, which is where boilerplate falls.

    All texts rank bands in the same order. If two texts share k bands, the rarest of those is not
    among the k - 1 most frequent for either text, so they still match on it.
    """
    bands = signed.select("text_no", explode("bands").alias("band"))
    shared_bands = lookup_join(
        bands, bands.groupBy("band").count().filter("count > 1"), ["band"], "inner"
    )
    rank = row_number().over(
        Window.partitionBy("text_no").orderBy(desc("count"), "band")
    )
    is_rare = col("rank") >= similarity.fewest_bands(similarity.band_width())
    rare_bands = (
        shared_bands.withColumn("rank", rank).filter(is_rare).select("text_no", "band")
    )
    return materialize(rare_bands, "rare-bands")


def _find_candidate_groups(
    signed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the group (`family`), `copies` and `weight` of each text that shares a rare band."""
    buckets = _select_rare_bands(signed, similarity)
    bucket_stats = buckets.groupBy("band").agg(
        F.min("text_no").alias("first"), F.count("*").alias("n")
    )
    edges = lookup_join(
        buckets, bucket_stats.filter("n > 1"), ["band"], "inner"
    ).select("text_no", "first")
    sizes = signed.select("text_no", "copies", "weight")
    return materialize(
        connected_components(edges).toDF("text_no", "family").join(sizes, "text_no"),
        "family",
    )


def _with_block_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_blocks = least(ceil(F.sum("weight") / similarity.block_weight), F.count("*"))
    return lookup_join(
        members, members.groupBy("family").agg(num_blocks.alias("blocks")), ["family"]
    )


def _compute_links(signed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return partial counts of each text's `links` to other texts, each with an edge to a `root`."""
    members = _find_candidate_groups(signed, similarity)
    equivalent_texts = _group_equivalent_texts(signed, members, similarity)
    representatives = (
        members.join(equivalent_texts, "text_no", "left")
        .filter("leader IS NULL OR leader = text_no")
        .select(
            "text_no",
            "family",
            "weight",
            coalesce("all_copies", "copies").alias("copies"),
        )
    )
    schema = "text_no long, root long, links long"
    tile_links = materialize(
        _join_in_tiles(signed, representatives, similarity, _summarize_links, schema),
        "links",
    )
    external_links = tile_links.groupBy(col("text_no").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    propagated_links = lookup_join(
        equivalent_texts, external_links, ["leader"]
    ).selectExpr(
        "text_no",
        "leader AS root",
        "among_twins + if(text_no = leader, 0, nvl(links, 0)) AS links",
    )
    return tile_links.unionByName(
        materialize(propagated_links.filter("links > 0"), "twin-links")
    )


def _group_equivalent_texts(
    signed: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Within large candidate groups, group texts with the same shared n-grams and unique n-gram count.

    Returns each text's representative (`leader`), the total rows it represents (`all_copies`), and
    the text's link count to its equivalent texts (`among_twins`).
    """
    large_groups = _with_block_counts(members, similarity).filter(
        col("blocks") >= _LARGE_GROUP_BLOCKS
    )
    texts = signed.join(
        materialize_lookup_table(large_groups.select("text_no", "family"), "large"),
        "text_no",
    )
    unique_ngram_stats = (
        texts.select("family", "text_no", explode("ngrams").alias("ngram"))
        .groupBy("family", "ngram")
        .agg(F.min("text_no").alias("text_no"), F.count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("text_no")
        .agg(F.count("*").alias("own"), bit_xor("ngram").alias("own_hash"))
    )
    whole_hash_expr = (
        "aggregate(ngrams, 0L, (so_far, ngram) -> so_far ^ ngram) AS whole_hash"
    )
    key_fields = "family, size, size - nvl(own, 0) AS shared, whole_hash ^ nvl(own_hash, 0) AS hash"
    keyed = (
        texts.selectExpr(
            "text_no", "family", "copies", "size(ngrams) AS size", whole_hash_expr
        )
        .join(unique_ngram_stats, "text_no", "left")
        .selectExpr("text_no", "copies", f"struct({key_fields}) AS kind")
    )
    keyed = materialize(keyed, "kinds")
    aggregations = F.min("text_no").alias("leader"), F.sum("copies").alias("all_copies")
    is_linked = (
        expr("kind.shared / (2 * kind.size - kind.shared)") >= similarity.threshold
    )
    internal_links = (
        when(is_linked, expr("all_copies - copies")).otherwise(0).alias("among_twins")
    )
    equivalent_texts = lookup_join(
        keyed, keyed.groupBy("kind").agg(*aggregations), ["kind"]
    )
    return equivalent_texts.select("text_no", "leader", "all_copies", internal_links)


def _join_in_tiles(
    signed: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    report: Callable,
    schema: str,
) -> DataFrame:
    """Apply `report(tile, left, right, jaccard)` to each tile's links. Each link is in only one tile."""
    min_matches = [
        similarity.fewest_matches(end)
        for end in range(_HASHES_PER_STEP, _NUM_HASHES + 1, _HASHES_PER_STEP)
    ]

    def join_tile(key, tile):
        _, low, high = (part.as_py() for part in key)
        block_ids = tile["block"].to_numpy()
        pair_mask = np.outer(block_ids == low, block_ids == high)
        candidates = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
        left, right = _prune_pairs(tile, *candidates, min_matches)
        jaccard = _exact_jaccard(tile, left, right)
        is_linked = jaccard >= similarity.threshold
        return report(tile, left[is_linked], right[is_linked], jaccard[is_linked])

    return (
        signed.select("text_no", "ngrams", "values")
        .join(
            materialize_lookup_table(_with_block_counts(members, similarity), "blocks"),
            "text_no",
        )
        .withColumn("block", pmod(xxhash64("text_no"), col("blocks")))
        .withColumn("facing", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .groupBy("family", "low", "high")
        .applyInArrow(join_tile, schema)
    )


def _extract_ngrams(
    texts: list[str], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    return Words(texts, punctuation=True).ngrams(similarity.ngram, at_least_one=True)


def _compute_minhashes(
    ngrams: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Return each text's minimum n-gram hash under each of the first `count` permutations."""
    multipliers = splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
    return np.column_stack(
        [
            np.minimum.reduceat(ngrams * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )


def _rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _chunk_pairs(count: int, row_bytes: int) -> Iterator[slice]:
    """Split `count` pairs into slices whose gathered rows take about 1 MiB each."""
    chunk_size = 2**20 // max(row_bytes, 1) + 1
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def _prune_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compare MinHash values in steps, dropping pairs that fall below each step's `min_matches`."""
    minhashes = (
        tile["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1, _HASHES_PER_STEP)
    )
    matches = np.zeros(len(left), np.int64)
    for step_hashes, required in zip(minhashes.swapaxes(0, 1), min_matches):
        for chunk in _chunk_pairs(len(left), step_hashes[0].nbytes):
            matches[chunk] += (
                step_hashes[left[chunk]] == step_hashes[right[chunk]]
            ).sum(axis=1)
        is_candidate = matches >= required
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _exact_jaccard(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarity by intersecting bitsets of the n-grams found in multiple texts."""
    ngram_sets = tile["ngrams"].combine_chunks()
    sizes = ngram_sets.value_lengths().to_numpy()
    _, ngram_ids, doc_freq = np.unique(
        ngram_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[ngram_ids]
    word_index, bit_index = np.divmod(np.cumsum(doc_freq > 1)[ngram_ids[is_shared]], 64)
    bitsets = np.zeros((len(tile), word_index.max(initial=0) + 1), np.uint64)
    text_index = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    np.bitwise_or.at(bitsets, (text_index, word_index), 1 << bit_index.view(np.uint64))
    intersection_sizes = np.zeros(len(left), np.int64)
    for chunk in _chunk_pairs(len(left), bitsets[0].nbytes):
        intersection_sizes[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _summarize_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked text's count of linked rows and its component root within the tile."""
    text_ids = tile["text_no"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    roots = text_ids[find_component_roots(len(tile), left, right)]
    return pa.table({"text_no": text_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
