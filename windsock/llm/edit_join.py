"""Find near-duplicates of earlier lines with a segment-partition edit join (Li et al. 2011).

When a line is split into `n` segments, `k` edits leave at least `n - k` of them intact and only
slightly shifted. The join has no false negatives and uses only built-in Spark functions:

1. Lines are grouped into length bands, each with a fixed segment width. Two lines are matched in
   the longer one's band: one indexes its segments, and the other probes with all its substrings.
2. The join runs on hashes, in partitions of bounded size (tiles). Text slices are hashed after
   they are shuffled to the tiles, because the hashes are many times larger than the text.
3. Only pairs that share enough segments, each followed by nearly identical text, are verified.
4. Large clusters of lines that share much of their text, such as templated lines, are split into
   smaller segments, and only the rarest of those are indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    mode,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from windsock.llm.edit_distance import (
    char_count,
    fixed_width_substring,
    bounded_levenshtein,
    encode_fixed_width,
    low_bytes,
)
from windsock.llm.frames import attach_sparse, materialize_lookup_table
from windsock.operators.frames import evaluate_once, union_all, with_settings
from windsock.operators.joins import lookup_join
from windsock.sources.scratch import materialize

# Ratio between the lower bounds of consecutive length bands.
_BAND_RATIO = 1.3
# Segments beyond one per edit. Many lines share one segment by chance, but few share two.
_EXTRA_SEGMENTS = 2
# Wider segments would cost more to hash and add little selectivity.
_MAX_SEGMENT_WIDTH = 32
# A line with this fraction of its segments on hot keys has its segment width divided by this factor.
_HOT_KEY_FRACTION = 1 / 3
_REFINEMENT_FACTOR = 3
# Clusters are detected from this many sampled lines, at about this many positions per line.
# Missing a cluster affects performance, not correctness.
_CLUSTER_WITNESSES = 16
_CLUSTER_POSITIONS = 12
# Each block is partitioned by offset zone into this many tiles. A tile is joined in at most
# `_MAX_PASSES` passes, each over a subset of the keys with up to about `_TILE_SEGMENTS` segments.
_TILES_PER_BLOCK = 5
_MAX_PASSES = 4
_TILE_SEGMENTS = 1_800_000
# A batch of blocks shuffles about the input size or this many characters, whichever is larger.
_WAVE_CHARS = 3 * 2**26
# Approximate overhead, in characters, of the rows that hold one line's text slices.
_ROW_OVERHEAD_CHARS = 150
# A line's roles within a block, in bitmask order.
_ROLES = ("indexes", "probes", "guest", "apart")
# Four hashes of this many bits are packed into one word, each with a carry bit above it.
_LANE_BITS = 14
# When one match per line is enough, the best candidates are verified first, in rounds up to these ranks.
_CANDIDATE_RANKS = (1, 16)
# Above this many pairs, the data size alone yields enough tasks.
_SMALL_PAIR_COUNT = 1_000_000
_TILE_SPARK_CONF = {
    # Prevent Spark from reshuffling a tile's hashes by the full set of join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Positions within a line cannot overflow, and overflow checks slow down every join match.
    "spark.sql.ansi.enabled": "false",
    # Let the passes reuse the same compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}


@dataclass(frozen=True)
class EditLimit:
    """Similarity threshold of one edit per `chars_per_edit` characters of the shorter line.

    For example, "Yes." does not match "Yet." An edit inserts, deletes or replaces one code point.
    The number of edits is uncapped unless `max_edits` is set.
    """

    max_edits: int | None = None
    chars_per_edit: int = 10

    def allowed(self, length: Column) -> Column:
        """Return the number of edits allowed when the shorter line has the given length."""
        edits = floor(length / self.chars_per_edit).cast("int")
        return edits if self.max_edits is None else least(edits, lit(self.max_edits))


class _Block(NamedTuple):
    """The lines in a `band` with `after < turn <= until`, which are indexed together.

    Including probes, the block shuffles about `chars` characters from lines of length `shortest`
    to `longest`. `passes` is the number of passes over the shuffled data.
    """

    band: int
    after: int
    until: int
    chars: int
    shortest: int
    longest: int
    passes: int


def find_similar_line_pairs(
    lines: DataFrame, limit: EditLimit, block_lines: int, every_pair: bool = True
) -> DataFrame:
    """Pair each line with the similar lines that have a lower `line_no`.

    `lines` must be materialized, deduplicated and have a `length` column. Adds `earlier_no`,
    `earlier_line` and `distance`; a pair may appear twice. If `every_pair` is false, at least one
    pair is returned per matching line, and `distance` is an upper bound. More than about
    `block_lines` lines with the same text at the same position are treated as a cluster.
    """
    lines = lines.filter(limit.allowed(col("length")) > 0)
    clustered = _find_clustered_lines(lines, limit, block_lines)
    if clustered.isEmpty():
        candidates = _find_tiled_candidates(
            lines.withColumn("apart", lit(False)), limit
        )
        return _verified(candidates, lines, limit, every_pair)

    # Most lines in a near-duplicate cluster match an early member and need no further search.
    cluster_candidates = clustered.filter("earlier_no < line_no").withColumn(
        "spare", lit(0)
    )
    cluster_matches = _verified(cluster_candidates, lines, limit, every_pair)
    resolved_ids = cluster_matches.select("line_no").filter(lit(not every_pair))
    unresolved = clustered.join(resolved_ids, "line_no", "left_anti")
    skewed_ids = materialize(
        unresolved.join(unresolved.groupBy("earlier_no").count(), "earlier_no")
        .filter((col("count") > block_lines) | col("repetitive"))
        .select("line_no"),
        "unsettled-numbers",
    )
    probe_only = materialize_lookup_table(
        resolved_ids.union(skewed_ids).withColumn("apart", lit(True)), "lines-apart"
    )
    flagged_lines = lines.join(probe_only, "line_no", "left").fillna(False, "apart")
    candidates = _find_tiled_candidates(flagged_lines, limit)
    if not skewed_ids.isEmpty():
        skewed_lines = materialize(
            lines.join(skewed_ids, "line_no", "left_semi"), "unsettled-lines"
        )
        candidates = candidates.unionByName(
            _find_refined_candidates(skewed_lines, lines, limit, block_lines)
        )
    return _verified(candidates, lines, limit, every_pair).unionByName(cluster_matches)


def _find_clustered_lines(
    lines: DataFrame, limit: EditLimit, block_lines: int
) -> DataFrame:
    """Find clustered lines, with an early member as `earlier_no`, and internally `repetitive` lines.

    Each key spans two segments, since a single segment of common words is frequent in a large corpus.
    """
    width = col("width")
    step = greatest("width", lit(1))
    start = col("start")
    gap = step * ceil(F.pow(lit(_BAND_RATIO), "band") / step / _CLUSTER_POSITIONS).cast(
        "int"
    )

    def build_key(text: Column) -> Column:
        return xxhash64("band", _offset_zone(2 * start - col("length")), text).alias(
            "key"
        )

    def extract_keys(df: DataFrame) -> DataFrame:
        last_start = col("length") - width
        return (
            evaluate_once(_with_band(df, _length_band(col("length")), limit), gap=gap)
            .withColumn("indexed", (last_start / col("gap")).cast("int") + 1)
            .withColumn("start", explode(sequence(lit(0), last_start, "gap")))
            .select(
                build_key(substring("line", start + 1, 2 * width)), "line_no", "indexed"
            )
        )

    stride = max(block_lines // _CLUSTER_WITNESSES, 1)
    sampled_keys = extract_keys(lines.filter(xxhash64("line_no") % stride == 0))
    key_counts = sampled_keys.groupBy("key").agg(
        count("*").alias("n"), F.min("line_no").alias("first")
    )
    hot_keys = materialize_lookup_table(
        key_counts.filter(col("n") * stride > block_lines), "crowded-keys"
    )
    members = (
        extract_keys(lines)
        .join(hot_keys, "key")
        .groupBy("line_no", "indexed")
        .agg(count("*").alias("n"), mode("first").alias("earlier_no"))
        .filter(col("n") >= col("indexed") * _HOT_KEY_FRACTION)
        .select("line_no", "earlier_no", lit(False).alias("repetitive"))
    )
    long_lines = lines.filter(col("length") > block_lines * limit.chars_per_edit)
    repetitive = (
        _hash_substrings(
            _with_band(long_lines, _length_band(col("length")), limit), step
        )
        .groupBy(
            "line_no", build_key(fixed_width_substring(col("chars"), start, 2 * width))
        )
        .count()
        .filter(col("count") > block_lines)
        .selectExpr("line_no", "line_no AS earlier_no", "true AS repetitive")
    )
    grouped = members.unionByName(repetitive).groupBy("line_no")
    aggregations = F.min("earlier_no").alias("earlier_no"), F.max("repetitive").alias(
        "repetitive"
    )
    return materialize(grouped.agg(*aggregations), "crowded-lines")


def _length_band(length: Column) -> Column:
    return floor(log(_BAND_RATIO, length)).cast("int")


def _candidate_bands(limit: EditLimit) -> Column:
    length = col("length")
    min_length = greatest(length - limit.allowed(length), lit(limit.chars_per_edit))
    return _explode_bands_from(min_length, limit)


def _explode_bands_from(min_length: Column, limit: EditLimit) -> Column:
    length = col("length")
    return explode(
        sequence(_length_band(min_length), _length_band(length + limit.allowed(length)))
    )


def _with_band(
    lines: DataFrame, band: Column, limit: EditLimit, refinement_factor: int = 1
) -> DataFrame:
    """Add `band`, its segment `width` and the `span` of offsets that share a key.

    The width gives every line that can match in the band more segments than allowed edits. At one
    edit per character, this requires zero-width segments.
    """
    band_start = floor(F.pow(lit(_BAND_RATIO), "band"))
    min_length = greatest(
        band_start - limit.allowed(band_start), lit(limit.chars_per_edit)
    )
    edits = min_length / limit.chars_per_edit
    if limit.max_edits is not None:
        edits = least(edits, lit(limit.max_edits))
    width = floor(min_length / (edits + _EXTRA_SEGMENTS))
    return (
        lines.withColumn("band", band)
        .withColumn("width", least(width, lit(_MAX_SEGMENT_WIDTH)))
        .withColumn(
            "width",
            expr(f"int(greatest(width div {refinement_factor}, least(width, 1)))"),
        )
        .withColumn("span", 4 * (limit.allowed(band_start * _BAND_RATIO) + 1))
    )


def _hash_substrings(banded: DataFrame, step: Column) -> DataFrame:
    """Hash a substring at every `step` and add its `offset` from the midpoint, in half characters.

    In these units, an edit on either side of a substring shifts its offset by at most one.
    """
    chars = col("chars")
    start = col("start")
    width = col("width")
    starts = sequence(lit(0), char_count(chars) - width, step)
    return (
        banded.withColumn("chars", encode_fixed_width("line"))
        .withColumn("start", explode(starts))
        .withColumn(
            "piece", xxhash64("band", fixed_width_substring(chars, start, width))
        )
        .withColumn("offset", 2 * start - col("length"))
    )


def _offset_zone(offset: Column) -> Column:
    return floor(offset / col("span"))


def _indexed_segment_count() -> Column:
    return ((col("length") - col("width")) / greatest("width", lit(1))).cast("int") + 1


def _find_tiled_candidates(lines: DataFrame, limit: EditLimit) -> DataFrame:
    """Find candidate pairs in `lines`, excluding those whose later line is flagged `apart`.

    `spare` is the number of shared segments above the required minimum. `guest` flags a line in a
    band above its own. All lines native to that band probe it, so it comes after them in the index
    order, `turn`. A line flagged `apart` is never indexed, and also probes the higher bands.
    """
    spark = lines.sparkSession
    total_chars, max_line_no = (
        n or 0 for n in lines.agg(F.sum("length"), F.max("line_no")).first()
    )
    # With `max_edits` set, zones would otherwise be so narrow that their overlap dominates.
    span = greatest("span", (F.pow(lit(_BAND_RATIO), "band") / 2).cast("int"))
    is_cross_band = _length_band(col("length")) < col("band")
    index_order = col("line_no") + when(is_cross_band, max_line_no + 1).otherwise(0)
    banded = _with_band(
        lines, _explode_bands_from(col("length"), limit), limit
    ).withColumns(
        {
            "span": span,
            "guest": is_cross_band,
            "turn": index_order,
            "probes": ~is_cross_band | col("apart"),
        }
    )
    candidate_dfs = [
        lines.selectExpr("line_no", "line_no AS earlier_no", "0L AS spare").limit(0)
    ]
    for batch in _batch_blocks(banded, total_chars, limit):
        rows = (f"({n}, {b.band}, {b.after}L, {b.until}L)" for n, b in enumerate(batch))
        blocks = broadcast(
            spark.sql(f"VALUES {', '.join(rows)} t(block, band, after, until)")
        )
        batch_lines = (
            banded.filter(col("length") >= min(block.shortest for block in batch))
            .filter(col("length") <= max(block.longest for block in batch))
            .join(blocks, "band")
            .withColumn("indexes", expr("NOT apart AND turn > after AND turn <= until"))
            .filter("indexes OR (probes AND line_no <= until)")
        )
        with with_settings(spark, _TILE_SPARK_CONF):
            matches = _find_segment_matches(batch_lines, batch, limit)
            # A repeated word produces many matches, but in only a few of a line's 64 parts.
            match_count = least(
                count("*"), bit_count(bit_or("part")) * F.max("per_part")
            )
            pairs = matches.groupBy("line_no", "earlier_no", "needed").agg(
                match_count.alias("found")
            )
            candidate_dfs.append(
                materialize(_filter_by_segment_matches(pairs), "wave-pairs")
            )
    return union_all(candidate_dfs)


def _filter_by_segment_matches(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("line_no", "earlier_no", "found - needed AS spare").filter(
        "spare >= 0"
    )


def _batch_blocks(
    banded: DataFrame, total_chars: int, limit: EditLimit
) -> Iterator[list[_Block]]:
    """Group blocks into batches that are joined sequentially to bound disk usage."""
    batch, batch_chars = [], 0
    for block in _blocks(banded, limit):
        if batch and batch_chars + block.chars > max(total_chars, _WAVE_CHARS):
            yield batch
            batch, batch_chars = [], 0
        batch.append(block)
        batch_chars += block.chars
    if batch:
        yield batch


def _blocks(banded: DataFrame, limit: EditLimit) -> Iterator[_Block]:
    """Split each band into ranges of lines whose segments fit in their tiles."""
    length = col("length")
    by_band = banded.groupBy("band")
    is_indexed = ~col("apart")
    zones_per_segment = when(is_indexed, 1 + 2 * limit.allowed(length) / col("span"))
    num_passes = F.sum(_indexed_segment_count() * zones_per_segment) / (
        _TILES_PER_BLOCK * _TILE_SEGMENTS
    )
    index_order = when(is_indexed, col("turn"))
    totals = by_band.agg(
        ceil(num_passes / _MAX_PASSES).alias("blocks"),
        num_passes.alias("passes"),
        F.sum(length * coalesce(zones_per_segment, lit(1)) + _ROW_OVERHEAD_CHARS).alias(
            "chars"
        ),
        F.sum(when(col("probes"), length + _ROW_OVERHEAD_CHARS)).alias("probing"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.max(index_order).alias("last"),
    )
    band_stats = totals.dropna(subset=["probing", "last"]).collect()
    quantiles, num_quantiles = {}, 8 * max(
        (stats.blocks for stats in band_stats), default=1
    )
    if any(stats.blocks > 1 for stats in band_stats):
        probabilities = lit([n / num_quantiles for n in range(num_quantiles)])
        quantiles = dict(
            by_band.agg(
                percentile_approx(index_order, probabilities, 10 * num_quantiles)
            ).collect()
        )
    for stats in sorted(band_stats):
        boundaries = {
            quantiles[stats.band][n * num_quantiles // stats.blocks]
            for n in range(1, stats.blocks)
        }
        num_passes = math.ceil(stats.passes / stats.blocks)
        shuffle_chars = math.ceil(
            stats.probing + (stats.chars - stats.probing) / stats.blocks
        )
        for after, until in pairwise(sorted({-1, *boundaries, stats.last})):
            yield _Block(
                stats.band,
                after,
                until,
                shuffle_chars,
                stats.shortest,
                stats.longest,
                num_passes,
            )


def _assign_tiles(
    batch_lines: DataFrame, num_blocks: int, limit: EditLimit
) -> DataFrame:
    """Slice each line into one `stretch` per zone, encoded by `low_bytes`, and partition by `tile`.

    The encoding can cause false positives but no false negatives. A slice covers all substrings its
    line indexes or probes with in that zone, plus one more segment and one character. Both sides
    of the join need all of these columns, which lets them reuse the same shuffle.
    """
    length, width, span, zone = map(col, ("length", "width", "span", "zone"))
    tolerance = _offset_tolerance(limit)
    first_start, last_start = _substring_start_bounds(tolerance)
    tile = col("block") * _TILES_PER_BLOCK + pmod(zone, _TILES_PER_BLOCK)
    role_mask = sum(col(role).cast("int") * 2**bit for bit, role in enumerate(_ROLES))
    sanitized = evaluate_once(batch_lines, valid=make_valid_utf8("line"))
    return (
        evaluate_once(sanitized, chars=low_bytes(col("valid")), roles=role_mask)
        .withColumn(
            "zone",
            explode(
                sequence(
                    _offset_zone(-length - tolerance), _offset_zone(length + tolerance)
                )
            ),
        )
        .withColumn("offsets", _pack_ints(zone * span, (zone + 1) * span - 1))
        .filter(first_start <= last_start)
        .select(
            tile.cast("int").alias("tile"),
            substring(
                "chars", first_start + 1, last_start - first_start + 2 * width + 1
            ).alias("stretch"),
            # If these were nullable, each join side would push its own null filter below the shuffle.
            *(
                zeroifnull(name).alias(name)
                for name in ("line_no", "length", "width", "offsets", "roles")
            ),
        )
        .repartitionById(num_blocks * _TILES_PER_BLOCK, "tile")
    )


def _has_role(role: str) -> Column:
    return col("roles").bitwiseAND(2 ** _ROLES.index(role)) != 0


def _offset_tolerance(limit: EditLimit) -> Column:
    return when(_has_role("indexes"), limit.allowed(col("length"))).otherwise(0)


def _substring_start_bounds(tolerance: Column | int) -> tuple[Column, Column]:
    """Return the first and last substring start within `tolerance` of a zone's `offsets`."""
    length, (min_offset, max_offset) = col("length"), _unpack_ints("offsets")
    first_start = shiftright(min_offset.cast("long") - tolerance + length + 1, 1).cast(
        "int"
    )
    last_start = shiftright(max_offset.cast("long") + tolerance + length, 1).cast("int")
    return greatest(first_start, lit(0)), least(last_start, length - col("width"))


def _extract_substring_keys(
    slices: DataFrame, starts: Column, limit: EditLimit
) -> DataFrame:
    """Add a hash `key` for each of `starts`, with its position in the line (`start`) and slice (`at`)."""
    return (
        slices.withColumn("first", _substring_start_bounds(_offset_tolerance(limit))[0])
        .withColumn("start", explode(starts))
        .withColumn("at", col("start") - col("first"))
        .withColumn("key", F.hash(substring("stretch", col("at") + 1, col("width"))))
    )


def _half_segment_hashes(shifts: tuple[int, int, int]) -> Column:
    """Pack hashes of the next segment's first half, and its second at each of `shifts`, into a word."""
    width = col("width")
    start = col("at") + width + 1
    half_width = shiftright(width, 1)
    ranges = [
        (start, half_width),
        *((start + half_width + shift, width - half_width) for shift in shifts),
    ]
    hashes = (
        F.hash(substring("stretch", *byte_range)).cast("long") for byte_range in ranges
    )
    lanes = (hashed.bitwiseAND(2**_LANE_BITS - 1) for hashed in hashes)
    return reduce(
        lambda word, lane: shiftleft(word, _LANE_BITS + 1).bitwiseOR(lane), lanes
    )


def _has_matching_lane(first: Column, second: Column) -> Column:
    """Check whether two `_half_segment_hashes` match in any lane. A mismatch sets its carry bit."""
    low_bits = sum(1 << lane * (_LANE_BITS + 1) for lane in range(4))
    carry_mask = low_bits << _LANE_BITS
    return (first.bitwiseXOR(second) + (carry_mask - low_bits)).bitwiseAND(
        carry_mask
    ) != carry_mask


def _find_segment_matches(
    batch_lines: DataFrame, batch: list[_Block], limit: EditLimit
) -> DataFrame:
    """Return a row per segment found at a valid position in another line, with the count `needed`.

    Along a line, the segment count minus the edit count increases by at most one per segment and
    ends at `needed` or more. Each value is exceeded for the last time at an intact segment with no
    more edits than segments on either side, and at most one edit in the next segment. Half of the
    next segment must therefore be intact too, which rules out most random matches.

    `part` has one of 64 bits set, where each bit represents `per_part` segments of the line.
    """
    width, length = col("width"), col("length")
    step = greatest(width, lit(1))
    slices = _assign_tiles(batch_lines, len(batch), limit)
    first_start, last_start = _substring_start_bounds(_offset_tolerance(limit))
    first_start += pmod(-first_start, step)
    starts = when(
        _has_role("indexes") & (first_start <= last_start),
        sequence(first_start, last_start, step),
    )
    # Encode the `guest` flag in the sign, since an extra column would make the index much larger.
    signed_length = when(_has_role("guest"), -length).otherwise(length)
    segments = _extract_substring_keys(slices, starts, limit).select(
        *("tile", "key"),
        col("line_no").alias("own_no"),
        _pack_ints(signed_length, col("start")).alias("spot"),
        _half_segment_hashes((0, 0, 0)).alias("own_halves"),
    )
    first_start, last_start = _substring_start_bounds(0)
    starts = when(
        _has_role("probes") & (first_start <= last_start),
        sequence(first_start, last_start),
    )
    probes = _extract_substring_keys(slices, starts, limit).withColumn(
        "halves", _half_segment_hashes((0, -1, 1))
    )

    signed_length, indexed_start = _unpack_ints("spot")
    indexed_length = F.abs(signed_length)
    min_length = least(indexed_length, length)
    shift = col("start").cast("long") - indexed_start
    edits_before = F.abs(shift)
    edits_after = F.abs(length - indexed_length - shift)
    required_matches = (
        floor((indexed_length - width) / step) + 1 - limit.allowed(min_length)
    )
    segments_per_part = floor(indexed_length / step / 64) + 1
    part = floor(indexed_start / step / segments_per_part).cast("int")
    columns = (
        greatest("line_no", "own_no").alias("line_no"),
        least("line_no", "own_no").alias("earlier_no"),
        greatest(required_matches, lit(1)).alias("needed"),
        call_function("shiftleft", lit(1).cast("long"), part).alias("part"),
        segments_per_part.alias("per_part"),
    )
    # When both lines are in their own band, count only the later line's segments.
    is_earlier = col("line_no") < col("own_no")
    can_match_cross_band = ~_has_role("guest") & (is_earlier | ~_has_role("apart"))
    # The first predicate filters out most matches.
    is_valid_match = (
        _has_matching_lane(col("own_halves"), col("halves"))
        & ((edits_before + edits_after) * limit.chars_per_edit <= min_length)
        & when(signed_length < 0, can_match_cross_band).otherwise(is_earlier)
        & (edits_before * step <= indexed_start)
        & (edits_after * step <= indexed_length - indexed_start - width)
    )
    num_passes = max(block.passes for block in batch)

    def build_join_pass(pass_index: int) -> DataFrame:
        # All passes read the same shuffle, and each probe is looked up in only one of them.
        is_in_pass = (
            shiftright(col("key").bitwiseAND(2**16 - 1) * num_passes, 16) == pass_index
        )
        # The segments are held in memory, so sort them by key for better locality.
        index = segments.filter(is_in_pass).sortWithinPartitions("key")
        # Spark eliminates a sort directly below a join, but not one below a generator.
        index = index.withColumn("key", explode(array("key")))
        return (
            probes.filter(is_in_pass)
            .join(index.hint("shuffle_hash"), ["tile", "key"])
            .filter(is_valid_match)
            .select(*columns)
        )

    return union_all(map(build_join_pass, range(num_passes)))


def _pack_ints(high: Column, low: Column) -> Column:
    """Pack two integers into one long, since each column of a row takes eight bytes."""
    return shiftleft(high.cast("long"), 32).bitwiseOR(
        low.cast("long").bitwiseAND(2**32 - 1)
    )


def _unpack_ints(name: str) -> tuple[Column, Column]:
    return shiftright(name, 32).cast("int"), shiftright(shiftleft(name, 32), 32).cast(
        "int"
    )


def _build_segment_index(
    lines: DataFrame, limit: EditLimit, refinement_factor: int = 1
) -> DataFrame:
    """Return each `key` a segment can match on, with the line's segment count per band as `indexed`."""
    offset = col("offset")
    edits = limit.allowed(col("length"))
    banded = _with_band(lines, _candidate_bands(limit), limit, refinement_factor)
    return (
        _hash_substrings(banded, greatest("width", lit(1)))
        .withColumn(
            "zone",
            explode(
                sequence(_offset_zone(offset - edits), _offset_zone(offset + edits))
            ),
        )
        .withColumn("indexed", _indexed_segment_count())
        .withColumn("key", xxhash64("piece", "zone"))
        .select("key", "line_no", "length", "band", "offset", "indexed")
    )


def _build_probe_keys(
    lines: DataFrame, limit: EditLimit, refinement_factor: int = 1
) -> DataFrame:
    """Return a `probe` key for every substring that could be a segment of a later line."""
    return _hash_substrings(
        _with_band(lines, _length_band(col("length")), limit, refinement_factor), lit(1)
    ).select(
        xxhash64("piece", _offset_zone(col("offset"))).alias("probe"),
        col("line_no").alias("earlier_no"),
        col("length").alias("earlier_length"),
        col("offset").alias("earlier_offset"),
    )


def _find_candidates(
    segments: DataFrame, probes: DataFrame, limit: EditLimit
) -> DataFrame:
    """Find pairs whose number of unmatched indexed segments is within the edit limit."""
    edits = limit.allowed(least("length", "earlier_length"))
    # Keep one row per line and key, or a long run of one character would match at every offset.
    index = segments.groupBy("key", "line_no", "length", "indexed").agg(
        F.min("offset").alias("low"),
        F.max("offset").alias("high"),
        count("*").alias("copies"),
    )
    return (
        attach_sparse(probes, col("probe"), index, "segment-index", "inner")
        .filter("earlier_no < line_no")
        .filter(F.abs(col("length") - col("earlier_length")) <= edits)
        .filter(col("earlier_offset").between(col("low") - edits, col("high") + edits))
        .groupBy("line_no", "earlier_no", (col("indexed") - edits).alias("needed"))
        .agg(F.sum("copies").alias("found"))
        .transform(_filter_by_segment_matches)
    )


def _find_refined_candidates(
    skewed_lines: DataFrame, lines: DataFrame, limit: EditLimit, block_lines: int
) -> DataFrame:
    """Match the rarest fine-grained segments of `skewed_lines` to `lines` that share a coarse one."""
    coarse_keys = _build_segment_index(skewed_lines, limit).select("key").distinct()
    length = col("length")
    edits = limit.allowed(col("length"))
    lengths = skewed_lines.select("length").distinct()
    candidate_lengths = lengths.select(
        explode(sequence(length - edits, length + edits)).alias("length")
    )
    lines = lines.join(
        materialize_lookup_table(candidate_lengths.distinct(), "crowd-lengths"),
        "length",
        "left_semi",
    )
    coarse_matches = attach_sparse(
        _build_probe_keys(lines, limit),
        col("probe"),
        coarse_keys,
        "crowd-keys",
        "inner",
    )
    matched_ids = coarse_matches.select(col("earlier_no").alias("line_no")).distinct()
    matched_lines = materialize(lines.join(matched_ids, "line_no"), "near-lines")
    # These lines are expensive for their size, so size-based partitioning would yield too few tasks.
    repartitioned = matched_lines.repartition(
        matched_lines.count() // block_lines + 1, "line_no"
    )
    probes = _build_probe_keys(repartitioned, limit, _REFINEMENT_FACTOR)
    key_counts = probes.groupBy(col("probe").alias("key")).count()
    line_window = Window.partitionBy("line_no", "band")
    max_segments = limit.allowed(col("length")) + _EXTRA_SEGMENTS
    rarest_segments = (
        lookup_join(
            _build_segment_index(skewed_lines, limit, _REFINEMENT_FACTOR),
            key_counts,
            ["key"],
        )
        .withColumn(
            "count",
            F.sum("count").over(line_window.orderBy("offset").rangeBetween(0, 0)),
        )
        .withColumn("rank", dense_rank().over(line_window.orderBy("count", "offset")))
        .filter(col("rank") <= max_segments)
        .withColumn("indexed", least("indexed", max_segments))
    )
    return _find_candidates(rarest_segments.drop("count", "rank"), probes, limit)


def _verified(
    candidates: DataFrame, lines: DataFrame, limit: EditLimit, every_pair: bool = True
) -> DataFrame:
    """Return the candidate pairs within the edit limit, with their texts and `distance`.

    If `every_pair` is false, each line's candidates with the highest `spare` are verified first,
    and the rest only if none of those match.
    """
    candidates = materialize(candidates, "candidates")
    pair_cols = ["line_no", "earlier_no"]
    candidate_ids = candidates.select(
        explode(array(*pair_cols)).alias("key")
    ).distinct()
    candidate_lines = attach_sparse(
        lines, col("line_no"), candidate_ids, "suspect-numbers", "inner"
    )
    lines = materialize(candidate_lines, "suspect-lines")
    first = make_valid_utf8("line")
    second = make_valid_utf8("earlier_line")
    edits = limit.allowed(least(F.length(first), F.length(second)))
    distance = bounded_levenshtein(first, second, edits, fewest=every_pair)
    if every_pair:
        return _verify_candidates(candidates.select(pair_cols), lines, distance)
    rank = row_number().over(
        Window.partitionBy("line_no").orderBy(desc("spare"), "earlier_no")
    )
    remaining = materialize(candidates.withColumn("rank", rank), "ranked-pairs")
    verified_dfs = []
    for max_rank in (*_CANDIDATE_RANKS, math.inf):
        verified_dfs.append(
            _verify_candidates(
                remaining.filter(col("rank") <= max_rank).select(pair_cols),
                lines,
                distance,
            )
        )
        remaining = remaining.filter(col("rank") > max_rank).join(
            verified_dfs[-1], "line_no", "left_anti"
        )
        if remaining.isEmpty():
            break
    return union_all(verified_dfs)


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, distance: Column
) -> DataFrame:
    """Compute `distance` for all `candidates` and keep the pairs within the edit limit."""
    earlier_lines = lines.select("line_no", "line").toDF("earlier_no", "earlier_line")
    # As a plain column, the distance would be computed for the filter and again for the result.
    distance = explode(array(distance))
    pairs = candidates.join(lines, "line_no").join(earlier_lines, "earlier_no")
    # Comparisons are expensive for their row size, so size-based partitioning would yield too few tasks.
    if candidates.count() <= _SMALL_PAIR_COUNT:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        pairs = pairs.repartition(3 * cores, "line_no", "earlier_no")
    return materialize(
        pairs.withColumn("distance", distance).dropna(subset="distance"), "alike"
    )
