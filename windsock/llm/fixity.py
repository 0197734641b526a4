"""Audit two replicas of WARC archives against each other with Merkle trees.

Each archive has its own tree. The leaves are the records, and each parent node hashes, in order,
the children that start within a fixed offset range. A replica's trees are built where it is stored,
in a single scan, and can be reused for later audits. An audit compares the roots and descends only
into mismatched nodes, so its joins scale with the amount of corruption rather than archive size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    isnull,
    least,
    lit,
    lower,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from windsock.llm.frames import materialize_lookup_table
from windsock.sources.scratch import materialize

# Number of offset bits covered by a node at each level. The last level has one node per archive.
_RANGE_BITS = (16, 21, 26, 63)
_ROOT_LEVEL = len(_RANGE_BITS)
_NODE_SCHEMA = "archive string, offset long, digest binary"
_LEAF_SCHEMA = f"{_NODE_SCHEMA}, length long, record_id string, url string"


class MerkleTrees:
    """The Merkle trees of one replica, stored in a directory with one Parquet table per level."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @classmethod
    def build(cls, records: DataFrame, path: str) -> MerkleTrees:
        """Build trees from the output of `warc.read_records` and write them to a new directory.

        Each node has a bounded number of children, so a large archive is spread over many tasks.
        """
        trees = cls(records.sparkSession, path)
        leaves = records.select(
            "archive", "offset", "digest", "length", "record_id", "url"
        )
        leaves.write.parquet(f"{path}/level-0")
        children = sort_array(collect_list(struct("offset", "digest")))
        for level in range(1, _ROOT_LEVEL + 1):
            node_json = to_json(
                struct(lit(level).alias("level"), children.alias("children"))
            )
            parents = trees.level(level - 1).groupBy(
                "archive", _parent_offset(level - 1).alias("parent")
            )
            hashed = parents.agg(unhex(sha2(node_json, 256))).toDF(
                "archive", "offset", "digest"
            )
            hashed.write.parquet(f"{path}/level-{level}")
        return trees

    def level(self, level: int) -> DataFrame:
        """Read the `archive`, start `offset` and `digest` of a level's nodes; 0 is the leaf level."""
        reader = self._spark.read.schema(_NODE_SCHEMA if level else _LEAF_SCHEMA)
        return reader.parquet(f"{self._path}/level-{level}")

    def roots(self) -> DataFrame:
        """Return the root `digest` of each `archive`."""
        return self.level(_ROOT_LEVEL).drop("offset")


def locate_corruption(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per record that differs between the original and the replica.

    `fault` is `altered`, `missing` (from the replica) or `unexpected` (only in the replica,
    including bytes that are not a valid record). Rows also have `archive`, `record_id`, `url`, and
    each side's `offset`, `length` and hex `digest`, with the replica's prefixed by `replica_`. An
    intact record that was only shifted by an earlier fault is not reported. It is reported as
    `moved` if its rank among the archive's intact records changed, regardless of other faults.
    Records with duplicate ids are paired in order of occurrence.
    """
    sides = [trees.level(_ROOT_LEVEL) for trees in (original, replica)]
    for level in reversed(range(_ROOT_LEVEL)):
        mismatched = _find_mismatched_nodes(*sides).select(
            "archive", col("offset").alias("parent")
        )
        parents = materialize_lookup_table(mismatched, "branches")
        sides = [
            trees.level(level)
            .withColumn("parent", _parent_offset(level))
            .join(parents, ["archive", "parent"], "left_semi")
            for trees in (original, replica)
        ]
    leaves = materialize(_find_mismatched_nodes(*sides), "leaves")
    paired_by_digest = materialize(
        _pair_by_occurrence(leaves, "digest"), "paired-leaves"
    )
    is_paired = col("ours").isNotNull() & col("theirs").isNotNull()
    faults = _pair_by_occurrence(
        paired_by_digest.filter(~is_paired), "record_id"
    ).withColumn(
        "fault",
        when(is_paired, "altered")
        .when(isnull("ours"), "unexpected")
        .otherwise("missing"),
    )
    moved = _find_reordered_records(
        paired_by_digest.filter(is_paired), leaves, original
    )

    def get_side_columns(side: str, prefix: str) -> list[Column]:
        digest = lower(F.hex(f"{side}.digest")).alias(f"{prefix}digest")
        return [
            col(side)[name].alias(prefix + name) for name in ("offset", "length")
        ] + [digest]

    return faults.unionByName(moved.withColumn("fault", lit("moved"))).select(
        "archive",
        "fault",
        coalesce("ours.record_id", "theirs.record_id").alias("record_id"),
        coalesce("ours.url", "theirs.url").alias("url"),
        *get_side_columns("ours", ""),
        *get_side_columns("theirs", "replica_"),
    )


def _parent_offset(level: int) -> Column:
    """Return the start offset of the parent of a node at `level`."""
    return shiftleft(shiftright("offset", _RANGE_BITS[level]), _RANGE_BITS[level])


def _find_mismatched_nodes(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the offsets where digests differ, with each side's node as `ours` and `theirs`."""
    original = original.select("archive", "offset", struct("*").alias("ours"))
    replica = replica.select("archive", "offset", struct("*").alias("theirs"))
    joined = original.join(replica, ["archive", "offset"], "full")
    return joined.filter("ours.digest IS DISTINCT FROM theirs.digest")


def _find_reordered_records(
    shifted: DataFrame, mismatched: DataFrame, original: MerkleTrees
) -> DataFrame:
    """Return the intact records whose relative order in their archive differs between the sides.

    A `shifted` record can also move past one that kept its offset and is therefore not among the
    `mismatched` leaves. Such records between an archive's first and last shifted record are also ranked.
    """
    offset_ranges = shifted.groupBy("archive").agg(
        F.min(least("ours.offset", "theirs.offset")).alias("start"),
        F.max(greatest("ours.offset", "theirs.offset")).alias("end"),
    )
    leaves = original.level(0).withColumn("parent", _parent_offset(0))
    leaf = struct(*shifted.select("ours.*").columns)
    unshifted = (
        leaves.join(materialize_lookup_table(offset_ranges, "spans"), "archive")
        .filter(col("offset").between(col("start"), col("end")))
        .join(mismatched, ["archive", "offset"], "left_anti")
        .select("archive", leaf.alias("ours"), leaf.alias("theirs"))
    )
    ranked = shifted.unionByName(unshifted)
    for side in ("ours", "theirs"):
        rank = row_number().over(
            Window.partitionBy("archive").orderBy(f"{side}.offset")
        )
        ranked = ranked.withColumn(side, col(side).withField("rank", rank))
    rank_differs = col("ours.rank") != col("theirs.rank")
    # Identical records can falsely appear reordered, so pair them again in order of occurrence.
    moved = _pair_by_occurrence(
        materialize(ranked.filter(rank_differs), "reordered"), "digest"
    ).filter(rank_differs)
    return moved.withColumns(
        {side: col(side).dropFields("rank") for side in ("ours", "theirs")}
    )


def _pair_by_occurrence(leaves: DataFrame, field: str) -> DataFrame:
    """Rejoin `ours` and `theirs` on the nth occurrence of each `field` value within an archive."""

    def add_join_key(side: str) -> DataFrame:
        value = col(side)[field].alias("value")
        occurrence = row_number().over(
            Window.partitionBy("archive", value).orderBy(f"{side}.offset")
        )
        present = leaves.filter(col(side).isNotNull())
        return present.select(
            "archive", struct(value, occurrence.alias("nth")).alias("match"), side
        )

    return (
        add_join_key("ours")
        .join(add_join_key("theirs"), ["archive", "match"], "full")
        .drop("match")
    )
