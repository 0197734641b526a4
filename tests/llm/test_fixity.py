"""Test WARC round trips and fixity audits of intentionally corrupted synthetic archives."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import collect_multiset, create_df, collect_tuples
from windsock.llm.fixity import MerkleTrees, locate_corruption
from windsock.llm.warc import (
    read_records,
    split_records,
    with_warc_records,
    write_archives,
)

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
CRAWLED_AT = datetime(2026, 3, 1, tzinfo=timezone.utc)


def record(name, body: bytes = b"x" * 3000) -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: {name}\r\ncontent-length:{len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def build_replica_trees(
    spark, replica_dir: Path, files: dict[str, bytes]
) -> MerkleTrees:
    (replica_dir / "the files").mkdir(parents=True)
    for name, content in files.items():
        (replica_dir / "the files" / name).parent.mkdir(exist_ok=True)
        (replica_dir / "the files" / name).write_bytes(content)
    return MerkleTrees.build(
        read_records(spark, f"{replica_dir}/the files"), f"{replica_dir}/trees"
    )


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é😀</p>")] * 2 + [
        (None, None, None),
        (2, "http://b.example/\r\nContent-Length: 1", ""),
        (3, "http://c.example/", record("inner").decode() * 2),
        (4, "http://d.example/", "long " * 200_000),
    ]
    name_collision_df = (
        create_df(spark, PAGE_SCHEMA, pages).withColumn("record", lit(0)).coalesce(1)
    )
    write_archives(
        with_warc_records(name_collision_df, CRAWLED_AT),
        f"{tmp_path}/out",
        records_per_archive=4,
    )
    files = {
        path.name: gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("out/*.gz")
    }
    assert sorted(files) == ["00000-000.warc.gz", "00000-001.warc.gz"]
    actual = Counter()
    for archive, offset, length, _, url, digest in collect_tuples(
        read_records(spark, f"{tmp_path}/out")
    ):
        content = files[archive][offset : offset + length]
        assert digest == hashlib.sha256(content).digest()
        actual[url, content.partition(b"\r\n\r\n")[2][:-4].decode()] += 1
    assert actual == Counter(
        (u and u.replace("\r\n", "%0D%0A"), html or "") for _, u, html in pages
    )


WARC_FRAGMENTS = [
    record("a", b"1"),
    record("b", b"")[:-3],
    b"WARC/1.",
    b"\r\n",
    b"\xff",
    record("c")[9:],
]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(WARC_FRAGMENTS)))
def test_split_records_is_lossless_regardless_of_compression(parts):
    uncompressed = b"".join(parts)
    records = list(split_records(uncompressed))
    assert b"".join(content for _, content in records) == uncompressed
    assert list(split_records(b"".join(map(gzip.compress, parts)))) == records


def test_locates_each_corruption_type(spark, tmp_path):
    records = [record(f"r{index:03}") for index in range(900)]
    size = len(records[0])
    members = [gzip.compress(content) for content in records[:3]]
    corrupted = list(records)
    corrupted[5] = corrupted[5].replace(b"xx", b"xy", 1)
    corrupted[800] = b""
    corrupted[850] = corrupted[850] + b"stray bytes"
    original_files = {
        "sub/big.warc": records,
        "same.warc": records[:9],
        "zipped.warc.gz": members,
    }
    original_files |= {
        "lost.warc": records[:1],
        "swapped.warc": records[:2],
        "twice.warc": records[:1] * 2,
    }
    replica_files = {
        name: original_files[name] for name in original_files if name != "lost.warc"
    } | {
        "sub/big.warc": corrupted,
        "zipped.warc.gz": [
            members[0],
            members[1][:12] + b"\xff" * 9 + members[1][21:],
            members[2],
        ],
        "swapped.warc": records[1::-1],
        "twice.warc": records[:1],
    }
    original, replica = (
        build_replica_trees(
            spark,
            tmp_path / name,
            {file: b"".join(parts) for file, parts in files.items()},
        )
        for name, files in (("original", original_files), ("copy", replica_files))
    )
    assert collect_tuples(original.roots().intersect(replica.roots()), "archive") == [
        ("same.warc",)
    ]
    faults_df = locate_corruption(original, replica)
    assert collect_multiset(
        faults_df, "archive", "fault", "record_id", "offset", "replica_offset"
    ) == Counter(
        [
            ("sub/big.warc", "altered", "r005", 5 * size, 5 * size),
            ("sub/big.warc", "missing", "r800", 800 * size, None),
            ("sub/big.warc", "unexpected", None, None, 850 * size),
            ("zipped.warc.gz", "missing", "r001", size, None),
            ("zipped.warc.gz", "unexpected", None, None, size),
            ("lost.warc", "missing", "r000", 0, None),
            ("swapped.warc", "moved", "r000", 0, size),
            ("swapped.warc", "moved", "r001", size, 0),
            ("twice.warc", "missing", "r000", size, None),
        ]
    )
    assert locate_corruption(
        original, MerkleTrees(spark, f"{tmp_path}/original/trees")
    ).isEmpty()


def test_locates_moved_records_alongside_other_faults(spark, tmp_path):
    a, b, c, d = map(record, "abcd")
    archives = {
        "changed.warc": (a + b + c + d, b + a + c + d.replace(b"xx", b"xy", 1)),
        "passed.warc": (a + b + c, c + b),
        "pushed.warc": (a + b + b + c, b + b + c),
    }
    original, replica = (
        build_replica_trees(
            spark,
            tmp_path / name,
            {file: versions[index] for file, versions in archives.items()},
        )
        for index, name in enumerate(("original", "copy"))
    )
    faults_df = locate_corruption(original, replica)
    size = len(a)
    assert collect_multiset(
        faults_df, "archive", "fault", "record_id", "offset", "replica_offset"
    ) == Counter(
        [
            ("changed.warc", "moved", "a", 0, size),
            ("changed.warc", "moved", "b", size, 0),
            ("changed.warc", "altered", "d", 3 * size, 3 * size),
            ("passed.warc", "missing", "a", 0, None),
            ("passed.warc", "moved", "b", size, size),
            ("passed.warc", "moved", "c", 2 * size, 0),
            ("pushed.warc", "missing", "a", 0, None),
        ]
    )


def test_audit_skips_subtrees_with_matching_digests(spark, tmp_path):
    records = [record(f"r{index:03}") for index in range(100)]
    original = build_replica_trees(
        spark, tmp_path / "original", {"a.warc": b"".join(records)}
    )
    replica = build_replica_trees(
        spark, tmp_path / "copy", {"a.warc": b"".join(records)[:-1]}
    )

    class CorruptLeavesStub:
        def level(self, level):
            nodes_df = replica.level(level)
            return nodes_df if level else nodes_df.withColumn("digest", lit(b""))

    fault_offsets = collect_tuples(
        locate_corruption(original, CorruptLeavesStub()), "offset"
    )
    assert {offset // 2**16 for (offset,) in fault_offsets} == {4}


def test_empty_input_yields_empty_trees_and_no_faults(spark, tmp_path):
    write_archives(
        with_warc_records(create_df(spark, PAGE_SCHEMA, []), CRAWLED_AT),
        f"{tmp_path}/out",
    )
    trees = MerkleTrees.build(
        read_records(spark, f"{tmp_path}/out"), f"{tmp_path}/trees"
    )
    assert trees.roots().isEmpty() and locate_corruption(trees, trees).isEmpty()
