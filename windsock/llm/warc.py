"""Write web pages to WARC archives and index their records, tolerating corrupt archives."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from windsock.llm.frames import text_or_empty
from windsock.sources.files import Folder

_RECORD_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)*)\r\n")
_MAX_HEADER_BYTES = 2**16
_BLOCK_BYTES = 2**16
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "digest": pa.binary(),
    }
)


def with_warc_records(pages_df: DataFrame, crawled_at: datetime) -> DataFrame:
    """Add a `record` column with each page (`page_id`, `url`, `html`) as a WARC resource record.

    Null HTML is treated as empty, and a null URL is omitted. Line breaks in URLs are escaped.
    The record ID is derived from the row, so duplicate rows produce identical records.
    """
    row_hash = md5(to_json(struct("page_id", "url", xxhash64("html").alias("content"))))
    uuid = regexp_replace(row_hash, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    lines = [
        lit("WARC/1.1"),
        lit("WARC-Type: resource"),
        concat(lit("WARC-Record-ID: <urn:uuid:"), uuid, lit(">")),
        lit(f"WARC-Date: {crawled_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        concat(lit("WARC-Target-URI: "), url),
        lit("Content-Type: text/html; charset=utf-8"),
        concat(
            lit("Content-Length: "), octet_length(text_or_empty("html")).cast("string")
        ),
        lit(""),
        text_or_empty("html"),
    ]
    return pages_df.withColumn("record", concat_ws("\r\n", *lines))


def write_archives(
    records_df: DataFrame, path: str, records_per_archive: int = 20_000
) -> None:
    """Write the `record` column to a new directory of `.warc.gz` files, without a shuffle.

    Files are named by partition and sequence number, so the same input yields the same file names.
    """
    writer = records_df.select("record").write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.option("maxRecordsPerFile", records_per_archive).text(
        path, compression="gzip", lineSep=_RECORD_END.decode()
    )
    folder = Folder(records_df.sparkSession, path)
    for name in folder.names():
        if match := re.fullmatch(r"part-(\d+)-.*-c(\d+)\.txt\.gz", name):
            if not folder.rename_if_free(name, f"{match[1]}-{match[2]}.warc.gz"):
                raise OSError(f"Could not rename {name} in {path}.")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record in the `.warc` and `.warc.gz` files under `path`.

    The columns are `archive` (relative to `path`), `offset` and `length` in uncompressed bytes,
    `record_id`, `url` and the SHA-256 `digest` of the whole record. Every byte belongs to exactly
    one row: unparseable data forms a row extending to the next record. Each file is loaded whole
    into a task's memory, as stored, and Spark cannot read files larger than 2 GiB.
    """
    root = Folder(spark, path).path
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    # Strip the root by depth, which is independent of how the file system formats and escapes paths.
    depth = len(re.findall("[^/]+", root))
    relative_path = regexp_replace("path", f"^(?:[^/]+/+){{{depth}}}", "")
    files = reader.load(root).select(relative_path, "content")
    return files.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def split_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and raw bytes of each record in a file."""
    blocks = _iter_decompressed_blocks(content)
    buffer = bytearray()

    def fill_buffer(size: int) -> bool:
        while len(buffer) < size and (block := next(blocks, None)) is not None:
            buffer.extend(block)
        return len(buffer) >= size

    def find_next_record_start() -> int:
        search_start = 1
        while (position := buffer.find(_RECORD_START, search_start)) < 0:
            search_start = max(1, len(buffer) - len(_RECORD_START))
            if not fill_buffer(len(buffer) + 1):
                return len(buffer)
        return position

    while fill_buffer(_MAX_HEADER_BYTES) or buffer:
        header = _HEADER.match(buffer, 0, _MAX_HEADER_BYTES)
        lines = header[1].decode(errors="replace").split("\r\n") if header else []
        parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in parts}
        length_match = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        end = length_match and header.end() + int(length_match[0]) + len(_RECORD_END)
        if not (end and fill_buffer(end) and buffer.endswith(_RECORD_END, 0, end)):
            end = find_next_record_start()
        yield fields, bytes(buffer[:end])
        del buffer[:end]


def _parse_archives(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_record_metadata(archive: str, content: bytes) -> Iterator[tuple]:
        offset = 0
        for fields, record in split_records(content):
            id_and_url = fields.get("warc-record-id"), fields.get("warc-target-uri")
            yield archive, offset, len(record), *id_and_url, hashlib.sha256(
                record
            ).digest()
            offset += len(record)

    for batch in files:
        for archive, content in zip(*batch.columns):
            rows = iter_record_metadata(archive.as_py(), content.as_py())
            while chunk := list(islice(rows, 10_000)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunk, pa.struct(_RECORD_SCHEMA))
                )


def _iter_decompressed_blocks(content: bytes) -> Iterator[bytes]:
    """Yield decompressed blocks. If a gzip member is corrupt, yield raw bytes up to the next one."""
    if content.startswith(_RECORD_START):
        yield from (
            content[i : i + _BLOCK_BYTES] for i in range(0, len(content), _BLOCK_BYTES)
        )
        return
    position = 0
    while position < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        block_start = position
        with suppress(zlib.error):
            while not decompressor.eof and position < len(content):
                block_start, block = (
                    position,
                    content[position : position + _BLOCK_BYTES],
                )
                yield decompressor.decompress(block)
                position += len(block) - len(decompressor.unused_data)
        if not decompressor.eof:
            next_member_start = content.find(_GZIP_START, block_start + 1)
            position = len(content) if next_member_start < 0 else next_member_start
            yield content[block_start:position]
