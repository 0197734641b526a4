"""Small synthetic test corpora. Some texts are intentionally malformed."""

from __future__ import annotations

import random
from contextlib import contextmanager

from tests.support import create_df
from windsock.llm.frames import BROADCAST_ROWS_CONF

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
_SYLLABLES = [first + second for first in "bdfgklmnprstvé" for second in "aeiou"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts (ID = row index) or (id, text, source) tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, source = (
            (*row, "web")[:3] if isinstance(row, tuple) else (index, row, "web")
        )
        records.append(
            (doc_id, text, "en", source, None if text is None else len(text))
        )
    return create_df(spark, DOCUMENT_SCHEMA, records)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, extreme IDs and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    long_text = "\n".join(random_text(rng, 20) for _ in range(4000))
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \n\t\n", "web"),
        (4, duplicate_text, "web"),
        (4, duplicate_text, "web"),
        (5, random_text(rng, 20), "news"),
        (5, random_text(rng, 20), None),
        (None, random_text(rng, 20), "news"),
        (None, None, None),
        (2**63 - 1, long_text, "web"),
        (-(2**63), "x" * 300_000, "web"),
        (6, "İ ΣΑΣ 𝔸𝔹 😀\x00 中文\r\né", "é"),
    ]


@contextmanager
def without_broadcasts(spark):
    """Temporarily disable broadcast joins to simulate tables that are too large to broadcast."""
    conf_keys = (BROADCAST_ROWS_CONF, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in conf_keys:
            spark.conf.unset(key)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
