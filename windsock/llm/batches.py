"""Apply vectorized functions to a DataFrame's text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from windsock.llm.frames import unique_column_name, text_or_empty

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_texts(texts: Iterable[str], chunk_chars: int = 2**18) -> Iterator[list[str]]:
    """Group whole texts into chunks of about `chunk_chars` characters to bound array sizes."""
    chunk, char_count = [], 0
    for text in texts:
        chunk.append(text)
        char_count += len(text) + 1
        if char_count >= chunk_chars:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk


def with_text_columns(
    docs_df: DataFrame,
    columns_ddl: str,
    compute: Callable[[list[str]], Sequence],
    piece_chars: int = 2**18,
) -> DataFrame:
    """Add the columns in `columns_ddl`. `compute` maps a list of texts to one array per column.

    Only the text is sent to Python, and there is no shuffle. Sets the session's Arrow batch limit
    to 4 MB unless already configured, because Spark's default uses far more off-heap memory.
    """
    if docs_df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        docs_df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    schema = StructType.fromDDL(columns_ddl)
    arrow_type = to_arrow_type(schema)
    column_names = schema.names

    @arrow_udf(schema)
    def compute_batch(batch: pa.Array) -> pa.Array:
        texts = (text.as_py().decode(errors="replace") for text in batch)
        chunk_results = [
            pa.StructArray.from_arrays(compute(chunk), column_names).cast(arrow_type)
            for chunk in chunk_texts(texts, piece_chars)
        ]
        return pa.concat_arrays(chunk_results or [pa.array([], arrow_type)])

    temp_column = unique_column_name(docs_df, "computed")
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    computed = compute_batch.asNondeterministic()(text_or_empty().cast("binary"))
    return (
        docs_df.withColumn(temp_column, computed)
        .drop(*column_names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )
