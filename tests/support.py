"""Test data builders and result comparison helpers. All data built here is synthetic."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from windsock.crosscheck import build_query_sql
from windsock.schemas import INPUT_SCHEMAS
from windsock.sources.files import Folder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
ABSENT = object()


def utc_timestamp(text: str) -> datetime:
    """Parse a string such as '03-08 10:30' as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=timezone.utc)


def create_arrow_table(schema_spec, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples.

    `schema_spec` is a mapping of column names to types, or a key of `INPUT_SCHEMAS`.
    """
    schema_spec = (
        INPUT_SCHEMAS[schema_spec] if isinstance(schema_spec, str) else schema_spec
    )
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema_spec.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema_spec, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, schema_spec, rows):
    return spark.createDataFrame(create_arrow_table(schema_spec, rows))


def write_input_file(data_dir, table_name: str, rows) -> str:
    """Append one Parquet file to an input table in `data_dir` and return the table's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    return [
        {key: _normalize_value(value) for key, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_dicts(df) -> list[dict]:
    return _arrow_to_dicts(df.toArrow())


def collect_tuples(df, *columns) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def collect_multiset(df, *columns) -> Counter:
    return Counter(collect_tuples(df, *columns))


def with_row_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows Spark evaluates."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement on the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return _arrow_to_dicts(pa.table(connection.sql(statement)))


def assert_matches_sql(result, query, data_dir) -> None:
    """Assert that `result` matches the reference SQL for `query` on `data_dir`, in any row order."""
    expected = run_sql(str(data_dir), build_query_sql(query))
    columns = list(expected[0]) if expected else []
    assert collect_multiset(result, *columns) == Counter(
        tuple(row.values()) for row in expected
    )


@contextmanager
def stopping_before_commit_of(table_name: str):
    """Make the enclosed job fail after writing a table's files but before committing them."""
    original_rename = Folder.rename_if_free

    def fail_or_rename(folder, source, target):
        if folder.path.endswith(f"/{table_name}"):
            raise OSError("stopped on purpose")
        return original_rename(folder, source, target)

    with mock.patch.object(Folder, "rename_if_free", fail_or_rename):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _drop_absent(values: dict) -> dict:
    return {name: value for name, value in values.items() if value is not ABSENT}


def make_reading(id_, city="Aru", time="03-08 10:00", **values) -> dict:
    return {"id": id_, "city": city, "event_timestamp": utc_timestamp(time), **values}


def make_flight(id_, departure="03-08 10:00", arrival=None, **values) -> dict:
    return {
        "id": id_,
        "flight_number": "Q 1",
        "airline": "Quill",
        "origin_iata": "AAAA",
        "destination_iata": "BBBB",
        "scheduled_departure": departure and utc_timestamp(departure),
        "scheduled_arrival": arrival and utc_timestamp(arrival),
        "status": "Expected",
        "queried_airport": "AAAA",
        "fetched_at": utc_timestamp("03-08 08:00"),
        **values,
    }


def weather_payload(**values) -> bytes:
    defaults = {
        "city": "Aru",
        "latitude": 1.5,
        "longitude": 2.5,
        "temperature": 20.5,
        "windspeed": 10.0,
        "winddirection": 90.0,
        "weathercode": 3,
        "timestamp": "2026-03-08T10:00:00Z",
    }
    return json.dumps(_drop_absent(defaults | values)).encode()


def flight_payload(**values) -> bytes:
    defaults = {
        "flight_number": "Q 1",
        "airline": "Quill",
        "origin_iata": "AAAA",
        "destination_iata": "BBBB",
        "scheduled_departure": "2026-03-08 10:00Z",
        "scheduled_arrival": "2026-03-08 12:00Z",
        "status": "Expected",
        "queried_airport": "AAAA",
        "fetched_at": "2026-03-08T08:00:00Z",
    }
    return json.dumps(_drop_absent(defaults | values)).encode()


def make_message(
    offset: int, payload: bytes | None, sent_at: str = "03-08 10:00"
) -> dict:
    return {"msg_offset": offset, "sent_at": utc_timestamp(sent_at), "payload": payload}


def make_current_body(**values) -> str:
    defaults = {
        "temperature": 20.5,
        "windspeed": 10,
        "winddirection": 90,
        "weathercode": 3,
    }
    return json.dumps({"current_weather": _drop_absent(defaults | values)})


def make_archive_body(**hourly_values) -> str:
    defaults = {
        "time": ["2026-03-07T10:00", "2026-03-07T11:00"],
        "temperature_2m": [1.5, None],
        "windspeed_10m": [3, 4],
        "winddirection_10m": [5, 6],
        "weathercode": [0, 61],
    }
    return json.dumps({"hourly": _drop_absent(defaults | hourly_values)})


def make_board_flight(
    origin="AAAA", destination="BBBB", departure_time="2026-03-08 10:00Z", **values
) -> dict:
    defaults = {
        "number": "Q 1",
        "status": "Expected",
        "airline": {"name": "Quill"},
        "departure": {
            "airport": {"iata": origin},
            "scheduledTime": {"utc": departure_time},
        },
        "arrival": {"airport": {"iata": destination}},
    }
    return _drop_absent(defaults | values)


def make_response(
    id_, body, endpoint="current", location="Aru", status=200, time="03-08 10:00"
) -> dict:
    """Build a raw API response row for the weather or flight feed."""
    return {
        "response_id": id_,
        "provider": "skyfeed",
        "endpoint": endpoint,
        "city": location,
        "queried_airport": location,
        "fetched_at": utc_timestamp(time),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }
