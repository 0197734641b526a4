"""Register stored tables as external tables in the session catalog so SQL can query them by name."""

from __future__ import annotations

from hashlib import sha256

from windsock.schemas import to_ddl
from windsock.sources.scratch import is_scratch_path
from windsock.sources.tables import UNPARTITIONED, AppendTable, TableState, Table

_SOURCE_PROPERTY = "windsock.source"
_VERSION_PROPERTY = "windsock.version"
_TRIAL = "trial"


def register_table(table: Table, namespace: str) -> None:
    """Create the catalog entry if it is missing, and point it at the table's latest version.

    No data is copied. An entry that belongs to another table is not overwritten, unless that table
    came from a trial run in a scratch directory.
    """
    spark, state = table.spark, table.state()
    name = f"`{namespace}`.`{table.spec.name}`"
    location = table.path
    if UNPARTITIONED in state.partition_versions:
        [location] = table.folders(state, UNPARTITIONED).values()

    registered_version = 0
    if spark.catalog.tableExists(name):
        registered_version = _get_registered_version(table, name)
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_string(location)}")
    else:
        _create_catalog_table(table, name, location)
    if table.spec.partition_by:
        _sync_partitions(table, name, state, registered_version)
    spark.sql(f"ALTER TABLE {name} SET {_table_properties_sql(table, state.version)}")
    spark.catalog.refreshTable(name)


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_columns(table: Table) -> list[str]:
    """Return the catalog partition columns, including `version` for append tables.

    A catalog partition maps to one directory, but append tables have one per date and load.
    """
    return [table.spec.partition_by] + ["version"] * isinstance(table, AppendTable)


def _create_catalog_table(table: Table, name: str, location: str) -> None:
    columns, layout_clause = (
        dict(table.spec.public_columns),
        "OPTIONS (recursiveFileLookup = true)",
    )
    if table.spec.partition_by:
        columns |= {
            column: columns.get(column, "int") for column in _partition_columns(table)
        }
        layout_clause = f"PARTITIONED BY ({', '.join(_partition_columns(table))})"
    table.spark.sql(
        f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet {layout_clause} "
        f"LOCATION {quote_sql_string(location)} {_table_properties_sql(table, 0)}"
    )


def _source_digest(table: Table) -> str:
    """Return a hash of the table path, since Spark redacts properties that look like a URL."""
    return (
        _TRIAL
        if is_scratch_path(table.path)
        else sha256(table.path.encode()).hexdigest()
    )


def _table_properties_sql(table: Table, version: int) -> str:
    return f"TBLPROPERTIES ('{_SOURCE_PROPERTY}' = '{_source_digest(table)}', '{_VERSION_PROPERTY}' = {version})"


def _get_registered_version(table: Table, name: str) -> int:
    properties = dict(table.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if properties.get(_SOURCE_PROPERTY) == _TRIAL:
        return 0
    if properties.get(_SOURCE_PROPERTY) != _source_digest(table):
        raise ValueError(
            f"The catalog has a table {name} that was not published from here."
        )
    return int(properties[_VERSION_PROPERTY])


def _sync_partitions(
    table: Table, name: str, state: TableState, registered_version: int
) -> None:
    """Sync catalog partitions with `state`. Each rewritten partition is swapped atomically."""
    spark = table.spark
    columns = _partition_columns(table)
    registered_partitions = {
        tuple(part.split("=")[1] for part in row[0].split("/"))
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }

    def format_partition(values: tuple[str, ...]) -> str:
        pairs = (
            f"{column} = {quote_sql_string(value)}"
            for column, value in zip(columns, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    add_clauses = []
    stale_partitions = set(registered_partitions)
    for partition in state.partition_loads:
        for version, location in table.folders(state, partition).items():
            values = (partition, str(version))[: len(columns)]
            stale_partitions.discard(values)
            if values not in registered_partitions:
                add_clauses.append(
                    f"{format_partition(values)} LOCATION {quote_sql_string(location)}"
                )
            elif version > registered_version:
                spark.sql(
                    f"ALTER TABLE {name} {format_partition(values)} SET LOCATION {quote_sql_string(location)}"
                )
    if stale_partitions:
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(format_partition, stale_partitions))}"
        )
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
