"""Registers archive tables in the Spark catalog so they can be queried with SQL."""

from urllib.parse import unquote, urlparse

from pyspark.sql.types import StructType

from trailkeep.tables.partitioning import NULL_PARTITION, PART_COLUMN
from trailkeep.tables.table import Table


def register(table: Table, name: str) -> None:
    """Create or update two catalog entries for `table` without modifying any files.

    `<name>_partitioned` is an external table with all partition columns, such as `event_date`.
    `name` is a view over it that exposes only the columns in the table's schema.
    """
    if not (table.path.startswith("/") or urlparse(table.path).scheme):
        raise ValueError(
            f"the catalog needs an absolute path or a URI, not {table.path}"
        )
    spark = table.spark
    external_name = f"{name}_partitioned"
    if not spark.catalog.tableExists(external_name) and spark.catalog.tableExists(name):
        raise ValueError(f"{name} exists and is not a table of an archive")
    _register_external_table(table, external_name)
    _update_partitions(table, external_name)
    columns = ", ".join(f"`{column}`" for column in table.state.schema.names)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {external_name}")


def _register_external_table(table: Table, name: str) -> None:
    """Create the external table, or recreate it if its schema has changed."""
    spark = table.spark
    partition_columns = [PART_COLUMN, *table.partitioning.columns]
    fields = StructType([*table.state.schema, *table.partitioning.helper_columns])
    data_fields = [field for field in fields if field.name not in partition_columns]
    schema = StructType(
        [*data_fields, *(fields[column] for column in partition_columns)]
    )
    if spark.catalog.tableExists(name):
        old_schema = spark.table(name).schema
        table_type = spark.catalog.getTable(name).tableType
        if table_type != "EXTERNAL" or PART_COLUMN not in old_schema.names:
            raise ValueError(f"{name} exists and is not a table of an archive")
        if old_schema.simpleString() == schema.simpleString():
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (timeZone 'UTC') "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_quote_literal(table.path)}"
    )


def _update_partitions(table: Table, name: str) -> None:
    spark = table.spark
    depth = len(table.part_columns)
    folder_by_path = {
        path: "/".join(["data", *path.split("/")[:depth]])
        for (path,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    active_folders = {part.folder for part in table.state.parts}
    if stale_specs := [
        _format_partition_spec(path)
        for path, folder in folder_by_path.items()
        if folder not in active_folders
    ]:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(stale_specs)}")
    new_specs = [
        f"{_format_partition_spec(leaf.removeprefix('data/'))} LOCATION {_quote_literal(f'{table.path}/{leaf}')}"
        for folder in active_folders - set(folder_by_path.values())
        for leaf in table.subfolders(
            folder, 1 + len(table.partitioning.columns) - depth
        )
    ]
    if new_specs:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(new_specs)}")


def _format_partition_spec(path: str) -> str:
    pairs = (segment.split("=") for segment in path.split("/"))
    assignments = (
        f"{column} = {'NULL' if value == NULL_PARTITION else _quote_literal(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
