"""Scratch tables in the Spark catalog, accessible by name through ``spark.table`` and SQL."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.frames import drop_columns
from starloom.runtime.scratch import new_scratch_folder


class ScratchDatabase:
    """A new database of managed Parquet tables in the shared folder.

    Spark deletes a managed table's files when it is dropped. The database is owned by the current run, so only
    files written by that run can be deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"starloom_{uuid.uuid4().hex}"
        location = new_scratch_folder(spark, "catalog").path.replace("'", "\\'")
        spark.sql(f"CREATE DATABASE {self.name} LOCATION '{location}'")

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name, quoted for use in SQL."""
        return f"{self.name}.{_quote_identifier(table)}"

    def names(self) -> list[str]:
        """Return the table names in alphabetical order."""
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.name)
            if not table.isTemporary
        )

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def create(self, table: str, schema_ddl: str) -> None:
        """Create an empty table from a DDL schema string, failing if the table already exists."""
        self.spark.catalog.createTable(
            self.qualified(table),
            source="parquet",
            schema=StructType.fromDDL(schema_ddl),
        )

    def create_as(self, table: str, df: DataFrame) -> None:
        """Save ``df`` as a new table, failing if the table already exists."""
        df.write.saveAsTable(self.qualified(table), "parquet", "errorifexists")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating it if needed. ``df`` must have all of the table's columns."""
        df.write.saveAsTable(self.qualified(table), "parquet", "append")

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` into an existing table by column name, casting to its types. Omitted columns become null."""
        target = (
            f"{self.qualified(table)} ({', '.join(map(_quote_identifier, df.columns))})"
        )
        self.spark.sql(f"INSERT INTO {target} SELECT * FROM {{rows}}", rows=df)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's schema and data with ``df``, which may be derived from the same table.

        The data is written under a temporary name first, so a failed write leaves the original table intact.
        """
        temp_table = f"successor_{uuid.uuid4().hex}"
        self.create_as(temp_table, df)
        self.drop(table, if_exists=True)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(temp_table)} RENAME TO {self.qualified(table)}"
        )

    def drop_columns(self, table: str, columns: Iterable[str]) -> None:
        """Rewrite a table without the given columns, failing if any of them does not exist."""
        self.replace(table, drop_columns(self.read(table), columns))

    def drop(self, table: str, *, if_exists: bool = False) -> None:
        """Drop a table and delete its data files."""
        self.spark.sql(
            f"DROP TABLE {'IF EXISTS' if if_exists else ''} {self.qualified(table)}"
        )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
