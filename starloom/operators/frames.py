"""DataFrame helpers for validated column changes, unions and table shapes."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from starloom.errors import SchemaError


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that file headers may contain."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], source: str
) -> None:
    """Raise a ``SchemaError`` naming ``source`` if any required column is missing."""
    missing_cols = sorted(set(required_cols) - set(actual_cols))
    if missing_cols:
        raise SchemaError(f"{source} lacks the columns {missing_cols}")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name. Unlike ``DataFrame.drop``, an unknown name is an error."""
    names = list(names)
    require_columns(df.columns, names, "the table")
    return df.drop(*names)


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lowercase every column name."""
    return df.toDF(*[name.lower() for name in df.columns])


def rename_by_position(df: DataFrame, new_names: Mapping[int, str]) -> DataFrame:
    """Rename the columns at the given zero-based positions."""
    invalid_positions = sorted(set(new_names) - set(range(len(df.columns))))
    if invalid_positions:
        raise SchemaError(f"the table has no columns at positions {invalid_positions}")
    return df.toDF(
        *[new_names.get(position, name) for position, name in enumerate(df.columns)]
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name``, ``row_count`` and ``column_count``."""
    return stack(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
