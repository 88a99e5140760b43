"""Helpers for creating, conforming and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and order columns to match the schema, filling missing columns with nulls."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    cast_exprs = [
        f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return df.selectExpr(*cast_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return conform_to_schema(spark.range(0).filter("false").select(), schema)


def create_df_from_values(
    spark: SparkSession, column_name: str, values: Iterable, data_type: str
) -> DataFrame:
    """Create a single-column DataFrame from a small collection, such as job parameter values."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias(column_name)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, adding a ``table_name`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def union_dimensions(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union dimension tables, renaming the first column of each to ``member_id``."""
    return union_tables(
        {
            name: df.withColumnRenamed(df.columns[0], "member_id")
            for name, df in dimensions.items()
        }
    )
