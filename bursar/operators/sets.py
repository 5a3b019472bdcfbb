"""Set operators over DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_drifting(dfs: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from one input becomes NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def append_rows(df: DataFrame, rows: list[tuple], columns: list[str] | None = None) -> DataFrame:
    """Add hand-supplied rows, typed like ``df`` (columns not listed become NULL)."""
    columns = columns or df.columns
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)
    extra = literal_table(df.sparkSession, rows, schema)
    return df.unionByName(extra, allowMissingColumns=True)


def union_distinct(dfs: list[DataFrame]) -> DataFrame:
    """Set union: distinct rows of all inputs (the aggregate combines map-side)."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def literal_table(df_or_spark, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A small literal table (a code list) as a DataFrame.

    Built from literal expressions with ``inline`` so the rows live in the
    query plan itself: no Python-side data source, and the optimizer sees
    the values (constant folding, exact size for broadcast decisions).
    """
    spark = df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    struct = schema if isinstance(schema, StructType) else _parse_schema(spark, schema)
    fields = struct.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _parse_schema(spark, ddl: str) -> StructType:
    return StructType.fromDDL(ddl) if hasattr(StructType, "fromDDL") else spark.createDataFrame([], ddl).schema


def cast_like(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in like.schema.fields])
