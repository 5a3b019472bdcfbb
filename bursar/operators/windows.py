"""Numbering and ordering operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import checkpointed


def surrogate_key(df: DataFrame, order_by, name: str, bounded: bool = False) -> DataFrame:
    """Number rows 1..n in a global order.

    ``bounded=True`` is for tables whose size is fixed by construction (a
    code list, a calendar): one window over the whole table. Otherwise the
    rows are range-partitioned by the order, each partition numbers its own
    rows, and a per-partition offset (one row per partition, so a tiny
    table) is added, which keeps the work spread across all tasks.
    """
    order_by = [order_by] if isinstance(order_by, (str,)) or not isinstance(order_by, (list, tuple)) else list(order_by)
    if bounded:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    ordered = df.orderBy(*order_by).withColumn("__part", F.spark_partition_id())
    ordered = checkpointed(ordered)
    local = ordered.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order_by)))
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local")).cast("long"))
        .drop("__part", "__local", "__off")
    )


def sort_by_proxy(df: DataFrame, label: str, proxy: str) -> DataFrame:
    """Order rows by a proxy column (month names by month number)."""
    return df.orderBy(F.col(proxy).asc_nulls_first(), F.col(label))
