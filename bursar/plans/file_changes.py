"""What each new copy of an export file changes against the copy that it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_control
from ..sources.csv_drops import FILE_KEY, csv_cells, csv_records, export_drops, header_names
from ..sources.sinks import publish


def _copies(drops: DataFrame) -> DataFrame:
    """Every copy of a file with its column names, beside the ones of the copies before and after it."""
    records = csv_records(F.decode("content", "UTF-16LE"))
    names = F.coalesce(header_names(records), F.array().cast("array<string>"))
    files = drops.select(*FILE_KEY, "modified_at", "drop_id", names.alias("names"), F.greatest(F.size(records) - 1, F.lit(0)).cast("bigint").alias("row_count"))
    order = Window.partitionBy(*FILE_KEY).orderBy("modified_at", "drop_id")
    return files.withColumns({
        "previous_drop_id": F.lag("drop_id").over(order), "previous_names": F.lag("names").over(order),
        "next_drop_id": F.lead("drop_id").over(order), "next_names": F.lead("names").over(order),
    })


def _record_changes(drops: DataFrame, copies: DataFrame) -> DataFrame:
    """The records that a new copy adds or removes, read in the columns that both copies have.

    A copy is compared twice, with the one before it and with the one after
    it, so its records count once for each: +1 in the new copy, -1 in the
    previous one. Equal records of both cancel out.
    """
    common = lambda other: F.sort_array(F.array_intersect("names", other))
    sides = F.array(
        F.struct(F.col("drop_id").alias("new_id"), F.col("previous_drop_id").alias("old_id"), F.lit(1).alias("sign"), common("previous_names").alias("column_names")),
        F.struct(F.col("next_drop_id").alias("new_id"), F.col("drop_id").alias("old_id"), F.lit(-1).alias("sign"), common("next_names").alias("column_names")),
    )
    sides = copies.select("drop_id", "names", F.explode(sides).alias("side")).select("drop_id", "names", "side.*").filter("new_id IS NOT NULL AND old_id IS NOT NULL")
    places = F.transform("column_names", lambda name: (F.array_position("names", name) - 1).cast("int"))
    sides = sides.withColumn("places", places).drop("names")

    records = drops.select("drop_id", F.explode(F.slice(csv_records(F.decode("content", "UTF-16LE")), 2, 2**31 - 1)).alias("record"))
    rows = records.select("drop_id", csv_cells(F.col("record")).alias("cells")).join(sides, "drop_id")
    values = F.transform("places", lambda i: F.coalesce(strip_control(F.get("cells", i)), F.lit("")))
    counts = rows.groupBy("new_id", "old_id", "column_names", values.alias("cells")).agg(F.sum("sign").alias("more")).filter("more != 0")
    return counts.select(
        F.col("new_id").alias("drop_id"), F.col("old_id").alias("previous_drop_id"),
        F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), "column_names", "cells", F.abs("more").alias("times"))


def copy_changes(drops: DataFrame, path: str) -> DataFrame:
    """Columns and records that each copy of an export file adds, removes and keeps; the records go to a table at ``path``.

    Copies of one file follow each other by ``modified_at``, then ``drop_id``.
    There is one row per copy that has a predecessor. Records are compared
    without control characters and whatever their order; a repeated record
    counts as often as it occurs. Of columns with the same name the first
    counts. Copies without a common column are compared by their number of
    records only.
    """
    drops = export_drops(drops)
    copies = _copies(drops)
    changes = publish(_record_changes(drops, copies), path)
    times = lambda change: F.coalesce(F.sum(F.when(F.col("change") == change, F.col("times"))), F.lit(0))
    totals = changes.groupBy("drop_id").agg(times("added").alias("rows_added"), times("removed").alias("rows_removed"))
    only = lambda a, b: F.sort_array(F.array_except(a, b))
    return copies.filter("previous_drop_id IS NOT NULL").join(totals, "drop_id", "left").select(
        "drop_id", "previous_drop_id", only("names", "previous_names").alias("columns_added"), only("previous_names", "names").alias("columns_removed"),
        (F.col("row_count") - F.coalesce("rows_added", F.lit(0))).alias("rows_kept"),
        F.coalesce("rows_added", F.lit(0)).alias("rows_added"), F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"))
