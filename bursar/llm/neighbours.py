"""The next row of a whole table in the order of its ids, without one task that sees them all."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_row(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>``: the value in the row with the next larger id, and in the first row for the last.

    Rows are sorted by id, null ids last, then by ``columns``. They are dealt
    into ranges of ids, as many as there are shuffle partitions; the first row
    of each range also ends the one before it. Wide columns travel once.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx(id_col, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(b) for b in bounds}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="_range", handleInvalid="keep").transform(rows.withColumn("_id", F.col(id_col).cast("double"))).drop("_id")

    filled = ranged.groupBy("_range").agg(F.min(id_col).alias("first")).orderBy("_range").collect()
    order = [F.col(id_col).asc_nulls_last(), *columns]
    first = F.col(id_col).isin([r["first"] for r in filled if r["first"] is not None])
    if any(r["first"] is None for r in filled):
        first |= F.col(id_col).isNull()
    heads = ranged.where(first).withColumn("_turn", F.row_number().over(Window.partitionBy("_range").orderBy(*order))).where("_turn = 1").drop("_turn")
    names = [r["_range"] for r in filled]
    before = F.element_at(F.create_map(*[F.lit(x) for pair in zip(names, names[-1:] + names[:-1], strict=True) for x in pair]), F.col("_range")) if names else F.lit(0.0)

    both = ranged.withColumn("_end", F.lit(0)).unionByName(heads.withColumns({"_range": before, "_end": F.lit(1)}))
    following = Window.partitionBy("_range").orderBy("_end", *order)
    return both.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns}).where("_end = 0").drop("_range", "_end")
