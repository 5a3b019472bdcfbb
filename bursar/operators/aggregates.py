"""Aggregation operators: de-duplication, counts, load metrics and drill rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sets import literal_table


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    """Whole-row de-duplication (optionally over a projection).

    ``distinct`` is a hash aggregate with a map-side partial step, so copies
    are removed before the shuffle and a group of many copies costs one row
    per map task.
    """
    return (df.select(*cols) if cols else df).distinct()


def dedupe_by_key(df: DataFrame, keys, prefer=None) -> DataFrame:
    """One row per key: the greatest by ``prefer`` (then the remaining columns), NULLs lowest.

    Written as ``max(struct(...))`` per key instead of a ``row_number``
    window: the aggregate combines map-side, so a key holding a large share
    of the rows never lands whole in one task, and the choice is
    deterministic because every column takes part in the ordering.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    prefer = [] if prefer is None else ([prefer] if isinstance(prefer, str) else list(prefer))
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    order = prefer + rest
    if not order:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"__best._{i}").alias(c) for i, c in enumerate(order)]).select(*df.columns)


def table_row_counts(tables: dict[str, DataFrame], total_label: str = "TOTAL") -> DataFrame:
    """Row count of each table and their total, as ``(table_name, row_count)``."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(1).alias("__one")).groupBy("table_name").agg(F.count("__one").alias("row_count"))
             for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    # Tables with no rows produce no group above; add them with 0.
    names = literal_table(counts.sparkSession, [(n,) for n in tables], "table_name string")
    counts = names.join(counts, "table_name", "left").select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    total = counts.agg(F.lit(total_label).alias("table_name"), F.sum("row_count").cast("bigint").alias("row_count"))
    return counts.unionByName(total)


EPOCH = dt.datetime(1970, 1, 1)


def last_success(log: DataFrame, layer: str, target: str | None = None) -> DataFrame:
    """Latest finish time of a ``Succeeded`` run for a layer (and target); 1970-01-01 if none."""
    cond = (F.col("status") == "Succeeded") & (F.col("layer") == layer)
    if target is not None:
        cond = cond & (F.col("target_object") == target)
    return log.filter(cond).agg(
        F.lit(layer).alias("layer"),
        F.lit(target).cast("string").alias("target_object"),
        F.coalesce(F.max("finished_at_utc"), F.lit(EPOCH).cast("timestamp")).alias("last_success_utc"),
    )


def load_metrics(changes: DataFrame, table_col: str = "table_name", action_col: str = "action") -> DataFrame:
    """Rows updated and inserted per table, plus a total row, from action-tagged rows."""
    per_table = changes.groupBy(table_col).agg(
        F.count_if(F.col(action_col) == "update").alias("rows_updated"),
        F.count_if(F.col(action_col) == "insert").alias("rows_inserted"),
    )
    total = per_table.agg(
        F.lit("TOTAL").alias(table_col),
        F.sum("rows_updated").cast("bigint").alias("rows_updated"),
        F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
    )
    return per_table.unionByName(total)


def hierarchy_rollup(df: DataFrame, levels: list[str], sums: dict[str, str] | None = None,
                     distinct_counts: dict[str, str] | None = None, counts: dict[str, str] | None = None,
                     sum_type: str = "decimal(28,2)") -> DataFrame:
    """Subtotals along a drill path: one row per prefix of ``levels`` plus a grand total.

    Output: the level columns (NULL below the row's depth), ``depth`` (the
    number of levels set, 0 for the grand total) and the measures.

    The fact is first aggregated to the finest grain (with the distinct-count
    columns added to that grain), which removes most rows before the
    ``ROLLUP`` expansion; sums of sums and counts of distinct finest-grain
    values are exact, so no measure is ever summed across a distinct count.
    """
    sums = sums or {}
    distinct_counts = distinct_counts or {}
    counts = counts or {}
    dkeys = list(dict.fromkeys(distinct_counts.values()))
    grain = levels + dkeys
    pre = df.groupBy(*grain).agg(
        *[F.sum(src).alias(f"__s_{out}") for out, src in sums.items()],
        *[F.count(F.lit(1) if src == "*" else F.col(src)).alias(f"__c_{out}") for out, src in counts.items()],
    )
    n = len(levels)
    aggs = [F.sum(f"__s_{out}").cast(sum_type).alias(out) for out in sums]
    aggs += [F.sum(f"__c_{out}").cast("bigint").alias(out) for out in counts]
    aggs += [F.count_distinct(src).alias(out) for out, src in distinct_counts.items()]
    rolled = pre.rollup(*levels).agg(F.grouping_id().alias("__gid"), *aggs)
    depth = F.lit(n) - F.bit_count(F.col("__gid"))
    return rolled.select(*levels, depth.cast("int").alias("depth"), *[c for c in list(sums) + list(counts) + list(distinct_counts)])


def null_as_value_count_distinct(c) -> Column:
    """Distinct count that counts NULL as one value (the reporting model's rule)."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))).cast("bigint")
