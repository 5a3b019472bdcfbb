"""Projection and filter operators."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import recode_values


def conform(df: DataFrame, spec: list[tuple[str, object, str | None]]) -> DataFrame:
    """Rename, cast and select to a target schema in one projection.

    ``spec`` is a list of ``(target_name, source, type)``: ``source`` is a
    column name or Column, ``type`` a Spark SQL type (``None`` keeps the
    type). Casts use ``try_cast`` so malformed text becomes NULL.
    """
    cols = []
    for name, source, dtype in spec:
        c = F.col(source) if isinstance(source, str) else source
        cols.append((c.try_cast(dtype) if dtype else c).alias(name))
    return df.select(*cols)


def keep_values(df: DataFrame, column: str, values) -> DataFrame:
    """Equality or IN filter."""
    values = list(values) if isinstance(values, (list, tuple, set, frozenset)) else [values]
    return df.filter(F.col(column).isin(values))


def exclude_values(df: DataFrame, column: str, values) -> DataFrame:
    """``!=`` or ``NOT IN`` filter; rows where the column is NULL are dropped too."""
    values = list(values) if isinstance(values, (list, tuple, set, frozenset)) else [values]
    return df.filter(~F.col(column).isin(values))


def require_present(df: DataFrame, columns, non_blank: bool = False) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL and, optionally, blank."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if non_blank:
            cond = cond & (F.trim(F.col(c).cast("string")) != "")
        conds.append(cond)
    return df.filter(reduce(lambda a, b: a & b, conds))


def recode(df: DataFrame, column: str, groups, default=None, keep_other: bool = False, output: str | None = None) -> DataFrame:
    """First matching value list wins; others keep their value, take ``default`` or become NULL."""
    return df.withColumn(output or column, recode_values(column, groups, default=default, keep_other=keep_other))


def apply_overrides(df: DataFrame, key: str, patches: dict, column: str) -> DataFrame:
    """Replace ``column`` for specific rows chosen by ``key``.

    ``patches`` maps key values to the new value. The patch list is a handful
    of literals, so it becomes one CASE expression rather than a join.
    """
    if not patches:
        return df
    expr = None
    for k, v in patches.items():
        cond = F.col(key) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return df.withColumn(column, expr.otherwise(F.col(column)))


def remap_ids(df: DataFrame, column: str, mapping: dict, scope: Column | None = None) -> DataFrame:
    """One-step id substitution, optionally only where ``scope`` holds.

    The mapping is a few literal pairs, so it is a CASE expression evaluated
    in place (no shuffle, no broadcast).
    """
    if not mapping:
        return df
    expr = None
    for old, new in mapping.items():
        cond = F.col(column) == F.lit(old)
        if scope is not None:
            cond = cond & scope
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return df.withColumn(column, expr.otherwise(F.col(column)).cast(df.schema[column].dataType))


def fill_defaults(df: DataFrame, rules: dict[str, list]) -> DataFrame:
    """Fallback chains: ``{target: [col_or_literal, ...]}`` becomes ``coalesce`` in order."""
    out = df
    for target, chain in rules.items():
        parts = [F.col(x) if isinstance(x, str) and x in df.columns else (x if isinstance(x, Column) else F.lit(x)) for x in chain]
        out = out.withColumn(target, F.coalesce(*parts))
    return out


def bucket_unknown(df: DataFrame, column: str, allowed, other: str) -> DataFrame:
    """Values outside ``allowed`` take ``other``; NULL stays NULL."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isNull(), c).when(~c.isin(list(allowed)), F.lit(other)).otherwise(c))


MONTH_PARTITION = "invoice_month"


def period_filter(df: DataFrame, date_col: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Keep rows whose date falls in ``year`` and ``month``; ``None`` means all.

    With a year the predicate is a date range on the column itself, which
    Parquet statistics and partition pruning can use; with only a month it is
    ``month(d) = m``.
    """
    d = F.col(date_col)
    if year is not None:
        start = dt.date(year, month or 1, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1) if month is not None else dt.date(year + 1, 1, 1)
        cond = (d >= F.lit(start)) & (d < F.lit(end))
        if MONTH_PARTITION in df.columns:
            # The same range on the month partition column of written facts prunes whole partitions.
            cond = cond & (F.col(MONTH_PARTITION) >= F.lit(start)) & (F.col(MONTH_PARTITION) < F.lit(end))
        return df.filter(cond)
    if month is not None:
        return df.filter(F.month(d) == F.lit(month))
    return df
