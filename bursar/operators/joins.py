"""Join operators.

Broadcast hints are given only for dimensions whose size is bounded by
construction (code tables and literal lists); every other join is left to the
planner, which with adaptive execution switches to a broadcast at run time
when the measured side is small enough and splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .aggregates import dedupe_by_key


def _on(left: DataFrame, right: DataFrame, left_keys, right_keys, null_safe: bool = False) -> Column:
    conds = []
    for lk, rk in zip(left_keys, right_keys):
        lc, rc = left[lk], right[rk]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, conds)


def lookup(df: DataFrame, dim: DataFrame, on, unknown=None, value_cols=None, bounded: bool = False) -> DataFrame:
    """Left lookup into a small dimension; a miss stays NULL or takes ``unknown``.

    ``bounded`` asserts the dimension has a size fixed by construction, which
    is what allows the broadcast hint.
    """
    on = [on] if isinstance(on, str) else list(on)
    value_cols = [c for c in dim.columns if c not in on] if value_cols is None else list(value_cols)
    right = dim.select(*on, *value_cols)
    out = df.join(F.broadcast(right) if bounded else right, on, "left")
    if unknown is not None:
        unknowns = unknown if isinstance(unknown, dict) else {value_cols[0]: unknown}
        for c, v in unknowns.items():
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def enrich(df: DataFrame, dim: DataFrame, left_key: str, right_key: str, cols, cast: str | None = None) -> DataFrame:
    """Single-key left join where the key differs in name or type on each side.

    The dimension key is cast to ``cast`` (or to the left key's type) so the
    comparison is typed, and the dimension is de-duplicated on its key first so
    the join can never multiply fact rows.
    """
    ltype = cast or df.schema[left_key].dataType.simpleString()
    right = dim.select(F.col(right_key).try_cast(ltype).alias("__k"), *cols)
    right = dedupe_by_key(right, ["__k"])
    return df.join(right, df[left_key] == right["__k"], "left").drop("__k")


def inherit_from_header(lines: DataFrame, headers: DataFrame, keys, cols) -> DataFrame:
    """Composite-key left join that copies header attributes onto lines.

    Header rows are reduced to distinct ``keys + cols`` first (one row per
    distinct header value), so a line gains one row per distinct value and
    repeated header rows never multiply it. Lines with a NULL key part cannot
    match and keep NULL attributes.
    """
    keys, cols = list(keys), list(cols)
    right = headers.select(*keys, *cols).distinct()
    return lines.join(right, keys, "left")


def class_hierarchy(classes: DataFrame, levels: DataFrame, establishments: DataFrame) -> DataFrame:
    """Flatten classes, levels and establishments; classes without both parents are dropped.

    Uses the class's own establishment. Both parents are code tables, so
    they are broadcast.
    """
    lv = levels.select("level_id", "level")
    es = establishments.select("establishment_id", "establishment")
    return (
        classes.select("class_id", "class", "class_label", "level_id", "establishment_id")
        .join(F.broadcast(lv), "level_id", "inner")
        .join(F.broadcast(es), "establishment_id", "inner")
        .select("class_id", "class", "class_label", "level_id", "level", "establishment_id", "establishment")
    )


def new_rows(source: DataFrame, target: DataFrame, keys, null_safe: bool = True, derived: dict[str, Column] | None = None) -> DataFrame:
    """Source rows whose key is absent from the target (``NOT EXISTS``) as a left anti join.

    ``derived`` gives the source columns that follow from its other columns.
    They are not shuffled, but worked out again for the rows that are new.
    """
    keys = list(keys)
    tgt = target.select(*keys)
    if derived:
        return new_rows(source.drop(*derived), tgt, keys, null_safe).withColumns(derived).select(*source.columns)
    return source.join(tgt, _on(source, tgt, keys, keys, null_safe), "left_anti")


def changed_rows(source: DataFrame, target: DataFrame, keys, tracked) -> DataFrame:
    """Source rows whose key exists in the target with any tracked column different (NULL-aware)."""
    keys, tracked = list(keys), list(tracked)
    tgt = target.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in tracked])
    differs = reduce(lambda a, b: a | b, [~source[c].eqNullSafe(tgt[f"__t_{c}"]) for c in tracked])
    return source.join(tgt, _on(source, tgt, keys, keys, True) & differs, "left_semi")


def slice_fact(fact: DataFrame, path: list[tuple[DataFrame, str, str]], predicate: Column) -> DataFrame:
    """Restrict a fact by a predicate on a dimension reached through many-to-one hops.

    ``path`` lists ``(dimension, fact_side_key, dimension_key)`` from the fact
    outward; the predicate applies to the last dimension. The restriction is
    carried back as ``left_semi`` joins, so the fact never gains columns or rows.
    """
    last_dim, _, last_key = path[-1]
    allowed = last_dim.filter(predicate).select(last_key)
    for i in range(len(path) - 2, -1, -1):
        dim, _, key = path[i]
        _, link, next_key = path[i + 1]
        allowed = dim.join(allowed.select(F.col(next_key).alias(link)), link, "left_semi").select(key)
    _, fact_key, first_key = path[0]
    keys = allowed.select(F.col(first_key).alias(fact_key)).distinct()
    return fact.join(keys, fact_key, "left_semi")


def drill_across(aggregates: list[DataFrame], by) -> DataFrame:
    """Line up measures aggregated separately on shared grouping columns without fan-out.

    Each input must already be aggregated to one row per ``by`` value; they
    are combined with null-safe full outer joins, so a NULL group on one side
    meets the NULL group of the other.
    """
    by = list(by)
    out = aggregates[0]
    for other in aggregates[1:]:
        renamed = other.select(*[F.col(c).alias(f"__r_{c}") for c in by], *[c for c in other.columns if c not in by])
        cond = reduce(lambda a, b: a & b, [out[c].eqNullSafe(renamed[f"__r_{c}"]) for c in by])
        joined = out.join(renamed, cond, "full")
        out = joined.select(
            *[F.coalesce(F.col(c), F.col(f"__r_{c}")).alias(c) for c in by],
            *[c for c in joined.columns if c not in by and not c.startswith("__r_")],
        )
    return out
