"""Warehouse loads: insert-only merges, type-1 upserts, fact appends, the payroll merge and the run log.

An upsert is a join that returns the whole new table, which then takes the
place of the old one (see ``sources.sinks``). Inserts that never touch existing
rows are plain appends, and compare only the partitions that they fall into.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..sources.sinks import Written, append_table, overwrite_table, partitions_of, read_table, table_exists
from .joins import new_rows
from .sets import literal_table
from ..settings import checkpointed


def insert_only_merge(spark: SparkSession, target_path: str, source: DataFrame, keys, partition_by=None, key_partitions=()) -> Written:
    """Insert source rows whose key (compared null-safely) is not yet in the target; never update.

    The first load creates the table. Several source rows sharing a new key
    are all inserted. ``key_partitions`` names the partition columns whose
    value follows from the key, such as its school year: then the batch is
    compared with the folders of its own values only, however long the
    history is. Returns what was inserted.
    """
    if not table_exists(spark, target_path):
        return overwrite_table(source, target_path, partition_by=partition_by)
    partitions = None
    if key_partitions:
        source = checkpointed(source)
        partitions = partitions_of(source, list(key_partitions))
    target = read_table(spark, target_path, partitions=partitions)
    return append_table(new_rows(source, target, keys, null_safe=True), target_path, partition_by=partition_by)


def upsert_dimension(source: DataFrame, target: DataFrame | None, keys, tracked=None, insert_only=()) -> DataFrame:
    """Type-1 upsert as one full outer join; returns the new table with an ``__action`` column.

    ``__action`` is ``insert`` for new keys, ``update`` where any tracked
    column differs (NULL-aware), ``keep`` otherwise. Updated rows take the
    source values except for ``insert_only`` columns; target rows absent
    from the source are kept (nothing is deleted).
    """
    keys = list(keys)
    cols = source.columns
    tracked = [c for c in cols if c not in keys] if tracked is None else list(tracked)
    if target is None:
        return source.withColumn("__action", F.lit("insert"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s__present"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("t__present"))
    on = reduce(lambda a, b: a & b, [F.col(f"s_{k}").eqNullSafe(F.col(f"t_{k}")) for k in keys])
    j = s.join(t, on, "full")
    in_s, in_t = F.col("s__present").isNotNull(), F.col("t__present").isNotNull()
    differs = reduce(lambda a, b: a | b, [~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")) for c in tracked]) if tracked else F.lit(False)
    action = F.when(in_s & ~in_t, "insert").when(in_s & in_t & differs, "update").otherwise("keep")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        elif c in insert_only:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        else:
            out.append(F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    return j.select(*out, action.alias("__action"))


def upsert_table(spark: SparkSession, target_path: str, source: DataFrame, keys, tracked=None, insert_only=()) -> dict:
    """Upsert ``source`` into the table at ``target_path``; returns rows updated, inserted and the table size.

    A load without changes writes nothing.
    """
    target = read_table(spark, target_path) if table_exists(spark, target_path) else None
    merged = checkpointed(upsert_dimension(source, target, keys, tracked, insert_only))
    counts = merged.groupBy().agg(
        F.count_if(F.col("__action") == "update").alias("rows_updated"),
        F.count_if(F.col("__action") == "insert").alias("rows_inserted"),
        F.count(F.lit(1)).alias("target_rows"),
    ).first()
    changed = target is None or counts["rows_updated"] or counts["rows_inserted"]
    written = overwrite_table(merged.drop("__action"), target_path) if changed else Written()
    return {**counts.asDict(), "written": written}


def append_new_facts(spark: SparkSession, target_path: str, source: DataFrame, keys, date_col: str, partition_by=None, repeats: bool = True,
                     derived: dict[str, Column] | None = None) -> Written:
    """Append distinct, dated source rows whose key is not yet in the target; never overwrite.

    Columns outside ``keys`` (amounts) do not take part in the match, so a
    later row with a corrected amount is not loaded. The values of
    ``partition_by`` must follow from the key. Rows are made distinct last,
    when few may be left; a source known to be without ``repeats`` need not be
    shuffled for it. Columns ``derived`` from others are left out of the
    comparison's shuffle (see ``new_rows``), so they should not be among ``keys``.
    The source is read twice, so it should be a written table.
    """
    batch = source.filter(F.col(date_col).isNotNull())
    if table_exists(spark, target_path):
        partitions = partitions_of(batch, list(partition_by)) if partition_by else None
        batch = new_rows(batch, read_table(spark, target_path, partitions=partitions), keys, null_safe=True, derived=derived)
    return append_table(batch.distinct() if repeats else batch, target_path, partition_by=partition_by)


PAYROLL_MATCH_KEY = ["personnel_id", "personnel_key", "last_name", "first_name", "period", "pay_date",
                     "profession_type_id", "establishment_id", "class_id"]
PAYROLL_VALUES = ["amount", "currency", "level_id"]
PAYROLL_FILES = ["first_period", "load_period"]


def payroll_key_columns() -> list:
    """Match key expressions: every key column as is, except class_id where NULL equals 0."""
    return [F.coalesce(F.col("class_id"), F.lit(0)).alias("class_id") if c == "class_id" else F.col(c) for c in PAYROLL_MATCH_KEY]


def pay_id() -> F.Column:
    """Deterministic payroll row id from the match key, so a retried load assigns the same ids."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("∅")) for c in PAYROLL_MATCH_KEY[:-1]]
    parts.append(F.coalesce(F.col("class_id"), F.lit(0)).cast("string"))
    return F.sha2(F.concat_ws("|", *parts), 256)


def merge_payroll(target: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming payroll rows (one per match key) into the payroll table.

    Matching is null-safe on the match key with a NULL class equal to 0. A
    matched row takes the incoming amount, currency and level; other rows
    are inserted with an id derived from the key. Returns the new table with
    an ``__action`` column (``update``, ``insert`` or ``keep``).

    ``first_period`` and ``load_period`` tell which files a row comes from:
    the first one with its key and the one that its values are from. Files may
    so be merged in any order with the result of merging them by period. Rows
    without periods count as newer than all others.
    """
    cols = ["pay_id", *PAYROLL_MATCH_KEY, *PAYROLL_VALUES, *PAYROLL_FILES]
    known = [F.col(c) if c in incoming.columns else F.lit(None).cast("string").alias(c) for c in PAYROLL_FILES]
    inc = incoming.select(*PAYROLL_MATCH_KEY, *PAYROLL_VALUES, *known).withColumn("pay_id", pay_id()).select(*cols)
    if target is None:
        return inc.withColumn("__action", F.lit("insert"))
    s = inc.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s__p"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("t__p"))
    # pay_id is a function of the normalised match key, so equal ids are equal keys.
    j = s.join(t, F.col("s_pay_id") == F.col("t_pay_id"), "full")
    in_s, in_t = F.col("s__p").isNotNull(), F.col("t__p").isNotNull()
    earlier = in_s & (~in_t | F.coalesce(F.col("s_first_period") < F.col("t_first_period"), F.lit(False)))
    later = in_s & (~in_t | F.coalesce(F.col("s_load_period") >= F.col("t_load_period"), F.lit(True)))
    out = [F.when(earlier, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in ["pay_id", *PAYROLL_MATCH_KEY]]
    out += [F.when(later, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in PAYROLL_VALUES]
    out += [F.when(earlier, F.col("s_first_period")).otherwise(F.col("t_first_period")).alias("first_period"),
            F.when(later, F.col("s_load_period")).otherwise(F.col("t_load_period")).alias("load_period")]
    action = F.when(in_s & ~in_t, "insert").when(in_t & later, "update").otherwise("keep")
    return j.select(*out, action.alias("__action"))


RUN_LOG_SCHEMA = StructType([
    StructField("ingestion_id", StringType(), False),
    StructField("pipeline_name", StringType(), False),
    StructField("layer", StringType(), False),
    StructField("target_object", StringType(), True),
    StructField("status", StringType(), False),
    StructField("finished_at_utc", TimestampType(), False),
    StructField("watermark_before", StringType(), True),
    StructField("watermark_after", StringType(), True),
    StructField("rows_written", LongType(), True),
    StructField("error_message", StringType(), True),
    StructField("run_id", StringType(), True),
    StructField("batch_id", StringType(), True),
    StructField("trigger_type", StringType(), True),
    StructField("bytes_written", LongType(), True),
    StructField("files_written", IntegerType(), True),
    StructField("duration_sec", IntegerType(), True),
    StructField("throughput_mbps", DecimalType(18, 2), True),
])

RUN_STATUSES = ("Succeeded", "NoChange", "Failed")


def run_record(pipeline: str, layer: str, target: str | None, status: str, written: Written | None = None,
               watermark_before: str | None = None, watermark_after: str | None = None, error: str | None = None,
               run_id: str | None = None, batch_id: str | None = None, trigger: str = "Manual",
               finished_at: dt.datetime | None = None) -> tuple:
    """One run log record as a tuple in ``RUN_LOG_SCHEMA`` order, with the figures of what was ``written``."""
    if status not in RUN_STATUSES:
        raise ValueError(f"status must be one of {RUN_STATUSES}")
    figures = [None] * 5
    if written is not None:
        speed = Decimal(written.bytes / max(written.seconds, 0.001) / 1e6).quantize(Decimal("0.01"))
        figures = [written.rows, written.bytes, written.files, round(written.seconds), speed]
    return (
        str(uuid.uuid4()), pipeline, layer, target, status,
        finished_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        watermark_before, watermark_after, figures[0], error or None, run_id or str(uuid.uuid4()), batch_id, trigger, *figures[1:],
    )


def append_run_log(spark: SparkSession, log_path: str, entries) -> DataFrame:
    """Append run records (tuples from ``run_record`` or a DataFrame) to the run log; returns the whole log."""
    df = entries if isinstance(entries, DataFrame) else literal_table(spark, list(entries), RUN_LOG_SCHEMA)
    append_table(df.to(RUN_LOG_SCHEMA), log_path)
    return read_table(spark, log_path)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_table(spark, log_path, RUN_LOG_SCHEMA)
