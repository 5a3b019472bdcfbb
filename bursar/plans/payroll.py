"""Monthly payroll: period selection, file checks, parsing, quarantine, merge and archiving.

Each monthly file ``Payroll_<yyyy-MM>.csv`` holds the rows paid for that
month plus a few corrections of the previous month. Files are loaded in
period order into one payroll table keyed by the payroll match key; a later
file's amount, currency and level replace an earlier one's.

Two entry points share the same building blocks:

- ``payroll_table(incoming)``: the table that loading every file in period
  order produces, computed in one pass (for each match key the row of the
  latest file wins), used by the reports;
- ``load_payroll(...)``: the operational job that stages, quarantines, merges,
  archives and logs the pending periods, and resumes after a stop.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.loads import (PAYROLL_FILES, PAYROLL_MATCH_KEY, PAYROLL_VALUES, append_run_log, merge_payroll, pay_id, read_run_log,
                               run_record)
from ..sources.sinks import append_table, empty_table, overwrite_table, path_exists, read_table, truncate_table
from ..settings import checkpointed

# Column order of the payroll table.
PAYROLL_COLUMNS = ["pay_id", "personnel_id", "personnel_key", "last_name", "first_name", "period", "pay_date", "amount",
                   "currency", "profession_type_id", "establishment_id", "class_id", "level_id"]
STAGING_COLUMNS = ["file_name", *PAYROLL_MATCH_KEY, *PAYROLL_VALUES]


def expected_file_name(period) -> F.Column:
    """Lower-cased name of a period's file."""
    return F.lower(F.concat(F.lit("payroll_"), period, F.lit(".csv")))


def period_files(incoming: DataFrame) -> DataFrame:
    """Per period value: how many distinct files match its name (ignoring case) and which.

    Columns: period, file_count, file_name (the single matching name, else
    NULL), status (``ready``, ``failed`` for two or more files, ``missing``).
    Both sides are one row per period or per file name, so the join is tiny.
    """
    periods = incoming.select("period").filter(F.col("period").isNotNull()).distinct()
    names = incoming.select("file_name").distinct().select("file_name", F.lower("file_name").alias("__lname"))
    matched = periods.join(names, expected_file_name(periods["period"]) == names["__lname"], "left")
    per = matched.groupBy("period").agg(
        F.count_distinct("file_name").alias("file_count"), F.min("file_name").alias("__any")
    )
    return per.select(
        "period",
        F.col("file_count").cast("bigint").alias("file_count"),
        F.when(F.col("file_count") == 1, F.col("__any")).alias("file_name"),
        F.when(F.col("file_count") == 1, "ready").when(F.col("file_count") > 1, "failed").otherwise("missing").alias("status"),
    )


def loadable_rows(incoming: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Parsed rows of files that load, tagged with the period of their file (``load_period``).

    Exact repeats inside one file count once. The file list is one row per
    monthly file, bounded by the number of months, so it is broadcast.
    """
    files = period_files(incoming) if files is None else files
    ready = files.filter(F.col("status") == "ready").select(F.col("period").alias("load_period"), "file_name")
    return incoming.join(F.broadcast(ready), "file_name", "inner").select("load_period", *STAGING_COLUMNS).distinct()


def split_repeated_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split file rows into those whose match key is unique in their file and the quarantined rest.

    A key repeated inside one file with other values cannot be merged
    without picking a row arbitrarily, so every row of such a key is set
    aside. The count per key is an aggregate (combined map-side), joined
    back on the key.
    """
    key = ["load_period", *[c if c != "class_id" else "__class" for c in PAYROLL_MATCH_KEY]]
    keyed = rows.withColumn("__class", F.coalesce(F.col("class_id"), F.lit(0)))
    counts = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).select(
        *[F.col(c).alias(f"__k_{c}") for c in key], "__n")
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in key])
    tagged = keyed.join(counts, cond, "inner").drop(*[f"__k_{c}" for c in key])
    good = tagged.filter(F.col("__n") == 1).drop("__n", "__class")
    bad = tagged.filter(F.col("__n") > 1).drop("__n", "__class").withColumn("reason", F.lit("repeated match key"))
    return good, bad


def latest_per_key(good: DataFrame) -> DataFrame:
    """One row per match key: the first file's key columns and the latest file's values.

    Equivalent to merging the files one by one in period order: the row is
    inserted by the first file that carries the key and its amount, currency
    and level are replaced by every later one.
    """
    keyed = good.withColumn("__class", F.coalesce(F.col("class_id"), F.lit(0)))
    group = [c if c != "class_id" else "__class" for c in PAYROLL_MATCH_KEY]
    agg = keyed.groupBy(*group).agg(
        F.min_by("class_id", "load_period").alias("class_id"),
        F.max_by(F.struct(*PAYROLL_VALUES), "load_period").alias("__v"),
        F.min("load_period").alias("first_period"),
        F.max("load_period").alias("load_period"),
    )
    return agg.select(*PAYROLL_MATCH_KEY, *[F.col(f"__v.{c}").alias(c) for c in PAYROLL_VALUES], *PAYROLL_FILES)


def payroll_table(incoming: DataFrame) -> DataFrame:
    """The payroll table after loading every file in period order (see module docstring)."""
    good, _ = split_repeated_keys(loadable_rows(incoming))
    final = latest_per_key(good)
    return final.withColumn("pay_id", pay_id()).select(*PAYROLL_COLUMNS)


def ready_period(incoming: DataFrame, as_of: dt.datetime, mode: str, override: str | None = None) -> DataFrame:
    """Period to load for a run and whether its file is ready.

    The period is ``override`` when given, else the UTC month of ``as_of``
    for mode ``current`` (any case), else the month before. Ready when the
    period has 7 characters and at least one file with rows matches it.
    """
    spark = incoming.sparkSession
    if override is not None:
        period = F.lit(override)
    elif mode is not None and mode.lower() == "current":
        period = F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM")
    else:
        period = F.date_format(F.add_months(F.lit(as_of).cast("timestamp").cast("date"), -1), "yyyy-MM")
    chosen = spark.range(1).select(period.alias("period"))
    names = incoming.select("file_name").distinct()
    counted = chosen.join(names, expected_file_name(chosen["period"]) == F.lower(names["file_name"]), "left").groupBy(
        "period").agg(F.count_distinct("file_name").cast("bigint").alias("file_count"))
    return counted.select(
        "period", "file_count", ((F.length("period") == 7) & (F.col("file_count") >= 1)).alias("ready")
    )


def closed_periods(incoming: DataFrame, as_of) -> DataFrame:
    """Loaded periods closed at ``as_of``, with the file name and its ``yyyy/MM`` archive folder.

    Closed means the text of ``as_of`` (``yyyy-MM-dd``) is at least
    ``<period>-30`` as strings, so February closes on 1 March.
    """
    as_text = F.date_format(F.lit(as_of).cast("date"), "yyyy-MM-dd")
    files = period_files(incoming).filter(F.col("status") == "ready")
    return files.filter(as_text >= F.concat(F.col("period"), F.lit("-30"))).select(
        "period", "file_name", F.concat(F.substring("period", 1, 4), F.lit("/"), F.substring("period", 6, 2)).alias("archive_folder")
    )


class PayrollPaths:
    """Locations of the payroll tables under a warehouse root."""

    def __init__(self, root: str, archive_root: str | None = None):
        root = root.rstrip("/")
        self.payroll = f"{root}/gold/payroll"
        self.staging = f"{root}/gold/payroll_incoming"
        self.quarantine = f"{root}/gold/payroll_quarantine"
        self.run_log = f"{root}/gold/ingestion_logs"
        self.archive = (archive_root or f"{root}/archive/payroll").rstrip("/")


def load_payroll(spark: SparkSession, drop: DataFrame, paths: PayrollPaths, as_of, pipeline: str = "payroll") -> DataFrame:
    """Load every pending payroll period: stage, quarantine, merge, log, archive; returns the payroll table.

    Pending periods are the periods with a file that the run log does not
    yet record as loaded, so a rerun after a stop skips what was committed
    and a rerun after success changes nothing. The merge of several pending
    periods is one pass in period order (``latest_per_key``) followed by one
    merge into the table; a period whose name matches two files is logged
    ``Failed`` and loads nothing. Once its files are in order it is loaded
    late, and changes no value that a later period's file has set.
    """
    from .facts import payroll_incoming

    incoming = payroll_incoming(drop)
    files = checkpointed(period_files(incoming).filter(F.col("status") != "missing"))
    log = read_run_log(spark, paths.run_log)
    done = log.filter((F.col("layer") == "gold") & (F.col("target_object") == "payroll")).select(
        F.col("batch_id").alias("period"), "status")
    loaded = done.filter(F.col("status") == "Succeeded").select("period").distinct()
    # A failed period is tried again once its files are in order, and not logged again before.
    failed = done.filter(F.col("status") == "Failed").select("period").distinct()
    fresh = files.join(loaded, "period", "left_anti").join(failed.withColumn("__failed", F.lit(True)), "period", "left")
    pending = checkpointed(fresh.filter((F.col("status") == "ready") | F.col("__failed").isNull()).drop("__failed"))
    pending_rows = [tuple(r) for r in pending.select("period", "status", "file_count").orderBy("period").collect()]
    if not pending_rows:
        archive_closed(drop, paths, as_of, loaded)
        return read_table(spark, paths.payroll, payroll_schema(incoming))

    ready = pending.filter(F.col("status") == "ready")
    rows = loadable_rows(incoming, ready)
    good, bad = split_repeated_keys(rows)
    staging_schema = good.select("load_period", *STAGING_COLUMNS).schema
    overwrite_table(good.select("load_period", *STAGING_COLUMNS), paths.staging)
    append_table(bad.select("load_period", *STAGING_COLUMNS, "reason"), paths.quarantine)

    staged = read_table(spark, paths.staging)
    counts = {r["load_period"]: r["count"] for r in staged.groupBy("load_period").count().collect()}
    batch = latest_per_key(staged)
    merged = merge_payroll(read_table(spark, paths.payroll, batch.withColumn("pay_id", pay_id()).schema), batch)
    written = overwrite_table(merged.drop("__action"), paths.payroll)
    truncate_table(spark, paths.staging, staging_schema)

    records = []
    for period, status, file_count in pending_rows:
        if status == "ready":
            records.append(run_record(pipeline, "gold", "payroll", "Succeeded", written._replace(rows=counts.get(period, 0)), batch_id=period))
        else:
            records.append(run_record(pipeline, "gold", "payroll", "Failed", batch_id=period,
                                      error=f"{file_count} files match period {period}"))
    append_run_log(spark, paths.run_log, records)
    archive_closed(drop, paths, as_of, loaded.union(ready.select("period")))
    return read_table(spark, paths.payroll)


def archive_closed(drop: DataFrame, paths: PayrollPaths, as_of, periods: DataFrame | None = None) -> list[tuple]:
    """File the raw rows of each closed, loaded period under ``<archive>/<yyyy>/<MM>/<file name>``.

    One distributed write per closed month (the loop runs over file names,
    never over data rows); months already archived are skipped.
    """
    spark = drop.sparkSession
    closed = closed_periods(drop, as_of)
    if periods is not None:
        closed = closed.join(periods.select("period"), "period", "left_semi")
    listing = [tuple(r) for r in closed.orderBy("period").collect()]

    def archive(item: tuple) -> None:
        _, file_name, folder = item
        target = f"{paths.archive}/{folder}/{file_name}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            drop.filter(F.col("file_name") == file_name).write.mode("overwrite").option("header", True).csv(target)

    # Each month is a small independent write; submitting them from a few
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(archive, listing))
    return listing


def payroll_schema(incoming: DataFrame) -> StructType:
    return payroll_table(incoming).schema
