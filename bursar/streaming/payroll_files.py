"""Merge each monthly payroll file into the payroll table as it arrives.

Files arrive whole, one or more per micro-batch. Every micro-batch:

1. lands the rows of files not landed before (a file replayed after a restart
   is recognised by its name and skipped), appending them to the landed
   payroll rows;
2. rebuilds the payroll table and its quarantine from all landed rows with
   the same plan as the batch load (``plans.payroll``): files in period
   order, a period matching two files loads nothing, keys repeated inside
   one file are quarantined, the latest file's values win.

Rebuilding from the landed rows keeps the table exactly equal to a batch
load of the same files, including a period that later turns out to have two
files; the payroll table grows with staff and months, not with the billing
data, so a rebuild per monthly file is cheap. The file source's checkpoint
records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.facts import payroll_incoming
from ..operators.loads import pay_id
from ..plans.payroll import PAYROLL_COLUMNS, latest_per_key, loadable_rows, split_repeated_keys
from ..sources.sinks import append_table, overwrite_table, read_table, table_exists
from ..sources.tables import EXPORT_COLUMNS

PAYROLL_FILE_COLUMNS = [c for c in EXPORT_COLUMNS["payroll_drop"] if c != "file_name"]


def payroll_file_schema() -> str:
    ints = {"profession_type_id", "establishment_id", "class_id", "level_id"}
    return ", ".join(f"{c} {'bigint' if c in ints else 'string'}" for c in PAYROLL_FILE_COLUMNS)


def file_name_of_path(path_col) -> F.Column:
    """Name of the payroll file a row came from (the ``<name>.csv`` folder of a part file, or the file itself)."""
    parts = F.split(path_col, "/")
    parent = F.element_at(parts, -2)
    return F.when(F.lower(parent).endswith(".csv"), parent).otherwise(F.element_at(parts, -1))


class PayrollTables:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.landed = f"{root}/bronze/payroll_rows"
        self.payroll = f"{root}/gold/payroll"
        self.quarantine = f"{root}/gold/payroll_quarantine"


def rebuild_payroll(spark: SparkSession, tables: PayrollTables) -> None:
    """Recompute the payroll table and quarantine from every landed file row."""
    incoming = payroll_incoming(read_table(spark, tables.landed))
    good, bad = split_repeated_keys(loadable_rows(incoming))
    final = latest_per_key(good).withColumn("pay_id", pay_id()).select(*PAYROLL_COLUMNS)
    overwrite_table(final, tables.payroll)
    overwrite_table(bad, tables.quarantine)


def merge_batch(spark: SparkSession, batch: DataFrame, tables: PayrollTables) -> None:
    """Land the batch's files not landed yet, then rebuild the payroll table."""
    rows = batch.select("file_name", *PAYROLL_FILE_COLUMNS)
    if table_exists(spark, tables.landed):
        landed_names = read_table(spark, tables.landed).select("file_name").distinct()
        rows = rows.join(landed_names, "file_name", "left_anti")
    append_table(rows, tables.landed)
    rebuild_payroll(spark, tables)


def start_payroll_file_stream(spark: SparkSession, source_dir: str, root: str, checkpoint_path: str,
                              files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over payroll CSV files dropped into ``source_dir`` (oldest first)."""
    tables = PayrollTables(root)
    files = (spark.readStream.schema(payroll_file_schema()).option("header", "true")
             .option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true")
             .csv(source_dir)
             .select(file_name_of_path(F.col("_metadata.file_path")).alias("file_name"), *PAYROLL_FILE_COLUMNS))

    def write(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, batch, tables)

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
