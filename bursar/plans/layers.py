"""The three refresh jobs of the warehouse: bronze landing, silver rebuild and gold load.

Layers are coupled only through watermarks and the run log:

- bronze lands export files modified after its watermark and moves the mark
  to the latest modification time it processed;
- silver runs when the bronze mark is later than its own, rebuilds every
  dimension (overwrite) and merges the facts insert-only, reports row counts
  and moves its mark to the bronze mark it consumed;
- gold runs when silver has a version that it has not loaded: each gold record
  names the silver run that it read. It upserts the dimensions, appends new
  dated facts and logs load metrics.

Every job logs one run record (``Succeeded``, ``NoChange`` or ``Failed``) and
a failure is logged before it is raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import table_row_counts
from ..operators.loads import (append_new_facts, append_run_log, insert_only_merge, read_run_log, run_record,
                               upsert_table)
from ..operators.sets import literal_table
from ..sources import files as FS
from ..sources.sinks import Written, overwrite_table, read_table, table_exists
from ..sources.tables import Exports
from .silver import SilverModel
from ..settings import checkpointed


class LakePaths:
    """Folders of one warehouse: landed exports, silver and gold tables, watermarks and the run log."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.root = root
        self.bronze = f"{root}/bronze"
        self.silver = f"{root}/silver"
        self.gold = f"{root}/gold"
        self.watermarks = f"{root}/control/watermarks"
        self.run_log = f"{root}/gold/ingestion_logs"
        self.processed = f"{root}/control/processed_files"

    def silver_table(self, name: str) -> str:
        return f"{self.silver}/{name}"

    def gold_table(self, name: str) -> str:
        return f"{self.gold}/{name}"


# Partition columns of the silver facts: the school year that their keys start with, which a merge
# needs, and the first day of the invoice month, by which reports read dated facts.
YEAR_PARTITION = "key_year"
MONTH_PARTITION = "invoice_month"

# Silver facts merged insert-only, with their silver key.
SILVER_FACT_KEYS = {
    "fact_family_invoices": ["guardian_key", "run_key"],
    "fact_student_invoices": ["pupil_key", "guardian_key", "run_key"],
    "fact_service_lines": ["pupil_key", "guardian_key", "run_key", "service_id"],
    "fact_level_ledger": ["level_id", "guardian_key", "run_key"],
    "fact_billing_runs": ["run_key"],
}

# Gold dimension keys and the columns a later load may not change.
GOLD_DIMENSIONS = {
    "dim_classes": (["class_id"], ["level_id", "establishment_id"]),
    "dim_class_targets": (["class_key"], []),
    "dim_levels": (["level_id"], ["establishment_id"]),
    "dim_establishments": (["establishment_id"], []),
    "dim_professions": (["profession_id"], []),
    "dim_countries": (["country_id"], []),
    "dim_personnel": (["staff_id"], []),
    "dim_teachers": (["teacher_id"], []),
    "dim_dates": (["date"], []),
    "dim_towns": (["town_id"], []),
    "dim_households": (["household_id"], ["town_id"]),
    "dim_services": (["service_id"], []),
    "dim_meal_plans": (["meal_plan_id"], []),
    "dim_school_years": (["school_year"], []),
    "dim_staff_years": (["staff_key"], []),
    "dim_guardian_years": (["guardian_key"], []),
    "dim_parents": (["guardian_id"], []),
    "dim_children": (["pupil_id"], []),
    "dim_enrolments": (["pupil_key"], []),
}

# Gold fact keys for the append-only load, and the date column that must be set.
GOLD_FACT_KEYS = {
    "fact_family_invoices": (["guardian_key", "run_key", "guardian_id", "run_id", "invoice_date"], "invoice_date"),
    "fact_student_invoices": (["pupil_key", "guardian_key", "run_key", "pupil_id", "guardian_id", "run_id", "class_key",
                               "class_id", "meal_plan_id", "invoice_date"], "invoice_date"),
    "fact_service_lines": (["pupil_key", "guardian_key", "run_key", "pupil_id", "guardian_id", "service_id", "invoice_date"],
                           "invoice_date"),
    "fact_level_ledger": (["level_id", "guardian_key", "run_key", "guardian_id", "run_id", "invoice_date"], "invoice_date"),
    "fact_billing_runs": (["run_key", "run_id", "run_date"], "run_date"),
}


def bronze_refresh(spark: SparkSession, source_dir: str, lake: LakePaths, current_year: str,
                   allow: list[str] | None = None) -> DataFrame:
    """Land export files changed since the bronze watermark; returns the landed files."""
    marks = FS.read_watermarks(spark, lake.watermarks)
    before = FS.layer_mark(marks, "bronze")
    inventory = FS.file_inventory(spark, source_dir, FS.YEARLY_DATASETS if allow is None else allow)
    changed = checkpointed(FS.modified_since(inventory, before))
    try:
        landed = FS.land_files(spark, changed, lake.bronze, current_year)
    except Exception as exc:
        append_run_log(spark, lake.run_log, [run_record("bronze", "bronze", "exports", "Failed", error=str(exc))])
        raise
    processed = changed.select(F.lit("bronze").alias("layer"), "modification_time")
    FS.save_watermarks(FS.advance_watermarks(marks, processed), lake.watermarks)
    status = "Succeeded" if landed else "NoChange"
    append_run_log(spark, lake.run_log, [run_record("bronze", "bronze", "exports", status, Written.total(r[3] for r in landed))])
    return literal_table(spark, [(*r[:3], r[3].rows) for r in landed], "dataset string, school_year string, path string, rows_written bigint")


def landed_exports(spark: SparkSession, lake: LakePaths, code_files: dict[str, DataFrame]) -> Exports:
    """The landed yearly exports (plus the code files) as an ``Exports`` accessor for the silver model."""
    def reader(name: str) -> DataFrame:
        return code_files[name] if name in code_files else FS.read_landed(spark, lake.bronze, name)

    return Exports(spark, lake.bronze, reader=reader)


def merge_silver_fact(spark: SparkSession, path: str, name: str, fact: DataFrame) -> Written:
    """Merge a fact's new rows into its silver table, insert only; only the school years of the rows are compared."""
    keys = SILVER_FACT_KEYS[name]
    year = F.substring(F.coalesce(*[k for k in keys if k.endswith("_key")]), 1, 9)
    parts = {YEAR_PARTITION: year}
    if "invoice_date" in fact.columns:
        parts[MONTH_PARTITION] = F.trunc("invoice_date", "month")
    return insert_only_merge(spark, path, fact.withColumns(parts), keys, list(parts), [YEAR_PARTITION])


def silver_refresh(spark: SparkSession, lake: LakePaths, code_files: dict[str, DataFrame], force: bool = False) -> DataFrame:
    """Rebuild silver from the landed exports when bronze is newer; returns the row counts of the silver tables.

    Dimensions are overwritten; facts are merged insert-only on their silver
    key. ``code_files`` holds what does not arrive as yearly exports:
    ``town_list``, ``code_lists``, ``establishment_export`` and
    ``form_teacher_export``.
    """
    marks = FS.read_watermarks(spark, lake.watermarks)
    stale = FS.stale_layers(marks, read_run_log(spark, lake.run_log)).filter(F.col("layer") == "silver").first()
    if not (force or stale["stale"]):
        append_run_log(spark, lake.run_log, [run_record("silver", "silver", "all", "NoChange", Written())])
        return silver_row_counts(spark, lake)
    model = SilverModel(spark, lake.bronze, exports=landed_exports(spark, lake, code_files), code_files=code_files)
    try:
        # Enrolments, lines and the fact's own table all need it: derived once.
        model.student_invoices_y = checkpointed(model.student_invoices_y)
        written = []
        for name, df in model.silver_tables().items():
            path = lake.silver_table(name)
            written.append(merge_silver_fact(spark, path, name, df) if name in SILVER_FACT_KEYS else overwrite_table(df, path))
    except Exception as exc:
        append_run_log(spark, lake.run_log, [run_record("silver", "silver", "all", "Failed", error=str(exc))])
        raise
    processed = marks.filter(F.col("layer") == "bronze").select(F.lit("silver").alias("layer"), F.col("last_modified").alias("modification_time"))
    FS.save_watermarks(FS.advance_watermarks(FS.read_watermarks(spark, lake.watermarks), processed), lake.watermarks)
    append_run_log(spark, lake.run_log, [run_record("silver", "silver", "all", "Succeeded", Written.total(written))])
    return silver_row_counts(spark, lake)


def silver_row_counts(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Row count of every written silver table and their total."""
    names = list(SilverModel.TABLES)
    tables = {n: read_table(spark, lake.silver_table(n)) for n in names if table_exists(spark, lake.silver_table(n))}
    return table_row_counts(tables)


def gold_refresh(spark: SparkSession, lake: LakePaths, force: bool = False) -> DataFrame:
    """Load silver into gold when silver has a version that gold has not loaded; returns load metrics.

    Dimensions: type-1 upsert (changed rows updated, new rows inserted, no
    row deleted, insert-only columns kept). Facts: distinct, dated rows whose
    gold key is not yet present are appended. Metrics: rows updated and
    inserted per table and in total.
    """
    marks = FS.read_watermarks(spark, lake.watermarks)
    stale = FS.stale_layers(marks, read_run_log(spark, lake.run_log)).filter(F.col("layer") == "gold").first()
    versions = {"watermark_before": stale["own_mark"], "watermark_after": stale["upstream_mark"]}
    if not (force or stale["stale"]):
        append_run_log(spark, lake.run_log, [run_record("gold", "gold", "all", "NoChange", Written(), **versions)])
        return literal_table(spark, [("TOTAL", 0, 0)], "table_name string, rows_updated bigint, rows_inserted bigint")
    metrics, written = [], []
    try:
        for name, (keys, insert_only) in GOLD_DIMENSIONS.items():
            src_path = lake.silver_table(name)
            if not table_exists(spark, src_path):
                continue
            done = upsert_table(spark, lake.gold_table(name), read_table(spark, src_path), keys, insert_only=insert_only)
            metrics.append((name, done["rows_updated"], done["rows_inserted"]))
            written.append(done["written"])
        for name, (keys, date_col) in GOLD_FACT_KEYS.items():
            src_path = lake.silver_table(name)
            if not table_exists(spark, src_path):
                continue
            written.append(append_new_facts(spark, lake.gold_table(name), read_table(spark, src_path), keys, date_col, [YEAR_PARTITION]))
            metrics.append((name, 0, written[-1].rows))
    except Exception as exc:
        append_run_log(spark, lake.run_log, [run_record("gold", "gold", "all", "Failed", error=str(exc), watermark_before=stale["own_mark"])])
        raise
    total_u = sum(m[1] for m in metrics)
    total_i = sum(m[2] for m in metrics)
    append_run_log(spark, lake.run_log, [run_record("gold", "gold", "all", "Succeeded", Written.total(written)._replace(rows=total_u + total_i), **versions)])
    return literal_table(spark, metrics + [("TOTAL", total_u, total_i)], "table_name string, rows_updated bigint, rows_inserted bigint")
