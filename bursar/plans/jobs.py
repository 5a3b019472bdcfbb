"""Load jobs over the silver model: batch loads, upserts, appends, quality reports and the run log.

Each job writes real tables under a warehouse folder and returns a small
DataFrame of metrics (one row per batch or check). Metric rows are built from
counts the writes observed, so no job re-reads a written table to count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import scoped_key
from ..operators.aggregates import last_success
from ..operators.loads import (append_new_facts, append_run_log, insert_only_merge, read_run_log, run_record,
                               upsert_table)
from ..operators.sets import literal_table
from ..sources.sinks import overwrite_table
from . import dimensions as D
from . import facts as X
from .silver import SilverModel
from ..settings import checkpointed

STUDENT_INVOICE_KEYS = ["pupil_key", "guardian_key", "run_key"]
# The text keys (pupil_key, guardian_key, run_key) join the school year to these ids, so they are equal where these are.
SERVICE_LINE_GOLD_KEYS = ["school_year", "pupil_id", "guardian_id", "run_id", "service_id", "invoice_date"]


def school_years(df: DataFrame) -> list[str]:
    """The school years that occur in the rows, in order."""
    years = df.select("school_year").where(F.col("school_year").isNotNull()).distinct()
    return [r["school_year"] for r in years.orderBy("school_year").collect()]


def yearly_batches(years: list[str]) -> list[tuple[int, str]]:
    """Each year as a batch of its own, then the last one again."""
    return list(enumerate(years + years[-1:], 1))


def student_invoice_insert_only_load(m: SilverModel, warehouse: str, batches=None) -> DataFrame:
    """Insert-only load of the student invoice fact, one school year per batch.

    Default batches: each school year in order, then the last year again
    (which must insert nothing). The source fact is checkpointed once and
    reused by every batch.
    """
    spark = m.spark
    source = checkpointed(m.student_invoices_y)
    batches = batches or yearly_batches(school_years(source))
    target = f"{warehouse}/silver/fact_student_invoices"
    out, total = [], 0
    for batch_no, year in batches:
        rows = source.filter(F.col("school_year") == year)
        inserted = insert_only_merge(spark, target, rows, STUDENT_INVOICE_KEYS, ["school_year"], ["school_year"]).rows
        total += inserted  # insert-only: the table grows by exactly what was inserted
        out.append((batch_no, year, inserted, total))
    return literal_table(spark, out, "batch_no int, school_year string, rows_inserted bigint, target_rows bigint")


def parent_dimension_upsert(m: SilverModel, warehouse: str) -> DataFrame:
    """Type-1 upsert of the parents dimension, one load per prefix of the school years."""
    spark = m.spark
    guardians = m.exports.guardian_export
    target = f"{warehouse}/gold/parents"
    out = []
    years = school_years(guardians)
    for k in range(1, len(years) + 1):
        source = D.dim_parents(guardians.filter(F.col("school_year").isin(years[:k])))
        res = upsert_table(spark, target, source, ["guardian_id"], tracked=["last_name", "first_name", "full_name"])
        out.append((k, res["rows_updated"], res["rows_inserted"], res["target_rows"]))
    return literal_table(spark, out, "load_no int, rows_updated bigint, rows_inserted bigint, target_rows bigint")


def service_line_gold_append(m: SilverModel, warehouse: str) -> DataFrame:
    """Append dated, distinct service lines not yet in the warehouse, one school year per batch, then all again.

    The service line fact has no repeated rows, so no batch has any.
    """
    spark = m.spark
    source = checkpointed(m.service_lines_y)
    target = f"{warehouse}/gold/service_lines"
    text_keys = {f"{x}_key": scoped_key("school_year", f"{x}_id") for x in ("pupil", "guardian", "run")}
    every = school_years(source)
    batches = list(enumerate([*[[y] for y in every], every], 1))
    out, total = [], 0
    for batch_no, years in batches:
        rows = source.filter(F.col("school_year").isin(years))
        appended = append_new_facts(spark, target, rows, SERVICE_LINE_GOLD_KEYS, "invoice_date", ["school_year"], repeats=False, derived=text_keys).rows
        total += appended  # append-only: the table grows by exactly what was appended
        out.append((batch_no, appended, total))
    return literal_table(spark, out, "batch_no int, rows_appended bigint, target_rows bigint")


def _stage_counts(fact: str, candidates: DataFrame, date_col: str, output: DataFrame, filtered: DataFrame | None) -> DataFrame:
    """One quality row for a fact from its candidates (after dating), output and filtered rows.

    The three counts are stacked as (metric, value) rows and folded into one
    row by a global aggregate, so they are combined without any join.
    """
    metrics = candidates.agg(F.count(F.lit(1)).alias("v"), F.count_if(F.col(date_col).isNull()).alias("u")).select(
        F.explode(F.array(F.struct(F.lit("candidate_rows").alias("k"), F.col("v").cast("bigint").alias("v")),
                          F.struct(F.lit("undated_rows").alias("k"), F.col("u").cast("bigint").alias("v")))).alias("s")
    ).select("s.*")
    metrics = metrics.unionByName(output.agg(F.count(F.lit(1)).cast("bigint").alias("v")).select(F.lit("output_rows").alias("k"), "v"))
    if filtered is not None:
        metrics = metrics.unionByName(filtered.agg(F.count(F.lit(1)).cast("bigint").alias("v")).select(F.lit("filtered_rows").alias("k"), "v"))
    pick = lambda k: F.coalesce(F.max(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("bigint")
    row = metrics.agg(*[pick(k).alias(k) for k in ("filtered_rows", "candidate_rows", "undated_rows", "output_rows")])
    return row.select(
        F.lit(fact).alias("fact"), "filtered_rows", "candidate_rows", "undated_rows",
        (F.col("candidate_rows") - F.col("undated_rows") - F.col("output_rows")).cast("bigint").alias("duplicate_rows"),
        "output_rows",
    )


def fact_quality_report(m: SilverModel) -> DataFrame:
    """Per silver fact: rows filtered, candidates after dating, undated, duplicates and output rows."""
    e = m.exports
    fam = X.family_invoice_rows(e.family_invoice_export, m.guardian_years)
    family = _stage_counts("family_invoices", fam, "invoice_date", m.family_invoices, None)

    raw_pi = D.remap_pupils(e.pupil_invoice_export)
    pi_filtered = raw_pi.filter(F.col("pupil_id").isNull() | (F.col("pupil_id") == 0))
    pi_rows = X.student_invoice_rows(e.pupil_invoice_export)
    pi_cand = pi_rows.join(X.family_invoice_dates(e.family_invoice_export), [X.YEAR, "guardian_id", "run_id"], "left")
    student = _stage_counts("student_invoices", pi_cand, "invoice_date", m.student_invoices, pi_filtered)

    lines = X.service_line_rows(e.invoice_line_export)
    l_cand = lines.join(X.student_invoice_dates(m.student_invoices_y), [X.YEAR, "pupil_id", "guardian_id", "run_id"], "left")
    service = _stage_counts("service_lines", l_cand, "invoice_date", m.service_lines, None)

    ledger_filtered = e.ledger_export.filter(F.col("account_code").isNull() | F.col("account_code").isin(rules.LEDGER_SERVICE_CODES))
    ledger = _stage_counts("level_ledger", X.level_ledger_rows(e.ledger_export), "invoice_date", m.level_ledger, ledger_filtered)

    runs = _stage_counts("billing_runs", X.billing_run_rows(e.billing_run_export), "run_date", m.billing_runs, None)
    return family.unionByName(student).unionByName(service).unionByName(ledger).unionByName(runs)


LINE_CHECKS = ["bad_amount", "bad_quantity", "bad_price", "unknown_service", "undated", "repeat"]


def invoice_line_validation(m: SilverModel, quarantine_path: str | None = None) -> DataFrame:
    """Count invoice lines failing each quality check and write the failing rows to a quarantine table.

    Identical lines are first collapsed into one row with a copy count (an
    aggregate that combines map-side), the checks run once per distinct
    line, and the counts are weighted by the copy count; the copies beyond
    the first are the ``repeat`` failures. The quarantine table holds one row
    per failing input row with the list of its reasons.
    """
    from ..functions.text import service_id

    raw = D.remap_pupils(m.exports.invoice_line_export)
    cols = raw.columns
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    dates = X.student_invoice_dates(m.student_invoices_y).select(X.YEAR, "pupil_id", "guardian_id", "run_id").distinct() \
        .withColumn("__dated", F.lit(True))
    flagged = grouped.join(dates, [X.YEAR, "pupil_id", "guardian_id", "run_id"], "left").select(
        *cols, "__copies",
        F.col("amount_due").try_cast("decimal(18,2)").isNull().alias("bad_amount"),
        F.col("quantity").try_cast("double").isNull().alias("bad_quantity"),
        F.col("unit_price").try_cast("decimal(18,2)").isNull().alias("bad_price"),
        service_id("line_code").isNull().alias("unknown_service"),
        F.col("__dated").isNull().alias("undated"),
    )
    flagged = checkpointed(flagged)
    total = flagged.agg(F.sum("__copies")).first()[0] or 0
    if quarantine_path:
        reasons = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in LINE_CHECKS[:-1]]), lambda x: x.isNotNull())
        copies = flagged.select(*cols, reasons.alias("__r"), F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"))
        failing = copies.select(
            *cols, F.when(F.col("__copy") > 1, F.array_append("__r", F.lit("repeat"))).otherwise(F.col("__r")).alias("reasons")
        ).filter(F.size("reasons") > 0)
        overwrite_table(failing, quarantine_path)
    sums = flagged.agg(
        *[F.sum(F.when(F.col(c), F.col("__copies")).otherwise(0)).alias(c) for c in LINE_CHECKS[:-1]],
        F.sum(F.col("__copies") - 1).alias("repeat"),
    )
    stacked = sums.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failing_rows"))
                                              for c in LINE_CHECKS])).alias("s")).select("s.*")
    return stacked.select("check_name", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"),
                          F.try_divide(F.coalesce("failing_rows", F.lit(0)).cast("double"), F.lit(total).cast("double")).alias("share"))


def run_log_with_loads(m: SilverModel, warehouse: str, pipeline: str = "silver") -> DataFrame:
    """Run the student invoice batches, append one run record per batch, and return the run log.

    A batch that inserted rows is ``Succeeded``, one that inserted none is
    ``NoChange``; a batch that raised is logged ``Failed`` and re-raised.
    """
    spark = m.spark
    log = f"{warehouse}/gold/ingestion_logs"
    source = checkpointed(m.student_invoices_y)
    target = f"{warehouse}/silver/fact_student_invoices"
    batches = yearly_batches(school_years(source))
    for batch_no, year in batches:
        try:
            written = insert_only_merge(spark, target, source.filter(F.col("school_year") == year), STUDENT_INVOICE_KEYS, ["school_year"], ["school_year"])
        except Exception as exc:
            append_run_log(spark, log, [run_record(pipeline, "silver", "fact_student_invoices", "Failed", batch_id=str(batch_no), error=str(exc))])
            raise
        status = "Succeeded" if written.rows else "NoChange"
        append_run_log(spark, log, [run_record(pipeline, "silver", "fact_student_invoices", status, written, batch_id=str(batch_no))])
    return read_run_log(spark, log)


def last_successful_loads(log: DataFrame, targets: list[tuple[str, str | None]]) -> DataFrame:
    """Latest succeeded finish time per (layer, target); 1970-01-01 when there is none."""
    parts = [last_success(log, layer, target) for layer, target in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
