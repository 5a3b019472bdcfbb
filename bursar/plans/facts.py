"""Fact builders: billing, ledger and payroll exports to dated, de-duplicated facts.

Dating: student invoices take the date of their family invoice, service lines
the date of their student invoice. The date lookups are inner joins against
distinct ``(keys, date)`` rows, which is exactly "one row per matched date,
undated rows dropped"; an inner join also lets the planner filter NULL keys
at the scan, so rows that can never match are not shuffled into one hot
partition. The joins use the raw ``(school_year, id)`` columns rather than the
concatenated text keys, and the closing ``distinct`` groups on a superset of
the join keys, so it reuses the join's partitioning instead of shuffling again.
With ``spark.sql.requireAllClusterKeysForCoPartition`` off (see
``settings.RECOMMENDED_CONF``) the line join reuses the (school year,
guardian, run) partitioning of the student invoices too, so each of the three
billing tables is shuffled exactly once to build the service line fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import parse_compact_date, parse_pay_date, parse_text_date, period_key
from ..functions.money import MONEY, net_amount, parse_french_amount, to_money
from ..functions.text import recode_values, replace_chain, scoped_key, service_id, trimmed_bigint
from ..operators.filters import remap_ids
from .dimensions import remap_pupils

YEAR = "school_year"


def family_invoice_dates(family_invoice_export: DataFrame) -> DataFrame:
    """Distinct valid invoice dates per (school year, guardian, run) of the family invoices.

    The rows are hash-partitioned on the join key (school year, guardian,
    run) before the ``distinct``: that partitioning satisfies both the
    distinct (a superset of the key) and the date lookup join, so the family
    invoices are shuffled once. A family invoice exists about once per key,
    so there is little for a map-side pre-aggregation to remove anyway.
    """
    return (
        family_invoice_export.select(
            YEAR, "guardian_id", "run_id", parse_compact_date("invoice_date", trim=False).alias("invoice_date")
        )
        .filter(F.col("invoice_date").isNotNull())
        .repartition(YEAR, "guardian_id", "run_id")
        .distinct()
    )


def _family_invoice_candidates(family_invoice_export: DataFrame) -> DataFrame:
    return family_invoice_export.select(
        YEAR,
        F.col("guardian_id").cast("bigint").alias("guardian_id"),
        F.col("run_id").cast("bigint").alias("run_id"),
        to_money("amount_due").alias("total"),
        parse_compact_date("invoice_date", trim=False).alias("invoice_date"),
    )


def _with_guardian_year(invoices: DataFrame, guardian_years: DataFrame) -> DataFrame:
    g = guardian_years.select(F.col("guardian_key").alias("__gk"), "household_id", "profession_id")
    df = invoices.withColumn("guardian_key", scoped_key(YEAR, "guardian_id"))
    return df.join(g, df["guardian_key"] == g["__gk"], "left").select(
        YEAR, "guardian_key", "guardian_id", scoped_key(YEAR, "run_id").alias("run_key"), "run_id", "household_id", "profession_id", "total", "invoice_date"
    )


def family_invoice_rows(family_invoice_export: DataFrame, guardian_years: DataFrame) -> DataFrame:
    """Family invoice candidates (one per export row) with household and profession."""
    return _with_guardian_year(_family_invoice_candidates(family_invoice_export), guardian_years)


def fact_family_invoices(family_invoice_export: DataFrame, guardian_years: DataFrame, keep_year: bool = False) -> DataFrame:
    """Family invoice fact: total and date per guardian and billing run, with that year's household and profession.

    Repeats are removed before the lookup, which adds no rows: the rows are
    then narrow, and no task holds text keys for all of its invoices.
    """
    dated = _family_invoice_candidates(family_invoice_export).filter(F.col("invoice_date").isNotNull()).distinct()
    df = _with_guardian_year(dated, guardian_years)
    return df if keep_year else df.drop(YEAR)


def student_invoice_rows(pupil_invoice_export: DataFrame) -> DataFrame:
    """Pupil invoice rows with ids remapped, family-level charges dropped, meal plan default applied."""
    df = remap_pupils(pupil_invoice_export)
    df = remap_ids(df, "class_id", rules.CLASS_REMAP_2024_2025, scope=F.col(YEAR) == rules.CLASS_REMAP_YEAR)
    df = df.filter(F.col("pupil_id") != 0)
    return df.select(
        YEAR,
        F.col("pupil_id").cast("bigint").alias("pupil_id"),
        F.col("guardian_id").cast("bigint").alias("guardian_id"),
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("class_id").cast("bigint").alias("class_id"),
        F.when(F.col("meal_plan_id") == 0, F.lit(rules.DEFAULT_MEAL_PLAN)).otherwise(F.col("meal_plan_id")).cast("bigint").alias("meal_plan_id"),
        to_money("amount_due").alias("total"),
    )


def _student_invoice_output(df: DataFrame, keep_year: bool) -> DataFrame:
    cols = [
        scoped_key(YEAR, "pupil_id").alias("pupil_key"), "pupil_id",
        scoped_key(YEAR, "guardian_id").alias("guardian_key"), "guardian_id",
        scoped_key(YEAR, "run_id").alias("run_key"), "run_id",
        scoped_key(YEAR, "class_id").alias("class_key"), "class_id",
        "meal_plan_id", "total", "invoice_date",
    ]
    return df.select(*([YEAR] if keep_year else []), *cols)


def fact_student_invoices(pupil_invoice_export: DataFrame, family_invoice_export: DataFrame, keep_year: bool = False) -> DataFrame:
    """Student invoice fact dated by the family invoice of the same year, guardian and run."""
    rows = student_invoice_rows(pupil_invoice_export)
    dated = rows.join(family_invoice_dates(family_invoice_export), [YEAR, "guardian_id", "run_id"], "inner")
    distinct = dated.select(YEAR, "pupil_id", "guardian_id", "run_id", "class_id", "meal_plan_id", "total", "invoice_date").distinct()
    return _student_invoice_output(distinct, keep_year)


def student_invoice_dates(student_invoices: DataFrame) -> DataFrame:
    """Distinct (school year, pupil, guardian, run, date) of the student invoice fact (needs ``school_year``)."""
    return student_invoices.select(YEAR, "pupil_id", "guardian_id", "run_id", "invoice_date").distinct()


def service_line_rows(invoice_line_export: DataFrame) -> DataFrame:
    """Invoice lines with the pupil remap, service category and typed amounts (before dating)."""
    df = remap_pupils(invoice_line_export)
    return df.select(
        YEAR,
        F.col("pupil_id").cast("bigint").alias("pupil_id"),
        F.col("guardian_id").cast("bigint").alias("guardian_id"),
        F.col("run_id").cast("bigint").alias("run_id"),
        service_id("line_code").alias("service_id"),
        F.col("quantity").try_cast("double").alias("quantity"),
        to_money("unit_price").alias("unit_price"),
        to_money("auto_discount").alias("discount"),
        to_money("amount_due").alias("total"),
    )


def fact_service_lines(invoice_line_export: DataFrame, student_invoices: DataFrame, keep_year: bool = False) -> DataFrame:
    """Service line fact dated by its student invoice; exact repeated lines count once.

    ``student_invoices`` is the student invoice fact built with ``keep_year=True``.
    """
    rows = service_line_rows(invoice_line_export)
    dated = rows.join(student_invoice_dates(student_invoices), [YEAR, "pupil_id", "guardian_id", "run_id"], "inner")
    distinct = dated.select(
        YEAR, "pupil_id", "guardian_id", "run_id", "service_id", "quantity", "unit_price", "discount", "total", "invoice_date"
    ).distinct()
    cols = [
        scoped_key(YEAR, "pupil_id").alias("pupil_key"), "pupil_id",
        scoped_key(YEAR, "guardian_id").alias("guardian_key"), "guardian_id",
        scoped_key(YEAR, "run_id").alias("run_key"), "run_id",
        "service_id", "quantity", "unit_price", "discount", "total", "invoice_date",
    ]
    return distinct.select(*([YEAR] if keep_year else []), *cols)


LEVEL_IDS = [(lid, [name]) for lid, name, _ in rules.LEVELS]


def level_ledger_rows(ledger_export: DataFrame) -> DataFrame:
    """Ledger postings kept for the level ledger, with net total, level and date (before de-duplication)."""
    df = ledger_export.filter(~F.col("account_code").isin(rules.LEDGER_SERVICE_CODES))
    level = replace_chain("account_code", rules.LEDGER_LEVEL_REWRITES)
    return df.select(
        YEAR,
        recode_values(level, LEVEL_IDS).cast("int").alias("level_id"),
        scoped_key(YEAR, "guardian_id").alias("guardian_key"),
        F.col("guardian_id").cast("bigint").alias("guardian_id"),
        scoped_key(YEAR, "run_id").alias("run_key"),
        F.col("run_id").cast("bigint").alias("run_id"),
        net_amount("credit", "debit").alias("total"),
        parse_compact_date("invoice_date", trim=False).alias("invoice_date"),
    )


def fact_level_ledger(ledger_export: DataFrame, keep_year: bool = False) -> DataFrame:
    """Ledger fact by level: net posting per guardian, run and level; late fees and trips excluded."""
    df = level_ledger_rows(ledger_export).filter(F.col("invoice_date").isNotNull()).distinct()
    return df if keep_year else df.drop(YEAR)


def billing_run_rows(billing_run_export: DataFrame) -> DataFrame:
    return billing_run_export.select(
        scoped_key(YEAR, "run_id").alias("run_key"),
        F.col("run_id").cast("bigint").alias("run_id"),
        replace_chain("run_type", rules.RUN_TYPE_REWRITES).alias("run_type"),
        F.col("invoice_count").try_cast("int").alias("invoice_count"),
        parse_text_date("run_stamp").alias("run_date"),
    )


def fact_billing_runs(billing_run_export: DataFrame) -> DataFrame:
    """Billing run fact: run type, invoice count and the date parsed from the French time stamp."""
    return billing_run_rows(billing_run_export).filter(F.col("run_date").isNotNull()).distinct()


def payroll_incoming(payroll_drop: DataFrame) -> DataFrame:
    """Typed staging rows of the payroll files, one per input row, repeats kept."""
    pay_date = parse_pay_date("pay_date")
    return payroll_drop.select(
        "file_name",
        trimmed_bigint("personnel_id").alias("personnel_id"),
        "personnel_key",
        "last_name",
        "first_name",
        "period",
        pay_date.alias("pay_date"),
        period_key(pay_date).alias("period_key"),
        parse_french_amount("amount").alias("amount"),
        F.trim("currency").alias("currency"),
        F.col("profession_type_id").cast("bigint").alias("profession_type_id"),
        F.col("establishment_id").cast("bigint").alias("establishment_id"),
        F.col("class_id").cast("bigint").alias("class_id"),
        F.col("level_id").cast("bigint").alias("level_id"),
    )


def service_code_vocabulary(invoice_line_export: DataFrame, ledger_export: DataFrame) -> DataFrame:
    """Every distinct invoice line code plus the late-fee and trip codes posted in the ledger."""
    lines = invoice_line_export.select(F.col("line_code").alias("code"))
    ledger = ledger_export.filter(F.col("account_code").isin(rules.LEDGER_SERVICE_CODES)).select(F.col("account_code").alias("code"))
    return lines.unionByName(ledger).distinct()


def service_categories(invoice_line_export: DataFrame) -> DataFrame:
    """Service category and id of every distinct line code (NULL included)."""
    from ..functions.text import service_name

    codes = invoice_line_export.select("line_code").distinct()
    return codes.select("line_code", service_name("line_code").alias("service"), service_id("line_code").alias("service_id"))


MONEY_TYPE = MONEY
