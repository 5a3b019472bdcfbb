"""Named entry points over an export folder: ``fn(spark, root) -> DataFrame``.

``root`` is a folder holding one Parquet dataset per export table
(``<root>/<table>.parquet``). Each function builds the named dimension, fact,
report or load over the whole of those tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import rules
from .functions.banks import classify_bank as bank_of
from .functions.dates import parse_compact_date
from .functions.text import service_id
from .operators.joins import class_hierarchy as flatten_classes
from .operators.joins import slice_fact
from .operators.sets import literal_table
from .operators.windows import sort_by_proxy
from .plans import audits as A
from .plans import code_files as C
from .plans import dimensions as D
from .plans import facts as X
from .plans import jobs as J
from .plans import measures as M
from .plans import reports as R
from .plans.dimensions import unlisted_values
from .plans.file_changes import copy_changes
from .plans.file_loads import load_dimensions
from .plans.measure_catalog import evaluate
from .plans.payroll import PAYROLL_COLUMNS, PayrollPaths, archive_closed, closed_periods, load_payroll, ready_period
from .plans.layers import merge_silver_fact
from .plans.silver import SilverModel
from .settings import checkpointed, run_dir
from .sources import csv_drops
from .sources.csv_exports import strip_control_chars as strip
from .sources.files import advance_watermarks, save_watermarks
from .sources.sinks import overwrite_table, publish, read_table
from .sources.tables import table_path


def model(spark: SparkSession, root: str) -> SilverModel:
    return SilverModel(spark, root)


# Dimensions ------------------------------------------------------------------

def dim_classes(spark: SparkSession, root: str) -> DataFrame:
    """One row per class; the dimension table is written on the way."""
    return _published(spark, model(spark, root).classes, "dim_classes")


def dim_class_targets(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).class_targets


def dim_towns(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).towns


def dim_households(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).households


def dim_staff_years(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).staff_years


def dim_guardian_years(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).guardian_years


def dim_parents(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).parents


def dim_children(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).children


def dim_enrolments(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).enrolments


# Facts -------------------------------------------------------------------------

def _merged(spark: SparkSession, fact: DataFrame, name: str, path: str | None) -> DataFrame:
    """Merge a fact's new rows into the silver table at ``path`` (default: a new one), insert only, and return the table."""
    path = path or f"{run_dir(spark, 'silver')}/{name}"
    merge_silver_fact(spark, path, name, fact)
    return read_table(spark, path).select(fact.columns)


def fact_family_invoices(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return _merged(spark, model(spark, root).family_invoices, "fact_family_invoices", path)


def fact_student_invoices(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return _merged(spark, model(spark, root).student_invoices, "fact_student_invoices", path)


def fact_service_lines(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return _merged(spark, model(spark, root).service_lines, "fact_service_lines", path)


def fact_level_ledger(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).level_ledger


def fact_billing_runs(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).billing_runs


def payroll_incoming(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).payroll_incoming


def service_category(spark: SparkSession, root: str) -> DataFrame:
    return X.service_categories(model(spark, root).exports.invoice_line_export)


def service_code_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    e = model(spark, root).exports
    return X.service_code_vocabulary(e.invoice_line_export, e.ledger_export)


# Table functions -----------------------------------------------------------------

def revenue_by_establishment(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    m = model(spark, root)
    return R.revenue_by_establishment(m.student_invoices, m.classes, year, month)


def revenue_by_level(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    m = model(spark, root)
    return R.revenue_by_level(m.student_invoices, m.classes, year, month)


def revenue_by_service(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    m = model(spark, root)
    return R.revenue_by_service(m.service_lines, m.services, year, month)


# The pupil whose sheet the default ``student_info`` call shows: the id that
# absorbed a merged duplicate, so the sheet exercises the id remap.
DEFAULT_PUPIL = 668


def student_info(spark: SparkSession, root: str, pupil_id: int = DEFAULT_PUPIL) -> DataFrame:
    m = model(spark, root)
    return R.student_info(m.children, m.enrolments, m.student_invoices, m.classes, pupil_id)


# Measures and reports ------------------------------------------------------------


def monthly_profitability(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.monthly_profitability(m.student_invoices, m.payroll)


def revenue_ytd_py(spark: SparkSession, root: str) -> DataFrame:
    return M.revenue_ytd_py(model(spark, root).student_invoices)


def payroll_ytd_py(spark: SparkSession, root: str) -> DataFrame:
    return M.payroll_ytd_py(model(spark, root).payroll)


def ebitda_ytd_py(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.ebitda_ytd_py(m.student_invoices, m.payroll)


def students_utilization(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.students_utilization(m.student_invoices, m.class_targets)


def utilization_by_class(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.utilization_by_class(m.student_invoices, m.class_targets)


def tuition_per_student_by_level(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.tuition_per_student_by_level(m.student_invoices, m.classes)


def payroll_share_by_establishment(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.payroll_share_by_establishment(m.student_invoices, m.classes, m.payroll)


def staff_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return M.staff_counts_by_month(model(spark, root).payroll)


def calendar_rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    return M.calendar_rollup_revenue(model(spark, root).student_invoices)


def school_year_rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    return M.school_year_rollup_revenue(model(spark, root).student_invoices)


def structure_rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.structure_rollup_revenue(m.student_invoices, m.classes)


def geography_rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.geography_rollup_revenue(m.student_invoices, m.guardian_years, m.households, m.towns)


def revenue_by_guardian_profession(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.revenue_by_guardian_profession(m.student_invoices_y, m.guardian_years)


def level_ledger_by_month(spark: SparkSession, root: str) -> DataFrame:
    return M.level_ledger_by_month(model(spark, root).level_ledger)


def services_revenue_discounts_by_month(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.services_revenue_discounts_by_month(m.service_lines, m.services)


def revenue_by_meal_plan(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return M.revenue_by_meal_plan(m.student_invoices_y, m.meal_plans)


def billing_season_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Student revenue of each calendar month over all years, January to December."""
    m = F.month("invoice_date")
    sums = model(spark, root).student_invoices.groupBy(m.alias("calendar_month")).agg(
        F.sum("total").cast("decimal(28,2)").alias("revenue"), F.count_distinct(F.year("invoice_date")).alias("year_count"))
    total = sums.agg(F.sum("revenue")).first()[0]
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("calendar_month"))
    name = F.date_format(F.make_date(F.lit(2000), F.col("calendar_month"), F.lit(1)), "MMMM")
    out = months.join(sums, "calendar_month", "left").select(
        name.alias("month_name"), "calendar_month", "revenue", F.coalesce("year_count", F.lit(0)).cast("bigint").alias("year_count"),
        F.try_divide(F.col("revenue").cast("double"), F.lit(total).cast("double")).alias("revenue_share"))
    return sort_by_proxy(out, "month_name", "calendar_month")


def service_lines_of_town(spark: SparkSession, root: str, town: str = "LES ABYMES") -> DataFrame:
    """The service lines billed to households of one town, by the household that a guardian had in the line's school year."""
    m = model(spark, root)
    path = [(m.guardian_years, "guardian_key", "guardian_key"), (m.households, "household_id", "household_id")]
    return slice_fact(m.service_lines, path, F.col("town") == town)


def payroll_by_profession_type_month(spark: SparkSession, root: str) -> DataFrame:
    return M.payroll_by_profession_type_month(model(spark, root).payroll)


def measure_catalogue(spark: SparkSession, root: str, measures: list[str] | None = None, by: list[str] | None = None,
                      filters: dict | None = None) -> DataFrame:
    """Any of the 36 measures by any attributes under any filters; by default billing and pay of two towns by year and level."""
    measures = measures or ["student_revenue", "services_revenue", "students_count", "total_payroll", "tuition_per_student", "payroll_share"]
    filters = {"town": ["LES ABYMES", "LE GOSIER"]} if filters is None else filters
    return evaluate(model(spark, root), measures, ["year", "level_id"] if by is None else by, filters)


def students_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return M.students_count_approx(model(spark, root).student_invoices)


# Loads -----------------------------------------------------------------------------

# Reference date of the load jobs' archiving and period checks.
LOAD_AS_OF = dt.date(2026, 7, 1)


def payroll_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every monthly payroll file in period order into a fresh payroll table and return it."""
    paths = PayrollPaths(run_dir(spark, "payroll"))
    table = load_payroll(spark, model(spark, root).exports.payroll_drop, paths, LOAD_AS_OF)
    return table.select(*PAYROLL_COLUMNS)


# Fixed dimensions; values in the exports that they lack are reported beside them -----

def _listed(spark: SparkSession, dim: DataFrame, key: str, seen: DataFrame) -> DataFrame:
    """``dim`` as it is, after writing the values of ``seen`` that it lacks to a table of their own."""
    overwrite_table(unlisted_values(dim, key, seen), f"{run_dir(spark, 'unlisted')}/{key}")
    return dim


def dim_services(spark: SparkSession, root: str) -> DataFrame:
    """The 13 service categories."""
    m = model(spark, root)
    seen = m.exports.table("invoice_line_export", ["line_code"]).select(service_id("line_code").alias("service_id"))
    return _listed(spark, m.services, "service_id", seen)


def dim_meal_plans(spark: SparkSession, root: str) -> DataFrame:
    """The two meal plans; a plan id of 0 in the exports means the default plan."""
    m = model(spark, root)
    plan = F.when(F.col("meal_plan_id") == 0, F.lit(rules.DEFAULT_MEAL_PLAN)).otherwise(F.col("meal_plan_id")).cast("int")
    seen = m.exports.table("pupil_export", ["meal_plan_id"]).unionByName(m.exports.table("pupil_invoice_export", ["meal_plan_id"]))
    return _listed(spark, m.meal_plans, "meal_plan_id", seen.select(plan.alias("meal_plan_id")))


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar 2022-01-01 to 2030-12-31."""
    m = model(spark, root)
    seen = m.exports.table("family_invoice_export", ["invoice_date"]).unionByName(m.exports.table("ledger_export", ["invoice_date"]))
    return _listed(spark, m.dates, "date", seen.select(parse_compact_date("invoice_date", trim=False).alias("date")))


def dim_school_years(spark: SparkSession, root: str) -> DataFrame:
    """School years 2021-2022 to 2029-2030."""
    m = model(spark, root)
    names = ("class_export", "pupil_export", "guardian_export", "staff_export", "billing_run_export")
    seen = reduce(DataFrame.unionByName, [m.exports.table(name, ["school_year"]) for name in names])
    return _listed(spark, m.school_years, "school_year", seen)


def dim_levels(spark: SparkSession, root: str) -> DataFrame:
    """The levels whose codes are in use, with their names and hosting establishment."""
    return C.levels(_file(spark, root, "code_lists"))[0]


def classify_bank(spark: SparkSession, root: str) -> DataFrame:
    """Bank name of every guardian-year account number."""

    gy = model(spark, root).guardian_years
    return gy.select("guardian_key", "guardian_id", "account_no", bank_of("account_no").alias("bank"))


def strip_control_chars(spark: SparkSession, root: str) -> DataFrame:
    """The guardian export with control characters and byte-order marks deleted from every text cell."""

    return strip(model(spark, root).exports.guardian_export)


# Load jobs -----------------------------------------------------------------------

def student_invoice_insert_only_load(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only load of the student invoice fact, one school year per batch, then the last year again."""
    return J.student_invoice_insert_only_load(model(spark, root), run_dir(spark, "insert-only"))


def parent_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 upsert of the parents dimension year by year."""
    return J.parent_dimension_upsert(model(spark, root), run_dir(spark, "parents"))


def service_line_gold_append(spark: SparkSession, root: str) -> DataFrame:
    """Append new dated, distinct service lines per school year, then all years again."""
    return J.service_line_gold_append(model(spark, root), run_dir(spark, "lines-append"))


def fact_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return J.fact_quality_report(model(spark, root))


def invoice_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Failing-row counts per invoice line check; failing rows go to a quarantine table."""
    return J.invoice_line_validation(model(spark, root), run_dir(spark, "line-quarantine") + "/quarantine")


def run_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Run log after the student invoice batches and the payroll load, one record per batch or period."""
    warehouse = run_dir(spark, "run-log")
    m = model(spark, root)
    load_payroll(spark, m.exports.payroll_drop, PayrollPaths(warehouse), LOAD_AS_OF)
    return J.run_log_with_loads(m, warehouse)


def last_successful_load(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful finish per layer and target after the student invoice batches.

    A target that never loaded (gold service lines here) reports 1970-01-01.
    """
    log = J.run_log_with_loads(model(spark, root), run_dir(spark, "last-success"))
    return J.last_successful_loads(log, [("silver", "fact_student_invoices"), ("gold", "fact_service_lines")])


# Run date of the payroll period check: a run early in January picks December.
READY_AS_OF = dt.datetime(2026, 1, 10, 6, 0)


def ready_payroll_period(spark: SparkSession, root: str) -> DataFrame:

    return ready_period(model(spark, root).payroll_incoming, READY_AS_OF, "Previous")


def archive_closed_periods(spark: SparkSession, root: str) -> DataFrame:
    """Closed, loaded payroll periods with their archive folder; their files are written there."""

    m = model(spark, root)
    drop = m.exports.payroll_drop
    archive_closed(drop, PayrollPaths(run_dir(spark, "archive")), LOAD_AS_OF)
    return closed_periods(drop, LOAD_AS_OF)


def pupil_retention_by_school_year(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced pupils per school year and the share invoiced again the following school year."""
    return M.pupil_retention_by_school_year(model(spark, root).student_invoices_y)


# Dimensions from the school system's own code files -----------------------------------

def _file(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _published(spark: SparkSession, dim: DataFrame, name: str) -> DataFrame:
    """Write a dimension table and return it as written."""
    return publish(dim, f"{run_dir(spark, name)}/{name}")


def occupation_code_export(spark: SparkSession, root: str) -> DataFrame:
    """Occupation dimension with the labels of the school system's code file."""
    return _published(spark, C.occupations(_file(spark, root, "code_lists")), "dim_professions")


def country_code_export(spark: SparkSession, root: str) -> DataFrame:
    """Nationality and country of every staff member; the country dimension is written on the way."""
    countries = _published(spark, C.countries(_file(spark, root, "code_lists")), "dim_countries")
    return C.staff_countries(model(spark, root).exports.staff_export, countries)


def level_code_export(spark: SparkSession, root: str) -> DataFrame:
    """Level dimension from the level codes in use; codes that stand for no level are reported in a table."""
    known, unknown = C.levels(_file(spark, root, "code_lists"))
    overwrite_table(unknown, f"{run_dir(spark, 'levels')}/unknown_level_codes")
    return known


def establishment_export(spark: SparkSession, root: str) -> DataFrame:
    """Class, level and establishment by name; the establishment dimension is written on the way."""
    places = _published(spark, C.establishments(_file(spark, root, "establishment_export")), "dim_establishments")
    return flatten_classes(model(spark, root).classes, level_code_export(spark, root), places)


def form_teacher_export(spark: SparkSession, root: str) -> DataFrame:
    """Form teacher dimension: each teacher's staff id and class in the latest school year."""
    return _published(spark, C.form_teachers(_file(spark, root, "form_teacher_export")), "dim_teachers")


def dim_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Establishments by name."""
    return C.establishments(_file(spark, root, "establishment_export"))


def dim_professions(spark: SparkSession, root: str) -> DataFrame:
    """Occupation codes with their labels."""
    return C.occupations(_file(spark, root, "code_lists"))


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country codes with the names of country and nationality."""
    return C.countries(_file(spark, root, "code_lists"))


def dim_personnel(spark: SparkSession, root: str, surname_patches: dict[int, str] | None = None) -> DataFrame:
    """Staff identity with nationality by name; ``surname_patches`` corrects surnames by staff id."""
    return D.dim_personnel(model(spark, root).exports.staff_export, dim_countries(spark, root), surname_patches)


def dim_teachers(spark: SparkSession, root: str) -> DataFrame:
    """Form teachers with their staff id and class."""
    return C.form_teachers(_file(spark, root, "form_teacher_export"))


def class_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Classes with the names of their level and establishment."""
    m = model(spark, root)
    return flatten_classes(m.classes, m.levels, dim_establishments(spark, root))


# Audits ----------------------------------------------------------------------------

def guardian_account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Ledger postings of every guardian by day, with the running balance."""
    return A.account_statement(model(spark, root).exports.ledger_export)


def guardian_history(spark: SparkSession, root: str) -> DataFrame:
    """Which household and payment mode each guardian had from which school year to which."""
    return A.guardian_history(model(spark, root).guardian_years)


def billing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a pupil was enrolled but never invoiced, so that missing tuition can still be billed."""
    m = model(spark, root)
    return A.billing_gaps(D.enrolment_dates(m.exports.pupil_export), m.student_invoices)


def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every family invoice beside its pupil invoices and service lines, and whether they agree."""
    e = model(spark, root).exports
    return A.invoice_reconciliation(e.family_invoice_export, e.pupil_invoice_export, e.invoice_line_export)


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """References between exports that find nothing, counted by link; the orphans themselves go to a table."""
    found = A.orphan_references(model(spark, root).exports, _file(spark, root, "code_lists"), _file(spark, root, "form_teacher_export"))
    found = checkpointed(found)
    overwrite_table(found.filter("state = 'orphan'").drop("state"), f"{run_dir(spark, 'orphans')}/orphan_references")
    return A.orphan_counts(found)


def establishment_measures(spark: SparkSession, root: str, year: int = 2025, from_month: int = 4, to_month: int = 6,
                           profession_type_id: int | None = None) -> DataFrame:
    """Revenue, pupils and payroll of each establishment in the months of a period, with year-to-date and prior-year revenue."""
    m = model(spark, root)
    return M.establishment_measures(m.student_invoices, m.classes, m.payroll, year, from_month, to_month, profession_type_id)


# Files that arrive as rows of a table -----------------------------------------------

def payroll_staging_refresh(spark: SparkSession, root: str, period: str = "2025-09", path: str | None = None) -> DataFrame:
    """Replace the payroll staging table at ``path`` (default: a new one) with the file of one period.

    Fails, and leaves the table as it is, unless exactly one file has the period's name.
    """
    drop = model(spark, root).exports.payroll_drop.filter(F.lower("file_name") == f"payroll_{period}.csv".lower())
    names = [r[0] for r in drop.select("file_name").distinct().limit(2).collect()]
    if len(names) != 1:
        raise FileNotFoundError(f"expected exactly one payroll file for {period}, found {len(names) or 'none'}")
    return publish(X.payroll_incoming(drop).drop("file_name", "period_key"), path or f"{run_dir(spark, 'payroll-staging')}/payroll_staging")


def town_file_import(spark: SparkSession, root: str) -> DataFrame:
    """The newest town list file with its columns typed."""
    return csv_drops.read_town_file(_file(spark, root, "export_csv_files"))


def export_csv_files(spark: SparkSession, root: str, watermark: dt.datetime = dt.datetime(2025, 7, 1), lake: str | None = None) -> DataFrame:
    """Land the export files that changed after ``watermark`` in ``lake`` (default: a new folder) and advance its watermark."""
    lake = lake or run_dir(spark, "export-files")
    changed = csv_drops.changed_drops(_file(spark, root, "export_csv_files"), watermark)
    csv_drops.land(changed, f"{lake}/export_rows")
    landed = publish(csv_drops.landed_files(changed), f"{lake}/landed_files")
    state = literal_table(spark, [("export_files", watermark)], "layer string, last_modified timestamp")
    save_watermarks(advance_watermarks(state, landed.select(F.lit("export_files").alias("layer"), F.col("modified_at").alias("modification_time"))), f"{lake}/watermarks")
    return landed


def export_copy_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each new copy of an export file changes; the added and removed records are written to a table."""
    return copy_changes(_file(spark, root, "export_csv_files"), f"{run_dir(spark, 'export-files')}/record_changes")


def dimension_load_from_files(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load the dropped export files into the dimensions of ``lake`` (default: a new folder), year by year."""
    return load_dimensions(spark, _file(spark, root, "export_csv_files"), lake or run_dir(spark, "dimension-files"))
