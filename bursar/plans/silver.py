"""The silver model of one export folder: every dimension and fact as a lazy DataFrame.

``SilverModel(spark, root)`` wires the builders to the export tables. Nothing
runs until a DataFrame is used; each property returns the same plan object on
repeated access, so a report that uses a fact twice shares one plan (and, with
exchange reuse, one shuffle).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import read_table
from ..sources.tables import Exports, table_path
from . import code_files as C
from . import dimensions as D
from . import facts as X

# Defaults of the reporting parameters: the age reference date and the
# domain of derived staff e-mail addresses.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_EMAIL_DOMAIN = "school.example"


class SilverModel:
    # Silver tables built from the export tables, in load order.
    TABLES = (
        "dim_classes", "dim_class_targets", "dim_levels", "dim_towns", "dim_households", "dim_services", "dim_meal_plans",
        "dim_dates", "dim_school_years", "dim_staff_years", "dim_guardian_years", "dim_parents", "dim_children",
        "dim_enrolments", "dim_establishments", "dim_professions", "dim_countries", "dim_personnel", "dim_teachers",
        "fact_family_invoices", "fact_student_invoices", "fact_service_lines", "fact_level_ledger", "fact_billing_runs",
    )

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, email_domain: str = DEFAULT_EMAIL_DOMAIN,
                 exports: Exports | None = None, code_files: dict[str, DataFrame] | None = None):
        self.code_files = code_files or {}
        self.spark = spark
        self.root = root
        self.exports = exports or Exports(spark, root)
        self.as_of = as_of
        self.email_domain = email_domain

    # Dimensions -------------------------------------------------------------
    @cached_property
    def classes(self) -> DataFrame:
        return D.dim_classes(self.exports.class_export)

    @cached_property
    def class_targets(self) -> DataFrame:
        return D.dim_class_targets(self.exports.class_export)

    @cached_property
    def levels(self) -> DataFrame:
        return D.levels_table(self.spark)

    @cached_property
    def towns(self) -> DataFrame:
        return D.dim_towns(self.exports.town_list)

    @cached_property
    def households(self) -> DataFrame:
        return D.dim_households(self.exports.household_export, self.towns)

    @cached_property
    def services(self) -> DataFrame:
        return D.dim_services(self.spark)

    @cached_property
    def meal_plans(self) -> DataFrame:
        return D.dim_meal_plans(self.spark)

    @cached_property
    def dates(self) -> DataFrame:
        return D.dim_dates(self.spark)

    @cached_property
    def school_years(self) -> DataFrame:
        return D.dim_school_years(self.spark)

    @cached_property
    def staff_years(self) -> DataFrame:
        return D.dim_staff_years(self.exports.staff_export, self.as_of, self.email_domain)

    @cached_property
    def guardian_years(self) -> DataFrame:
        return D.dim_guardian_years(self.exports.guardian_export)

    @cached_property
    def parents(self) -> DataFrame:
        return D.dim_parents(self.exports.guardian_export)

    @cached_property
    def children(self) -> DataFrame:
        return D.dim_children(self.exports.pupil_export, self.as_of)

    @cached_property
    def enrolments(self) -> DataFrame:
        return D.dim_enrolments(self.exports.pupil_export, self.student_invoices_y)

    # Dimensions named by code files; the tables lie beside the exports unless given as ``code_files``.
    def code_file(self, name: str) -> DataFrame:
        return self.code_files[name] if name in self.code_files else self.spark.read.parquet(table_path(self.root, name))

    @cached_property
    def establishments(self) -> DataFrame:
        return C.establishments(self.code_file("establishment_export"))

    @cached_property
    def professions(self) -> DataFrame:
        return C.occupations(self.code_file("code_lists"))

    @cached_property
    def countries(self) -> DataFrame:
        return C.countries(self.code_file("code_lists"))

    @cached_property
    def personnel(self) -> DataFrame:
        return D.dim_personnel(self.exports.staff_export, self.countries)

    @cached_property
    def teachers(self) -> DataFrame:
        return C.form_teachers(self.code_file("form_teacher_export"))

    # Facts -----------------------------------------------------------------
    @cached_property
    def family_invoices(self) -> DataFrame:
        return X.fact_family_invoices(self.exports.family_invoice_export, self.guardian_years)

    @cached_property
    def student_invoices_y(self) -> DataFrame:
        """Student invoice fact with its ``school_year`` column kept."""
        return X.fact_student_invoices(self.exports.pupil_invoice_export, self.exports.family_invoice_export, keep_year=True)

    @property
    def student_invoices(self) -> DataFrame:
        return self.student_invoices_y.drop(X.YEAR)

    @cached_property
    def service_lines_y(self) -> DataFrame:
        return X.fact_service_lines(self.exports.invoice_line_export, self.student_invoices_y, keep_year=True)

    @property
    def service_lines(self) -> DataFrame:
        return self.service_lines_y.drop(X.YEAR)

    @cached_property
    def level_ledger(self) -> DataFrame:
        return X.fact_level_ledger(self.exports.ledger_export)

    @cached_property
    def billing_runs(self) -> DataFrame:
        return X.fact_billing_runs(self.exports.billing_run_export)

    @cached_property
    def payroll_incoming(self) -> DataFrame:
        return X.payroll_incoming(self.exports.payroll_drop)

    @cached_property
    def payroll(self) -> DataFrame:
        """The payroll table that loading every monthly file in period order produces."""
        from .payroll import payroll_table

        return payroll_table(self.payroll_incoming)

    def silver_tables(self) -> dict[str, DataFrame]:
        """The silver tables this model can build from the export tables, by table name."""
        return {
            "dim_classes": self.classes,
            "dim_class_targets": self.class_targets,
            "dim_levels": self.levels,
            "dim_towns": self.towns,
            "dim_households": self.households,
            "dim_services": self.services,
            "dim_meal_plans": self.meal_plans,
            "dim_dates": self.dates,
            "dim_school_years": self.school_years,
            "dim_staff_years": self.staff_years,
            "dim_guardian_years": self.guardian_years,
            "dim_parents": self.parents,
            "dim_children": self.children,
            "dim_enrolments": self.enrolments,
            "dim_establishments": self.establishments,
            "dim_professions": self.professions,
            "dim_countries": self.countries,
            "dim_personnel": self.personnel,
            "dim_teachers": self.teachers,
            "fact_family_invoices": self.family_invoices,
            "fact_student_invoices": self.student_invoices,
            "fact_service_lines": self.service_lines,
            "fact_level_ledger": self.level_ledger,
            "fact_billing_runs": self.billing_runs,
        }


class MaterializedSilver(SilverModel):
    """The silver model read back from the tables a silver refresh wrote.

    Reports built on it scan the written Parquet tables instead of
    re-deriving facts from the raw exports, which is how they run in
    production after ``plans.layers.silver_refresh``. ``silver_root`` holds
    one folder per silver table (``<silver_root>/<table name>``); the payroll
    table is read from ``payroll_path`` when given.
    """

    def __init__(self, spark: SparkSession, silver_root: str, exports: Exports | None = None, payroll_path: str | None = None,
                 **kwargs):
        super().__init__(spark, silver_root, exports=exports, **kwargs)
        self.silver_root = silver_root.rstrip("/")
        self.payroll_path = payroll_path

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.silver_root}/{name}")

    @staticmethod
    def _with_year(df: DataFrame, key: str) -> DataFrame:
        from pyspark.sql import functions as F

        return df.select(F.substring(key, 1, 9).alias(X.YEAR), *df.columns)

    @property
    def student_invoices(self) -> DataFrame:
        return self.student_invoices_y.drop(X.YEAR)

    @property
    def service_lines(self) -> DataFrame:
        return self.service_lines_y.drop(X.YEAR)

    @cached_property
    def classes(self) -> DataFrame:
        return self._read("dim_classes")

    @cached_property
    def class_targets(self) -> DataFrame:
        return self._read("dim_class_targets")

    @cached_property
    def towns(self) -> DataFrame:
        return self._read("dim_towns")

    @cached_property
    def households(self) -> DataFrame:
        return self._read("dim_households")

    @cached_property
    def staff_years(self) -> DataFrame:
        return self._read("dim_staff_years")

    @cached_property
    def guardian_years(self) -> DataFrame:
        return self._read("dim_guardian_years")

    @cached_property
    def parents(self) -> DataFrame:
        return self._read("dim_parents")

    @cached_property
    def children(self) -> DataFrame:
        return self._read("dim_children")

    @cached_property
    def enrolments(self) -> DataFrame:
        return self._read("dim_enrolments")

    @cached_property
    def family_invoices(self) -> DataFrame:
        return self._read("fact_family_invoices")

    @cached_property
    def student_invoices_y(self) -> DataFrame:
        return self._with_year(self._read("fact_student_invoices"), "pupil_key")

    @cached_property
    def service_lines_y(self) -> DataFrame:
        return self._with_year(self._read("fact_service_lines"), "pupil_key")

    @cached_property
    def level_ledger(self) -> DataFrame:
        return self._read("fact_level_ledger")

    @cached_property
    def billing_runs(self) -> DataFrame:
        return self._read("fact_billing_runs")

    @cached_property
    def payroll(self) -> DataFrame:
        if self.payroll_path:
            return read_table(self.spark, self.payroll_path)
        return super().payroll
