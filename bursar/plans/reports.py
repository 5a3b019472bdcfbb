"""Table functions: revenue by establishment, level and service, and the student information sheet.

Each is exposed as a DataFrame function and can be registered as a SQL
temporary view over the same plan (``register_table_functions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.money import money_sum
from ..functions.text import recode_values
from ..operators.filters import period_filter


def revenue_by_establishment(student_invoices: DataFrame, classes: DataFrame, year: int | None = None,
                             month: int | None = None) -> DataFrame:
    """Student invoice revenue per establishment for a calendar year and month (``None`` means all).

    Invoices whose class is NULL or unknown drop out (inner join). The class
    dimension is a code table of fixed size, so it is broadcast.
    """
    facts = period_filter(student_invoices, "invoice_date", year, month).select("class_id", "total")
    cls = classes.select(F.col("class_id").cast("bigint").alias("class_id"), "establishment_id")
    return (
        facts.join(F.broadcast(cls), "class_id", "inner")
        .groupBy("establishment_id")
        .agg(money_sum("total").alias("revenue"))
    )


def level_name(level_id) -> object:
    return recode_values(level_id, [(name, [lid]) for lid, name, _ in rules.LEVELS])


def revenue_by_level(student_invoices: DataFrame, classes: DataFrame, year: int | None = None,
                     month: int | None = None) -> DataFrame:
    """Student invoice revenue per level name for a calendar year and month."""
    facts = period_filter(student_invoices, "invoice_date", year, month).select("class_id", "total")
    cls = classes.select(F.col("class_id").cast("bigint").alias("class_id"), "level_id")
    return (
        facts.join(F.broadcast(cls), "class_id", "inner")
        .groupBy(level_name(F.col("level_id")).alias("level"))
        .agg(money_sum("total").alias("revenue"))
    )


def revenue_by_service(service_lines: DataFrame, services: DataFrame, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """Service line revenue per service category; lines with an unknown service drop out."""
    facts = period_filter(service_lines, "invoice_date", year, month).select("service_id", "total")
    return (
        facts.join(F.broadcast(services.select("service_id", "service")), "service_id", "inner")
        .groupBy("service")
        .agg(money_sum("total").alias("revenue"))
    )


def student_info(children: DataFrame, enrolments: DataFrame, student_invoices: DataFrame, classes: DataFrame,
                 pupil_id: int) -> DataFrame:
    """Identity, enrolment dates, guardian and class of one pupil, one row per invoice (duplicates kept)."""
    c = children.filter(F.col("pupil_id") == pupil_id).select("pupil_id", "first_name", "last_name", "sex")
    e = enrolments.filter(F.col("pupil_id") == pupil_id).select("pupil_id", "pupil_key", "entry_date", "exit_date", "guardian_id")
    f = student_invoices.filter(F.col("pupil_id") == pupil_id).select("pupil_key", F.col("class_id").alias("__class"))
    k = classes.select(F.col("class_id").cast("bigint").alias("__class"), "class", "class_label")
    return (
        c.join(e, "pupil_id", "inner")
        .join(f, "pupil_key", "inner")
        .join(F.broadcast(k), "__class", "inner")
        .select("pupil_id", "first_name", "last_name", "sex", "entry_date", "exit_date", "guardian_id", "class", "class_label")
    )


TABLE_FUNCTIONS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION revenue_by_establishment(p_year INT DEFAULT NULL, p_month INT DEFAULT NULL)
RETURNS TABLE (establishment_id INT, revenue DECIMAL(28,2))
RETURN SELECT c.establishment_id, CAST(SUM(f.total) AS DECIMAL(28,2))
       FROM fact_student_invoices f JOIN dim_classes c ON f.class_id = c.class_id
       WHERE (p_year IS NULL OR year(f.invoice_date) = p_year) AND (p_month IS NULL OR month(f.invoice_date) = p_month)
       GROUP BY c.establishment_id;
CREATE OR REPLACE TEMPORARY FUNCTION revenue_by_level(p_year INT DEFAULT NULL, p_month INT DEFAULT NULL)
RETURNS TABLE (level STRING, revenue DECIMAL(28,2))
RETURN SELECT l.level, CAST(SUM(f.total) AS DECIMAL(28,2))
       FROM fact_student_invoices f JOIN dim_classes c ON f.class_id = c.class_id JOIN dim_levels l ON c.level_id = l.level_id
       WHERE (p_year IS NULL OR year(f.invoice_date) = p_year) AND (p_month IS NULL OR month(f.invoice_date) = p_month)
       GROUP BY l.level;
CREATE OR REPLACE TEMPORARY FUNCTION revenue_by_service(p_year INT DEFAULT NULL, p_month INT DEFAULT NULL)
RETURNS TABLE (service STRING, revenue DECIMAL(28,2))
RETURN SELECT s.service, CAST(SUM(f.total) AS DECIMAL(28,2))
       FROM fact_service_lines f JOIN dim_services s ON f.service_id = s.service_id
       WHERE (p_year IS NULL OR year(f.invoice_date) = p_year) AND (p_month IS NULL OR month(f.invoice_date) = p_month)
       GROUP BY s.service;
CREATE OR REPLACE TEMPORARY FUNCTION student_info(p_pupil BIGINT)
RETURNS TABLE (pupil_id BIGINT, first_name STRING, last_name STRING, sex STRING, entry_date DATE, exit_date DATE,
               guardian_id BIGINT, class STRING, class_label STRING)
RETURN SELECT ch.pupil_id, ch.first_name, ch.last_name, ch.sex, e.entry_date, e.exit_date, e.guardian_id, c.class, c.class_label
       FROM dim_children ch JOIN dim_enrolments e ON ch.pupil_id = e.pupil_id
       JOIN fact_student_invoices f ON f.pupil_key = e.pupil_key
       JOIN dim_classes c ON c.class_id = f.class_id
       WHERE ch.pupil_id = p_pupil
"""


def register_table_functions(model) -> None:
    """Register the silver tables as temporary views and the four table functions over them.

    After this, ``SELECT * FROM revenue_by_establishment(2025, 9)`` (or with
    named arguments, or none for all dates) works in Spark SQL on the same
    plans as the DataFrame functions.
    """
    spark = model.spark
    views = {
        "fact_student_invoices": model.student_invoices, "fact_service_lines": model.service_lines,
        "dim_classes": model.classes, "dim_levels": model.levels, "dim_services": model.services,
        "dim_children": model.children, "dim_enrolments": model.enrolments,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for statement in TABLE_FUNCTIONS_SQL.split(";"):
        if statement.strip():
            spark.sql(statement)
