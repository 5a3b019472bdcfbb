"""Dimensions named by the school system's own code files: establishments, levels, occupations, countries, form teachers.

Code files repeat every school year. A code's newest year decides its names,
so a code that was dropped later keeps the last ones it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import recode_values, strip_control
from ..operators.aggregates import dedupe_by_key

# Codes of the level file and the level that each stands for.
LEVEL_OF_CODE = [(1, ["MAT"]), (2, ["PRIM"]), (3, ["6E 5E 4E 3E"]), (4, ["AE"])]
CLOSED_ESTABLISHMENT = 3


def numeric_code(c) -> Column:
    """A code without outer spaces as int; NULL if it holds anything but digits."""
    text = F.trim(c)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """The rows of one list, with control characters deleted from the names."""
    names = {c: strip_control(c) for c in ("label", "nationality_name")}
    return code_lists.filter(F.col("code_list") == name).withColumns(names)


def occupations(code_lists: DataFrame) -> DataFrame:
    """``profession_id`` and ``profession``; codes that are no number are left out."""
    rows = code_list(code_lists, "occupation").select(numeric_code("code").alias("profession_id"), "school_year", F.col("label").alias("profession"))
    return dedupe_by_key(rows.filter("profession_id IS NOT NULL"), "profession_id", prefer=["school_year", "profession"]).drop("school_year")


def countries(code_lists: DataFrame) -> DataFrame:
    """``country_id``, ``country`` and ``nationality``; codes that are no number are left out."""
    rows = code_list(code_lists, "country").select(
        numeric_code("code").alias("country_id"), "school_year", F.col("label").alias("country"), F.col("nationality_name").alias("nationality"))
    return dedupe_by_key(rows.filter("country_id IS NOT NULL"), "country_id", prefer=["school_year", "country", "nationality"]).drop("school_year")


def staff_countries(staff_export: DataFrame, known: DataFrame) -> DataFrame:
    """Nationality and country of every staff member, by the code of the latest school year; unknown codes keep NULL names."""
    rows = staff_export.select("staff_id", "school_year", numeric_code("nationality_code").alias("country_id"))
    staff = dedupe_by_key(rows, "staff_id", prefer=["school_year", "country_id"])
    return staff.join(known, "country_id", "left").select("staff_id", "country_id", "country", "nationality")


def levels(code_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The levels whose code occurs in any year, and the codes that stand for no level with their row counts."""
    codes = code_list(code_lists, "level").groupBy(F.col("label").alias("level_code")).agg(F.count("*").alias("row_count"))
    codes = codes.withColumn("level_id", recode_values("level_code", LEVEL_OF_CODE).cast("int"))
    known = codes.filter("level_id IS NOT NULL").select(
        "level_id",
        recode_values("level_id", [(name, [i]) for i, name, _ in rules.LEVELS]).alias("level"),
        recode_values("level_id", [(place, [i]) for i, _, place in rules.LEVELS]).cast("int").alias("establishment_id"),
    )
    return known, codes.filter("level_id IS NULL").select("level_code", "row_count")


def establishments(establishment_export: DataFrame) -> DataFrame:
    """``establishment_id`` and ``establishment``, without the closed one; the middle school goes by its primary school's name."""
    rows = establishment_export.filter(F.col("establishment_id") != CLOSED_ESTABLISHMENT).select(
        F.col("establishment_id").cast("int").alias("establishment_id"), "school_year", strip_control("establishment_name").alias("name"))
    best = dedupe_by_key(rows, "establishment_id", prefer=["school_year", "name"])
    return best.select("establishment_id", F.replace("name", F.lit("COLLEGE"), F.lit("PRIMARY")).alias("establishment"))


def form_teachers(form_teacher_export: DataFrame) -> DataFrame:
    """``teacher_id`` with the staff member and class of the latest school year, both from one row."""
    rows = form_teacher_export.select(F.col("form_teacher_id").alias("teacher_id"), "school_year", "staff_id", "class_id")
    return dedupe_by_key(rows, "teacher_id", prefer=["school_year", "staff_id", "class_id"]).drop("school_year")
