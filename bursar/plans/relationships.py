"""How the tables of the reporting model hang together, and attributes fetched along those links.

Every link leads from many rows to one, so an attribute of a linked table can
be added to a fact without changing its rows. Which way to go is searched for,
nearest table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .silver import SilverModel

# Of each table, the columns that name a row of another one, with that table and its key.
LINKS: dict[str, list[tuple[str, str, str]]] = {
    "student_invoices": [("class_id", "classes", "class_id"), ("guardian_key", "guardian_years", "guardian_key"),
                         ("pupil_id", "children", "pupil_id"), ("meal_plan_id", "meal_plans", "meal_plan_id")],
    "service_lines": [("guardian_key", "guardian_years", "guardian_key"), ("service_id", "services", "service_id")],
    "payroll": [("class_id", "classes", "class_id"), ("personnel_id", "personnel", "staff_id"), ("personnel_key", "staff_years", "staff_key")],
    "class_targets": [("class_id", "classes", "class_id")],
    "classes": [("level_id", "levels", "level_id"), ("establishment_id", "establishments", "establishment_id")],
    "guardian_years": [("household_id", "households", "household_id"), ("profession_id", "professions", "profession_id"),
                       ("guardian_id", "parents", "guardian_id")],
    "households": [("town_id", "towns", "town_id")],
    "children": [("nationality_code", "countries", "country_id")],
}
# Columns that mean another person or place in each table; they are asked for as ``table:column``.
PERSONAL = {"last_name", "first_name", "full_name", "phone", "email", "birth_date", "age", "entry_date", "exit_date"}
# A staff member's own town is no attribute of what a household is billed.
APART = {("staff_years", "town")}


def _holds(m: SilverModel, table: str, attribute: str) -> bool:
    wanted, _, column = attribute.rpartition(":")
    if wanted:
        return wanted == table and column in getattr(m, table).columns
    return column not in PERSONAL and (table, column) not in APART and column in getattr(m, table).columns


def route(m: SilverModel, table: str, attribute: str) -> list[tuple[str, str, str]] | None:
    """The links to follow from ``table`` to the nearest one that holds ``attribute``; None if no way leads there."""
    found: list[tuple[str, list]] = [(table, [])]
    for at, way in found:
        for link in LINKS.get(at, []):
            if _holds(m, link[1], attribute):
                return [*way, link]
            found.append((link[1], [*way, link]))
    return None


def with_attribute(m: SilverModel, rows: DataFrame, table: str, attribute: str) -> DataFrame | None:
    """``rows`` of ``table`` with one more column, NULL where a lookup fails; None if no link leads to the attribute."""
    if attribute in rows.columns:
        return rows
    way = route(m, table, attribute)
    if way is None:
        return None
    # The tables along the way are joined from the far end, so that the rows themselves are joined once.
    lookup = None
    for link, target, key in reversed(way):
        dim = getattr(m, target)
        if lookup is None:
            lookup = dim.select(F.col(key).alias("__key"), F.col(attribute.rpartition(":")[2]).alias("__value"))
        else:
            lookup = dim.select(F.col(key).alias("__own"), F.col(onward).alias("__next")).join(
                lookup.withColumnRenamed("__key", "__next"), "__next", "left").select(F.col("__own").alias("__key"), "__value")
        onward = link
    named = rows.withColumn("__key", F.col(onward).try_cast(lookup.schema["__key"].dataType))
    return named.join(lookup, "__key", "left").withColumnRenamed("__value", attribute).drop("__key")
