"""The reporting model's 36 measures, each as ``measure(model, by, filters) -> DataFrame``.

``by`` lists grouping attributes and ``filters`` maps an attribute to a value
or a list of values. Attributes are the columns of the facts and of all tables
that ``plans.relationships`` links to them, and the calendar's ``year``,
``month``, ``date`` and ``school_year`` of an invoice or a payment. A fact
without a link to an attribute ignores it: filters leave it whole, and its
value repeats in every group. An attribute that no fact has is an error.

Every measure returns the ``by`` columns and one column named after the
measure. Base measures aggregate one fact; derived measures line base
measures up with ``drill_across`` at the same grain and combine them with the
blank arithmetic of ``plans.measures``. Time-intelligence measures need
``year`` and ``month`` in ``by``.
"""

from __future__ import annotations

from functools import reduce, wraps
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import school_year_of
from ..functions.money import MONEY_TOTAL
from ..operators.joins import drill_across
from .measures import RENT_ANNUAL, blank_add, blank_sub, distinct_count_if, money, prior_year, ratio, year_to_date
from .relationships import route, with_attribute
from .silver import SilverModel


def _calendar(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return df.select("*", F.year(d).alias("year"), F.month(d).alias("month"), d.alias("date"),
                     school_year_of(d).alias("school_year"))


def _classes(m: SilverModel) -> DataFrame:
    return F.broadcast(m.classes.select(F.col("class_id").cast("bigint").alias("class_id"), "level_id", "establishment_id"))


def student_fact(m: SilverModel) -> DataFrame:
    return _calendar(m.student_invoices.join(_classes(m), "class_id", "left"), "invoice_date")


def service_fact(m: SilverModel) -> DataFrame:
    services = F.broadcast(m.services.select("service_id", "service"))
    return _calendar(m.service_lines.join(services, "service_id", "left"), "invoice_date")


def payroll_fact(m: SilverModel) -> DataFrame:
    p = m.payroll.drop("establishment_id", "level_id", "last_name", "first_name")
    return _calendar(p.join(_classes(m), "class_id", "left"), "pay_date")


def target_fact(m: SilverModel) -> DataFrame:
    t = m.class_targets.select(F.col("class_id").cast("bigint").alias("class_id"), "maximum_count", "target_count")
    return t.join(_classes(m), "class_id", "left")


FACTS: dict[str, Callable] = {"student_invoices": student_fact, "payroll": payroll_fact, "service_lines": service_fact, "class_targets": target_fact}


def _only(df: DataFrame, filters: dict) -> DataFrame:
    for c, v in filters.items():
        df = df.filter(F.col(f"`{c}`").isin(list(v)) if isinstance(v, (list, tuple, set)) else F.col(f"`{c}`") == F.lit(v))
    return df


def _sliced(m: SilverModel, fact: str, by: list[str], filters: dict | None) -> tuple[DataFrame, list[str]]:
    """The fact's rows under the filters that reach it, and those of ``by`` that it has."""
    df, filters = FACTS[fact](m), filters or {}
    for c in dict.fromkeys([*filters, *by]):
        more = with_attribute(m, df, fact, c)
        df = df if more is None else more
    if fact == "payroll" and {"month", "date"} & {*by}:
        df = df.filter(F.col("pay_date").isNotNull())  # a series over time has no place for undated pay
    return _only(df, {c: v for c, v in filters.items() if c in df.columns}), [c for c in by if c in df.columns]


def _groups(m: SilverModel, by: list[str], filters: dict | None) -> DataFrame:
    """The groups that occur in any dated fact which has all attributes of ``by``."""
    facts = [_sliced(m, fact, by, filters) for fact in ("student_invoices", "payroll", "service_lines")]
    found = [df.select(*[F.col(f"`{c}`") for c in by]) for df, own in facts if own == by]
    if not found:
        raise ValueError(f"no fact has all of {by}")
    return reduce(DataFrame.union, found).distinct()


def _agg(m: SilverModel, fact: str, by: list[str], filters: dict | None, name: str, expr: Column) -> DataFrame:
    df, own = _sliced(m, fact, by, filters)
    out = df.groupBy(*[F.col(f"`{c}`") for c in own]).agg(expr.alias(name))
    if own == by:
        return out
    groups = _groups(m, by, filters)
    if not own:
        return groups.withColumn(name, F.lit(out.first()[0]).cast(out.schema[name].dataType))
    out = out.toDF(*[f"__{i}" for i in range(len(own))], name)
    same = reduce(lambda x, y: x & y, [F.col(f"`{c}`").eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(own)])
    return groups.join(out, same, "left").select(*[F.col(f"`{c}`") for c in by], name)


# Base measures -------------------------------------------------------------------

def student_revenue(m, by, filters=None):
    return _agg(m, "student_invoices", by, filters, "student_revenue", money(F.sum("total")))


def tuition_revenue(m, by, filters=None):
    return student_revenue(m, by, filters).withColumnRenamed("student_revenue", "tuition_revenue")


def services_revenue(m, by, filters=None):
    return _agg(m, "service_lines", by, filters, "services_revenue", money(F.sum("total")))


def total_discounts(m, by, filters=None):
    return _agg(m, "service_lines", by, filters, "total_discounts", money(F.sum("discount")))


def _any_type(filters):
    """The caller's filters without the staff type, which the measure sets itself."""
    return {c: v for c, v in (filters or {}).items() if c != "profession_type_id"}


def total_payroll(m, by, filters=None):
    return _agg(m, "payroll", by, filters, "total_payroll", money(F.sum("amount")))


def teaching_costs(m, by, filters=None):
    return _agg(m, "payroll", by, _any_type(filters), "teaching_costs", money(F.sum(F.when(F.col("profession_type_id") == 1, F.col("amount")))))


def non_teaching_costs(m, by, filters=None):
    cond = ~F.col("profession_type_id").eqNullSafe(F.lit(1))
    return _agg(m, "payroll", by, _any_type(filters), "non_teaching_costs", money(F.sum(F.when(cond, F.col("amount")))))


def students_count(m, by, filters=None):
    pid = F.col("pupil_id")
    expr = F.when(F.count(F.lit(1)) > 0, F.count_distinct(pid) + F.max(F.when(pid.isNull(), 1).otherwise(0))).cast("bigint")
    return _agg(m, "student_invoices", by, filters, "students_count", expr)


def student_capacity(m, by, filters=None):
    """Places in the classes; they have no date, so every date shows the same number."""
    return _agg(m, "class_targets", by, filters, "student_capacity", F.sum("maximum_count").cast("bigint"))


def teachers_count(m, by, filters=None):
    return _agg(m, "payroll", by, _any_type(filters), "teachers_count",
                distinct_count_if(F.col("profession_type_id") == 1, F.col("personnel_id")))


def non_teaching_count(m, by, filters=None):
    return _agg(m, "payroll", by, _any_type(filters), "non_teaching_count",
                distinct_count_if(~F.col("profession_type_id").eqNullSafe(F.lit(1)), F.col("personnel_id")))


# Derived measures ------------------------------------------------------------------

def _across(m, by, filters, *fns: Callable) -> DataFrame:
    parts = [f(m, by, filters) for f in fns]
    if by:
        return drill_across(parts, by)
    # Grand totals: one row each; stack them and fold into one row with a global aggregate.
    names = [c for p in parts for c in p.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def costs_excl_rent(m, by, filters=None):
    df = _across(m, by, filters, teaching_costs, non_teaching_costs)
    return df.select(*by, money(blank_add(F.col("teaching_costs"), F.col("non_teaching_costs"))).alias("costs_excl_rent"))


def rent_monthly(m, by, filters=None):
    return student_revenue(m, by, filters).select(*by, F.lit(rules.RENT_MONTHLY).cast(MONEY_TOTAL).alias("rent_monthly"))


def rent_annual(m, by, filters=None):
    return student_revenue(m, by, filters).select(*by, F.lit(RENT_ANNUAL).cast(MONEY_TOTAL).alias("rent_annual"))


def _profit(m, by, filters):
    df = _across(m, by, filters, student_revenue, teaching_costs, non_teaching_costs)
    costs = money(blank_add(F.col("teaching_costs"), F.col("non_teaching_costs")))
    return df.select(*by, "student_revenue", money(blank_sub(F.col("student_revenue"), costs)).alias("ebitdar"))


def ebitdar(m, by, filters=None):
    return _profit(m, by, filters).select(*by, "ebitdar")


def ebitdar_margin(m, by, filters=None):
    return _profit(m, by, filters).select(*by, ratio(F.col("ebitdar"), F.col("student_revenue")).alias("ebitdar_margin"))


def ebitda(m, by, filters=None):
    return _profit(m, by, filters).select(*by, money(blank_sub(F.col("ebitdar"), F.lit(RENT_ANNUAL))).alias("ebitda"))


def utilization(m, by, filters=None):
    df = _across(m, by, filters, students_count, student_capacity)
    return df.select(*by, ratio(F.col("students_count"), F.col("student_capacity")).alias("utilization"))


def tuition_per_student(m, by, filters=None):
    df = _across(m, by, filters, tuition_revenue, students_count)
    return df.select(*by, ratio(F.col("tuition_revenue"), F.col("students_count")).alias("tuition_per_student"))


def payroll_share(m, by, filters=None):
    df = _across(m, by, filters, total_payroll, tuition_revenue)
    return df.select(*by, ratio(F.col("total_payroll"), F.col("tuition_revenue")).alias("payroll_share"))


# Time intelligence -------------------------------------------------------------------

DATE_COLUMNS = ("year", "month", "school_year", "date")


def _over_time(measure: Callable) -> Callable:
    """Let a measure see every month, and apply the caller's date filters to its result.

    A year-to-date or prior-year value needs months that the filter leaves out.
    """

    @wraps(measure)
    def filtered(m, by, filters=None):
        dates = {c: v for c, v in (filters or {}).items() if c in DATE_COLUMNS}
        out = measure(m, by, {c: v for c, v in (filters or {}).items() if c not in dates})
        if "school_year" in dates and "school_year" not in by:
            out = out.withColumn("school_year", school_year_of(F.make_date("year", "month", F.lit(1))))
        if missing := [c for c in dates if c not in out.columns]:
            raise ValueError(f"the result has no {missing[0]} to filter by")
        return _only(out, dates).select(*by, measure.__name__)

    return filtered


def _filled(measure: Callable, m, by, filters) -> DataFrame:
    """A measure with a row for every month from its first to its last, in each of its groups."""
    rest = _need_month(by)
    base = measure(m, by, filters)
    month = F.col("year") * 12 + F.col("month") - 1
    first, last = base.agg(F.min(month), F.max(month)).first()
    if first is None:
        return base
    groups = base.select(*rest, F.lit(1).alias("__one")).distinct()
    months = groups.select(*rest, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("__at"))
    frame = months.select(*rest, F.floor(F.col("__at") / 12).cast("int").alias("year"), (F.col("__at") % 12 + 1).cast("int").alias("month"))
    keyed = base.withColumnsRenamed({c: f"__{c}" for c in by})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by])
    return frame.join(keyed, same, "left").select(base.columns)


def _need_month(by):
    if "year" not in by or "month" not in by:
        raise ValueError("time-intelligence measures need 'year' and 'month' in by")
    return [c for c in by if c not in ("year", "month")]


def _ytd(base: DataFrame, value: str, by, name: str) -> DataFrame:
    rest = _need_month(by)
    return base.select(*by, money(year_to_date(value, ["year", *rest])).alias(name))


def _py(base: DataFrame, value: str, by, name: str) -> DataFrame:
    rest = _need_month(by)
    return prior_year(base, [value], rest).select(*by, F.col(f"{value}_py").alias(name))


@_over_time
def revenue_ytd(m, by, filters=None):
    return _ytd(_filled(student_revenue, m, by, filters), "student_revenue", by, "revenue_ytd")


@_over_time
def revenue_py(m, by, filters=None):
    return _py(_filled(student_revenue, m, by, filters), "student_revenue", by, "revenue_py")


@_over_time
def revenue_yoy(m, by, filters=None):
    rest = _need_month(by)
    df = prior_year(_filled(student_revenue, m, by, filters), ["student_revenue"], rest)
    return df.select(*by, money(blank_sub(F.col("student_revenue"), F.col("student_revenue_py"))).alias("revenue_yoy"))


@_over_time
def revenue_yoy_pct(m, by, filters=None):
    rest = _need_month(by)
    df = prior_year(_filled(student_revenue, m, by, filters), ["student_revenue"], rest)
    yoy = blank_sub(F.col("student_revenue"), F.col("student_revenue_py"))
    return df.select(*by, ratio(yoy, F.col("student_revenue_py")).alias("revenue_yoy_pct"))


@_over_time
def payroll_ytd(m, by, filters=None):
    return _ytd(_filled(total_payroll, m, by, filters), "total_payroll", by, "payroll_ytd")


@_over_time
def payroll_py(m, by, filters=None):
    return _py(_filled(total_payroll, m, by, filters), "total_payroll", by, "payroll_py")


@_over_time
def payroll_yoy(m, by, filters=None):
    rest = _need_month(by)
    df = prior_year(_filled(total_payroll, m, by, filters), ["total_payroll"], rest)
    return df.select(*by, money(blank_sub(F.col("total_payroll"), F.col("total_payroll_py"))).alias("payroll_yoy"))


@_over_time
def payroll_yoy_pct(m, by, filters=None):
    rest = _need_month(by)
    df = prior_year(_filled(total_payroll, m, by, filters), ["total_payroll"], rest)
    yoy = blank_sub(F.col("total_payroll"), F.col("total_payroll_py"))
    return df.select(*by, ratio(yoy, F.col("total_payroll_py")).alias("payroll_yoy_pct"))


@_over_time
def ebitda_ytd(m, by, filters=None):
    rest = _need_month(by)
    base = _filled(ebitdar, m, by, filters)
    running = year_to_date("ebitdar", ["year", *rest])
    return base.select(*by, money(F.coalesce(running, F.lit(0)) - F.lit(RENT_ANNUAL)).alias("ebitda_ytd"))


def _ebitda_py_col() -> Column:
    return money(F.coalesce(F.col("ebitdar_py"), F.lit(0)) - F.lit(RENT_ANNUAL))


@_over_time
def ebitda_py(m, by, filters=None):
    rest = _need_month(by)
    return prior_year(_filled(ebitdar, m, by, filters), ["ebitdar"], rest).select(*by, _ebitda_py_col().alias("ebitda_py"))


@_over_time
def ebitda_yoy(m, by, filters=None):
    rest = _need_month(by)
    df = prior_year(_filled(ebitdar, m, by, filters), ["ebitdar"], rest)
    now = money(blank_sub(F.col("ebitdar"), F.lit(RENT_ANNUAL)))
    return df.select(*by, money(now - _ebitda_py_col()).alias("ebitda_yoy"))


@_over_time
def ebitda_yoy_pct(m, by, filters=None):
    rest = _need_month(by)
    df = prior_year(_filled(ebitdar, m, by, filters), ["ebitdar"], rest)
    now = blank_sub(F.col("ebitdar"), F.lit(RENT_ANNUAL))
    return df.select(*by, ratio(now - _ebitda_py_col(), _ebitda_py_col()).alias("ebitda_yoy_pct"))


@_over_time
def ebitdar_margin_ly(m, by, filters=None):
    rest = _need_month(by)
    return prior_year(_filled(ebitdar_margin, m, by, filters), ["ebitdar_margin"], rest).select(
        *by, F.col("ebitdar_margin_py").alias("ebitdar_margin_ly"))


@_over_time
def students_count_ly(m, by, filters=None):
    """Distinct pupils one year earlier: by month (year, month) or by school year."""
    if "school_year" in by and "year" not in by:
        rest = [c for c in by if c != "school_year"]
        now = students_count(m, by, filters)
        prev = now.select(*rest, F.col("school_year").alias("__sy"), F.col("students_count").alias("students_count_ly"))
        start = F.substring(now["school_year"], 1, 4).cast("int")
        shifted = F.concat((start - 1).cast("string"), F.lit("-"), start.cast("string"))
        cond = [shifted == prev["__sy"]] + [now[c].eqNullSafe(prev[c]) for c in rest]
        return now.join(prev, reduce(lambda a, b: a & b, cond), "left").select(*[now[c] for c in by], "students_count_ly")
    rest = _need_month(by)
    return prior_year(_filled(students_count, m, by, filters), ["students_count"], rest).select(
        *by, F.col("students_count_py").alias("students_count_ly"))


def student_capacity_ly(m, by, filters=None):
    """Capacity has no date, so last year's capacity equals this year's."""
    return student_capacity(m, by, filters).withColumnRenamed("student_capacity", "student_capacity_ly")


@_over_time
def utilization_ly(m, by, filters=None):
    df = drill_across([students_count_ly(m, by, filters), student_capacity_ly(m, by, filters)], by)
    return df.select(*by, ratio(F.col("students_count_ly"), F.col("student_capacity_ly")).alias("utilization_ly"))


MEASURES: dict[str, Callable] = {
    "student_revenue": student_revenue, "tuition_revenue": tuition_revenue, "services_revenue": services_revenue,
    "total_discounts": total_discounts, "total_payroll": total_payroll, "teaching_costs": teaching_costs,
    "non_teaching_costs": non_teaching_costs, "costs_excl_rent": costs_excl_rent, "rent_monthly": rent_monthly,
    "rent_annual": rent_annual, "ebitdar": ebitdar, "ebitdar_margin": ebitdar_margin, "ebitda": ebitda,
    "students_count": students_count, "student_capacity": student_capacity, "utilization": utilization,
    "tuition_per_student": tuition_per_student, "payroll_share": payroll_share, "teachers_count": teachers_count,
    "non_teaching_count": non_teaching_count, "revenue_ytd": revenue_ytd, "revenue_py": revenue_py,
    "revenue_yoy": revenue_yoy, "revenue_yoy_pct": revenue_yoy_pct, "payroll_ytd": payroll_ytd,
    "payroll_py": payroll_py, "payroll_yoy": payroll_yoy, "payroll_yoy_pct": payroll_yoy_pct,
    "ebitda_ytd": ebitda_ytd, "ebitda_py": ebitda_py, "ebitda_yoy": ebitda_yoy, "ebitda_yoy_pct": ebitda_yoy_pct,
    "ebitdar_margin_ly": ebitdar_margin_ly, "students_count_ly": students_count_ly,
    "student_capacity_ly": student_capacity_ly, "utilization_ly": utilization_ly,
}


def evaluate(m: SilverModel, names: list[str], by: list[str], filters: dict | None = None) -> DataFrame:
    """Several measures at one grain, lined up without fan-out; an unknown measure or attribute is an error."""
    if unknown := [n for n in names if n not in MEASURES]:
        raise ValueError(f"unknown measure {unknown[0]!r}")
    for c in [*by, *(filters or {})]:
        if not any(c in fact(m).columns or route(m, name, c) for name, fact in FACTS.items()):
            raise ValueError(f"no fact has an attribute {c!r}")
    return _across(m, by, filters, *[MEASURES[n] for n in names])
