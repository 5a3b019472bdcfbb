"""Measures of the reporting model and the reports built from them.

Rules shared by every measure (BLANK in the reporting model is NULL here):

- a sum or distinct count over no rows is NULL;
- "blank add/subtract" treats one NULL side as 0 and is NULL only when both are;
- a ratio is NULL for a NULL or zero denominator;
- year-to-date restarts each 1 January; prior year re-evaluates the measure on
  the period one year earlier (a join on the shifted period, never ``lag``);
- ratios and distinct counts are recomputed at each grain, never summed.

A measure is computed per fact with one ``groupBy`` over the requested grain
(``by``) after the fact is given the attributes it needs; measures of
different facts are lined up with ``drill_across`` (null-safe full joins of
already aggregated tables), so a fact is never joined row-by-row to another.
Time intelligence then runs on the small aggregated table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import school_year_of
from ..functions.money import MONEY_TOTAL
from ..operators.aggregates import hierarchy_rollup
from ..operators.joins import drill_across
from .reports import level_name

RENT_ANNUAL = rules.RENT_MONTHLY * 12


def blank_add(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def blank_sub(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL for a NULL or zero denominator."""
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(num.cast("double") / den.cast("double"))


def money(c: Column) -> Column:
    return c.cast(MONEY_TOTAL)


def distinct_count_if(cond: Column, value: Column) -> Column:
    """Distinct ``value`` among rows where ``cond`` holds, NULL counted as one value; NULL over no rows."""
    hit = F.count_if(cond)
    has_null = F.max(F.when(cond & value.isNull(), 1).otherwise(0))
    return F.when(hit > 0, F.count_distinct(F.when(cond, value)) + has_null).cast("bigint")


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add year, month and school_year of a date column."""
    d = F.col(date_col)
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("school_year", school_year_of(d))


# Base aggregates per fact ---------------------------------------------------------

def revenue_by(student_invoices: DataFrame, by: list[str]) -> DataFrame:
    """Total student revenue (and tuition revenue, the same sum) per ``by``."""
    return with_calendar(student_invoices, "invoice_date").groupBy(*by).agg(money(F.sum("total")).alias("student_revenue"))


def payroll_by(payroll: DataFrame, by: list[str]) -> DataFrame:
    """Total payroll, teaching and non-teaching costs per ``by`` (rows without a pay date count in no month)."""
    t = F.col("profession_type_id")
    df = with_calendar(payroll, "pay_date")
    if any(c in ("year", "month", "school_year") for c in by):
        df = df.filter(F.col("pay_date").isNotNull())
    return df.groupBy(*by).agg(
        money(F.sum("amount")).alias("total_payroll"),
        money(F.sum(F.when(t == 1, F.col("amount")))).alias("teaching_costs"),
        money(F.sum(F.when(~t.eqNullSafe(F.lit(1)), F.col("amount")))).alias("non_teaching_costs"),
    )


def profitability(student_invoices: DataFrame, payroll: DataFrame, by: list[str]) -> DataFrame:
    """Revenue, payroll split, rent and EBITDAR/EBITDA measures per ``by``."""
    rev = revenue_by(student_invoices, by)
    pay = payroll_by(payroll, by)
    both = drill_across([rev, pay], by)
    costs = money(blank_add(F.col("teaching_costs"), F.col("non_teaching_costs")))
    ebitdar = money(blank_sub(F.col("student_revenue"), F.col("costs_excl_rent")))
    return (
        both.withColumn("costs_excl_rent", costs)
        .withColumn("rent_monthly", F.lit(rules.RENT_MONTHLY).cast(MONEY_TOTAL))
        .withColumn("rent_annual", F.lit(RENT_ANNUAL).cast(MONEY_TOTAL))
        .withColumn("ebitdar", ebitdar)
        .withColumn("ebitdar_margin", ratio(F.col("ebitdar"), F.col("student_revenue")))
        .withColumn("ebitda", money(blank_sub(F.col("ebitdar"), F.lit(RENT_ANNUAL))))
    )


# Time intelligence on a monthly table ------------------------------------------------

def month_spine(monthly: DataFrame) -> DataFrame:
    """Every (year, month) from January of the first year to December of the last year present."""
    bounds = monthly.agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    years = bounds.select(F.explode(F.sequence("y0", "y1")).alias("year"))
    return years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


def year_to_date(c: str, by_year: list[str]) -> Column:
    """Running sum from January through the row's month within its year (NULLs ignored; NULL if all NULL)."""
    w = Window.partitionBy(*by_year).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(c).over(w)


def prior_year(df: DataFrame, cols: list[str], keys: list[str] | None = None, suffix: str = "_py") -> DataFrame:
    """Join each row to the row of the same month one year earlier, adding ``<col><suffix>`` columns."""
    keys = keys or []
    prev = df.select((F.col("year") + 1).alias("__y"), F.col("month").alias("__m"), *[F.col(k).alias(f"__k_{k}") for k in keys],
                     *[F.col(c).alias(c + suffix) for c in cols])
    cond = [df["year"] == prev["__y"], df["month"] == prev["__m"]] + [df[k].eqNullSafe(prev[f"__k_{k}"]) for k in keys]
    joined = df.join(prev, reduce(lambda a, b: a & b, cond), "left")
    return joined.drop("__y", "__m", *[f"__k_{k}" for k in keys])


def ytd_py_report(monthly: DataFrame, value: str) -> DataFrame:
    """value, value_ytd, value_py, value_yoy, value_yoy_pct per month of a gap-free spine."""
    full = month_spine(monthly).join(monthly, ["year", "month"], "left")
    full = full.withColumn(f"{value}_ytd", money(year_to_date(value, ["year"])))
    full = prior_year(full, [value])
    yoy = money(blank_sub(F.col(value), F.col(f"{value}_py")))
    return full.select(
        "year", "month", value, f"{value}_ytd", f"{value}_py", yoy.alias(f"{value}_yoy"),
        ratio(yoy, F.col(f"{value}_py")).alias(f"{value}_yoy_pct"),
    )


# Reports ---------------------------------------------------------------------

def monthly_profitability(student_invoices: DataFrame, payroll: DataFrame) -> DataFrame:
    p = profitability(student_invoices, payroll, ["year", "month"])
    return p.select("year", "month", "student_revenue", "total_payroll", "teaching_costs", "non_teaching_costs",
                    "costs_excl_rent", "rent_monthly", "rent_annual", "ebitdar", "ebitdar_margin", "ebitda")


def revenue_ytd_py(student_invoices: DataFrame) -> DataFrame:
    monthly = revenue_by(student_invoices, ["year", "month"]).withColumnRenamed("student_revenue", "revenue")
    return ytd_py_report(monthly, "revenue")


def payroll_ytd_py(payroll: DataFrame) -> DataFrame:
    monthly = payroll_by(payroll, ["year", "month"]).select("year", "month", F.col("total_payroll").alias("payroll"))
    return ytd_py_report(monthly, "payroll")


def ebitda_ytd_py(student_invoices: DataFrame, payroll: DataFrame) -> DataFrame:
    p = profitability(student_invoices, payroll, ["year", "month"]).select("year", "month", "ebitdar", "ebitdar_margin", "ebitda")
    p = p.withColumn("__ytd", year_to_date("ebitdar", ["year"]))
    p = prior_year(p, ["ebitdar", "ebitdar_margin"])
    ebitda_py = money(F.coalesce(F.col("ebitdar_py"), F.lit(0)) - F.lit(RENT_ANNUAL))
    yoy = money(F.col("ebitda") - ebitda_py)
    return p.select(
        "year", "month", "ebitda",
        money(F.coalesce(F.col("__ytd"), F.lit(0)) - F.lit(RENT_ANNUAL)).alias("ebitda_ytd"),
        ebitda_py.alias("ebitda_py"),
        yoy.alias("ebitda_yoy"),
        ratio(yoy, ebitda_py).alias("ebitda_yoy_pct"),
        F.col("ebitdar_margin_py").alias("ebitdar_margin_ly"),
    )


def previous_school_year(sy: Column) -> Column:
    start = F.substring(sy, 1, 4).cast("int")
    return F.concat((start - 1).cast("string"), F.lit("-"), start.cast("string"))


def students_utilization(student_invoices: DataFrame, class_targets: DataFrame) -> DataFrame:
    """Distinct invoiced pupils per school year against total capacity, with last year's values.

    Capacity has no link to dates in the model: it is the sum over every
    target row, the same in every row, computed once as a scalar.
    """
    capacity = class_targets.agg(F.sum("maximum_count").cast("bigint")).first()[0]
    per_year = with_calendar(student_invoices, "invoice_date").groupBy("school_year").agg(
        F.count_distinct("pupil_id").cast("bigint").alias("students_count"))
    prev = per_year.select(F.col("school_year").alias("__sy"), F.col("students_count").alias("students_count_ly"))
    out = per_year.join(prev, previous_school_year(per_year["school_year"]) == prev["__sy"], "left")
    cap = F.lit(capacity).cast("bigint")
    return out.select(
        "school_year", "students_count", cap.alias("student_capacity"), ratio(F.col("students_count"), cap).alias("utilization"),
        "students_count_ly", cap.alias("student_capacity_ly"), ratio(F.col("students_count_ly"), cap).alias("utilization_ly"),
    )


def utilization_by_class(student_invoices: DataFrame, class_targets: DataFrame) -> DataFrame:
    counts = student_invoices.groupBy("class_key").agg(F.count_distinct("pupil_id").cast("bigint").alias("students_count"))
    t = class_targets.select("class_key", "school_year", "class_id", "target_count", "maximum_count")
    j = t.join(counts, "class_key", "left").withColumn("students_count", F.coalesce("students_count", F.lit(0)).cast("bigint"))
    return j.select(
        "class_key", "school_year", "class_id", "students_count", "target_count", "maximum_count",
        ratio(F.col("students_count"), F.col("maximum_count")).alias("utilization"),
        ratio(F.col("students_count"), F.col("target_count")).alias("target_fill"),
    )


def _with_class(student_invoices: DataFrame, classes: DataFrame, how: str = "inner") -> DataFrame:
    cls = classes.select(F.col("class_id").cast("bigint").alias("class_id"), "level_id", "establishment_id")
    return student_invoices.join(F.broadcast(cls), "class_id", how)


def tuition_per_student_by_level(student_invoices: DataFrame, classes: DataFrame) -> DataFrame:
    df = with_calendar(_with_class(student_invoices, classes), "invoice_date").withColumn("level", level_name(F.col("level_id")))
    g = df.groupBy("school_year", "level").agg(
        money(F.sum("total")).alias("tuition_revenue"), F.count_distinct("pupil_id").cast("bigint").alias("students_count"))
    return g.withColumn("tuition_per_student", ratio(F.col("tuition_revenue"), F.col("students_count")))


def payroll_share_by_establishment(student_invoices: DataFrame, classes: DataFrame, payroll: DataFrame) -> DataFrame:
    """Payroll as a share of tuition per calendar year and establishment (NULL establishment for no known class)."""
    tuition = (_with_class(student_invoices, classes, "left")
               .groupBy(F.year("invoice_date").alias("year"), "establishment_id")
               .agg(money(F.sum("total")).alias("tuition_revenue")))
    cls = classes.select(F.col("class_id").cast("bigint").alias("class_id"), "establishment_id")
    pay = (payroll.drop("establishment_id").join(F.broadcast(cls), "class_id", "left")
           .groupBy(F.year("pay_date").alias("year"), "establishment_id")
           .agg(money(F.sum("amount")).alias("total_payroll")))
    both = drill_across([tuition, pay], ["year", "establishment_id"])
    return both.select("year", "establishment_id", "tuition_revenue", "total_payroll",
                       ratio(F.col("total_payroll"), F.col("tuition_revenue")).alias("payroll_share"))


def staff_counts_by_month(payroll: DataFrame) -> DataFrame:
    t, pid = F.col("profession_type_id"), F.col("personnel_id")
    df = payroll.filter(F.col("pay_date").isNotNull())
    return df.groupBy(F.year("pay_date").alias("year"), F.month("pay_date").alias("month")).agg(
        distinct_count_if(t == 1, pid).alias("teachers_count"),
        distinct_count_if(~t.eqNullSafe(F.lit(1)), pid).alias("non_teaching_count"),
    )


def calendar_rollup(fact: DataFrame, date_col: str, sums: dict, distinct_counts: dict | None = None) -> DataFrame:
    """Measures along the calendar hierarchy: year, month, date, with subtotals and a grand total."""
    df = fact.select(F.year(date_col).alias("year"), F.month(date_col).alias("month"), F.col(date_col).alias("date"),
                     *set(sums.values()) | set((distinct_counts or {}).values()))
    return hierarchy_rollup(df, ["year", "month", "date"], sums=sums, distinct_counts=distinct_counts)


def school_year_rollup(fact: DataFrame, date_col: str, sums: dict, distinct_counts: dict | None = None) -> DataFrame:
    """Measures along the school-year hierarchy: school year (from 1 August), calendar year, month."""
    df = fact.select(school_year_of(date_col).alias("school_year"), F.year(date_col).alias("year"),
                     F.month(date_col).alias("month"), *set(sums.values()) | set((distinct_counts or {}).values()))
    return hierarchy_rollup(df, ["school_year", "year", "month"], sums=sums, distinct_counts=distinct_counts)


def structure_rollup(fact: DataFrame, classes: DataFrame, sums: dict, distinct_counts: dict | None = None) -> DataFrame:
    """Measures along the school structure: establishment, level, class; facts without a known class drop out."""
    df = _with_class(fact, classes).select(
        "establishment_id", "level_id", F.col("class_id").cast("int").alias("class_id"),
        *set(sums.values()) | set((distinct_counts or {}).values()))
    return hierarchy_rollup(df, ["establishment_id", "level_id", "class_id"], sums=sums, distinct_counts=distinct_counts)


def geography_rollup(fact: DataFrame, guardian_years: DataFrame, households: DataFrame, towns: DataFrame,
                     sums: dict) -> DataFrame:
    """Sums by where the paying household lives: country, town, department, postcode, with subtotals.

    The fact is summed per guardian key first, so the lookups through
    guardians and households join one row per guardian instead of one per
    fact row; the town table is a fixed code list and is broadcast.
    """
    per_guardian = fact.groupBy("guardian_key").agg(*[F.sum(src).alias(src) for src in set(sums.values())])
    g = guardian_years.select("guardian_key", "household_id")
    h = households.select("household_id", "town_id")
    t = towns.select("town_id", "country", F.col("town").alias("__town"), "department", "postcode")
    df = (per_guardian.join(g, "guardian_key", "left").join(h, "household_id", "left")
          .join(F.broadcast(t), "town_id", "left")
          .select("country", F.col("__town").alias("town"), "department", "postcode", *set(sums.values())))
    return hierarchy_rollup(df, ["country", "town", "department", "postcode"], sums=sums)


def calendar_rollup_revenue(student_invoices: DataFrame) -> DataFrame:
    return calendar_rollup(student_invoices, "invoice_date", {"revenue": "total"})


def school_year_rollup_revenue(student_invoices: DataFrame) -> DataFrame:
    return school_year_rollup(student_invoices, "invoice_date", {"revenue": "total"})


def structure_rollup_revenue(student_invoices: DataFrame, classes: DataFrame) -> DataFrame:
    return structure_rollup(student_invoices, classes, {"revenue": "total"}, {"students_count": "pupil_id"})


def geography_rollup_revenue(student_invoices: DataFrame, guardian_years: DataFrame, households: DataFrame,
                             towns: DataFrame) -> DataFrame:
    """Student revenue by where the paying household lives."""
    return geography_rollup(student_invoices, guardian_years, households, towns, {"revenue": "total"})


def revenue_by_guardian_profession(student_invoices_y: DataFrame, guardian_years: DataFrame) -> DataFrame:
    g = guardian_years.select("guardian_key", "profession_id")
    df = student_invoices_y.join(g, "guardian_key", "left")
    return df.groupBy("school_year", "profession_id").agg(
        money(F.sum("total")).alias("revenue"),
        F.count_distinct("pupil_id").cast("bigint").alias("students_count"),
        F.count_distinct("guardian_id").cast("bigint").alias("guardians_count"),
    )


def level_ledger_by_month(level_ledger: DataFrame) -> DataFrame:
    return level_ledger.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "level_id").agg(
        money(F.sum("total")).alias("net_total"), F.count(F.lit(1)).cast("bigint").alias("postings"))


def services_revenue_discounts_by_month(service_lines: DataFrame, services: DataFrame) -> DataFrame:
    s = services.select("service_id", "service")
    df = service_lines.join(F.broadcast(s), "service_id", "left")
    return df.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "service").agg(
        money(F.sum("total")).alias("services_revenue"), money(F.sum("discount")).alias("total_discounts"))


def revenue_by_meal_plan(student_invoices_y: DataFrame, meal_plans: DataFrame) -> DataFrame:
    m = meal_plans.select(F.col("meal_plan_id").cast("bigint").alias("meal_plan_id"), "meal_plan")
    df = student_invoices_y.join(F.broadcast(m), "meal_plan_id", "left")
    return df.groupBy("school_year", "meal_plan").agg(
        money(F.sum("total")).alias("revenue"), F.count_distinct("pupil_id").cast("bigint").alias("students_count"))


def payroll_by_profession_type_month(payroll: DataFrame) -> DataFrame:
    df = payroll.filter(F.col("pay_date").isNotNull())
    return df.groupBy(F.year("pay_date").alias("year"), F.month("pay_date").alias("month"), "profession_type_id", "currency").agg(
        money(F.sum("amount")).alias("total_amount"),
        F.count_distinct("personnel_id").cast("bigint").alias("staff_count"),
        F.count(F.lit(1)).cast("bigint").alias("pay_rows"),
    )


def students_count_approx(student_invoices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct invoiced pupils per calendar month (HyperLogLog++).

    Sketches merge map-side, so the per-month state is a few kilobytes
    whatever the number of pupils; ``relative_error`` is the sketch's
    standard error.
    """
    return student_invoices.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")).agg(
        F.approx_count_distinct("pupil_id", rsd=relative_error).cast("bigint").alias("students_count_estimate"))


def pupil_retention_by_school_year(student_invoices_y: DataFrame) -> DataFrame:
    """Pupils invoiced in a school year and how many of them are invoiced again the next school year.

    Both sides are reduced to distinct (school year, pupil) first; the
    self-join on (next year, pupil) is then one-to-one.
    """
    pupils = student_invoices_y.select("school_year", "pupil_id").distinct()
    nxt = pupils.select(F.col("school_year").alias("__next"), F.col("pupil_id").alias("__pid"), F.lit(1).alias("__back"))
    start = F.substring(pupils["school_year"], 1, 4).cast("int")
    following = F.concat((start + 1).cast("string"), F.lit("-"), (start + 2).cast("string"))
    joined = pupils.join(nxt, (following == nxt["__next"]) & (pupils["pupil_id"] == nxt["__pid"]), "left")
    g = joined.groupBy("school_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("pupils"),
        F.count("__back").cast("bigint").alias("retained_next_year"),
    )
    return g.withColumn("retention_rate", ratio(F.col("retained_next_year"), F.col("pupils")))


def establishment_measures(student_invoices: DataFrame, classes: DataFrame, payroll: DataFrame, year: int, from_month: int, to_month: int,
                           profession_type_id: int | None = None) -> DataFrame:
    """Revenue, head count and payroll of each establishment and month of a period, all months present.

    Year-to-date revenue starts in January and prior-year revenue a year
    earlier, whatever the period. ``profession_type_id`` narrows the payroll
    but for teaching costs. Rows of no known class form the NULL establishment.
    """
    place = classes.filter("class_id != 0").select("class_id", "establishment_id")

    def by_month(fact: DataFrame, date_col: str, of_year: int, *sums: Column) -> DataFrame:
        month = F.month(date_col)
        rows = fact.filter((F.year(date_col) == of_year) & (month <= to_month)).withColumn("month", month)
        return rows.drop("establishment_id").join(F.broadcast(place), "class_id", "left").groupBy("establishment_id", "month").agg(*sums)

    wanted = F.lit(True) if profession_type_id is None else F.col("profession_type_id") == profession_type_id
    known = place.select("establishment_id").union(place.sparkSession.range(1).select(F.lit(None).cast("int"))).distinct()
    parts = [
        known.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(to_month)))),
        by_month(student_invoices, "invoice_date", year, money(F.sum("total")).alias("student_revenue"), F.count_distinct("pupil_id").alias("students_count")),
        by_month(student_invoices, "invoice_date", year - 1, money(F.sum("total")).alias("revenue_py")),
        by_month(payroll, "pay_date", year, money(F.sum(F.when(wanted, F.col("amount")))).alias("total_payroll"),
                 money(F.sum(F.when(F.col("profession_type_id") == 1, F.col("amount")))).alias("teaching_costs")),
    ]
    values = ["student_revenue", "revenue_py", "students_count", "total_payroll", "teaching_costs"]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("establishment_id", "month").agg(*[F.max(c).alias(c) for c in values])
    so_far = Window.partitionBy("establishment_id").orderBy("month")
    months = months.withColumn("revenue_ytd", money(F.sum("student_revenue").over(so_far))).filter(F.col("month") >= from_month)
    return months.select(
        "establishment_id", F.lit(year).alias("year"), "month", "student_revenue", "revenue_ytd", "revenue_py",
        money(blank_sub(F.col("student_revenue"), F.col("revenue_py"))).alias("revenue_yoy"), "students_count", "total_payroll", "teaching_costs",
        F.try_divide(F.col("total_payroll").cast("double"), F.col("student_revenue").cast("double")).alias("payroll_share"))
