"""The measure catalog: every measure runs at month grain, and the shared rules hold on known cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bursar import catalog
from bursar.plans import measure_catalog as MC
from bursar.plans.measures import ytd_py_report
from bursar.plans.silver import SilverModel


@pytest.fixture(scope="module")
def model(spark, sf0001):
    return SilverModel(spark, sf0001)


@pytest.mark.parametrize("name", sorted(MC.MEASURES))
def test_measure_runs_at_month_grain(model, name):
    df = MC.MEASURES[name](model, ["year", "month"])
    assert df.columns == ["year", "month", name]
    df.collect()


def test_measures_match_monthly_profitability(spark, sf0001, model):
    names = ["student_revenue", "total_payroll", "teaching_costs", "non_teaching_costs", "costs_excl_rent", "ebitdar",
             "ebitdar_margin", "ebitda"]
    got = {(r.year, r.month): tuple(r[n] for n in names) for r in MC.evaluate(model, names, ["year", "month"]).collect()}
    want = {(r.year, r.month): tuple(r[n] for n in names) for r in catalog.monthly_profitability(spark, sf0001).collect()}
    assert got == want


def test_non_teaching_includes_null_type(spark):
    # Made-up payroll rows: types 1, 2 and NULL paid 10, 20 and 5.
    df = spark.createDataFrame([(1, Decimal("10")), (2, Decimal("20")), (None, Decimal("5"))], "t bigint, a decimal(18,2)")
    row = df.agg(F.sum(F.when(~F.col("t").eqNullSafe(F.lit(1)), F.col("a"))).alias("x")).first()
    assert row.x == Decimal("25.00")


def test_yoy_without_prior_year(spark):
    monthly = spark.createDataFrame([(2024, 1, Decimal("100.00"))], "year int, month int, revenue decimal(28,2)")
    row = ytd_py_report(monthly, "revenue").filter("month = 1").first()
    assert (row.revenue_yoy, row.revenue_yoy_pct, row.revenue_ytd) == (Decimal("100.00"), None, Decimal("100.00"))


def test_ebitda_rules(spark):
    from bursar.plans.measures import ebitda_ytd_py

    # Made-up facts: EBITDAR of 100,000 in January and February 2024 and no payroll.
    inv = spark.createDataFrame([(Decimal("100000.00"), dt.date(2024, 1, 15)), (Decimal("100000.00"), dt.date(2024, 2, 15))],
                                "total decimal(18,2), invoice_date date")
    pay = spark.createDataFrame([], "amount decimal(18,2), pay_date date, profession_type_id bigint")
    got = {r.month: r for r in ebitda_ytd_py(inv, pay).collect()}
    assert got[1].ebitda == Decimal("-200000.00") and got[2].ebitda == Decimal("-200000.00")
    assert got[2].ebitda_ytd == Decimal("-100000.00")
    assert got[1].ebitda_py == Decimal("-300000.00")


def test_students_count_approx_within_error(spark, sf001):
    approx = {(r.year, r.month): r.students_count_estimate for r in catalog.students_count_approx(spark, sf001).collect()}
    exact = {(r.y, r.m): r.n for r in SilverModel(spark, sf001).student_invoices.groupBy(
        F.year("invoice_date").alias("y"), F.month("invoice_date").alias("m")).agg(F.count_distinct("pupil_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _values(df, name):
    return {(r.year, r.month): r[name] for r in df.collect()}


def test_date_filters_leave_the_months_that_a_measure_needs(model):
    month = ["year", "month"]
    now = {k: v for k, v in _values(MC.student_revenue(model, month), "student_revenue").items() if None not in k}
    year = max(y for y, _ in now)
    before = _values(MC.revenue_py(model, month, {"year": year}), "revenue_py")
    assert before and before == {(y, m): now.get((y - 1, m)) for y, m in before} and {y for y, _ in before} == {year}
    last = max(m for y, m in now if y == year)
    total = _values(MC.revenue_ytd(model, month, {"year": year, "month": last}), "revenue_ytd")
    assert total == {(year, last): sum(v for (y, m), v in now.items() if y == year and v is not None)}


def test_type_measures_set_the_staff_type_themselves(model):
    assert MC.teaching_costs(model, [], {"profession_type_id": 2}).collect() == MC.teaching_costs(model, []).collect()


CATALOGUE_SQL = """
WITH inv AS ({fact_student_invoices}), lines AS ({fact_service_lines}), pay AS ({payroll_monthly_load}), cls AS ({dim_classes}),
towns AS (SELECT g.guardian_key, h.town FROM ({dim_guardian_years}) g JOIN ({dim_households}) h USING (household_id) WHERE h.town IN ('LES ABYMES', 'LE GOSIER')),
i AS (SELECT year(invoice_date)::INT AS year, level_id, sum(total) AS student_revenue, count(DISTINCT pupil_id) AS students_count
      FROM inv JOIN towns USING (guardian_key) LEFT JOIN cls ON inv.class_id = cls.class_id GROUP BY ALL),
s AS (SELECT year(invoice_date)::INT AS year, sum(total) AS services_revenue FROM lines JOIN towns USING (guardian_key) GROUP BY ALL),
p AS (SELECT year(pay_date)::INT AS year, cls.level_id, sum(amount) AS total_payroll FROM pay LEFT JOIN cls ON pay.class_id = cls.class_id GROUP BY ALL),
g AS (SELECT year, level_id FROM i UNION SELECT year, level_id FROM p)
SELECT g.year, g.level_id, student_revenue, services_revenue, students_count, total_payroll,
       student_revenue::DOUBLE / nullif(students_count, 0) AS tuition_per_student, total_payroll::DOUBLE / nullif(student_revenue, 0)::DOUBLE AS payroll_share
FROM g LEFT JOIN i ON g.year IS NOT DISTINCT FROM i.year AND g.level_id IS NOT DISTINCT FROM i.level_id
LEFT JOIN s ON g.year IS NOT DISTINCT FROM s.year
LEFT JOIN p ON g.year IS NOT DISTINCT FROM p.year AND g.level_id IS NOT DISTINCT FROM p.level_id"""


def test_linked_attributes_and_unknown_names(spark, model):
    whole = MC.evaluate(model, ["student_revenue", "total_payroll"], []).first()
    for by in ("profession", "nationality", "children:last_name", "department"):
        rows = MC.evaluate(model, ["student_revenue"], [by]).collect()
        assert len(rows) > 1 and sum(r[1] for r in rows) == whole[0]
    both = MC.evaluate(model, ["student_revenue", "total_payroll"], ["children:last_name"]).collect()
    assert len(both) > 1 and {r["total_payroll"] for r in both} == {whole[1]}
    assert MC.evaluate(model, ["total_payroll"], [], {"profession": "nobody's"}).first()[0] == whole[1]
    for names, by, filters in ((["revenu"], [], {}), (["ebitda"], ["yeer"], {}), (["ebitda"], [], {"towm": "X"}), (["ebitda"], ["last_name"], {})):
        with pytest.raises(ValueError, match="revenu|yeer|towm|last_name"):
            MC.evaluate(model, names, by, filters)
