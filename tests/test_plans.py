"""Plan checks: no Python UDFs, no cartesian products, no unpartitioned window over a fact, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bursar import catalog
from bursar.operators.joins import new_rows
from bursar.plans.silver import SilverModel
from bursar.sources.sinks import empty_table

# Queries that only build a plan (the load jobs write tables and are checked elsewhere).
PURE = [
    "revenue_by_establishment", "revenue_by_level", "revenue_by_service", "student_info", "dim_classes",
    "dim_class_targets", "dim_households", "dim_staff_years", "dim_guardian_years", "dim_parents", "dim_children",
    "dim_enrolments", "fact_family_invoices", "fact_student_invoices", "fact_service_lines", "fact_level_ledger",
    "fact_billing_runs", "payroll_incoming", "service_category", "service_code_vocabulary", "monthly_profitability",
    "revenue_ytd_py", "payroll_ytd_py", "ebitda_ytd_py", "utilization_by_class", "tuition_per_student_by_level",
    "payroll_share_by_establishment", "staff_counts_by_month", "calendar_rollup_revenue", "school_year_rollup_revenue",
    "structure_rollup_revenue", "geography_rollup_revenue", "revenue_by_guardian_profession", "level_ledger_by_month",
    "services_revenue_discounts_by_month", "revenue_by_meal_plan", "payroll_by_profession_type_month",
    "students_count_approx", "classify_bank", "strip_control_chars", "dim_services", "dim_meal_plans", "dim_dates",
    "dim_school_years", "fact_quality_report",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_plan_is_jvm_only_and_joins_are_equi(spark, sf0001, name):
    plan = physical_plan(getattr(catalog, name)(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    df = catalog.revenue_by_establishment(spark, sf0001, 2025, 9)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The family invoice scan needs four of its five columns; the amount is never read.
    assert "amount_due:string,invoice_date" not in plan.split("family_invoice_export")[-1].split("\n")[0]


def test_no_window_over_facts(spark, sf0001):
    # De-duplication and dating use aggregates and joins, never a window over a fact.
    for name in ("fact_student_invoices", "fact_service_lines", "fact_family_invoices", "dim_guardian_years", "dim_children",
                 "dim_enrolments", "revenue_by_establishment"):
        plan = physical_plan(getattr(catalog, name)(spark, sf0001))
        assert "Window" not in plan, name


def test_invoice_repeats_are_removed_before_text_keys_are_added(spark, sf0001):
    m = SilverModel(spark, sf0001)
    plan = m.family_invoices._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line)
    repeats = next(i for i, line in enumerate(plan) if "Aggregate" in line)
    assert repeats > join and "guardian_key" not in plan[repeats].split("]")[0]


def test_new_rows_shuffle_each_side_once_and_need_no_join_with_an_empty_table(spark):
    # Made-up rows, too wide by estimate for a broadcast.
    source, target = (spark.range(1000).selectExpr("id", "nullif(id, 3) AS k").hint("merge") for _ in range(2))
    assert physical_plan(new_rows(source, target, ["k"])).count("Exchange hashpartitioning") == 2
    assert "Join" not in new_rows(source, empty_table(spark, "k bigint"), ["k"])._jdf.queryExecution().optimizedPlan().toString()


def test_new_rows_shuffle_no_derived_columns(spark):
    # Made-up rows, too wide by estimate for a broadcast.
    source, target = (spark.range(n).selectExpr("nullif(id, 3) AS k", "id % 7 AS v", "'row ' || nullif(id, 3) AS label").hint("merge") for n in (9, 5))
    found = new_rows(source, target, ["k"], derived={"label": F.concat(F.lit("row "), F.col("k").cast("string"))})
    assert found.columns == source.columns
    assert sorted(found.collect()) == sorted(new_rows(source, target, ["k"]).collect())
    join = found._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")[1]
    assert "label" not in join and "row " not in join
