"""Reports over the written silver tables equal the reports built straight from the exports."""

from __future__ import annotations

import os
from collections import Counter

from bursar.plans import measures as M
from bursar.plans import reports as R
from bursar.plans.silver import MaterializedSilver, SilverModel
from bursar.sources.sinks import overwrite_table


def test_reports_over_written_silver(spark, sf001, scratch_dir):
    direct = SilverModel(spark, sf001)
    silver_root = os.path.join(scratch_dir, "silver")
    for name, df in direct.silver_tables().items():
        overwrite_table(df, f"{silver_root}/{name}")
    written = MaterializedSilver(spark, silver_root, exports=direct.exports)

    def same(a, b):
        assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.select(*a.columns).collect())

    same(R.revenue_by_establishment(direct.student_invoices, direct.classes),
         R.revenue_by_establishment(written.student_invoices, written.classes))
    same(M.revenue_by_meal_plan(direct.student_invoices_y, direct.meal_plans),
         M.revenue_by_meal_plan(written.student_invoices_y, written.meal_plans))
    same(M.services_revenue_discounts_by_month(direct.service_lines, direct.services),
         M.services_revenue_discounts_by_month(written.service_lines, written.services))
    same(M.geography_rollup_revenue(direct.student_invoices, direct.guardian_years, direct.households, direct.towns),
         M.geography_rollup_revenue(written.student_invoices, written.guardian_years, written.households, written.towns))


def test_month_partitions_prune_period_reports(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    from bursar.plans.layers import MONTH_PARTITION
    from bursar.sources.sinks import overwrite_table as write

    direct = SilverModel(spark, sf001)
    root = os.path.join(scratch_dir, "silver")
    fact = direct.student_invoices.withColumn(MONTH_PARTITION, F.trunc("invoice_date", "month"))
    write(fact, f"{root}/fact_student_invoices", partition_by=[MONTH_PARTITION])
    write(direct.classes, f"{root}/dim_classes")
    written = MaterializedSilver(spark, root, exports=direct.exports)
    report = R.revenue_by_establishment(written.student_invoices, written.classes, 2025, 9)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(invoice_month" in plan
    want = R.revenue_by_establishment(direct.student_invoices, direct.classes, 2025, 9)
    assert Counter(tuple(r) for r in report.collect()) == Counter(tuple(r) for r in want.collect())
