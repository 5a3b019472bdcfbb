"""The table functions registered in Spark SQL agree with the DataFrame functions."""

from __future__ import annotations

from bursar import catalog
from bursar.plans.reports import register_table_functions
from bursar.plans.silver import SilverModel


def test_sql_table_functions(spark, sf001):
    register_table_functions(SilverModel(spark, sf001))
    assert sorted(spark.sql("SELECT * FROM revenue_by_establishment()").collect()) == \
        sorted(catalog.revenue_by_establishment(spark, sf001).collect())
    assert sorted(spark.sql("SELECT * FROM revenue_by_establishment(p_year => 2025, p_month => 9)").collect()) == \
        sorted(catalog.revenue_by_establishment(spark, sf001, 2025, 9).collect())
    assert sorted(spark.sql("SELECT * FROM revenue_by_service(2024, 10)").collect()) == \
        sorted(catalog.revenue_by_service(spark, sf001, 2024, 10).collect())
    assert sorted(spark.sql("SELECT * FROM revenue_by_level(2024)").collect()) == \
        sorted(catalog.revenue_by_level(spark, sf001, 2024).collect())
    assert spark.sql("SELECT * FROM student_info(668)").count() == catalog.student_info(spark, sf001).count()
