"""When gold runs, and landing over earlier copies; the tables are made up for these tests."""

from __future__ import annotations

import datetime as dt

from bursar.operators.loads import append_run_log, read_run_log, run_record
from bursar.plans.layers import LakePaths, gold_refresh
from bursar.sources.sinks import overwrite_table, read_table


def test_gold_runs_once_for_each_silver_version(spark, scratch_dir):
    lake = LakePaths(scratch_dir)

    def silver(names, finished_at=None):
        overwrite_table(spark.createDataFrame(names, "service_id int, service string"), lake.silver_table("dim_services"))
        append_run_log(spark, lake.run_log, [run_record("silver", "silver", "all", "Succeeded", finished_at=finished_at)])

    def inserted():
        return {r["table_name"]: r["rows_inserted"] for r in gold_refresh(spark, lake).collect()}["TOTAL"]

    assert inserted() == 0
    # A load of another gold table is no load of silver.
    append_run_log(spark, lake.run_log, [run_record("payroll", "gold", "payroll", "Succeeded")])
    silver([(1, "a"), (2, "b")])
    assert inserted() == 2
    overwrite_table(spark.createDataFrame([(9, "never loaded")], "service_id int, service string"), lake.silver_table("dim_services"))
    assert inserted() == 0
    silver([(3, "c")])
    assert inserted() == 1
    gold = read_run_log(spark, lake.run_log).where("pipeline_name = 'gold' and status = 'Succeeded'").orderBy("finished_at_utc").collect()
    assert gold[1]["watermark_before"] == gold[0]["watermark_after"] != gold[1]["watermark_after"]
