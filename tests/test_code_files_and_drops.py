"""Files that arrive as table rows, histories and period measures, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bursar import catalog
from bursar.sources.sinks import read_table

EARLY, LATE = dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 1)
SCHEMA = "drop_id bigint, site_id bigint, school_year string, file_name string, modified_at timestamp_ntz, content binary"


def _drop(drop_id, name, modified, text, encoding="utf-16-le"):
    return (drop_id, 1, "2025-2026", name, modified, text.encode(encoding))


def test_levels_follow_the_level_codes(spark, scratch_dir):
    rows = [("level", "PRIM", None), ("level", "PRIM", None), ("level", "?", None), ("country", "MAT", None)]
    spark.createDataFrame(rows, "code_list string, label string, nationality_name string").write.parquet(f"{scratch_dir}/code_lists.parquet")
    assert [tuple(r) for r in catalog.dim_levels(spark, scratch_dir).collect()] == [(2, "PRIMAIRE", 2)]


def test_period_does_not_cut_running_and_prior_year_revenue(spark, sf001):
    whole = {(r["establishment_id"], r["month"]): r for r in catalog.establishment_measures(spark, sf001, from_month=1, to_month=12).collect()}
    for r in catalog.establishment_measures(spark, sf001, profession_type_id=2).collect():
        all_types = whole[r["establishment_id"], r["month"]]
        months = [whole[r["establishment_id"], m]["student_revenue"] for m in range(1, r["month"] + 1)]
        known = [x for x in months if x is not None]
        assert r["revenue_ytd"] == (sum(known, Decimal(0)) if known else None)
        assert (r["revenue_py"], r["teaching_costs"]) == (all_types["revenue_py"], all_types["teaching_costs"])


def test_staging_keeps_its_rows_when_no_file_matches(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/staging"
    rows = catalog.payroll_staging_refresh(spark, sf001, path=path).count()
    with pytest.raises(FileNotFoundError):
        catalog.payroll_staging_refresh(spark, sf001, "1999-01", path)
    assert catalog.payroll_staging_refresh(spark, sf001, path=path).count() == rows > 0
