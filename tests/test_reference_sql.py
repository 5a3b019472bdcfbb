"""Every query with a reference SQL file returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from bursar import catalog
from bursar.plans.oracle import reference_sql

from .helpers import assert_same_rows

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, reference_sql()[name])


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_odd(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert_same_rows(getattr(catalog, name)(spark, root), root, reference_sql()[name])


def test_invoice_line_validation_matches_sql(spark, sf001):
    sql = """
    WITH lines AS (SELECT school_year, CASE WHEN pupil_id = 575 THEN 668 ELSE pupil_id END AS pupil_id, guardian_id, run_id,
                          line_code, quantity, unit_price, auto_discount, amount_due FROM invoice_line_export)
    SELECT count(*) FILTER (WHERE TRY_CAST(amount_due AS DECIMAL(18,2)) IS NULL) AS bad_amount,
           count(*) FILTER (WHERE TRY_CAST(quantity AS DOUBLE) IS NULL) AS bad_quantity,
           count(*) FILTER (WHERE TRY_CAST(unit_price AS DECIMAL(18,2)) IS NULL) AS bad_price,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lines)) AS repeat,
           count(*) AS total
    FROM lines"""
    from .helpers import duckdb_rows

    _, rows = duckdb_rows(sf001, sql)
    bad_amount, bad_quantity, bad_price, repeat, total = rows[0]
    got = {r["check_name"]: (r["failing_rows"], r["share"]) for r in catalog.invoice_line_validation(spark, sf001).collect()}
    assert set(got) == {"bad_amount", "bad_quantity", "bad_price", "unknown_service", "undated", "repeat"}
    assert got["bad_amount"][0] == bad_amount
    assert got["bad_quantity"][0] == bad_quantity
    assert got["bad_price"][0] == bad_price
    assert got["repeat"][0] == repeat
    assert abs(got["repeat"][1] - repeat / total) < 1e-12
