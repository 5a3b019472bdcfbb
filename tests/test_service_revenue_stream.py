"""Monthly service revenue from invoice lines that arrive in batches; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bursar.sources.sinks import read_table
from bursar.plans.facts import service_line_rows
from bursar.streaming.service_revenue import invoice_line_schema, merge_lines, start_service_revenue_stream

TUITION = ("2025-2026", 1, 10, 1, "SCOLARITE", "1", "100.00", "5.00", "95.00")
MEALS = ("2025-2026", 1, 10, 1, "CANTINE", "2", "20.00", "0.00", "40.00")
LAST_YEAR = ("2024-2025", 1, 10, 1, "SCOLARITE", "1", "90.00", None, "90.00")
NO_YEAR = ("", 1, 10, 1, "SCOLARITE", "1", "7.00", None, "7.00")
UNDATED = ("2025-2026", 2, 20, 1, "SCOLARITE", "1", "100.00", "0.00", "100.00")
NO_GUARDIAN = ("2025-2026", 1, None, 1, "SCOLARITE", "1", "100.00", "0.00", "100.00")

EXPECTED = {
    (2025, 9, "SCOLARITE", Decimal("95.00"), Decimal("5.00")),
    (2025, 9, "CANTINE", Decimal("40.00"), Decimal("0.00")),
    (2024, 9, "SCOLARITE", Decimal("90.00"), None),
    (2023, 9, "SCOLARITE", Decimal("7.00"), None),
}


@pytest.fixture()
def lookups(spark):
    dates = [(year, 1, 10, 1, dt.date(day, 9, 1)) for year, day in (("2025-2026", 2025), ("2024-2025", 2024), ("", 2023))]
    return (spark.createDataFrame(dates, "school_year string, pupil_id long, guardian_id long, run_id long, invoice_date date"),
            spark.createDataFrame([(1, "SCOLARITE"), (2, "CANTINE")], "service_id int, service string"))


def test_repeated_lines_and_replayed_batches_count_once(spark, scratch_dir, lookups):
    first, second = [TUITION, TUITION, LAST_YEAR, NO_YEAR, NO_GUARDIAN], [TUITION, MEALS, MEALS, UNDATED]
    for batch_id, rows in enumerate([first, second, [NO_YEAR, LAST_YEAR]]):
        lines = service_line_rows(spark.createDataFrame(rows, invoice_line_schema()))
        for _ in range(2):
            merge_lines(spark, lines, batch_id, *lookups, f"{scratch_dir}/out", f"{scratch_dir}/state")
    got = [tuple(r) for r in read_table(spark, f"{scratch_dir}/out").collect()]
    assert len(got) == len(EXPECTED) and set(got) == EXPECTED


def test_stream_holds_no_lines_in_memory(spark, scratch_dir, lookups):
    for rows in ([TUITION, LAST_YEAR, NO_YEAR], [TUITION, MEALS, UNDATED]):
        spark.createDataFrame(rows, invoice_line_schema()).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    query = start_service_revenue_stream(spark, f"{scratch_dir}/in", *lookups, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    query.awaitTermination()
    assert set(map(tuple, read_table(spark, f"{scratch_dir}/out").collect())) == EXPECTED
    assert [p["stateOperators"] for p in query.recentProgress if p["numInputRows"]] == [[], []]
