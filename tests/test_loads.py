"""Load operators on small tables written to a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from bursar.operators.loads import append_new_facts, insert_only_merge, merge_payroll, upsert_table
from bursar.operators.windows import surrogate_key
from bursar.operators.joins import drill_across, slice_fact
from bursar.operators.aggregates import dedupe_by_key, hierarchy_rollup
from bursar.sources.sinks import overwrite_table, read_table


def test_insert_only_merge(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    batch = spark.createDataFrame([("k1", 1), ("k1", 2), (None, 3)], "k string, v int")
    assert insert_only_merge(spark, target, batch, ["k"]).rows == 3
    assert insert_only_merge(spark, target, batch, ["k"]).rows == 0
    assert read_table(spark, target).count() == 3


def test_upsert_dimension(spark, scratch_dir):
    target = os.path.join(scratch_dir, "dim")
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "id int, v string"), target)
    res = upsert_table(spark, target, spark.createDataFrame([(1, "a"), (2, "x"), (3, "c")], "id int, v string"), ["id"])
    assert (res["rows_updated"], res["rows_inserted"], res["target_rows"]) == (1, 1, 4)
    assert sorted(tuple(r) for r in read_table(spark, target).collect()) == [(1, "a"), (2, "x"), (3, "c"), (4, "d")]


def test_upsert_tracks_nulls_and_keeps_insert_only(spark, scratch_dir):
    target = os.path.join(scratch_dir, "dim2")
    overwrite_table(spark.createDataFrame([(1, None, 10)], "id int, v string, est int"), target)
    res = upsert_table(spark, target, spark.createDataFrame([(1, "x", 99)], "id int, v string, est int"), ["id"], insert_only=["est"])
    assert res["rows_updated"] == 1
    assert tuple(read_table(spark, target).first()) == (1, "x", 10)


def test_append_new_facts_ignores_amount_corrections(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fact")
    day = dt.date(2024, 1, 1)
    first = spark.createDataFrame([("k", day, Decimal("1.00")), ("k", None, Decimal("1.00"))], "k string, d date, amt decimal(18,2)")
    assert append_new_facts(spark, target, first, ["k", "d"], "d").rows == 1
    corrected = spark.createDataFrame([("k", day, Decimal("2.00"))], "k string, d date, amt decimal(18,2)")
    assert append_new_facts(spark, target, corrected, ["k", "d"], "d").rows == 0
    assert read_table(spark, target).first()["amt"] == Decimal("1.00")


def test_append_new_facts_appends_a_repeated_row_once(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fact")
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    for known in range(2):
        batch = spark.createDataFrame([(None, day, v) for day in days[: known + 1] for v in (1, 1, 2)], "k string, d date, v int")
        assert append_new_facts(spark, target, batch, ["k", "d"], "d", ["d"]).rows == 2
    assert read_table(spark, target).count() == 4


def test_append_new_facts_fills_in_derived_columns(spark, scratch_dir):
    # Made-up rows: a null key, a repeated row and a later amount for a known key.
    target = os.path.join(scratch_dir, "fact")
    day = dt.date(2024, 1, 1)
    batches = [[(None, day, 1), (1, day, 1), (1, day, 1)], [(None, day, 2), (1, day, 2), (2, day, 1), (2, day, 1), (3, None, 1)]]
    for rows, expected in zip(batches, (3, 2), strict=True):
        batch = spark.createDataFrame(rows, "k int, d date, v int").selectExpr("'key ' || k AS label", "*")
        written = append_new_facts(spark, target, batch, ["k", "d"], "d", repeats=False, derived={"label": F.concat(F.lit("key "), F.col("k"))})
        assert written.rows == expected
    found = [tuple(r) for r in read_table(spark, target).collect()]
    assert sorted(found, key=str) == sorted([(None, None, day, 1), *[(f"key {k}", k, day, 1) for k in (1, 1, 2, 2)]], key=str)


def test_merge_payroll_null_class_matches_zero(spark):
    cols = ("personnel_id bigint, personnel_key string, last_name string, first_name string, period string, pay_date date, "
            "profession_type_id bigint, establishment_id bigint, class_id bigint, amount decimal(18,2), currency string, level_id bigint")
    day = dt.date(2024, 1, 31)
    old = spark.createDataFrame([(1, "k", "N", "P", "2024-01", day, 1, 1, None, Decimal("10.00"), "EUR", 1)], cols)
    first = merge_payroll(None, old).drop("__action")
    new = spark.createDataFrame([(1, "k", "N", "P", "2024-01", day, 1, 1, 0, Decimal("12.00"), "EUR", 2)], cols)
    merged = merge_payroll(first, new).collect()
    assert len(merged) == 1
    row = merged[0]
    assert (row["amount"], row["level_id"], row["class_id"], row["__action"]) == (Decimal("12.00"), 2, None, "update")
    assert row["pay_id"] == first.first()["pay_id"]


def test_surrogate_key_unbounded_matches_window(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(7)
    numbered = surrogate_key(df, ["v"], "n").collect()
    assert sorted((r.v, r.n) for r in numbered) == [(i, i + 1) for i in range(1000)]


def test_dedupe_by_key_prefers_latest_then_greatest(spark):
    df = spark.createDataFrame([(1, "2023", "b"), (1, "2024", None), (1, "2024", "a"), (2, None, "z")], "k int, y string, v string")
    got = sorted(tuple(r) for r in dedupe_by_key(df, "k", prefer=["y", "v"]).collect())
    assert got == [(1, "2024", "a"), (2, None, "z")]


def test_drill_across_null_group(spark):
    a = spark.createDataFrame([(None, 1), (1, 2)], "g int, a int")
    b = spark.createDataFrame([(None, 10), (2, 20)], "g int, b int")
    got = sorted((tuple(r) for r in drill_across([a, b], ["g"]).collect()), key=str)
    assert got == sorted([(None, 1, 10), (1, 2, None), (2, None, 20)], key=str)


def test_slice_fact_through_two_hops(spark):
    fact = spark.createDataFrame([(1, 5), (2, 6), (3, 7)], "class_id int, amount int")
    classes = spark.createDataFrame([(1, 10), (2, 20), (3, 10)], "class_id int, level_id int")
    levels = spark.createDataFrame([(10, "A"), (20, "B")], "level_id int, name string")
    out = slice_fact(fact, [(classes, "class_id", "class_id"), (levels, "level_id", "level_id")], F.col("name") == "A")
    assert sorted(r.amount for r in out.collect()) == [5, 7]


def test_rollup_children_sum_to_parent(spark):
    df = spark.createDataFrame([(2024, 1, 10, 1), (2024, 1, 5, 2), (2024, 2, 7, 1), (2025, 1, 3, 3)], "y int, m int, v int, p int")
    out = hierarchy_rollup(df, ["y", "m"], sums={"total": "v"}, distinct_counts={"pupils": "p"}).collect()
    by = {(r.y, r.m, r.depth): (r.total, r.pupils) for r in out}
    assert by[(None, None, 0)] == (25, 3)
    assert by[(2024, None, 1)] == (22, 2)
    assert by[(2024, 1, 2)] == (15, 2)


def test_later_payroll_runs_file_closed_periods_and_retry_failed_ones(spark, sf0001, scratch_dir):
    """January is loaded before it closes; a second file for February, made up here, is taken away later."""
    from pyspark.sql import functions as F

    from bursar.operators.loads import read_run_log
    from bursar.plans.payroll import PayrollPaths, load_payroll
    from bursar.sources.tables import read_export

    drop = read_export(spark, sf0001, "payroll_drop").where(F.col("file_name").isin("Payroll_2024-01.csv", "Payroll_2024-02.csv"))
    double = drop.unionByName(drop.where("file_name like '%-02.csv'").withColumn("file_name", F.upper("file_name")))
    paths = PayrollPaths(scratch_dir)
    load_payroll(spark, double, paths, "2024-01-15")
    first = {r.batch_id: (r.status, r.rows_written) for r in read_run_log(spark, paths.run_log).collect()}
    assert first["2024-02"][0] == "Failed" and first["2024-01"][0] == "Succeeded" and first["2024-01"][1] > 0
    assert not os.path.exists(f"{paths.archive}/2024/01")
    load_payroll(spark, drop, paths, "2024-07-01")
    last = [(r.batch_id, r.status) for r in read_run_log(spark, paths.run_log).collect()]
    assert ("2024-02", "Succeeded") in last and len(last) == 3
    assert os.path.exists(f"{paths.archive}/2024/01/Payroll_2024-01.csv") and os.path.exists(f"{paths.archive}/2024/02")


def test_a_payroll_file_loaded_late_keeps_later_corrections(spark, scratch_dir):
    """Two files for August, made up here, hold it back until September has corrected one of its rows."""
    from bursar.operators.loads import read_run_log
    from bursar.plans.payroll import PayrollPaths, load_payroll

    schema = ("file_name string, personnel_id string, personnel_key string, last_name string, first_name string, period string, pay_date string, amount string, "
              "currency string, profession_type_id bigint, establishment_id bigint, class_id bigint, level_id bigint")

    def row(file, person, period, amount, class_id=None):
        return (file, str(person), f"k{person}", "N", "P", period, "20240831", amount, "EUR", 1, 1, class_id, 1)

    august = [row("Payroll_2024-08.csv", 1, "2024-08", "100,00"), row("Payroll_2024-08.csv", 2, "2024-08", "50,00")]
    september = [row("Payroll_2024-09.csv", 1, "2024-08", "200,00", 0), row("Payroll_2024-09.csv", 3, "2024-09", "70,00")]
    extra = [("PAYROLL_2024-08.csv", *august[0][1:])]
    paths = PayrollPaths(scratch_dir)
    load_payroll(spark, spark.createDataFrame(august + september + extra, schema), paths, "2024-08-01")
    late = load_payroll(spark, spark.createDataFrame(august + september, schema), paths, "2024-08-01")
    found = {r["personnel_id"]: (r["amount"], r["class_id"]) for r in late.collect()}
    assert found == {1: (Decimal("200.00"), None), 2: (Decimal("50.00"), None), 3: (Decimal("70.00"), None)}
    once = load_payroll(spark, spark.createDataFrame(august + september, schema), PayrollPaths(f"{scratch_dir}/once"), "2024-08-01")
    assert sorted(once.collect()) == sorted(late.collect())
    done = [r for r in read_run_log(spark, paths.run_log).collect() if r["status"] == "Succeeded"]
    assert all(r["bytes_written"] and r["files_written"] and r["throughput_mbps"] is not None and r["duration_sec"] is not None for r in done)


def test_a_merge_reads_only_the_partitions_of_its_batch(spark, scratch_dir, monkeypatch):
    from bursar.operators import loads

    target = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([("2023-1", "2023"), ("2024-1", "2024")], "k string, year string")
    insert_only_merge(spark, target, rows, ["k"], ["year"], ["year"])
    asked = []
    monkeypatch.setattr(loads, "read_table", lambda *a, **k: asked.append(read_table(*a, **k)) or asked[-1])
    more = spark.createDataFrame([("2024-1", "2024"), ("2024-2", "2024")], "k string, year string")
    assert insert_only_merge(spark, target, more, ["k"], ["year"], ["year"]).rows == 1
    assert [r["k"] for r in asked[0].collect()] == ["2024-1"]


def test_an_upsert_without_changes_writes_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "dim")
    source = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    assert upsert_table(spark, target, source, ["id"])["written"].rows == 2
    before = sorted(os.listdir(target))
    assert upsert_table(spark, target, source, ["id"])["written"].files == 0
    assert sorted(os.listdir(target)) == before
