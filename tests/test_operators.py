"""Generic operators and readers on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from bursar.operators.aggregates import last_success, load_metrics, table_row_counts
from bursar.operators.filters import (apply_overrides, bucket_unknown, conform, fill_defaults, keep_values, recode,
                                      require_present)
from bursar.operators.joins import changed_rows, enrich, lookup, new_rows
from bursar.operators.sets import append_rows, union_distinct, union_drifting
from bursar.operators.windows import sort_by_proxy
from bursar.sources.sinks import read_table, replace_staging


def test_conform_and_filters(spark):
    df = spark.createDataFrame([("1", " a ", "x"), ("z", "", None), (None, "b", "y")], "id string, name string, extra string")
    out = conform(df, [("id", "id", "int"), ("name", F.trim("name"), None)])
    assert [tuple(r) for r in out.collect()] == [(1, "a"), (None, ""), (None, "b")]
    assert require_present(out, ["name"], non_blank=True).count() == 2
    assert keep_values(out, "name", ["a", "b"]).count() == 2


def test_recode_overrides_defaults_and_buckets(spark):
    df = spark.createDataFrame([(1, "MAT", None, None), (2, "XX", "7", None), (3, None, None, "5")], "id int, code string, a string, b string")
    assert [r.code for r in recode(df, "code", [(1, ["MAT"])], default=None).collect()] == [1, None, None]
    assert [r.code for r in apply_overrides(df, "id", {2: "PATCHED"}, "code").collect()] == ["MAT", "PATCHED", None]
    assert [r.a for r in fill_defaults(df, {"a": ["a", "b", "99"]}).collect()] == ["99", "7", "5"]
    assert [r.code for r in bucket_unknown(df, "code", ["MAT"], "OTHER").collect()] == ["MAT", "OTHER", None]


def test_lookup_and_enrich(spark):
    facts = spark.createDataFrame([(1, "10"), (2, "20"), (3, None)], "id int, town string")
    towns = spark.createDataFrame([(10, "A"), (10, "A"), (20, "B")], "town_id int, name string")
    got = {r.id: r.name for r in enrich(facts, towns, "town", "town_id", ["name"], cast="string").collect()}
    assert got == {1: "A", 2: "B", 3: None}
    dim = spark.createDataFrame([(1, 7)], "id int, v int")
    assert {r.id: r.v for r in lookup(facts, dim, "id", unknown=33).collect()} == {1: 7, 2: 33, 3: 33}


def test_new_and_changed_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, None), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], "k int, v string")
    assert sorted(r.k for r in new_rows(source, target, ["k"]).collect()) == [3]
    assert [r.k for r in changed_rows(source, target, ["k"], ["v"]).collect()] == [2]


def test_sets_and_order(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, "y")], "id int, b string")
    assert sorted(union_drifting([a, b]).columns) == ["a", "b", "id"]
    assert append_rows(a, [(5, "z")]).count() == 2
    assert union_distinct([a, a, a]).count() == 1
    months = spark.createDataFrame([("March", 3), ("January", 1), ("February", 2)], "name string, n int")
    assert [r.name for r in sort_by_proxy(months, "name", "n").collect()] == ["January", "February", "March"]


def test_metrics_counts_and_last_success(spark):
    changes = spark.createDataFrame([("t1", "update"), ("t1", "insert"), ("t2", "insert"), ("t2", "keep")], "table_name string, action string")
    got = {r.table_name: (r.rows_updated, r.rows_inserted) for r in load_metrics(changes).collect()}
    assert got == {"t1": (1, 1), "t2": (0, 1), "TOTAL": (1, 2)}
    counts = {r.table_name: r.row_count for r in table_row_counts({"a": changes, "b": changes.limit(0)}).collect()}
    assert counts == {"a": 4, "b": 0, "TOTAL": 4}
    log = spark.createDataFrame([("gold", "x", "Succeeded", dt.datetime(2024, 1, 2)), ("gold", "x", "Failed", dt.datetime(2024, 1, 3))],
                                "layer string, target_object string, status string, finished_at_utc timestamp")
    assert last_success(log, "gold", "x").first().last_success_utc == dt.datetime(2024, 1, 2)
    assert last_success(log, "silver", "x").first().last_success_utc == dt.datetime(1970, 1, 1)


def test_replace_staging_maps_by_name(spark, scratch_dir):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    path = os.path.join(scratch_dir, "staging")
    n = replace_staging(spark.createDataFrame([("x", 1, "extra")], "b string, a int, c string"), schema, path)
    assert n.rows == 1 and [tuple(r) for r in read_table(spark, path).collect()] == [(1, "x")]


def test_inherit_from_header_one_row_per_distinct_value(spark):
    from bursar.operators.joins import inherit_from_header

    lines = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (None, 1, "c")], "g int, r int, v string")
    headers = spark.createDataFrame([(1, 1, "d1"), (1, 1, "d1"), (1, 1, "d2"), (1, 2, None)], "g int, r int, d string")
    got = sorted((tuple(r) for r in inherit_from_header(lines, headers, ["g", "r"], ["d"]).collect()), key=str)
    assert got == sorted([(1, 1, "a", "d1"), (1, 1, "a", "d2"), (1, 2, "b", None), (None, 1, "c", None)], key=str)


def test_unlisted_values(spark):
    from bursar.plans.dimensions import unlisted_values

    dim = spark.createDataFrame([(1, "A"), (2, "B")], "id int, name string")
    seen = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id int")
    assert [r.id for r in unlisted_values(dim, "id", seen).collect()] == [3]


def test_town_slices_hold_every_linked_line_once(spark, sf0001):
    from bursar import catalog

    m = catalog.model(spark, sf0001)
    towns = [r.town for r in m.households.select("town").distinct().collect() if r.town is not None]
    homes = m.guardian_years.join(m.households.where("town is not null").select("household_id").distinct(), "household_id", "left_semi")
    linked = m.service_lines.join(homes.select("guardian_key"), "guardian_key", "left_semi").count()
    few = sum(catalog.service_lines_of_town(spark, sf0001, town).count() for town in towns[:3])
    assert 0 < few <= linked and catalog.service_lines_of_town(spark, sf0001, "NOWHERE").count() == 0
