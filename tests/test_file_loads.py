"""Loads from dropped files and changes between their copies, on small files made up for these tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import Counter

import duckdb
import pytest

from bursar import catalog
from bursar.plans import file_loads
from bursar.plans.file_changes import copy_changes
from bursar.sources.sinks import read_table

SCHEMA = "drop_id bigint, site_id bigint, school_year string, file_name string, modified_at timestamp_ntz, content binary"
DAY = dt.datetime(2024, 5, 1)
CONTROL = dict.fromkeys([*range(0x20), 0x7F, 0xFEFF])


def _drop(drop_id, name, modified, text, year="2023-2024"):
    return (drop_id, 1, year, name, modified, text.encode("utf-16-le"))


def test_changes_between_copies(spark, scratch_dir):
    day = dt.timedelta(days=1)
    rows = [
        _drop(3, "class_export.csv", DAY, '﻿class_id," label",old\n1,a,x\n1,a,y\n2,"b\r\nc",\n'),
        _drop(1, "class_export.csv", DAY + day, "label,class_id,new\na,1,9\nbc,2,9\nB,2,9\n"),
        _drop(2, "class_export.csv", DAY + day, "label,class_id,new\n"),
        _drop(4, "class_export.csv", None, "label\n"),
        _drop(5, "class_export.csv", DAY, "label\n", "2024-2025"),
        _drop(6, "staff_export.csv", DAY, "a\n1\n2\n"),
        _drop(7, "staff_export.csv", DAY + day, "b\n1\n"),
    ]
    path = f"{scratch_dir}/changes"
    got = {r["drop_id"]: tuple(r)[1:] for r in copy_changes(spark.createDataFrame(rows, SCHEMA), path).collect()}
    assert got == {1: (3, ["new"], ["old"], 2, 1, 1), 2: (1, [], [], 0, 0, 3), 7: (6, ["b"], ["a"], 1, 0, 1)}
    changes = read_table(spark, path).filter("drop_id = 1").select("change", "column_names", "cells", "times").collect()
    assert sorted(tuple(r) for r in changes) == [("added", ["class_id", "label"], ["2", "B"], 1), ("removed", ["class_id", "label"], ["1", "a"], 1)]


def _expected_changes(root):
    """The same comparison with Python's own CSV reader."""
    files = duckdb.sql(f"SELECT * FROM '{root}/export_csv_files.parquet' WHERE regexp_matches(file_name, '^[a-z_]+_export[.]csv$') "
                       "AND octet_length(content) > 0 AND modified_at IS NOT NULL ORDER BY modified_at, drop_id").fetchall()
    before, out = {}, set()
    for drop_id, site, year, name, _, content in files:
        header, *records = [r for r in csv.reader(io.StringIO(content.decode("utf-16-le"), newline="")) if r]
        names = [h.replace("﻿", "").replace('"', "").strip() for h in header]
        records = [dict(zip(names, [c.translate(CONTROL) for c in r], strict=False)) for r in records]
        if (site, year, name) in before:
            old_id, old_names, old_records = before[site, year, name]
            common = [n for n in names if n in old_names]
            new, old = (Counter(tuple(r.get(n, "") for n in common) for r in rs) for rs in (records, old_records))
            out.add((drop_id, old_id, *(tuple(sorted(set(a) - set(b))) for a, b in ((names, old_names), (old_names, names))), (new & old).total(), (new - old).total(), (old - new).total()))
        before[site, year, name] = (drop_id, names, records)
    return out


def test_changes_of_all_files(spark, sf001):
    got = catalog.export_copy_changes(spark, sf001).collect()
    expected = _expected_changes(sf001)
    assert {(r[0], r[1], tuple(r[2]), tuple(r[3]), *r[4:]) for r in got} == expected
    assert len(got) == len(expected) > 0


FILES = [
    _drop(1, "class_export.csv", dt.datetime(2024, 1, 1), 'class_id,class_code,class_label,establishment_id,level_id\n1,"TPA","TP",1,2\nx,"?","?",1,2\n'),
    _drop(2, "class_export.csv", dt.datetime(2025, 1, 1), 'class_id,class_code,class_label,establishment_id,level_id\n1,"TPA","TP - Renamed",1,2\n2,"PSA","PS",1,2\n'),
    _drop(3, "occupation_code_export.csv", dt.datetime(2024, 2, 1), 'occupation_code,occupation_label\n" 10 ","Tr\r\navail"\n"ZZ",\n'),
    _drop(4, "form_teacher_export.csv", dt.datetime(2024, 3, 1), "form_teacher_id,staff_id,class_id\n5,4,15\n,1,1\n"),
]


def _loads(df):
    return {(r["load_year"], r["dimension"]): (r["rows_inserted"], r["rows_updated"], r["target_rows"]) for r in df.collect()}


def test_dimensions_follow_the_files(spark, scratch_dir, monkeypatch):
    drops = spark.createDataFrame(FILES, SCHEMA)
    upsert = file_loads.upsert_table

    def stops(spark, path, *args):
        if path.endswith("form_teacher_export"):
            raise OSError("stopped")
        return upsert(spark, path, *args)

    monkeypatch.setattr(file_loads, "upsert_table", stops)
    with pytest.raises(OSError, match="stopped"):
        file_loads.load_dimensions(spark, drops.filter("drop_id != 2"), scratch_dir)
    monkeypatch.undo()

    # The stopped run is done again: what it had written counts as no change.
    got = _loads(file_loads.load_dimensions(spark, drops.filter("drop_id != 2"), scratch_dir))
    assert len(got) == 10  # three classes are always there
    assert (got[2024, "dim_classes"], got[2024, "form_teacher_export"], got[2024, "dim_children"]) == ((0, 0, 4), (1, 0, 1), (0, 0, 0))
    assert [tuple(r) for r in read_table(spark, f"{scratch_dir}/occupation_code_export").collect()] == [(10, "Travail")]

    got = _loads(file_loads.load_dimensions(spark, drops, scratch_dir))
    assert {year for year, _ in got} == {2025}
    assert (got[2025, "dim_classes"], got[2025, "form_teacher_export"]) == ((1, 1, 5), (0, 0, 1))
    assert file_loads.load_dimensions(spark, drops, scratch_dir).count() == 0
    log = [(r["status"], r["batch_id"], (r["rows_written"] or 0) > 0) for r in read_table(spark, f"{scratch_dir}/run_log").orderBy("finished_at_utc").collect()]
    assert log == [("Failed", "2024", False), ("Succeeded", "2024", True), ("Succeeded", "2025", True), ("NoChange", None, False)]
