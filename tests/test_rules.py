"""Cleaning rules and operators on small rows built by the tests, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bursar.functions.banks import classify_bank
from bursar.functions.dates import (age_years, is_school_period, parse_compact_date, parse_pay_date, parse_text_date,
                                    period_key, school_month_of, school_year_of)
from bursar.functions.money import net_amount, parse_french_amount
from bursar.functions.text import (class_label, derive_email, full_name, household_town, normalize_phone, scoped_key,
                                   service_name, staff_town, strip_control)
from bursar.operators.filters import exclude_values, period_filter, remap_ids
from bursar.functions import rules


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def col_values(spark, expr, values, ddl="v string"):
    return [r["out"] for r in spark.createDataFrame([(v,) for v in values], ddl).select(expr.alias("out")).collect()]


def test_strip_control_chars(spark):
    assert one(spark, strip_control(F.col("v")), "a\nb") == "ab"
    assert one(spark, strip_control(F.col("v")), "﻿x\ty\x7f") == "xy"
    assert one(spark, strip_control(F.col("v")), None) is None


def test_exclude_values_drops_nulls(spark):
    df = spark.createDataFrame([(1,), (3,), (None,)], "v int")
    assert [r.v for r in exclude_values(df, "v", [3]).collect()] == [1]


def test_remap_in_scope(spark):
    df = spark.createDataFrame([("2024-2025", 11), ("2025-2026", 11)], "y string, c bigint")
    out = remap_ids(df, "c", rules.CLASS_REMAP_2024_2025, scope=F.col("y") == "2024-2025").collect()
    assert [r.c for r in out] == [25, 11]


def test_scoped_key(spark):
    df = spark.createDataFrame([("2024-2025", 7), ("2024-2025", None)], "y string, i bigint")
    assert [r.k for r in df.select(scoped_key("y", "i").alias("k")).collect()] == ["2024-2025-7", None]


def test_household_town_cleaning(spark):
    got = col_values(spark, household_town(F.col("v")), ["STE ANNE", "BAIE-MAHAULT", None, "STE-ANNE", "Baie-Mahault"])
    assert got == ["SAINTE ANNE", "BAIE MAHAULT", None, "STE ANNE", "BAIE MAHAULT"]


def test_household_town_outside_labels(spark):
    from bursar.plans.dimensions import dim_households

    towns = spark.createDataFrame([(1, "SAINTE ANNE", 97180, 0.0, 0.0, "GUADELOUPE", "FRANCE")],
                                  "town_id int, town string, postcode int, latitude double, longitude double, department string, country string")
    # Made-up households for the test.
    hh = spark.createDataFrame([("2024-2025", 1, "STE ANNE"), ("2024-2025", 2, "Le Gosier"), ("2024-2025", 3, " "),
                                ("2024-2025", 4, None), ("2023-2024", 1, "PARIS")], "school_year string, household_id bigint, town string")
    got = {r.household_id: (r.town, r.town_id) for r in dim_households(hh, towns).collect()}
    assert got == {1: ("SAINTE ANNE", 1), 2: ("HORS GUADELOUPE", 33), 3: ("HORS GUADELOUPE", 33)}


def test_staff_town(spark):
    assert col_values(spark, staff_town(F.col("v")), ["JARRY", "PETIT-BOURG"]) == ["BAIE MAHAULT", "PETITBOURG"]


def test_phone(spark):
    # Made-up phone numbers for the test.
    assert col_values(spark, normalize_phone(F.col("v")), ["+590 690-00 00 01", "?+33 600", None]) == ["0690000001", "+33600", None]


def test_email(spark):
    df = spark.createDataFrame([("Ana", "DE TEST"), (None, "X")], "f string, l string")
    assert [r.e for r in df.select(derive_email("f", "l", "example.org").alias("e")).collect()] == ["a.de@example.org", None]


def test_full_name(spark):
    df = spark.createDataFrame([("A", "b"), ("A", None)], "l string, f string")
    assert [r.n for r in df.select(full_name("l", "f").alias("n")).collect()] == ["A b", None]


def test_bank(spark):
    # Made-up account numbers for the test.
    got = col_values(spark, classify_bank(F.col("v")), ["FR00 3000 6000", "FR0030006000", None, "FR00 1027 8000", "FR00 9999 9300 0600", "DE0030006000"])
    assert got == ["CREDIT AGRICOLE", "CREDIT AGRICOLE", "AUTRES", "CREDIT MUTUEL", "AUTRES", "AUTRES"]


def test_service_category(spark):
    got = col_values(spark, service_name(F.col("v")), ["POLO", "EXT_BABYCLUB", "XYZ", " SCOLARITE", "FOURNITURES", None])
    assert got == ["UNIFORME", "BABY CLUB", "XYZ", " SCOLARITE", "FOURNITURE", None]


def test_class_label(spark):
    df = spark.createDataFrame([("5ème - Gamma", "5EME"), ("6ème", "6EME"), (None, "3EME"), ("A-B-C", "CP")], "l string, g string")
    assert [r.x for r in df.select(class_label("l", "g").alias("x")).collect()] == [" Gamma", "6eme", "3eme", "B"]


def test_compact_dates(spark):
    got = col_values(spark, parse_compact_date(F.col("v")), ["20240229", "00000000", "20241340", " 20240101", "NaN", "2024010", "20230229"])
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 1, 1), None, None, None]
    untrimmed = col_values(spark, parse_compact_date(F.col("v"), trim=False), [" 20240101", "20240101"])
    assert untrimmed == [None, dt.date(2024, 1, 1)]


def test_text_date(spark):
    got = col_values(spark, parse_text_date(F.col("v")), ["Le 05/09/2024 à 10:31", "05/09/2024 10:31", "Le 31/02/2024 à 10:00", None])
    assert got == [dt.date(2024, 9, 5), dt.date(2024, 9, 5), None, None]


def test_pay_date_and_period(spark):
    df = spark.createDataFrame([("20250930",), ("5093020",), (None,)], "v string").select(parse_pay_date("v").alias("d"))
    got = [(r.d, r.p) for r in df.select("d", period_key("d").alias("p")).collect()]
    assert got == [(dt.date(2025, 9, 30), "2025-09"), (None, None), (None, None)]


def test_french_amount(spark):
    got = col_values(spark, parse_french_amount(F.col("v")), ["1 747,52", "", "abc", None, "4 473,95", "5 986,87", "-12,50"])
    assert got == [Decimal("1747.52"), Decimal("0.00"), None, Decimal("0.00"), Decimal("4473.95"), Decimal("5986.87"), Decimal("-12.50")]


def test_age(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2022, 1, 1),), (None,)], "b date")
    got = [r.a for r in df.select(age_years("b", dt.date(2021, 2, 28)).alias("a")).collect()]
    assert got == [1, None, None]


def test_net_amount(spark):
    df = spark.createDataFrame([("10.00", "2.50"), ("10.00", None), ("x", "1")], "c string, d string")
    assert [r.n for r in df.select(net_amount("c", "d").alias("n")).collect()] == [Decimal("7.50"), None, None]


def test_school_year_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 31),), (dt.date(2024, 8, 1),), (dt.date(2024, 9, 1),)], "d date")
    got = [tuple(r) for r in df.select(school_year_of("d"), school_month_of("d"), is_school_period("d")).collect()]
    assert got == [("2023-2024", 11, 0), ("2024-2025", 12, 0), ("2024-2025", 1, 1)]


def test_period_filter(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),), (dt.date(2025, 3, 5),), (None,)], "d date")
    assert period_filter(df, "d", 2024, 3).count() == 2
    assert period_filter(df, "d", None, 3).count() == 3
    assert period_filter(df, "d", 2024, None).count() == 3
    assert period_filter(df, "d").count() == 5


def test_pay_date_longer_than_eight_characters_is_no_date(spark):
    from bursar.functions.dates import parse_pay_date

    got = col_values(spark, parse_pay_date(F.col("v")), ["202401319", "20240131 x", "20240131", None])
    assert [str(x) for x in got] == ["None", "None", "2024-01-31", "None"]
