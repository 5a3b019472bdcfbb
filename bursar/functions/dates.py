"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c, trim: bool = True) -> Column:
    """``yyyyMMdd`` text as a date; missing-value tokens and impossible dates give NULL.

    With ``trim=False`` (invoice dates) a leading space makes the value
    invalid. Only exactly eight digits are read, so padded or over-long text
    never parses to a surprising year.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    valid = text.rlike("^[0-9]{8}$") & ~text.isin(rules.MISSING_DATE_TOKENS)
    return F.when(valid, F.try_to_date(text, "yyyyMMdd"))


def parse_text_date(c) -> Column:
    """French run stamp ``Le dd/MM/yyyy à HH:mm`` to its date.

    Every 'Le' and 'à' is deleted, the rest trimmed, and the text before the
    first space read as ``dd/MM/yyyy``; impossible dates give NULL.
    """
    text = F.trim(F.regexp_replace(F.regexp_replace(_col(c), "Le", ""), "à", ""))
    first = F.get(F.split(text, " "), 0)
    valid = first.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return F.when(valid, F.try_to_date(first, "dd/MM/yyyy"))


def parse_pay_date(c) -> Column:
    """Payroll date text left-padded with 0 to eight characters, read as ``yyyyMMdd``; longer text gives NULL."""
    text = F.when(F.length(_col(c)) <= 8, F.lpad(_col(c), 8, "0"))
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def period_key(date_col) -> Column:
    """``yyyy-MM`` of a date; NULL with it."""
    return F.date_format(_col(date_col), "yyyy-MM")


def age_years(birth, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of``; NULL outside 0..120 or without a birth date.

    ``months_between`` counts a 29 February birthday as complete on
    28 February, as both are month ends.
    """
    as_of_col = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    years = F.floor(F.months_between(as_of_col, _col(birth)) / 12).cast("int")
    return F.when(_col(birth).isNotNull() & years.between(0, 120), years)


def school_year_of(date_col) -> Column:
    """School year label ``Y-(Y+1)`` that changes on 1 August."""
    d = _col(date_col)
    start = F.when(F.month(d) >= rules.SCHOOL_YEAR_START_MONTH, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))


def school_month_of(date_col) -> Column:
    """Month index of the school year with September as 1, so August is 12."""
    m = F.month(_col(date_col))
    return (((m - rules.SCHOOL_MONTH_ONE + 12) % 12) + 1).cast("int")


def is_school_period(date_col) -> Column:
    """1 for September to June, else 0."""
    return F.when(F.month(_col(date_col)).isin(rules.TERM_MONTHS), 1).otherwise(0).cast("int")


def calendar_attributes(date_col) -> list[Column]:
    """Year, month, day and English month and weekday names of a date."""
    d = _col(date_col)
    return [
        F.year(d).alias("calendar_year"),
        F.month(d).alias("calendar_month"),
        F.dayofmonth(d).alias("calendar_day"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
    ]


def date_spine(spark: SparkSession, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Built with ``range`` over the day count, so the rows are generated in
    parallel across partitions instead of exploding one array in one task.
    """
    days = spark.range(1).select(F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")).alias("n")).first()["n"]
    return spark.range(0, days + 1).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name))


def month_start(date_col) -> Column:
    return F.trunc(_col(date_col), "month")


def school_year_attributes(date_col) -> list[Column]:
    """School year label, school month index and in-term flag of a date."""
    return [
        school_year_of(date_col).alias("school_year"),
        school_month_of(date_col).alias("school_month"),
        is_school_period(date_col).alias("is_school_period"),
    ]
