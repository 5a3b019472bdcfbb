"""Dimension builders: raw export DataFrames in, cleaned dimension DataFrames out.

Every builder is a pure DataFrame transformation. De-duplication by key uses
``dedupe_by_key`` (a map-side combinable ``max(struct)``), lookups against the
fixed code tables are broadcast, and lookups against tables that grow with
the data are left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.banks import classify_bank
from ..functions.dates import age_years, calendar_attributes, date_spine, parse_compact_date, school_year_attributes
from ..functions.text import (class_label, derive_email, establishment_of_level, full_name, household_town,
                              level_of_grade, normalize_phone, recode_values, replace_chain, scoped_key, staff_town)
from ..operators.aggregates import dedupe_by_key
from ..operators.filters import remap_ids
from ..operators.sets import append_rows, literal_table
from ..operators.windows import surrogate_key


def dim_establishments(raw: DataFrame, dropped: int = rules.DROPPED_ESTABLISHMENT) -> DataFrame:
    """Establishments: drops the closed establishment and relabels the middle-school name.

    ``raw`` has ``establishment_id`` and ``name`` (and optionally
    ``school_year``; the latest year's name wins).
    """
    df = raw.filter(F.col("establishment_id") != dropped)
    df = df.select(
        F.col("establishment_id").cast("int").alias("establishment_id"),
        replace_chain("name", rules.ESTABLISHMENT_NAME_REWRITES).alias("establishment"),
        (F.col("school_year") if "school_year" in raw.columns else F.lit(None).cast("string")).alias("school_year"),
    )
    return dedupe_by_key(df, "establishment_id", prefer=["school_year"]).select("establishment_id", "establishment")


def dim_levels(codes: DataFrame) -> DataFrame:
    """Levels from the level code export (column ``level_code``).

    Codes map onto the four fixed levels; unknown codes get no id and are
    dropped, since the warehouse key may not be NULL.
    """
    names = {lid: name for lid, name, _ in rules.LEVELS}
    est = {lid: e for lid, _, e in rules.LEVELS}
    df = codes.select(recode_values("level_code", rules.LEVEL_CODES).cast("int").alias("level_id"))
    df = df.filter(F.col("level_id").isNotNull()).distinct()
    return df.select(
        "level_id",
        recode_values("level_id", [(n, [i]) for i, n in names.items()]).alias("level"),
        recode_values("level_id", [(e, [i]) for i, e in est.items()]).cast("int").alias("establishment_id"),
    )


def levels_table(spark: SparkSession) -> DataFrame:
    """The four fixed levels with their names and hosting establishment."""
    return literal_table(spark, rules.LEVELS, "level_id int, level string, establishment_id int")


def cleaned_classes(class_export: DataFrame, extra=None) -> DataFrame:
    """Class export rows plus the hand-added classes, cleaned, one row per input row.

    Columns: school_year, class_id, class, class_label, level_id, establishment_id.
    The export's own level and establishment ids are not trusted: both are
    derived from the grade.
    """
    extra = rules.EXTRA_CLASSES if extra is None else extra
    base = class_export.select("school_year", "class_id", "class_code", "class_label", "grade")
    if extra:
        base = append_rows(base, list(extra), ["school_year", "class_id", "class_code", "class_label", "grade"])
    grade = F.regexp_replace("grade", "6ÈME", "6EME")
    level = level_of_grade(grade)
    ae_id, ae_class, ae_label, ae_est = rules.AFTER_SCHOOL_CLASS
    is_ae = F.col("class_id") == ae_id
    return base.select(
        "school_year",
        F.col("class_id").cast("int").alias("class_id"),
        F.when(is_ae, F.lit(ae_class)).otherwise(grade).alias("class"),
        F.when(is_ae, F.lit(ae_label)).otherwise(class_label("class_label", grade)).alias("class_label"),
        level.alias("level_id"),
        F.when(is_ae, F.lit(ae_est)).otherwise(establishment_of_level(level)).cast("int").alias("establishment_id"),
    )


def dim_classes(class_export: DataFrame, extra=None) -> DataFrame:
    """One row per class id: the latest school year's row, then the greatest label (NULL lowest)."""
    df = cleaned_classes(class_export, extra)
    best = dedupe_by_key(df, "class_id", prefer=["school_year", "class_label", "class", "level_id", "establishment_id"])
    return best.select("class_id", "class", "class_label", "level_id", "establishment_id")


def dim_class_targets(class_export: DataFrame, extra=None) -> DataFrame:
    """Head-count target and maximum per class and school year; retired class keys are dropped."""
    df = cleaned_classes(class_export, extra)
    cls = F.col("class")
    df = df.select(
        scoped_key("school_year", "class_id").alias("class_key"),
        "class_id",
        F.when(cls == "AE", F.lit(None)).otherwise(
            recode_values(cls, [(v, [g]) for g, v in rules.TARGET_COUNT_BY_GRADE.items()], default=rules.TARGET_COUNT)
        ).cast("int").alias("target_count"),
        F.when(cls == "AE", F.lit(None)).otherwise(F.lit(rules.MAXIMUM_COUNT)).cast("int").alias("maximum_count"),
        "school_year",
    ).filter(~F.col("class_key").isin(rules.RETIRED_CLASS_KEYS))
    return dedupe_by_key(df, "class_key")


def dim_towns(town_list: DataFrame, home: str = rules.HOME_DEPARTMENT) -> DataFrame:
    """Towns numbered by name over the whole list, then restricted to the home department.

    Numbering comes first, so ids of other departments leave gaps. The town
    list is a fixed-size code table, so one ordered window is appropriate.
    """
    numbered = surrogate_key(
        town_list,
        [F.col("town").asc_nulls_first(), F.col("department").asc_nulls_first(), F.col("postcode").asc_nulls_first(),
         F.col("country").asc_nulls_first(), F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first()],
        "town_id",
        bounded=True,
    )
    return numbered.filter(F.col("department") == home).select(
        "town_id", "town", "postcode", "latitude", "longitude", "department", "country"
    )


def dim_households(household_export: DataFrame, towns: DataFrame, outside: str = rules.OUTSIDE_TOWN,
                   fallback_id: int = rules.OUTSIDE_TOWN_ID) -> DataFrame:
    """Households with the typed town cleaned to an official label and linked to the town dimension.

    ``towns`` is the output of ``dim_towns``: a code table of fixed size,
    broadcast for both the label check and the id lookup.
    """
    labels = towns.select(F.col("town").alias("__label")).unionByName(
        literal_table(towns.sparkSession, [(outside,)], "__label string")
    ).distinct()
    ids = towns.groupBy(F.col("town").alias("__name")).agg(F.min("town_id").alias("__town_id"))
    cleaned = household_export.select("school_year", "household_id", household_town("town").alias("__town"))
    checked = cleaned.join(F.broadcast(labels), cleaned["__town"] == labels["__label"], "left").select(
        "school_year",
        "household_id",
        F.upper(
            F.when(F.col("__town").isNull(), F.lit(None))
            .when(F.col("__label").isNull(), F.lit(outside))
            .otherwise(F.col("__town"))
        ).alias("town"),
    ).filter(F.col("town").isNotNull())
    linked = checked.join(F.broadcast(ids), checked["town"] == ids["__name"], "left").select(
        "school_year", "household_id", "town", F.coalesce("__town_id", F.lit(fallback_id)).cast("int").alias("town_id")
    )
    return dedupe_by_key(linked, "household_id", prefer=["school_year", "town", "town_id"]).select(
        "household_id", "town", "town_id"
    )


def dim_services(spark: SparkSession, services=None) -> DataFrame:
    """The service categories as a dimension."""
    return literal_table(spark, rules.SERVICES if services is None else services, "service_id int, service string")


def dim_meal_plans(spark: SparkSession, plans=None) -> DataFrame:
    """The two meal plans."""
    return literal_table(spark, rules.MEAL_PLANS if plans is None else plans, "meal_plan_id int, meal_plan string")


def dim_dates(spark: SparkSession, start: str = rules.CALENDAR_START, end: str = rules.CALENDAR_END) -> DataFrame:
    """One row per day with calendar and school-year attributes; ``date_id`` is 1 on ``start``."""
    days = date_spine(spark, start, end)
    return days.select(
        (F.datediff("date", F.lit(start).cast("date")) + 1).cast("int").alias("date_id"),
        "date",
        *calendar_attributes("date"),
        *school_year_attributes("date"),
    )


def dim_school_years(spark: SparkSession, first: int = rules.FIRST_SCHOOL_YEAR, last: int = rules.LAST_SCHOOL_YEAR) -> DataFrame:
    """School years ``Y-(Y+1)`` from ``first`` to ``last`` with their display label."""
    years = spark.range(first, last + 1).select(
        F.concat(F.col("id").cast("string"), F.lit("-"), (F.col("id") + 1).cast("string")).alias("school_year")
    )
    return years.select("school_year", F.concat(F.lit("SCHOOL YEAR "), F.col("school_year")).alias("school_year_label"))


def dim_professions(raw: DataFrame) -> DataFrame:
    """Occupation codes and labels (``code``, ``label``); one row per numeric code."""
    df = raw.select(F.trim("code").try_cast("int").alias("profession_id"), F.col("label").alias("profession"))
    df = df.filter(F.col("profession_id").isNotNull())
    return dedupe_by_key(df, "profession_id")


def dim_countries(raw: DataFrame) -> DataFrame:
    """Country codes with country and nationality names (``code``, ``country``, ``nationality``)."""
    df = raw.select(
        F.trim("code").try_cast("int").alias("country_id"), F.col("country"), F.col("nationality")
    ).filter(F.col("country_id").isNotNull())
    return dedupe_by_key(df, "country_id")


def dim_staff_years(staff_export: DataFrame, as_of, domain: str) -> DataFrame:
    """Staff per school year: cleaned town, dates, phone, derived work e-mail and age."""
    birth = parse_compact_date("birth_date")
    df = staff_export.select(
        scoped_key("school_year", "staff_id").alias("staff_key"),
        F.col("staff_id").cast("bigint").alias("staff_id"),
        staff_town("town").alias("town"),
        parse_compact_date("entry_date").alias("entry_date"),
        parse_compact_date("exit_date").alias("exit_date"),
        normalize_phone("mobile").alias("phone"),
        derive_email("first_name", "last_name", domain).alias("email"),
        birth.alias("birth_date"),
        age_years(birth, as_of).alias("age"),
    )
    return dedupe_by_key(df, "staff_key", prefer=df.columns[1:])


def dim_personnel(staff_export: DataFrame, countries: DataFrame | None = None, surname_patches: dict | None = None) -> DataFrame:
    """Staff identity: names (with optional surname patches), nationality and badge number.

    Nationality is looked up by country code in ``countries`` (output of
    ``dim_countries``); the lookup is a left join, so it never drops staff.
    One row per staff id, from its latest school year.
    """
    df = staff_export.select(
        "school_year",
        F.col("staff_id").cast("bigint").alias("staff_id"),
        "last_name",
        "first_name",
        F.trim("nationality_code").try_cast("int").alias("__nat"),
        F.trim("badge_no").try_cast("int").alias("badge"),
    )
    if surname_patches:
        expr = None
        for sid, name in surname_patches.items():
            cond = F.col("staff_id") == F.lit(sid)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        df = df.withColumn("last_name", expr.otherwise(F.col("last_name")))
    if countries is not None:
        nat = countries.select(F.col("country_id").alias("__nat"), F.col("nationality"))
        df = df.join(nat, "__nat", "left")
    else:
        df = df.withColumn("nationality", F.lit(None).cast("string"))
    df = df.select("school_year", "staff_id", "last_name", "first_name", "nationality", "badge")
    return dedupe_by_key(df, "staff_id", prefer=["school_year", "last_name", "first_name", "nationality", "badge"]).select(
        "staff_id", "last_name", "first_name", "nationality", "badge"
    )


def dim_teachers(raw: DataFrame) -> DataFrame:
    """Form teachers: teacher id, staff id and class id (``teacher_id``, ``staff_id``, ``class_id``)."""
    df = raw.select(
        F.col("teacher_id").cast("bigint").alias("teacher_id"),
        F.col("staff_id").cast("bigint").alias("staff_id"),
        F.col("class_id").cast("int").alias("class_id"),
    ).filter(F.col("teacher_id").isNotNull())
    return dedupe_by_key(df, "teacher_id")


def guardian_year_rows(guardian_export: DataFrame) -> DataFrame:
    """Guardian export rows cleaned to the per-year dimension's columns (before de-duplication)."""
    profession = F.coalesce(
        F.col("occupation_code_1"), F.col("occupation_code_2"), F.lit(str(rules.DEFAULT_PROFESSION))
    )
    return guardian_export.select(
        scoped_key("school_year", "guardian_id").alias("guardian_key"),
        F.col("guardian_id").cast("bigint").alias("guardian_id"),
        F.col("household_id").cast("bigint").alias("household_id"),
        profession.try_cast("int").alias("profession_id"),
        F.col("dependants").try_cast("double").alias("dependants"),
        F.col("payment_mode"),
        normalize_phone("mobile").alias("phone"),
        F.col("personal_email").alias("email"),
        F.col("iban").alias("account_no"),
        F.when(F.col("postcode").isin(rules.BAD_POSTCODES), F.lit(None)).otherwise(F.col("postcode")).alias("postcode"),
    )


def dim_guardian_years(guardian_export: DataFrame, with_bank: bool = False) -> DataFrame:
    """Paying guardians per school year; a repeated key keeps its greatest row."""
    df = guardian_year_rows(guardian_export)
    out = dedupe_by_key(df, "guardian_key", prefer=df.columns[1:])
    if with_bank:
        out = out.withColumn("bank", classify_bank("account_no"))
    return out


def dim_parents(guardian_export: DataFrame) -> DataFrame:
    """Parent identity: one row per guardian from its latest school year, with full name."""
    df = guardian_export.select("school_year", F.col("guardian_id").cast("bigint").alias("guardian_id"), "last_name", "first_name")
    best = dedupe_by_key(df, "guardian_id", prefer=["school_year", "last_name", "first_name"])
    return best.select("guardian_id", "last_name", "first_name", full_name("last_name", "first_name").alias("full_name"))


def remap_pupils(df: DataFrame, column: str = "pupil_id") -> DataFrame:
    """Merge pupil ids that the school system split, in every year."""
    return remap_ids(df, column, rules.PUPIL_REMAP)


def dim_children(pupil_export: DataFrame, as_of) -> DataFrame:
    """Child identity: one row per pupil from its latest school year, with age as of ``as_of``."""
    df = remap_pupils(pupil_export)
    birth = parse_compact_date("birth_date")
    df = df.select(
        "school_year",
        F.col("pupil_id").cast("bigint").alias("pupil_id"),
        "last_name",
        "first_name",
        "sex",
        birth.alias("birth_date"),
        age_years(birth, as_of).alias("age"),
        "nationality_code",
        "national_id",
        full_name("last_name", "first_name").alias("full_name"),
    )
    cols = ["last_name", "first_name", "sex", "birth_date", "age", "nationality_code", "national_id", "full_name"]
    return dedupe_by_key(df, "pupil_id", prefer=["school_year", *cols]).select("pupil_id", *cols)


def enrolment_dates(pupil_export: DataFrame) -> DataFrame:
    """``entry_date`` and ``exit_date`` of each pupil and school year; of repeated rows the latest dates."""
    pupils = remap_pupils(pupil_export).select(
        "school_year",
        F.col("pupil_id").cast("bigint").alias("pupil_id"),
        parse_compact_date("entry_date").alias("entry_date"),
        parse_compact_date("exit_date").alias("exit_date"),
    )
    return dedupe_by_key(pupils, ["school_year", "pupil_id"], prefer=["entry_date", "exit_date"])


def dim_enrolments(pupil_export: DataFrame, student_invoices: DataFrame) -> DataFrame:
    """Pupils per school year in which they were invoiced, with guardian and entry and exit dates.

    ``student_invoices`` is the student invoice fact with its ``school_year``
    column. Both inputs are aggregated to one row per (school year, pupil)
    before the join, so the join is one-to-one.
    """
    invoiced = student_invoices.groupBy("school_year", "pupil_id").agg(F.max("guardian_id").alias("guardian_id"))
    return invoiced.join(enrolment_dates(pupil_export), ["school_year", "pupil_id"], "left").select(
        scoped_key("school_year", "pupil_id").alias("pupil_key"),
        "pupil_id",
        "guardian_id",
        "entry_date",
        "exit_date",
    )


def unlisted_values(dim: DataFrame, key: str, seen: DataFrame) -> DataFrame:
    """The distinct values of ``key`` in ``seen`` that a fixed dimension does not list; NULLs are left out."""
    return seen.select(key).filter(F.col(key).isNotNull()).distinct().join(dim.select(key), key, "left_anti")
