"""Raw export tables stored as one Parquet dataset per table under a root folder.

Every reader selects only the columns its caller needs, so the Parquet scan
prunes the rest; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the school system export, by name, and the columns each provides.
EXPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "class_export": ("school_year", "class_id", "class_code", "class_label", "establishment_id", "level_id", "grade"),
    "town_list": ("town", "postcode", "latitude", "longitude", "department", "country"),
    "household_export": ("school_year", "household_id", "town"),
    "guardian_export": (
        "school_year", "guardian_id", "household_id", "last_name", "first_name", "occupation_code_1",
        "occupation_code_2", "payment_mode", "dependants", "mobile", "personal_email", "iban", "postcode",
    ),
    "pupil_export": (
        "school_year", "pupil_id", "class_id", "meal_plan_id", "last_name", "first_name", "sex", "birth_date",
        "entry_date", "exit_date", "nationality_code", "national_id",
    ),
    "staff_export": (
        "school_year", "staff_id", "last_name", "first_name", "staff_type", "town", "country", "entry_date",
        "exit_date", "mobile", "work_email", "birth_date", "social_security_no", "badge_no", "iban",
        "nationality_code",
    ),
    "billing_run_export": ("school_year", "run_id", "run_type", "invoice_count", "run_stamp"),
    "family_invoice_export": ("school_year", "guardian_id", "run_id", "amount_due", "invoice_date"),
    "pupil_invoice_export": ("school_year", "pupil_id", "guardian_id", "run_id", "class_id", "meal_plan_id", "amount_due"),
    "invoice_line_export": (
        "school_year", "pupil_id", "guardian_id", "run_id", "line_code", "quantity", "unit_price", "auto_discount",
        "amount_due",
    ),
    "ledger_export": ("school_year", "guardian_id", "run_id", "account_code", "credit", "debit", "invoice_date"),
    "payroll_drop": (
        "file_name", "personnel_id", "personnel_key", "last_name", "first_name", "period", "pay_date", "amount",
        "currency", "profession_type_id", "establishment_id", "class_id", "level_id",
    ),
}

# Columns that are not text, by table; every other export column is a string.
EXPORT_TYPES: dict[str, dict[str, str]] = {
    "class_export": {"class_id": "bigint", "establishment_id": "bigint", "level_id": "bigint"},
    "town_list": {"postcode": "int", "latitude": "double", "longitude": "double"},
    "household_export": {"household_id": "bigint"},
    "guardian_export": {"guardian_id": "bigint", "household_id": "bigint"},
    "pupil_export": {"pupil_id": "bigint", "class_id": "bigint", "meal_plan_id": "bigint"},
    "staff_export": {"staff_id": "bigint"},
    "billing_run_export": {"run_id": "bigint"},
    "family_invoice_export": {"guardian_id": "bigint", "run_id": "bigint"},
    "pupil_invoice_export": {"pupil_id": "bigint", "guardian_id": "bigint", "run_id": "bigint", "class_id": "bigint",
                             "meal_plan_id": "bigint"},
    "invoice_line_export": {"pupil_id": "bigint", "guardian_id": "bigint", "run_id": "bigint"},
    "ledger_export": {"guardian_id": "bigint", "run_id": "bigint"},
    "payroll_drop": {"profession_type_id": "bigint", "establishment_id": "bigint", "class_id": "bigint", "level_id": "bigint"},
}


def conform_export(df: DataFrame, name: str) -> DataFrame:
    """Select an export's known columns with their types; a column missing in ``df`` becomes NULL.

    Used for exports that arrive as text (CSV files landed as Parquet), where
    ids must be typed and columns may drift between years.
    """
    from pyspark.sql import functions as F

    types = EXPORT_TYPES.get(name, {})
    cols = []
    for c in EXPORT_COLUMNS[name]:
        t = types.get(c, "string")
        src = F.trim(F.col(c)) if (c in df.columns and t != "string") else (F.col(c) if c in df.columns else F.lit(None))
        cols.append(src.try_cast(t).alias(c) if t != "string" or c not in df.columns else src.cast("string").alias(c))
    return df.select(*cols)


# The two code tables have a fixed size whatever the size of the rest of the
# export, so joins against them may broadcast them.
FIXED_SIZE_TABLES = frozenset({"class_export", "town_list"})


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, root: str, name: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read one export table, projecting ``columns`` (all known columns by default)."""
    if name not in EXPORT_COLUMNS:
        raise KeyError(f"unknown export table {name!r}")
    df = spark.read.parquet(table_path(root, name))
    return df.select(*(columns or EXPORT_COLUMNS[name]))


class Exports:
    """Accessor for the export tables of one root folder.

    ``Exports(spark, root).pupil_invoice_export`` reads that table with all of
    its known columns; column pruning happens in the plans that use it.
    """

    def __init__(self, spark: SparkSession, root: str, reader=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reader = reader

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXPORT_COLUMNS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str, columns=None) -> DataFrame:
        if self.reader is not None:
            df = conform_export(self.reader(name), name)
            return df.select(*(columns or EXPORT_COLUMNS[name]))
        return read_export(self.spark, self.root, name, columns)
