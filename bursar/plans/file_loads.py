"""The warehouse's dimensions loaded from dropped export files, one run per year of arrival.

A run lands the year's files, each in the place of its earlier copy, builds
the dimensions from all files then in place and upserts them. The table of
loaded files is written last: a run that stopped before is done again, and
neither landing nor upserting a second time changes anything.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import class_hierarchy
from ..operators.loads import append_run_log, run_record, upsert_table
from ..operators.sets import literal_table
from ..settings import checkpointed
from ..sources import csv_drops
from ..sources.sinks import Written, append_table, read_table
from ..sources.tables import EXPORT_COLUMNS, Exports
from . import code_files as C
from .silver import SilverModel

CODE_FILES = {"level": "level_code_export.csv", "occupation": "occupation_code_export.csv", "country": "country_code_export.csv"}
LOADED = "site_id bigint, school_year string, file_name string, drop_id bigint, modified_at timestamp_ntz, load_year int"
# Most dimensions are small, so several are upserted side by side.
TABLES_AT_ONCE = 4
LOADS = "load_year int, dimension string, rows_inserted bigint, rows_updated bigint, target_rows bigint"


def _text_table(rows: DataFrame, file_name: str, columns: list[str]) -> DataFrame:
    """The landed records of one kind of file, of all sites and years; empty cells are NULL."""
    named = csv_drops.named_columns(rows.filter(F.col("file_name") == file_name), columns)
    return named.select("school_year", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])


def _code_lists(rows: DataFrame) -> DataFrame:
    """The three code files as one table, their cells taken by position."""
    kind = F.create_map(*[F.lit(x) for name, file in CODE_FILES.items() for x in (file, name)])
    cells = [F.nullif(F.get("cells", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(("code", "label", "nationality_name"))]
    return rows.filter(F.col("file_name").isin(list(CODE_FILES.values()))).select("school_year", kind[F.col("file_name")].alias("code_list"), *cells)


def model_of_files(spark: SparkSession, path: str) -> SilverModel:
    """The silver model over the files landed at ``path``. Ids that are no numbers are NULL."""
    rows = read_table(spark, path)
    ids = lambda df, columns: df.withColumns({c: F.trim(c).try_cast("bigint") for c in columns})
    code_files = {
        "code_lists": _code_lists(rows),
        "establishment_export": ids(_text_table(rows, "establishment_export.csv", ["establishment_id", "establishment_name"]), ["establishment_id"]),
        "form_teacher_export": ids(_text_table(rows, "form_teacher_export.csv", columns := ["form_teacher_id", "staff_id", "class_id"]), columns),
    }
    reader = lambda name: _text_table(rows, f"{name}.csv", [c for c in EXPORT_COLUMNS[name] if c != "school_year"])
    return SilverModel(spark, path, exports=Exports(spark, path, reader=reader), code_files=code_files)


def file_dimensions(m: SilverModel) -> dict[str, tuple[DataFrame, str]]:
    """The dimensions that dropped files feed, by name, each with its key."""
    levels, _ = C.levels(m.code_file("code_lists"))
    return {
        "dim_dates": (m.dates, "date_id"),
        "dim_classes": (m.classes, "class_id"),
        "dim_parents": (m.parents, "guardian_id"),
        "dim_guardian_years": (m.guardian_years, "guardian_key"),
        "dim_children": (m.children, "pupil_id"),
        "dim_staff_years": (m.staff_years, "staff_key"),
        "establishment_export": (class_hierarchy(m.classes, levels, m.establishments), "class_id"),
        "country_code_export": (C.staff_countries(m.exports.staff_export, m.countries), "staff_id"),
        "occupation_code_export": (m.professions, "profession_id"),
        "form_teacher_export": (m.teachers, "teacher_id"),
    }


def _not_loaded(drops: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drops newer than the copy of their file that is in place."""
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"l.{c}")) for c in csv_drops.FILE_KEY]
    newest = loaded.groupBy(*csv_drops.FILE_KEY).agg(F.max(F.struct("modified_at", "drop_id")).alias("copy"))
    return drops.alias("d").join(newest.alias("l"), [*same, F.struct("d.modified_at", "d.drop_id") <= F.col("l.copy")], "left_anti")


def load_dimensions(spark: SparkSession, drops: DataFrame, lake: str) -> DataFrame:
    """Load the files that ``lake`` does not hold yet; returns the changes per run and dimension.

    Runs go by the year (UTC) of ``modified_at``. Rows of a dimension without
    its key are left out; none are deleted. Every run appends a record to the
    run log. Without new files nothing is loaded, which is logged as well.
    """
    drops = csv_drops.export_drops(drops).withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))
    drops = drops.withColumn("load_year", F.year("modified_at"))
    rows_path, loaded_path, log = f"{lake}/export_rows", f"{lake}/loaded_files", f"{lake}/run_log"
    waiting = _not_loaded(drops, read_table(spark, loaded_path, LOADED))
    years = sorted(r[0] for r in waiting.select("load_year").distinct().collect())
    if not years:
        append_run_log(spark, log, [run_record("dimension_files", "gold", "dimensions", "NoChange", Written())])
    done = []
    for year in years:
        try:
            changed = checkpointed(csv_drops.newest_drops(waiting.filter(F.col("load_year") == year)))
            written = [csv_drops.land(changed, rows_path)]
            dimensions = file_dimensions(model_of_files(spark, rows_path))
            upsert = lambda name, source, key: upsert_table(spark, f"{lake}/{name}", source.filter(F.col(key).isNotNull()), [key])
            with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
                upserts = list(pool.map(lambda item: upsert(item[0], *item[1]), dimensions.items()))
            for name, counts in zip(dimensions, upserts, strict=True):
                done.append((year, name, counts["rows_inserted"], counts["rows_updated"], counts["target_rows"]))
                written.append(counts["written"])
            append_table(changed.select(*csv_drops.FILE_KEY, "drop_id", "modified_at", "load_year"), loaded_path)
        except Exception as exc:
            append_run_log(spark, log, [run_record("dimension_files", "gold", "dimensions", "Failed", batch_id=str(year), error=str(exc))])
            raise
        append_run_log(spark, log, [run_record("dimension_files", "gold", "dimensions", "Succeeded", Written.total(written), batch_id=str(year))])
    return literal_table(spark, done, LOADS)
