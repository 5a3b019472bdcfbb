"""Parquet tables whose every write is committed at once.

A write goes to a folder of its own inside the table's folder. Then one small
file, ``_current``, is exchanged for a new one that names the folders which
make up the table. So a job that stops half-way leaves the table as it was,
readers never see part of a write, and a table can be replaced by rows read
from it. Folders no longer named stay on disk for readers that still use them,
until an administrator clears them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE = "__write"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Written(NamedTuple):
    """What a write committed, for run logs; ``folders`` are relative to the table's."""

    rows: int = 0
    files: int = 0
    bytes: int = 0
    seconds: float = 0.0
    folders: tuple[str, ...] = ()

    @classmethod
    def total(cls, writes: Iterable[Written]) -> Written:
        return cls(*map(sum, zip(*[w[:4] for w in (cls(), *writes)], strict=True)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once a write to it has been committed."""
    return path_exists(spark, f"{path}/_current")


def _current(spark: SparkSession, path: str) -> dict:
    """The committed ``folders``, relative to the table's, and the ``schema`` of all of them together."""
    if not table_exists(spark, path):
        return {"folders": [], "schema": StructType().jsonValue()}
    fs, p = _fs(spark, f"{path}/_current")
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, path: str, folders: list[str], schema: StructType) -> None:
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, draft = _fs(spark, f"{path}/_next-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(json.dumps({"folders": folders, "schema": schema.jsonValue()}).encode())
    stream.close()
    how = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), fs.makeQualified(_fs(spark, f"{path}/_current")[1]), how)


def _partition(folder: str) -> dict[str, str | None]:
    """The partition columns' values that a folder's name holds, as text."""
    named = dict(part.split("=", 1) for part in folder.split("/")[1:])
    return {unquote(k): None if v == NULL_PARTITION else unquote(v) for k, v in named.items()}


def _within(folders: list[str], partitions: list[dict]) -> set[str]:
    """The folders that hold one of the given sets of column values."""
    wanted = {tuple(sorted(p.items(), key=lambda x: x[0])) for p in partitions}
    names = {tuple(k for k, _ in values) for values in wanted}
    owned = {f: _partition(f) for f in folders}
    return {f for f, own in owned.items() if any(tuple((k, own.get(k)) for k in keys) in wanted for keys in names)}


def partitions_of(rows: DataFrame | Written, columns: list[str]) -> list[dict]:
    """The distinct values of partition columns in ``rows``, as text; there are as many as folders.

    For rows just written, the names of their folders tell, and nothing is read.
    """
    if isinstance(rows, Written):
        found = {tuple(_partition(f)[c] for c in columns) for f in rows.folders}
        return [dict(zip(columns, values, strict=True)) for values in found]
    return [r.asDict() for r in rows.select(*[F.col(c).cast("string").alias(c) for c in columns]).distinct().collect()]


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None, partitions: list[dict] | None = None) -> DataFrame:
    """Read the committed rows; columns that differ between writes are matched by name.

    With ``partitions`` only folders with one of these sets of column values
    are opened. A table never written reads as empty with ``schema``.
    """
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return empty_table(spark, schema)
    current = _current(spark, path)
    known = StructType.fromJson(current["schema"])
    folders = current["folders"]
    if partitions is not None:
        folders = sorted(_within(folders, partitions))
    if not folders:
        return empty_table(spark, known)
    return spark.read.schema(known).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders]).select(*[F.col(f"`{c}`") for c in known.names])


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty DataFrame with ``schema``, built without a Python data source.

    The limit tells the planner that it is empty, so that it leaves out joins with it.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields]).limit(0)


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> tuple[list[str], Written]:
    """Write ``df`` to a new folder, not yet part of the table."""
    spark, folder, started = df.sparkSession, f"{WRITE}={uuid.uuid4().hex}", time.monotonic()
    counted = Observation("write")
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{folder}")
    fs, p = _fs(spark, f"{path}/{folder}")
    size = fs.getContentSummary(p)
    folders = [folder]
    if partition_by:
        found = fs.globStatus(_fs(spark, "/".join([path, folder, *["*=*"] * len(partition_by)]))[1])
        folders = ["/".join(x.getPath().toString().split("/")[-1 - len(partition_by) :]) for x in found]
    return folders, Written(int(counted.get.get("rows", 0)), size.getFileCount(), size.getLength(), time.monotonic() - started, tuple(folders))


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None, partitions: list[dict] | None = None) -> Written:
    """Replace the table at ``path`` with ``df``, which may be read from it.

    With ``partitions``, only the folders with one of these sets of column
    values are replaced, also where ``df`` has no rows for them.
    """
    folders, written = _write(df, path, partition_by)
    kept, schema = [], df.schema
    if partitions is not None:
        current = _current(df.sparkSession, path)
        replaced = _within(current["folders"], partitions)
        kept = [f for f in current["folders"] if f not in replaced]
        schema = _united(StructType.fromJson(current["schema"]), schema)
    _commit(df.sparkSession, path, kept + folders, schema)
    return written


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> Written:
    """Append ``df`` to the table at ``path``, creating it; without rows an existing table stays as it is."""
    return overwrite_table(df, path, partition_by, partitions=[])


def _united(known: StructType, more: StructType) -> StructType:
    return StructType([*known.fields, *[f for f in more.fields if f.name not in known.names]])


def replace_staging(df: DataFrame, schema: StructType, path: str) -> Written:
    """Map columns by name onto a fixed staging schema (extras dropped, missing NULL) and replace the staging table."""
    cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return overwrite_table(df.select(*cols), path)


def truncate_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Empty a table while keeping its schema (an empty overwrite)."""
    overwrite_table(empty_table(spark, schema), path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame reading the written table."""
    overwrite_table(df, path)
    return read_table(df.sparkSession, path)
