"""Intermediate tables written to the shared folder, so that a lost executor costs no earlier stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.settings import checkpoint_dir

# A side of a join is broadcast only after counting it: so many rows of a few numbers take some 50 MB.
BROADCAST_ROWS = 1_000_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet beside the session's checkpoints and read it back.

    Like a checkpoint this cuts the lineage, but later steps read only the
    columns they need. The files stay until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a narrow table for broadcast if it has at most ``BROADCAST_ROWS`` rows; else leave the join to Spark."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df
