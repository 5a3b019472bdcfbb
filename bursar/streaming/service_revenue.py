"""Monthly service revenue and discounts kept current while invoice lines arrive as a stream.

Invoice lines can arrive in any order and batch size, and the same line can
arrive twice. Every micro-batch:

1. parses its lines (pupil remap, service category, typed amounts) and lands
   them with the number of the batch, in folders by school year;
2. finds the lines that no earlier batch landed, comparing only with the
   school years that the batch has lines of, so exact repeats count once;
3. takes their invoice date(s) from the static student invoice dates
   (undated lines drop out) and aggregates them per (year, month, service);
4. adds that to the totals of the earlier batches and replaces the (small)
   result table.

Progress, the landed lines and the totals are kept in the checkpoint folder, so
a restarted query resumes where it stopped. A replayed micro-batch lands its
lines under the same number and takes the place of its own totals: nothing is
counted twice. The lines stay on disk, so memory does not grow with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import money_sum
from ..plans import facts as X
from ..sources.sinks import append_table, overwrite_table, partitions_of, read_table
from ..sources.tables import EXPORT_COLUMNS, EXPORT_TYPES

INVOICE_KEY = [X.YEAR, "pupil_id", "guardian_id", "run_id"]
PARSED_COLUMNS = [*INVOICE_KEY, "service_id", "quantity", "unit_price", "discount", "total"]
MONTHLY = ["year", "month", "service"]


def invoice_line_schema() -> str:
    types = EXPORT_TYPES["invoice_line_export"]
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in EXPORT_COLUMNS["invoice_line_export"])


def first_landed(landed: DataFrame, batch_id: int) -> DataFrame:
    """The distinct lines of a batch that no earlier batch landed.

    Lines are partitioned by their invoice, which also serves the date lookup
    that follows, so they are shuffled once.
    """
    first = landed.repartition(*INVOICE_KEY).groupBy(*PARSED_COLUMNS).agg(F.min("batch").alias("batch"))
    return first.filter(F.col("batch") == batch_id).drop("batch")


def monthly_service_revenue(lines: DataFrame, line_dates: DataFrame, services: DataFrame) -> DataFrame:
    """Revenue and discounts of distinct parsed lines.

    ``line_dates`` is the distinct (school_year, pupil_id, guardian_id,
    run_id, invoice_date) of the student invoice fact; ``services`` the
    service dimension (a fixed list, broadcast).
    """
    dated = lines.join(line_dates, INVOICE_KEY, "inner")
    named = dated.join(F.broadcast(services.select("service_id", "service")), "service_id", "left")
    return named.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "service").agg(
        money_sum("total").alias("services_revenue"), money_sum("discount").alias("total_discounts")
    )


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*MONTHLY).agg(*[money_sum(c).alias(c) for c in ("services_revenue", "total_discounts")])


def merge_lines(spark: SparkSession, lines: DataFrame, batch_id: int, line_dates: DataFrame, services: DataFrame,
                output_path: str, state_path: str) -> None:
    """Land a batch of parsed lines, add what is new in it to the totals and replace the result table."""
    landed_path, totals_path = f"{state_path}/landed_lines", f"{state_path}/totals"
    batch = F.lit(batch_id).cast("bigint")
    # A folder's name cannot tell an empty year from none, so the lines keep their own.
    landing = lines.withColumns({"batch": batch, "year_folder": F.col(X.YEAR)})
    years = partitions_of(append_table(landing, landed_path, partition_by=["year_folder"]), ["year_folder"])
    new = first_landed(read_table(spark, landed_path, partitions=years), batch_id)
    totals = monthly_service_revenue(new, line_dates, services).withColumn("batch", batch)
    if batch_id > 0:
        earlier = _summed(read_table(spark, totals_path).filter(F.col("batch") < batch_id))
        totals = totals.unionByName(earlier.withColumn("batch", batch - 1))
    overwrite_table(totals, totals_path)
    overwrite_table(_summed(read_table(spark, totals_path)), output_path)


def start_service_revenue_stream(spark: SparkSession, source_dir: str, line_dates: DataFrame, services: DataFrame,
                                 output_path: str, checkpoint_path: str, files_per_trigger: int = 1,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of invoice lines dropped into ``source_dir``.

    The result table at ``output_path`` is replaced on every micro-batch by
    the complete aggregate. With ``available_now`` the query processes what
    is present, in micro-batches of ``files_per_trigger`` files, then stops.
    """
    lines = (spark.readStream.schema(invoice_line_schema()).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(source_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_lines(spark, batch, batch_id, line_dates, services, output_path, checkpoint_path)

    writer = X.service_line_rows(lines).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
