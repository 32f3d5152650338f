"""Continuous import of sale dumps as files land, with Structured Streaming.

Both jobs read a landing folder as a file stream, oldest file first, and keep
their progress in a checkpoint folder: a stopped job restarts where it left
off. ``trigger_once`` processes whatever has landed and stops, which suits a
scheduled run; without it the query keeps running.

* ``start_sale_import`` writes each micro-batch, parsed and keyed, to the
  month-partitioned sale table. A late sale joins its own month partition,
  and a replayed batch replaces its own earlier write.
* ``start_monthly_totals`` keeps running sale counts and price totals per
  vehicle type and sale month. The kept copy of each (vin, date) lives in the
  streaming state store. Each micro-batch stores the copies that changed, by
  month, and sums up anew the months that have any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vehiclemarket import schemas as S
from vehiclemarket.functions.columns import is_valid_sale, month_label
from vehiclemarket.operators.enrich import import_rows
from vehiclemarket.operators.parse import parse_sale_dumps
from vehiclemarket.plans import warehouse as W

# Each micro-batch of the import adds a partition to every month that it has
# sales of, and one of the totals sums up anew most months, so batches are large:
# they are measured in bytes, as dump files are small and many. What has landed
# is still taken at once.
BATCH_BYTES = 512 * 1024**2


def dump_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Raw dump lines (the ``DUMP_ROWS`` schema) from files landing in
    ``landing_dir``, oldest first, ``files_per_batch`` files per micro-batch, or
    else as many as hold ``BATCH_BYTES``.

    ``source_format`` "parquet" reads files of raw lines as stored; "csv"
    reads dealer CSV dumps with a header, where the file's path and
    modification time stand for ``dump_file`` and ``dump_time`` and
    ``line_no`` is null, as in ``sources.csv.read_sale_dumps``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.option(*limit).option("latestFirst", False)
    if source_format == "parquet":
        return reader.schema(S.DUMP_ROWS).parquet(landing_dir)
    if source_format != "csv":
        raise ValueError(f"unknown dump format {source_format!r}")
    text = "vin string, date string, price string, miles string, zip string"
    lines = reader.schema(text).option("header", True).csv(landing_dir)
    return lines.select(
        F.col("_metadata.file_path").alias("dump_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("dump_time"),
        "vin",
        "date",
        "price",
        "miles",
        "zip",
    )


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- continuous import into the sale table ------------------------------------------


def start_sale_import(
    spark: SparkSession,
    landing_dir: str,
    wh: W.Warehouse,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    trigger_once: bool = True,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start the continuous import. Malformed lines are dropped.

    Each micro-batch is written as one load whose id derives from the
    checkpoint and the batch id. A batch that the stream replays after a
    restart is written under the same id and replaces its earlier write, so
    no batch is stored twice.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = import_rows(parse_sale_dumps(batch), vehicle_types, zip_states)
        W.write_load(rows, wh.sales_table, W.stable_load_id("stream", checkpoint_dir, str(batch_id)))

    writer = (
        dump_stream(spark, landing_dir, files_per_batch, source_format)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, trigger_once)


# -- running monthly totals ------------------------------------------------------------

COPIES = "vin string, date date, price long, miles long, zip int, ymmt_id string, state string, batch_id long, year_month string"
# Files that a batch's copies of a month are spread over; without the limit every
# task of the state store writes a file for every month.
FILES_PER_MONTH = 4
TOTALS = "ymmt_id string, total_records long, price_total long, year_month string"


def _greatest_copy() -> Column:
    """The greatest copy by price, miles, zip, type and state, each descending
    with nulls last, as the batch de-duplication chooses it."""
    return F.max(F.struct(*S.DEDUPE_ORDER)).alias("kept")


def _replace_partitions(rows: DataFrame, folder: str, *columns: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(folder)


def month_totals(copies: DataFrame) -> DataFrame:
    """Totals by vehicle type and month over the greatest of the ``copies`` of
    each (vin, date). Types without a valid sale stay, with a count of 0."""
    kept = copies.groupBy("year_month", "vin", "date").agg(_greatest_copy()).select("year_month", "kept.*")
    valid = is_valid_sale()
    return kept.groupBy("ymmt_id", "year_month").agg(
        F.count_if(valid).alias("total_records"), F.coalesce(F.sum(F.when(valid, F.col("price"))), F.lit(0)).alias("price_total")
    )


def latest_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The totals as of the last finished micro-batch."""
    totals = spark.read.schema(TOTALS).parquet(f"{totals_dir}/totals")
    return totals.where("total_records > 0 and ymmt_id is not null").select("ymmt_id", "year_month", "total_records", "price_total")


def start_monthly_totals(
    spark: SparkSession,
    landing_dir: str,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    totals_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    trigger_once: bool = True,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start the running monthly totals.

    ``totals_dir`` gets two tables. ``copies`` has the kept copies that each
    micro-batch changed, by month and batch, and ``totals`` a partition for
    each month. A batch replaces its own copies and sums up the months that it
    has copies of, so replaying it changes nothing.
    """
    lines = dump_stream(spark, landing_dir, files_per_batch, source_format)
    sales = import_rows(parse_sale_dumps(lines), vehicle_types, zip_states)
    kept = sales.where(F.col("date").isNotNull()).groupBy("vin", "date").agg(_greatest_copy())

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("vin", "date", "kept.*", F.lit(batch_id).cast("long").alias("batch_id"), month_label("date").alias("year_month"))
        spread = changed.repartition("year_month", F.pmod(F.hash("vin"), F.lit(FILES_PER_MONTH)))
        _replace_partitions(spread, f"{totals_dir}/copies", "year_month", "batch_id")
        copies = spark.read.schema(COPIES).parquet(f"{totals_dir}/copies")
        months = [row["year_month"] for row in copies.where(F.col("batch_id") == batch_id).select("year_month").distinct().collect()]
        if months:
            _replace_partitions(month_totals(copies.where(F.col("year_month").isin(months))), f"{totals_dir}/totals", "year_month")

    writer = kept.writeStream.foreachBatch(apply).outputMode("update").option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)
