"""Import of dumps as corrections: the version of a sale delivered last counts.

A sale is known by VIN and date. Its last delivered line replaces whatever is
stored for it. The line that each corrected sale came from is on record, so an
older file that arrives later never undoes a correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.functions.columns import month_label, vin_prefix
from vehiclemarket.operators.enrich import import_rows
from vehiclemarket.operators.groups import broadcast_if_small, materialize
from vehiclemarket.operators.parse import parse_sale_dumps
from vehiclemarket.plans import ingest as I
from vehiclemarket.plans import replace as R
from vehiclemarket.plans import warehouse as W
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS
from vehiclemarket.sources.catalog import ensure_table, table_exists

CORRECTIONS = "corrected_sales"
VERSION = ["dump_time", "dump_file", "line_no"]
CORRECTIONS_SCHEMA = "vin string, date date, version struct<dump_time: timestamp, dump_file: string, line_no: int>, replacement string"


def last_lines(dump_rows: DataFrame, vehicle_types: DataFrame, record: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """For each VIN and date (null counts as a date), the usable line delivered
    last: by landing time, then file name, then line number. Sales for which
    ``record`` holds this version or a later one are left out."""
    known = broadcast_if_small(vehicle_types.select(F.col("vin_prefix").alias("_known")).distinct(), max_broadcast_rows)
    usable = parse_sale_dumps(dump_rows, keep_dump_time=True).join(known, vin_prefix("vin") == F.col("_known"), "left_semi")
    fresh = usable.withColumn("recorded", F.lit(False))
    recorded = record.select("vin", "date", "version.*", F.lit(True).alias("recorded"))
    # Of equal versions the recorded one is the greater.
    values = F.struct(*VERSION, "recorded", "price", "miles", "zip")
    last = fresh.unionByName(recorded, allowMissingColumns=True).groupBy("vin", "date").agg(F.max(values).alias("last"))
    version = F.struct(*[F.col(f"last.{name}") for name in VERSION]).alias("version")
    return last.where(~F.col("last.recorded")).select("vin", "date", version, "last.price", "last.miles", "last.zip")


def _same_sale(one: DataFrame, other: DataFrame):
    return (one["vin"] == other["_vin"]) & one["date"].eqNullSafe(other["_date"])


def import_corrections(
    spark: SparkSession,
    wh: W.Warehouse,
    dump_rows: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> int:
    """Let the dumps' last version of each sale replace all that is stored for it.

    It wins even if its price is lower, null or invalid. Sales that no usable line
    delivers stay as they are, copies included. Files may come in any order, over
    any number of runs, and more than once: the result is the same. Only loads
    that hold a corrected sale are written anew. After a stop, run it again.
    Returns the number of sales corrected or added.
    """
    W.create_database(spark, wh.database)
    catalog, zips = I.store_lookups(spark, wh, vehicle_types, zip_states)
    table = wh.sales_table
    if not table_exists(spark, table):
        W.append_sales(spark.createDataFrame([], S.SALES), table)
    R.settle(spark, table)

    # A record counts once its replacement is committed.
    steps = W.committed_replacements(spark, table)
    record = ensure_table(spark, wh.table(CORRECTIONS), CORRECTIONS_SCHEMA).join(steps, "replacement", "left_semi")
    newer = materialize(last_lines(dump_rows, catalog, record, max_broadcast_rows), "corrections")
    corrected = newer.count()
    if not corrected:
        return 0

    # Loads are found by a hash of each sale, far narrower to shuffle than its
    # key. If two sales share one, a load too many is written anew.
    sale = F.xxhash64("vin", "date").alias("sale")
    keys = broadcast_if_small(newer.select(sale), max_broadcast_rows)
    stored = W.visible_rows(spark, table).select(sale, W.LOAD_COLUMN)
    replaced = materialize(stored.join(keys, "sale", "left_semi"), "replaced-sales")
    loads = replaced.select(W.LOAD_COLUMN).distinct().collect()
    new = W.new_load_id("corrections")
    newer.select("vin", "date", "version", F.lit(new).alias("replacement")).write.mode("append").format("parquet").saveAsTable(wh.table(CORRECTIONS))

    # Most lines add a sale. If few replace one, only their keys are broadcast, and
    # the other stored sales are copied as they lie, by month, without a shuffle.
    outdated = newer
    if corrected > max_broadcast_rows >= replaced.count():
        outdated = newer.withColumn("sale", sale).join(F.broadcast(replaced.select("sale")), "sale", "left_semi")
    outdated = outdated.select(F.col("vin").alias("_vin"), F.col("date").alias("_date"))
    in_place = max(df.count() for df in (outdated, catalog, zips)) <= max_broadcast_rows
    outdated = F.broadcast(outdated) if in_place else outdated

    def rewrite(old: DataFrame) -> DataFrame:
        lines = newer.drop("version")
        if in_place:
            lines = W.by_month(lines.withColumn("year_month", month_label("date")))
        added = import_rows(lines, catalog, zips, max_broadcast_rows)
        return old.join(outdated, _same_sale(old, outdated), "left_anti").unionByName(added)

    R.replace_loads(spark, table, sorted(row[0] for row in loads), rewrite, new, in_place)
    return corrected
