"""Import of sale dumps into the warehouse.

``import_sales`` is the one-shot import: every run appends every dump it is
given, so running it twice stores each sale twice (the summaries de-duplicate
by VIN and date). ``import_dump_files_once`` stores each dump file once: a load
is planned with its files, written, and then recorded. A load that was planned
but not recorded is written again under the same id, which replaces it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.operators.enrich import import_rows
from vehiclemarket.operators.groups import materialize
from vehiclemarket.operators.parse import malformed_sale_rows, parse_sale_dumps
from vehiclemarket.operators.repair import repaired_lines, unusable_lines, usable_sales
from vehiclemarket.plans import warehouse as W
from vehiclemarket.settings import DEFAULT_BROADCAST_ROWS
from vehiclemarket.sources.catalog import ensure_table

LOAD_LOG_SCHEMA = "dump_file string, rows bigint, loaded_at timestamp"
LOAD_PLAN_SCHEMA = "dump_file string, load_id string"


def store_lookups(
    spark: SparkSession, wh: W.Warehouse, vehicle_types: DataFrame, zip_states: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Store the catalog and the zip list once; return the stored versions,
    which are what every import keys against."""
    return (
        W.store_once(vehicle_types, wh.table(wh.vehicle_types)),
        W.store_once(zip_states, wh.table(wh.zip_states)),
    )


def quarantine(dump_rows: DataFrame, path: str) -> DataFrame:
    """Append malformed dump lines, with the failing field names, to a
    quarantine folder kept apart from the sale table. Returns what it wrote."""
    bad = malformed_sale_rows(dump_rows)
    bad.write.mode("append").parquet(path)
    return bad


def import_sales(
    spark: SparkSession,
    wh: W.Warehouse,
    dump_rows: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    quarantine_path: str | None = None,
    database_location: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Parse, key and append one batch of dump lines to the sale table.

    Creates the database if missing and stores the lookups when absent.
    Malformed lines are dropped (and written to ``quarantine_path`` if given).
    Returns the rows appended, read back from the sale table.
    """
    W.create_database(spark, wh.database, database_location)
    catalog, zips = store_lookups(spark, wh, vehicle_types, zip_states)
    if quarantine_path:
        quarantine(dump_rows, quarantine_path)
    load_id = W.new_load_id()
    W.write_load(import_rows(parse_sale_dumps(dump_rows), catalog, zips, max_broadcast_rows), wh.sales_table, load_id)
    return W.read_load(spark, wh.sales_table, load_id)


def withdrawn_files(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """Dump files that no import may bring (back): ``dump_file``."""
    return ensure_table(spark, wh.table(wh.withdrawn_files), "dump_file string")


def _plan_and_log(spark: SparkSession, wh: W.Warehouse) -> tuple[DataFrame, DataFrame]:
    log = ensure_table(spark, wh.table(wh.load_log), LOAD_LOG_SCHEMA)
    plan = ensure_table(spark, wh.table(wh.load_plan), LOAD_PLAN_SCHEMA)
    return plan.join(withdrawn_files(spark, wh), "dump_file", "left_anti"), log


def waiting_dump_files(spark: SparkSession, wh: W.Warehouse, dump_rows: DataFrame) -> DataFrame:
    """Files of loads that an earlier run planned and can't finish yet:
    ``load_id``, ``dump_file`` and ``missing``, whether it is the input that
    lacks this file. A load is finished once all its files are there again."""
    plan, log = _plan_and_log(spark, wh)
    here = dump_rows.select("dump_file").distinct().withColumn("here", F.lit(True))
    files = plan.join(log, "dump_file", "left_anti").join(here, "dump_file", "left").withColumn("missing", F.col("here").isNull())
    waiting = files.groupBy("load_id").agg(F.max("missing").alias("waits")).where("waits").select("load_id")
    return files.join(waiting, "load_id", "left_semi").select("load_id", "dump_file", "missing")


def dump_files(dump_rows: DataFrame) -> DataFrame:
    """``dump_file``, ``landed`` and ``rows`` for each dump file, written once, so
    that planning and recording loads never reads the lines again."""
    files = dump_rows.groupBy("dump_file").agg(F.min("dump_time").alias("landed"), F.count(F.lit(1)).alias("rows"))
    return materialize(files, "dump-files")


def _next_load(spark: SparkSession, wh: W.Warehouse, here: DataFrame, files_per_load: int | None) -> str | None:
    """The id of a load that was planned and not finished, if all its files
    are ``here``, or else of a new one, planned now, over the files that no load
    has yet, the oldest landing first; None if there is no such file."""
    plan, log = _plan_and_log(spark, wh)
    waiting = waiting_dump_files(spark, wh, here).select("load_id")
    unfinished = plan.join(log, "dump_file", "left_anti").join(waiting, "load_id", "left_anti").agg(F.min("load_id")).first()[0]
    if unfinished:
        return unfinished
    taken = log.select("dump_file").unionByName(plan.select("dump_file")).unionByName(withdrawn_files(spark, wh))
    pending = here.join(taken, "dump_file", "left_anti")
    if files_per_load is not None:
        pending = pending.orderBy("landed", "dump_file").limit(files_per_load)
    load_id = W.new_load_id("files")
    pending.select("dump_file", F.lit(load_id).alias("load_id")).write.mode("append").format("parquet").saveAsTable(wh.table(wh.load_plan))
    spark.catalog.refreshTable(wh.table(wh.load_plan))
    planned = spark.table(wh.table(wh.load_plan)).where(F.col("load_id") == load_id)
    return None if planned.isEmpty() else load_id


def parsed_sales(lines: DataFrame, catalog: DataFrame, zips: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The sales that an import stores for dump lines."""
    return import_rows(parse_sale_dumps(lines), catalog, zips, max_broadcast_rows)


def import_dump_files_once(
    spark: SparkSession,
    wh: W.Warehouse,
    dump_rows: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    files_per_load: int | None = None,
    database_location: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    stop_after_loads: int | None = None,
    to_sales: Callable[[DataFrame, DataFrame, DataFrame, int], DataFrame] = parsed_sales,
) -> int:
    """Import each dump file exactly once.

    A run first finishes the load that an earlier run left unfinished, with
    the same files, and then takes all other new files as one load, or
    ``files_per_load`` at a time. Returns the number of loads. An unfinished
    load waits while one of its files is missing from the input
    (:func:`waiting_dump_files`); the other files are imported meanwhile.
    ``stop_after_loads`` ends the run early, as an interrupted run would.
    ``to_sales`` makes sales of lines, the stored catalog and the stored zip list.
    """
    W.create_database(spark, wh.database, database_location)
    catalog, zips = store_lookups(spark, wh, vehicle_types, zip_states)
    here = dump_files(dump_rows)
    done = 0
    while stop_after_loads is None or done < stop_after_loads:
        load_id = _next_load(spark, wh, here, files_per_load)
        if load_id is None:
            break
        files = _plan_and_log(spark, wh)[0].where(F.col("load_id") == load_id).select("dump_file")
        lines = dump_rows.join(files, "dump_file", "left_semi")
        W.write_load(to_sales(lines, catalog, zips, max_broadcast_rows), wh.sales_table, load_id)
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        counts = here.join(files, "dump_file", "left_semi").select("dump_file", "rows", F.lit(loaded_at).alias("loaded_at"))
        counts.write.mode("append").format("parquet").saveAsTable(wh.table(wh.load_log))
        done += 1
    return done


def repairs_of(wh: W.Warehouse) -> W.Warehouse:
    """The warehouse with the log and the plan of repaired instead of imported files."""
    return replace(wh, load_log="repaired_dump_files", load_plan="planned_repairs")


def recover_dropped_sales(
    spark: SparkSession,
    wh: W.Warehouse,
    dump_rows: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    quarantine_path: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Repair the dump lines that the import dropped and store the sales that
    become usable, each dump file's once, however often this runs.

    Lines that can't be repaired are written to ``quarantine_path``, if given, in
    place of what it held. Returns the recovered sales of all given files with
    their source line.
    """
    W.create_database(spark, wh.database)
    catalog, zips = store_lookups(spark, wh, vehicle_types, zip_states)
    repaired = repaired_lines(dump_rows, catalog, max_broadcast_rows)

    def of_files(lines: DataFrame, catalog: DataFrame, zips: DataFrame, max_broadcast_rows: int) -> DataFrame:
        files = lines.select("dump_file").distinct()
        return usable_sales(repaired.join(files, "dump_file", "left_semi"), catalog, zips, max_broadcast_rows)

    import_dump_files_once(spark, repairs_of(wh), dump_rows, vehicle_types, zip_states, max_broadcast_rows=max_broadcast_rows, to_sales=of_files)
    if quarantine_path:
        unusable_lines(repaired, catalog, max_broadcast_rows).write.mode("overwrite").parquet(quarantine_path)
    return usable_sales(repaired, catalog, zips, max_broadcast_rows).select("dump_file", "line_no", *S.SALE_COLUMNS)
