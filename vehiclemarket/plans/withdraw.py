"""Take faulty dump files out of the stored sales again.

The sale table doesn't say which file a row came from, but each file's load is
on record, and its lines still give the same rows. So the rows that a file
brought are made anew and taken out of its load, each as often as the file
brought it: a sale that other files delivered too stays as often as they did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.operators.repair import recovered_sales
from vehiclemarket.plans import ingest as I
from vehiclemarket.plans import replace as R
from vehiclemarket.plans import warehouse as W
from vehiclemarket.sources.catalog import ensure_table

WITHDRAW = "withdraw"
WITHDRAWALS = "withdrawals"
WITHDRAWALS_SCHEMA = "dump_file string, load_id string, replacement string"


def _current_load(load: str, successors: dict[str, str]) -> str:
    """The load that holds the rows of ``load`` now."""
    while load in successors:
        load = successors[load]
        if not load.startswith(f"{WITHDRAW}-"):
            raise ValueError(f"the files' sales were merged with others by {load}, and can't be told apart any more")
    return load


def _planned(spark: SparkSession, wh: W.Warehouse, files: DataFrame) -> DataFrame:
    """Loads of the files, and whether they were finished, without files whose
    rows were taken out before."""
    taken_out = ensure_table(spark, wh.table(WITHDRAWALS), WITHDRAWALS_SCHEMA)
    committed = list(set(W.successors(spark, wh.sales_table).values()))
    log = ensure_table(spark, wh.table(wh.load_log), I.LOAD_LOG_SCHEMA).select("dump_file").distinct().withColumn("logged", F.lit(True))
    return (
        ensure_table(spark, wh.table(wh.load_plan), I.LOAD_PLAN_SCHEMA)
        .join(files, "dump_file", "left_semi")
        .join(taken_out.where(F.col("replacement").isin(committed)), ["dump_file", "load_id"], "left_anti")
        .join(log, "dump_file", "left")
        .select("dump_file", "load_id", F.col("logged").isNotNull().alias("finished"))
    )


def withdraw_dump_files(spark: SparkSession, wh: W.Warehouse, faulty: DataFrame) -> DataFrame:
    """Take back everything that the dump files of the lines ``faulty`` brought,
    imported or repaired, and keep these files out of all later imports.

    ``faulty`` must hold the files' lines as they were imported. Files that were
    never imported are only kept out. Doing it again changes nothing, and after a
    stop it is to be run again. Once the sales were compacted or tagged anew,
    files from before can't be told apart, which is an error that changes nothing.
    Returns ``year_month``, ``rows_before`` and ``rows_after`` for each month
    label stored before.
    """
    table = wh.sales_table
    R.settle(spark, table)
    files = faulty.select("dump_file").distinct()
    jobs = []
    for source, to_sales in ((wh, I.parsed_sales), (I.repairs_of(wh), recovered_sales)):
        loads = _planned(spark, source, files).groupBy("load_id").agg(F.max("finished").alias("finished")).collect()
        jobs += [(source, to_sales, load.load_id, load.finished) for load in loads]
    for _, _, load, _ in jobs:
        _current_load(load, W.successors(spark, table))

    before = R.month_counts(spark, table, "rows_before")
    known = I.withdrawn_files(spark, wh)
    files.join(known, "dump_file", "left_anti").write.mode("append").format("parquet").saveAsTable(wh.table(wh.withdrawn_files))
    for source, to_sales, load, finished in jobs:
        if finished:
            _take_out(spark, source, faulty, to_sales, load)
        else:  # the next import writes it again, without the withdrawn files
            W.drop_loads(spark, table, [load])
    return R.month_changes(spark, table, before)


def _take_out(spark: SparkSession, wh: W.Warehouse, faulty: DataFrame, to_sales, load: str) -> None:
    """Replace a load by its rows without those of its faulty files."""
    new = W.new_load_id(WITHDRAW)
    mine = _planned(spark, wh, faulty.select("dump_file")).where(F.col("load_id") == load).select("dump_file", "load_id")
    lines = faulty.join(mine.select("dump_file"), "dump_file", "left_semi")
    gone = to_sales(lines, spark.table(wh.table(wh.vehicle_types)), spark.table(wh.table(wh.zip_states))).select(S.SALE_COLUMNS)
    current = _current_load(load, W.successors(spark, wh.sales_table))
    # The record counts once the replacement is committed.
    mine.withColumn("replacement", F.lit(new)).write.mode("append").format("parquet").saveAsTable(wh.table(WITHDRAWALS))
    R.replace_loads(spark, wh.sales_table, [current], lambda old: old.exceptAll(gone), new)
