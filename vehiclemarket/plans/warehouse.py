"""The sale warehouse: a catalog database with the vehicle catalog, the zip
list and the sale table partitioned by month label.

Names are parameters; the caller's session decides the catalog and where
managed tables live. Partition maintenance touches metadata and whole
partition folders only; rows never pass through the driver.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.functions.columns import label_month_start
from vehiclemarket.operators.groups import materialize
from vehiclemarket.sources.catalog import ensure_table, table_exists

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LOAD_COLUMN = "load_id"
DROP_BATCH = 500  # partitions dropped per catalog call
OPEN_MONTHS = 50  # files that a task writes at once; it sorts the rows of further months
REPLACEMENTS_SCHEMA = "replacement string, step string, load_id string, at timestamp"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unescape_path_name(value: str) -> str:
    """Partition values are %-escaped in paths and partition listings."""
    return unquote(value)


@dataclass(frozen=True)
class Warehouse:
    """Table names of one sale warehouse database."""

    database: str
    sales: str = "salerecords"
    vehicle_types: str = "ymmt_ids"
    zip_states: str = "zipcodes"
    load_log: str = "loaded_dump_files"
    load_plan: str = "planned_dump_files"
    withdrawn_files: str = "withdrawn_dump_files"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    @property
    def sales_table(self) -> str:
        return self.table(self.sales)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def store_once(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as a table only when the table is absent; a stored table is
    never replaced, even if the source changed. Rows are stored as they are.
    Returns the stored table."""
    df.write.mode("ignore").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


@contextlib.contextmanager
def _dynamic_partition_overwrite(spark: SparkSession, open_months: int = 0):
    """Overwrite only the partitions a write holds, for the writes in this
    block, whatever the session's own setting. With ``open_months``, a task keeps
    the files of so many months open rather than sort its rows by month first."""
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    if open_months:
        settings["spark.sql.maxConcurrentOutputFileWriters"] = str(open_months)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def by_month(sales: DataFrame) -> DataFrame:
    """The sales dealt out by month, in partitions of the advisory size."""
    return sales.hint("rebalance", "year_month")


def write_load(sales: DataFrame, table: str, load_id: str, in_place: bool = False) -> None:
    """Write one load of sales into the month-partitioned sale table, creating
    the table if needed.

    Below each month the table has one partition per load (``load_id``).
    A load's rows replace whatever that load wrote before, so writing the same
    load again, after a stop or a replayed micro-batch, never stores it twice;
    other loads are untouched. Rows are rebalanced on the month first, so each
    month becomes a few files of the advisory size while adaptive execution
    still splits a large month. Sales that lie by month already are written
    ``in_place``, without that shuffle. Their tasks may read large files, so they
    write each row to its month's file as it comes: a sort by month would hold
    all of a task's rows, and spill.
    """
    rows = sales.select(S.SALE_COLUMNS).withColumn(LOAD_COLUMN, F.lit(load_id))
    if not in_place:
        rows = by_month(rows)
    spark = sales.sparkSession
    if not table_exists(spark, table):
        rows.write.format("parquet").partitionBy("year_month", LOAD_COLUMN).saveAsTable(table)
        return
    with _dynamic_partition_overwrite(spark, OPEN_MONTHS if in_place else 0):
        rows.write.insertInto(table, overwrite=True)


def new_load_id(kind: str = "append") -> str:
    """A fresh load id, for loads that add their rows every time they run."""
    return f"{kind}-{uuid.uuid4().hex[:16]}"


def stable_load_id(kind: str, *names: str) -> str:
    """The same id for the same unit of input, on every run."""
    digest = hashlib.sha1("\n".join(sorted(names)).encode("utf-8")).hexdigest()[:20]
    return f"{kind}-{digest}"


def append_sales(sales: DataFrame, table: str) -> None:
    """Append sales as a new load: every call adds its rows again."""
    write_load(sales, table, new_load_id())


def read_load(spark: SparkSession, table: str, load_id: str) -> DataFrame:
    """The rows that one load stored."""
    return spark.table(table).where(F.col(LOAD_COLUMN) == load_id).select(S.SALE_COLUMNS)


@dataclass(frozen=True)
class Replacement:
    """A replacement of stored loads that hasn't finished."""

    load_id: str  # the load that takes their place
    hidden: list[str]  # loads that readers must not see now


def _replacements_table(table: str) -> str:
    return f"{table[:-1]}_replacements`" if table.endswith("`") else f"{table}_replacements"


def record_replacement(spark: SparkSession, table: str, replacement: str, step: str, loads: list[str] | None = None) -> None:
    """Append a step of a replacement: ``planned`` with the loads that it
    replaces, ``committed`` or ``finished``. All rows go in one file, so the step
    is recorded whole or not at all."""
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = spark.createDataFrame([(replacement, step, load, at) for load in loads or [None]], REPLACEMENTS_SCHEMA)
    journal = _replacements_table(table)
    ensure_table(spark, journal, REPLACEMENTS_SCHEMA)
    rows.coalesce(1).write.mode("append").format("parquet").saveAsTable(journal)


def open_replacements(spark: SparkSession, table: str) -> list[Replacement]:
    """Replacements that were planned and not finished. Until one is committed
    its own load is hidden, and afterwards the loads that it replaces."""
    journal = _replacements_table(table)
    if not table_exists(spark, journal):
        return []
    spark.catalog.refreshTable(journal)
    steps = spark.table(journal).groupBy("replacement").agg(F.collect_set("step").alias("steps"), F.collect_set("load_id").alias("loads"))
    unfinished = steps.where(~F.array_contains("steps", "finished")).orderBy("replacement").collect()
    return [Replacement(r["replacement"], r["loads"] if "committed" in r["steps"] else [r["replacement"]]) for r in unfinished]


def committed_replacements(spark: SparkSession, table: str) -> DataFrame:
    """The ids of committed replacements: ``replacement``."""
    return ensure_table(spark, _replacements_table(table), REPLACEMENTS_SCHEMA).where("step = 'committed'").select("replacement")


def successors(spark: SparkSession, table: str) -> dict[str, str]:
    """For each load that a committed replacement took away, the load in its place."""
    journal = _replacements_table(table)
    if not table_exists(spark, journal):
        return {}
    spark.catalog.refreshTable(journal)
    steps = spark.table(journal)
    committed = steps.where("step = 'committed'").select("replacement")
    replaced = steps.where("step = 'planned' and load_id is not null").join(committed, "replacement", "left_semi")
    return {row["load_id"]: row["replacement"] for row in replaced.collect()}


def visible_rows(spark: SparkSession, table: str) -> DataFrame:
    """The sale table with its load ids, without the loads that a replacement hides."""
    hidden = [load for replacement in open_replacements(spark, table) for load in replacement.hidden]
    stored = spark.table(table)
    return stored.where(~F.col(LOAD_COLUMN).isin(hidden)) if hidden else stored


def read_sales(spark: SparkSession, table: str) -> DataFrame:
    """The stored sale table in declared column order; a missing table is an
    error, not an empty result."""
    return visible_rows(spark, table).select(S.SALE_COLUMNS)


def partition_specs(spark: SparkSession, table: str) -> list[dict[str, str | None]]:
    """Partition specs of the table from catalog metadata only, e.g.
    {"year_month": "2025-3", "load_id": "append-..."}; None for the partition
    of undated rows. Loads that a replacement hides are left out."""
    hidden = {load for replacement in open_replacements(spark, table) for load in replacement.hidden}
    return [spec for spec in _all_partition_specs(spark, table) if spec.get(LOAD_COLUMN) not in hidden]


def _all_partition_specs(spark: SparkSession, table: str) -> list[dict[str, str | None]]:
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {}
        for part in row[0].split("/"):
            key, value = part.split("=", 1)
            spec[key] = None if value == NULL_PARTITION else unescape_path_name(value)
        out.append(spec)
    return out


def partition_labels(spark: SparkSession, table: str) -> list[str | None]:
    """Distinct month labels of the table's partitions (None for undated rows)."""
    labels = {spec["year_month"] for spec in partition_specs(spark, table)}
    return sorted(labels, key=lambda v: (v is None, v or ""))


def drop_partitions(spark: SparkSession, table: str, specs: list[dict[str, str | None]]) -> None:
    """Drop the given partitions; missing ones are no error."""
    value = lambda v: "null" if v is None else _sql_string(v)
    for start in range(0, len(specs), DROP_BATCH):
        parts = ", ".join(
            "PARTITION (" + ", ".join(f"{k} = {value(v)}" for k, v in spec.items()) + ")"
            for spec in specs[start : start + DROP_BATCH]
        )
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def drop_loads(spark: SparkSession, table: str, loads: list[str]) -> None:
    """Drop all partitions of the given loads; loads without any are no error."""
    gone = set(loads)
    drop_partitions(spark, table, [spec for spec in _all_partition_specs(spark, table) if spec[LOAD_COLUMN] in gone])


def retention_cutoff(as_of: dt.date, months: int = S.RETENTION_MONTHS) -> dt.date:
    """First day of the oldest month kept: as_of's month minus ``months``."""
    index = as_of.year * 12 + as_of.month - 1 - months
    return dt.date(index // 12, index % 12 + 1, 1)


def expire_partitions(
    spark: SparkSession, table: str, as_of: dt.date | None = None, months: int = S.RETENTION_MONTHS
) -> DataFrame:
    """Drop month partitions older than as_of's month and the ``months`` before
    it; later and future months and the partition of undated rows stay.

    Returns one row per partition present before the run: year_month, rows
    and kept. The report is written before anything is dropped.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    cutoff = retention_cutoff(as_of, months)
    start = label_month_start("year_month")
    report = (
        visible_rows(spark, table)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "year_month",
            "rows",
            (start.isNull() | (start >= F.lit(cutoff))).alias("kept"),
        )
    )
    report = materialize(report, "retention-report")
    expired = {row["year_month"] for row in report.where(~F.col("kept")).select("year_month").collect()}
    doomed = [spec for spec in partition_specs(spark, table) if spec["year_month"] in expired]
    drop_partitions(spark, table, doomed)
    return report


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table with its files and the record of its replacements; a
    missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {table} PURGE")
    spark.sql(f"DROP TABLE IF EXISTS {_replacements_table(table)} PURGE")


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database with every table in it and their files; a missing
    database is not an error."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")


def show_sales(spark: SparkSession, table: str, n: int = 20) -> DataFrame:
    """Print the stored row count and ``n`` unordered rows; returns those rows."""
    sales = read_sales(spark, table)
    print(f"sale records: {sales.count()}")
    preview = sales.limit(n)
    preview.show(n, truncate=False)
    return preview
