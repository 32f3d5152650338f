"""Read the project's tables from a folder that holds one Parquet file or
folder per table, named ``<table>.parquet``.

Reads are lazy and select only what the plan needs: Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S

SALE_HISTORY = "sale_history"
SALE_DUMP_ROWS = "sale_dump_rows"
VEHICLE_TYPES = "vehicle_types"
ZIP_STATES = "zip_states"
SERVED = {
    "summary_base": "served_summary_base",
    "summary_by_state": "served_summary_by_state",
    "summary_over_time": "served_summary_over_time",
}


def table_path(data_dir: str | os.PathLike, name: str) -> str:
    """Where table ``name`` lives in a folder of tables."""
    return f"{os.fspath(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sale table, in the declared column order and types."""
    df = read_table(spark, data_dir, SALE_HISTORY)
    return df.select([F.col(f.name).cast(f.dataType) for f in S.SALES.fields])


def sale_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dump lines in the declared column order and types."""
    df = read_table(spark, data_dir, SALE_DUMP_ROWS)
    return df.select([F.col(f.name).cast(f.dataType) for f in S.DUMP_ROWS.fields])


def vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle catalog in the declared column order and types."""
    df = read_table(spark, data_dir, VEHICLE_TYPES)
    return df.select([F.col(f.name).cast(f.dataType) for f in S.VEHICLE_TYPES.fields])


def zip_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zip list in the declared column order and types."""
    df = read_table(spark, data_dir, ZIP_STATES)
    return df.select([F.col(f.name).cast(f.dataType) for f in S.ZIP_STATES.fields])


def served_summary(spark: SparkSession, data_dir: str, summary: str) -> DataFrame:
    """A published summary as read back from the serving side, id included."""
    return read_table(spark, data_dir, SERVED[summary])
