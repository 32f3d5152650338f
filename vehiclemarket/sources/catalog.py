"""Catalog tables: whether they are there, and replacing one in a single step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog holds the table."""
    return spark.catalog.tableExists(table.replace("`", ""))


def ensure_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table as it stands, created empty when missing."""
    if not table_exists(spark, table):
        spark.createDataFrame([], schema).write.mode("ignore").format("parquet").saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_table(df: DataFrame, table: str) -> None:
    """Replace all rows of an unpartitioned Parquet table by ``df``, or create it.

    The rows are written to a folder of their own beside the table's, and then
    the table is pointed there, which is one step in the catalog: readers find
    the old rows or the new ones, and a failed write changes nothing. Columns
    are matched by name. The old folder stays, so that running reads can end and
    the step can be undone; a lifecycle rule may expire it.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        df.write.format("parquet").saveAsTable(table)
        return
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    name = table.replace("`", "").rpartition(".")[2]
    new = f"{location.rstrip('/').rpartition('/')[0]}/{name}-{uuid.uuid4().hex[:12]}"
    df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields]).write.parquet(new)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
