"""Serving stores: where published summaries are read from, where new ones
are staged, and how staging is promoted.

A serving table ``<summary>`` is what the front end reads; the job writes
``<summary>_new`` (staging) and promotion copies staging over the serving
table. Three stores share one interface:

* ``CatalogServing``: tables in a Spark catalog database.
* ``FolderServing``: Parquet folders at given paths.
* ``JdbcServing``: tables in a relational database, through Spark's JDBC
  source. Reads can be split with ``numPartitions``/``partitionColumn`` and
  writes batched with ``batchsize`` through ``read_options``/``write_options``.

``read`` returns None only when the serving table does not exist; any other
failure propagates, so a broken connection never looks like "no history".
"""

from __future__ import annotations

from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vehiclemarket import schemas as S
from vehiclemarket.sources.catalog import replace_table


class ServingStore(Protocol):
    """Where summaries are served from, staged and promoted."""

    def read(self, summary: str) -> DataFrame | None:
        """The serving table, or None when it does not exist."""

    def write_staging(self, summary: str, df: DataFrame) -> None:
        """Replace ``<summary>_new`` with ``df``."""

    def read_staging(self, summary: str) -> DataFrame:
        """The staging table as written."""

    def promote(self, summary: str) -> None:
        """Replace every row of the serving table by the staging rows."""


def narrow(df: DataFrame, summary: str) -> DataFrame:
    """The summary's declared columns, in order and type; ``id`` and any other
    column are dropped."""
    schema = S.SUMMARIES[summary][0]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class CatalogServing:
    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, summary: str) -> DataFrame | None:
        if not self.exists(summary):
            return None
        return self.spark.table(self._name(summary))

    def write_staging(self, summary: str, df: DataFrame) -> None:
        df.write.mode("overwrite").format("parquet").saveAsTable(self._name(f"{summary}_new"))

    def read_staging(self, summary: str) -> DataFrame:
        return self.spark.table(self._name(f"{summary}_new"))

    def promote(self, summary: str) -> None:
        """Copy staging and switch the serving table to the copy, in one step."""
        replace_table(self.read_staging(summary), self._name(summary))


class _CopyingServing:
    """Promotion by emptying the serving table and copying staging into it.

    A copy that fails would leave the table without its published history. So
    each promotion is recorded before it starts and when it is done, and
    whoever finds one unfinished copies staging again, before it reads the
    serving table or changes staging.
    """

    def promote(self, summary: str) -> None:
        """Replace every row of the serving table by the staging rows."""
        if not self._promoting(summary):
            self._record(summary, "started")
        self._copy(summary)
        self._record(summary, "finished")

    def _promoting(self, summary: str) -> bool:
        steps = self._recorded(summary)
        return steps is not None and steps.where("step = 'started'").count() > steps.where("step = 'finished'").count()

    def _settle(self, summary: str) -> None:
        if self._promoting(summary):
            self.promote(summary)

    def _step(self, summary: str, step: str) -> DataFrame:
        return self.spark.createDataFrame([(summary, step)], "summary string, step string").coalesce(1)


class FolderServing(_CopyingServing):
    """Serving tables at given Parquet paths; staging and the record of
    promotions under ``staging_root``, the same for every run that promotes."""

    def __init__(self, spark: SparkSession, serving_paths: dict[str, str], staging_root: str):
        self.spark = spark
        self.serving_paths = serving_paths
        self.staging_root = staging_root.rstrip("/")

    def _staging_path(self, summary: str) -> str:
        return f"{self.staging_root}/{summary}_new"

    def _read_folder(self, path: str) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(path)
            df.schema  # resolves the path now
            return df
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self, summary: str) -> DataFrame | None:
        self._settle(summary)
        path = self.serving_paths.get(summary)
        return None if path is None else self._read_folder(path)

    def write_staging(self, summary: str, df: DataFrame) -> None:
        self._settle(summary)
        df.write.mode("overwrite").parquet(self._staging_path(summary))

    def read_staging(self, summary: str) -> DataFrame:
        return self.spark.read.parquet(self._staging_path(summary))

    def _copy(self, summary: str) -> None:
        self.read_staging(summary).write.mode("overwrite").parquet(self.serving_paths[summary])

    def _record(self, summary: str, step: str) -> None:
        self._step(summary, step).write.mode("append").parquet(f"{self.staging_root}/{summary}_promotions")

    def _recorded(self, summary: str) -> DataFrame | None:
        return self._read_folder(f"{self.staging_root}/{summary}_promotions")


# SQL states that mean "no such table" in common databases.
MISSING_TABLE_STATES = {"42S02", "42X05", "42P01", "42704"}


class JdbcServing(_CopyingServing):
    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        read_options: dict[str, str] | None = None,
        write_options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.read_options = dict(read_options or {})
        self.write_options = dict(write_options or {})

    def _reader(self, table: str):
        r = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for k, v in {**self.properties, **self.read_options}.items():
            r = r.option(k, v)
        return r

    def _writer(self, df: DataFrame, table: str, mode: str, **extra: str):
        w = df.write.format("jdbc").option("url", self.url).option("dbtable", table).mode(mode)
        for k, v in {**self.properties, **self.write_options, **extra}.items():
            w = w.option(k, v)
        return w

    def read(self, summary: str) -> DataFrame | None:
        self._settle(summary)
        return self._read_table(summary)

    def _read_table(self, table: str) -> DataFrame | None:
        try:
            df = self._reader(table).load()
            df.schema
            return df
        except Exception as e:  # the JDBC driver's error reaches us wrapped
            if _sql_state(e) in MISSING_TABLE_STATES:
                return None
            raise

    def write_staging(self, summary: str, df: DataFrame) -> None:
        self._settle(summary)
        self._writer(df, f"{summary}_new", "overwrite").save()

    def read_staging(self, summary: str) -> DataFrame:
        return self._reader(f"{summary}_new").load()

    def _copy(self, summary: str) -> None:
        """TRUNCATE the serving table and insert staging, keeping its definition."""
        self._writer(self.read_staging(summary), summary, "overwrite", truncate="true").save()

    def _record(self, summary: str, step: str) -> None:
        self._writer(self._step(summary, step), f"{summary}_promotions", "append").save()

    def _recorded(self, summary: str) -> DataFrame | None:
        return self._read_table(f"{summary}_promotions")


def _sql_state(error: Exception) -> str | None:
    """The SQL state of the database's own error behind ``error``, if any.

    Spark passes a database's java.sql.SQLException on, alone or as the cause
    of an error of its own. Spark's errors have a state too, which says nothing
    about the database, so only the database's counts.
    """
    java = getattr(error, "_origin", None) or getattr(error, "java_exception", None)
    for _ in range(20):
        if java is None:
            return None
        name = java.getClass().getName()
        if "SQL" in name and not name.startswith("org.apache.spark."):
            return java.getSQLState()
        java = java.getCause()
    return None
