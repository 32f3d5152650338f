"""Jobs that import into a sale warehouse database.

Without an explicit database, each job creates a fresh one located under the
shared scratch root, so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vehiclemarket.plans import ingest as I
from vehiclemarket.plans import warehouse as W
from vehiclemarket.settings import new_scratch_dir
from vehiclemarket.sources import tables as T


def new_warehouse(spark: SparkSession, database: str | None = None) -> tuple[W.Warehouse, str | None]:
    """A warehouse by name, or a fresh database with its own location."""
    if database:
        return W.Warehouse(database), None
    name = f"vehiclemarket_{uuid.uuid4().hex[:12]}"
    location = new_scratch_dir(spark, "warehouse")
    W.create_database(spark, name, location)
    return W.Warehouse(name), location


def import_sales(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Import every dump: the rows appended by this run."""
    wh, location = new_warehouse(spark, database)
    return I.import_sales(
        spark,
        wh,
        T.sale_dump_rows(spark, data_dir),
        T.vehicle_types(spark, data_dir),
        T.zip_states(spark, data_dir),
        quarantine_path=new_scratch_dir(spark, "quarantine"),
        database_location=location,
    )


def load_vehicle_types(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Store the catalog once; the stored table as it stands afterwards."""
    wh, _ = new_warehouse(spark, database)
    return W.store_once(T.vehicle_types(spark, data_dir), wh.table(wh.vehicle_types))


def load_zip_states(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Store the zip list once; the stored table as it stands afterwards."""
    wh, _ = new_warehouse(spark, database)
    return W.store_once(T.zip_states(spark, data_dir), wh.table(wh.zip_states))


def show_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the stored sale count and twenty unordered rows."""
    sales = T.sale_history(spark, data_dir)
    print(f"sale records: {sales.count()}")
    preview = sales.limit(20)
    preview.show(20, truncate=False)
    return preview
