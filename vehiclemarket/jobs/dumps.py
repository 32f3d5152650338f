"""Jobs over the raw sale dumps and the lookup tables: parsing, enrichment
and data-quality reports. Each takes a SparkSession and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vehiclemarket.operators import enrich as E
from vehiclemarket.operators import parse as PA
from vehiclemarket.operators import quality as Q
from vehiclemarket.plans import appraisal
from vehiclemarket.settings import new_scratch_dir
from vehiclemarket.sources import tables as T


def parse_sale_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed dump lines parsed into the sale schema, with their source line."""
    return PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir))


def malformed_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed dump lines, written to a quarantine folder of this run apart
    from the sale table, and read back from it."""
    path = new_scratch_dir(spark, "quarantine")
    PA.malformed_sale_rows(T.sale_dump_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dump sales keyed to vehicle type, state and month label, with their source line."""
    parsed = PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir))
    out = E.enrich_sales(parsed, T.vehicle_types(spark, data_dir), T.zip_states(spark, data_dir))
    return out.select(
        "dump_file",
        "line_no",
        "vin",
        "date",
        "price",
        "miles",
        "zip",
        "vin_prefix",
        "ymmt_id",
        "state",
        "year_month",
    )


def import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows one import of every dump appends, without writing them."""
    parsed = PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir))
    return E.import_rows(parsed, T.vehicle_types(spark, data_dir), T.zip_states(spark, data_dir))


def unknown_vehicle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dump sales whose VIN prefix is not in the catalog, which the import drops."""
    parsed = PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir))
    return Q.unknown_vehicle_sales(parsed, T.vehicle_types(spark, data_dir))


def unmatched_zip_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dump sales that get no state: zip missing or unknown to the zip list."""
    parsed = PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir))
    return Q.unmatched_zip_sales(parsed, T.zip_states(spark, data_dir))


def vehicle_prefix_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog VIN prefixes held by more than one row, which multiply sales at import."""
    return Q.vehicle_prefix_conflicts(T.vehicle_types(spark, data_dir))


def zip_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip numbers held by more than one zip-list row, which multiply sales at import."""
    return Q.zip_code_conflicts(T.zip_states(spark, data_dir))


def future_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dump sales dated after the day their file landed (UTC)."""
    parsed = PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir), keep_dump_time=True)
    return Q.future_dated_sales(parsed)


def late_sale_arrivals(spark: SparkSession, data_dir: str, days: int = 31) -> DataFrame:
    """Per sale month: dated dump sales, and those landing more than ``days`` days late."""
    parsed = PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir), keep_dump_time=True)
    return Q.late_sale_arrivals(parsed, days)


def dump_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, malformed, unknown vehicles, no state, and rows imported."""
    return Q.dump_file_quality(
        T.sale_dump_rows(spark, data_dir),
        T.vehicle_types(spark, data_dir),
        T.zip_states(spark, data_dir),
    )


def price_band_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid imported sales placed below, within or above their type's published band."""
    return Q.price_band_position(import_rows(spark, data_dir), T.served_summary(spark, data_dir, "summary_base"))


def dump_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines that repeat an earlier delivery of their sale,
    and how many of those change its price."""
    parsed = PA.parse_sale_dumps(T.sale_dump_rows(spark, data_dir), keep_dump_time=True)
    return Q.dump_line_repeats(parsed)


def appraise_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each newly imported vehicle is worth at its mileage, by the published price lines."""
    published = [T.read_table(spark, data_dir, T.SERVED[name]) for name in ("summary_by_state", "summary_base")]
    return appraisal.appraise_vehicles(import_rows(spark, data_dir), *published)
