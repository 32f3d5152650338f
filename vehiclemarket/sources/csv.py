"""CSV sources: the vehicle catalog, the zip list and folders of sale dumps.

Schemas are declared, never inferred. Sale fields are read as text and
parsed strictly afterwards (``operators.parse``), so a bad field marks its
line malformed instead of silently turning into a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vehiclemarket import schemas as S

_DUMP_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ("vin", "date", "price", "miles", "zip")])


def read_vehicle_types(spark: SparkSession, path: str) -> DataFrame:
    """The catalog file: six text columns and no header."""
    return spark.read.schema(S.VEHICLE_TYPES).option("header", False).csv(path)


def read_zip_states(spark: SparkSession, path: str) -> DataFrame:
    """The zip list: a header line, codes kept as text with leading zeros."""
    return spark.read.schema(S.ZIP_STATES).option("header", True).csv(path)


def read_sale_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump file in ``folder`` in one multi-file scan, as raw lines.

    Each file's own header line is skipped. ``dump_file`` is the file's path
    and ``dump_time`` its modification time; the CSV reader does not expose
    line numbers, so ``line_no`` is null. Empty fields are null.
    """
    df = (
        spark.read.schema(_DUMP_TEXT)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(folder)
    )
    return df.select(
        F.col("_metadata.file_path").alias("dump_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("dump_time"),
        "vin",
        "date",
        "price",
        "miles",
        "zip",
    )
