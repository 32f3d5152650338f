"""Exact medians of large groups of numbers with many different values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vehiclemarket.operators.groups import broadcast_if_small, materialize

BINS = 10_000


def lower_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``median``, the ceil(n/2)-th smallest of the finite numbers
    ``value`` of each group of ``rows``, which should be written already. Null
    keys and values are left out.

    No group is sorted or gathered. Its range is cut into bins that are only
    counted; the bin that holds the median is the next range, until one value is
    left. Each pass narrows the range ten-thousandfold, so few are needed.
    """
    values = rows.select(F.col(key).alias("group"), F.col(value).cast("double").alias("value")).dropna()
    ranges = materialize(
        values.groupBy("group").agg(F.ceil(F.count("*") / 2).alias("rank"), F.min("value").alias("low"), F.max("value").alias("high")), "median-range"
    )
    in_order = Window.partitionBy("group").orderBy("bin")
    while not ranges.where("low < high").isEmpty():
        within = values.join(broadcast_if_small(ranges), "group").where("value between low and high")
        place = F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * BINS)
        bins = within.withColumn("bin", F.when(F.col("low") < F.col("high"), F.least(place, F.lit(BINS - 1))).otherwise(F.lit(0)))
        counted = bins.groupBy("group", "rank", "bin").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        before = F.sum("n").over(in_order) - F.col("n")
        ranges = materialize(
            counted.withColumn("before", before)
            .where("before < rank and rank <= before + n")
            .select("group", (F.col("rank") - F.col("before")).alias("rank"), "low", "high"),
            "median-range",
        )
    return ranges.select(F.col("group").alias(key), F.col("low").alias("median"))
