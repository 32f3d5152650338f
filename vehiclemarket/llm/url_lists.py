"""Captures of web pages against URL lists as they stood at fetch time.

Lists change: an entry is added on one day and removed on another. Dated
changes become intervals of validity, and each capture is matched with the
entries that were valid when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vehiclemarket.operators.groups import materialize


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``blocks``, ``pattern``, ``valid_from`` and ``valid_to``
    (exclusive; null while the entry stands) from ``changes``: ``list``,
    ``blocks`` (false for a list of exceptions), ``pattern``, ``listed`` (true
    when added, false when removed) and ``changed_at``.

    Repeated additions and removals change nothing. Of several changes at the
    same time a removal holds. Rows with a null field are ignored.
    """
    entry = Window.partitionBy("list", "pattern").orderBy("changed_at")
    states = changes.dropna(subset=["list", "blocks", "pattern", "listed", "changed_at"]).groupBy("list", "pattern", "changed_at").agg(
        F.min("listed").alias("listed"), F.max("blocks").alias("blocks")
    )
    turns = states.withColumn("before", F.lag("listed", 1, False).over(entry)).where("listed <> before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(entry)).where("listed").select(
        "list", "blocks", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def _host_and_path(captures: DataFrame) -> DataFrame:
    """Lower-case host without port and user, and the path's parts."""
    place = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)", 2)
    host = F.rtrim(F.lower(F.regexp_replace(F.regexp_replace(place, r"^.*@", ""), r":\d*$", "")), F.lit("."))
    return captures.select("page_id", "url", "fetched_at", host.alias("host"), F.filter(F.split(path, "/"), lambda x: x != "").alias("parts"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """For each row of ``captures`` (``page_id``, ``url``, ``fetched_at``):
    these, ``host``, ``lists`` (names of the lists with an entry for it that was
    valid at ``fetched_at``; sorted, comma-joined), ``entry`` (the longest such
    entry) and ``blocked``: the longest one is on a blocking list. Of entries
    equally long, one on a list of exceptions holds.

    An entry is a host, which covers its subdomains, or a host and the first
    parts of a path (``example.com/a/b``). A null or malformed URL has an empty
    host, and it or a null ``fetched_at`` matches nothing. Repeated rows give
    repeated results; other columns are ignored.
    """
    located = materialize(_host_and_path(captures), "captures")
    intervals = materialize(validity_intervals(changes), "list-intervals")
    # Each place is looked up once for each time of fetching.
    places = located.where("host <> '' and fetched_at is not null").select("host", "parts", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda k: F.concat_ws("/", "host", F.array_join(F.slice("parts", F.lit(1), k), "/")))
    keys = places.withColumn("pattern", F.explode(F.concat(hosts, F.when(F.size("parts") > 0, prefixes).otherwise(F.array().cast("array<string>")))))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    longest = F.max(F.struct(F.char_length("pattern").alias("length"), (~F.col("blocks")).alias("excepted"), "pattern"))
    matched = keys.join(intervals, "pattern").where(valid).groupBy("host", "parts", "fetched_at").agg(
        F.array_join(F.array_sort(F.collect_set("list")), ",").alias("lists"), longest.alias("longest")
    )
    return located.join(matched, ["host", "parts", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        "host",
        F.coalesce("lists", F.lit("")).alias("lists"),
        F.col("longest.pattern").alias("entry"),
        F.coalesce(~F.col("longest.excepted"), F.lit(False)).alias("blocked"),
    )
