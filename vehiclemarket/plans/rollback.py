"""Publications that can be undone.

Before the three summaries are promoted, the tables served until then are saved.
A rollback serves those rows again, ids included. Both are made of promotions,
which never leave a serving table without its rows, and both record their
steps, so after a stop they are simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket import schemas as S
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans.commands import SUMMARY_NAMES
from vehiclemarket.sources.catalog import ensure_table
from vehiclemarket.sources.serving import ServingStore

STEPS_TABLE = "publication_steps"
STEPS_SCHEMA = "publication string, step string, at timestamp"


def _last_step(spark: SparkSession, wh: W.Warehouse) -> tuple[str | None, str | None]:
    last = ensure_table(spark, wh.table(STEPS_TABLE), STEPS_SCHEMA).orderBy(F.desc("at")).first()
    return (last["publication"], last["step"]) if last else (None, None)


def _record(spark: SparkSession, wh: W.Warehouse, publication: str, step: str) -> None:
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(publication, step, at)], STEPS_SCHEMA)
    row.coalesce(1).write.mode("append").format("parquet").saveAsTable(wh.table(STEPS_TABLE))


def _saved(wh: W.Warehouse, summary: str, publication: str) -> str:
    return wh.table(f"{summary}_before_{publication}")


def promote_publication(spark: SparkSession, wh: W.Warehouse, store: ServingStore) -> None:
    """Serve all staged summaries, after saving what was served before.

    The saved tables stay in the warehouse, one set for each publication; drop
    old sets when no rollback to them is wanted any more.
    """
    publication, step = _last_step(spark, wh)
    if step == "undoing":
        raise RuntimeError("a rollback has stopped half-way: finish it with roll_back_publication, then publish again")
    if step != "saved":
        publication = W.new_load_id("publication").replace("-", "_")
        for name in SUMMARY_NAMES:
            served = store.read(name)
            if served is None:
                served = P.with_row_ids(P.empty_summary(spark, name))
            served.write.format("parquet").saveAsTable(_saved(wh, name, publication))
        _record(spark, wh, publication, "saved")
    for name in SUMMARY_NAMES:
        P.promote_staging(store, name)
    _record(spark, wh, publication, "promoted")


def roll_back_publication(spark: SparkSession, wh: W.Warehouse, store: ServingStore) -> None:
    """Serve again what was served before the last publication, finished or not.

    Staging then holds those rows too. A second rollback changes nothing; it
    doesn't go back to the publication before.
    """
    publication, step = _last_step(spark, wh)
    if publication is None:
        raise ValueError("no publication is on record")
    if step == "undone":
        return
    _record(spark, wh, publication, "undoing")
    for name in SUMMARY_NAMES:
        store.write_staging(name, spark.table(_saved(wh, name, publication)))
        store.promote(name)
    _record(spark, wh, publication, "undone")


def withdrawn_prices(new: DataFrame, withdrawn: DataFrame, restored: DataFrame) -> DataFrame:
    """For each key of the per-type summary ``new``: the mean price served by the
    withdrawn publication, and the one served again, null if there is none. Of
    rows with the same key, the one with the highest id counts."""
    keys = S.SUMMARIES["summary_base"][1]
    mean = lambda served, name: served.groupBy(*keys).agg(F.max_by("mean", "id").alias(name))
    return new.select(*keys).join(mean(withdrawn, "withdrawn_mean"), keys, "left").join(mean(restored, "restored_mean"), keys, "left")
