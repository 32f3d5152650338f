"""Jobs that read or merge published summaries and run the summary command.

The published summaries are read from the folder of tables as the serving
store; staging and any written summary go to a fresh folder of this run
under the shared scratch root, so the serving tables are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vehiclemarket.jobs import dumps as D
from vehiclemarket.operators.groups import materialize
from vehiclemarket.plans import commands as CMD
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import summaries as SM
from vehiclemarket.settings import new_scratch_dir
from vehiclemarket.sources import tables as T
from vehiclemarket.sources.serving import FolderServing


def serving_store(spark: SparkSession, data_dir: str, missing: bool = False) -> FolderServing:
    """The published summaries of ``data_dir`` as a read-only serving store,
    with staging in a folder of this run. ``missing`` points the serving
    tables at paths that do not exist, as on a first publication."""
    staging = new_scratch_dir(spark, "serving")
    if missing:
        paths = {s: f"{staging}/absent/{s}" for s in T.SERVED}
    else:
        paths = {s: T.table_path(data_dir, name) for s, name in T.SERVED.items()}
    return FolderServing(spark, paths, staging)


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published per-type summary without its row id; empty when not published."""
    return P.read_published(spark, serving_store(spark, data_dir), "summary_base")


def publish_summary_base(spark: SparkSession, data_dir: str, method: str = "z_score") -> DataFrame:
    """Per-type summary merged over the published one, staged with fresh row ids."""
    new = SM.summary_base(T.sale_history(spark, data_dir), method)
    return P.publish_summary(spark, serving_store(spark, data_dir), "summary_base", new)


def publish_summary_by_state(spark: SparkSession, data_dir: str, method: str = "z_score") -> DataFrame:
    """Per-type-and-state summary merged over the published one, staged with fresh ids."""
    new = SM.summary_by_state(T.sale_history(spark, data_dir), method)
    return P.publish_summary(spark, serving_store(spark, data_dir), "summary_by_state", new)


def publish_summary_over_time(spark: SparkSession, data_dir: str, method: str = "z_score") -> DataFrame:
    """Monthly totals merged over the published ones, staged with fresh row ids."""
    new = SM.summary_over_time(T.sale_history(spark, data_dir), method)
    return P.publish_summary(spark, serving_store(spark, data_dir), "summary_over_time", new)


def first_publish(spark: SparkSession, data_dir: str, method: str = "z_score") -> DataFrame:
    """The per-type summary staged with row ids when nothing is published yet."""
    new = SM.summary_base(T.sale_history(spark, data_dir), method)
    store = serving_store(spark, data_dir, missing=True)
    return P.publish_summary(spark, store, "summary_base", new)


def stale_published_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published per-type keys the new summary lacks, which the merge keeps for good."""
    new = SM.summary_base(T.sale_history(spark, data_dir), "z_score")
    return P.stale_published_keys(T.served_summary(spark, data_dir, "summary_base"), new)


def late_month_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals over the stored sales plus one import of the dumps,
    compared with the published months."""
    stored = T.sale_history(spark, data_dir).unionByName(D.import_rows(spark, data_dir))
    new = materialize(SM.summary_over_time(stored, "z_score"), "new-summary_over_time")
    return P.late_month_overwrites(T.served_summary(spark, data_dir, "summary_over_time"), new)


def summarize_all(spark: SparkSession, data_dir: str, method: str = "z_score") -> DataFrame:
    """The summary command: three summaries from one cleaning, written; rows and records of each."""
    sink = CMD.folder_sink(new_scratch_dir(spark, "summaries"))
    return CMD.summarize_all(T.sale_history(spark, data_dir), sink, method)


def summarize_and_publish(spark: SparkSession, data_dir: str, method: str = "z_score") -> DataFrame:
    """The summary command with publication: three summaries merged into staging; counts of each."""
    return CMD.summarize_and_publish(
        spark, T.sale_history(spark, data_dir), serving_store(spark, data_dir), method
    )
