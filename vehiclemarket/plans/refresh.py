"""The whole refresh cycle of the served prices, resumable after a stop.

New dumps are imported, the three summaries are computed and staged, each is
promoted, and only then are old sales dropped, so a month's totals are served
before its sales expire. Every finished step is recorded. A cycle that stopped
goes on after its last recorded step; the step that was running is done again,
which every step allows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket.functions.columns import label_month_start
from vehiclemarket.operators.groups import materialize
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans.commands import SUMMARY_NAMES, compute_summaries
from vehiclemarket.plans.ingest import import_dump_files_once
from vehiclemarket.plans.summaries import summary_over_time
from vehiclemarket.sources.catalog import ensure_table
from vehiclemarket.sources.serving import ServingStore

STEPS_TABLE = "refresh_steps"
STEPS_SCHEMA = "cycle string, as_of date, step string, finished_at timestamp"
LAST_STEP = "expire"


def _open_cycles(spark: SparkSession, table: str) -> DataFrame:
    """Cycles that haven't finished, with their day and their finished steps."""
    return (
        ensure_table(spark, table, STEPS_SCHEMA)
        .groupBy("cycle", "as_of")
        .agg(F.collect_set("step").alias("steps"), F.max("finished_at").alias("at"))
        .where(~F.array_contains("steps", LAST_STEP))
    )


def run_cycle(
    spark: SparkSession, table: str, as_of: dt.date, steps: dict[str, Callable[[], object]], stop_after_steps: int | None = None
) -> list[str]:
    """Do the steps, the last of which is ``expire``, in order and record each
    in ``table``; a cycle for ``as_of`` that stopped goes on where it was.
    Returns the steps that this run did."""
    last = _open_cycles(spark, table).where(F.col("as_of") == F.lit(as_of)).orderBy(F.desc("at")).first()
    cycle, finished = (last["cycle"], set(last["steps"])) if last else (W.new_load_id("refresh"), set())
    done = []
    for step, run in steps.items():
        if step in finished:
            continue
        if len(done) == stop_after_steps:
            break
        run()
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(cycle, as_of, step, at)], STEPS_SCHEMA).coalesce(1).write.mode("append").format("parquet").saveAsTable(table)
        done.append(step)
    return done


def refresh_served_prices(
    spark: SparkSession,
    wh: W.Warehouse,
    store: ServingStore,
    dump_rows: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    as_of: dt.date,
    method: str | None = "z_score",
    stop_after_steps: int | None = None,
) -> list[str]:
    """Run the cycle for ``as_of``, the day at which the trailing windows end
    and from which retention counts. Returns the steps that this run did.
    ``stop_after_steps`` ends it early, as an interrupted run would."""

    def stage() -> None:
        summaries = compute_summaries(W.read_sales(spark, wh.sales_table), method, as_of=as_of)
        for name, df in summaries.items():
            P.publish_summary(spark, store, name, materialize(df, f"new-{name}"))

    steps = {
        "import": lambda: import_dump_files_once(spark, wh, dump_rows, vehicle_types, zip_states),
        "stage": stage,
        **{f"promote {name}": lambda name=name: P.promote_staging(store, name) for name in SUMMARY_NAMES},
        LAST_STEP: lambda: W.expire_partitions(spark, wh.sales_table, as_of),
    }
    W.create_database(spark, wh.database)
    return run_cycle(spark, wh.table(STEPS_TABLE), as_of, steps, stop_after_steps)


def publish_late_sales(
    spark: SparkSession,
    wh: W.Warehouse,
    store: ServingStore,
    dump_rows: DataFrame,
    vehicle_types: DataFrame,
    zip_states: DataFrame,
    as_of: dt.date,
    method: str | None = "z_score",
    stop_after_steps: int | None = None,
) -> list[str]:
    """Import new dumps and publish the monthly totals without losing those of
    expired months.

    The stored table no longer has the sales of months that expired, so a total
    over late arrivals alone would replace the published one. Here it is added to
    it, and the late sales are dropped once that is served. Each sale is added
    once: a cycle that stopped is finished first, for its own day, before another
    begins. No other import may run meanwhile, as its late sales would be dropped
    before they are published. Returns the steps that this run did.
    """
    name = "summary_over_time"
    table = wh.table("late_sale_steps")

    def steps(day: dt.date) -> dict[str, Callable[[], object]]:
        expired = label_month_start("year_month") < F.lit(W.retention_cutoff(day))

        def added(new: Column, old: Column) -> Column:
            return F.when(expired & new.isNotNull(), new + F.coalesce(old, F.lit(0))).otherwise(P.newest(new, old))

        def stage() -> None:
            new = summary_over_time(W.read_sales(spark, wh.sales_table), method)
            P.publish_summary(spark, store, name, materialize(new, f"new-{name}"), added)

        return {
            "import": lambda: import_dump_files_once(spark, wh, dump_rows, vehicle_types, zip_states),
            "stage": stage,
            "promote": lambda: P.promote_staging(store, name),
            LAST_STEP: lambda: W.expire_partitions(spark, wh.sales_table, day),
        }

    W.create_database(spark, wh.database)
    stopped = [row["as_of"] for row in _open_cycles(spark, table).where(F.col("as_of") != F.lit(as_of)).collect()]
    done = [step for day in stopped for step in run_cycle(spark, table, day, steps(day))]
    return done + run_cycle(spark, table, as_of, steps(as_of), stop_after_steps)
