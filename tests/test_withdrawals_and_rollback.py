"""Dump files taken back and publications undone, with stops in between. All
lines, sales and summaries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest

from vehiclemarket import schemas as S
from vehiclemarket.plans import ingest as I
from vehiclemarket.plans import publish as P
from vehiclemarket.plans import replace as R
from vehiclemarket.plans import rollback as RB
from vehiclemarket.plans import warehouse as W
from vehiclemarket.plans import withdraw as WD
from vehiclemarket.plans.commands import SUMMARY_NAMES
from vehiclemarket.settings import new_scratch_dir
from vehiclemarket.sources.serving import CatalogServing, FolderServing

VIN = "1ABCDEFGXHJ00000{}"
FILES = {  # day of May and price of each line; the last of b.csv needs a repair
    "a.csv": [(1, "9000"), (2, "9000")],
    "b.csv": [(1, "9000"), (1, "9000"), (3, "7000"), (4, "$7,000")],
    "c.csv": [(1, "9000"), (3, "8000")],
}


@pytest.fixture
def warehouse(spark):
    wh = W.Warehouse(f"withdrawn_{uuid.uuid4().hex[:8]}")
    W.create_database(spark, wh.database)
    yield wh
    W.drop_database(spark, wh.database)


def dump(spark, *names):
    rows = [(f, n, dt.datetime(2025, 6, 1), VIN.format(day), f"2025-05-{day}", price, "1000", "501") for f in names for n, (day, price) in enumerate(FILES[f])]
    return spark.createDataFrame(rows, S.DUMP_ROWS)


def lookups(spark):
    types = spark.createDataFrame([("1ABCDEFGHJ", "2020", "m", "o", "t", "a")], S.VEHICLE_TYPES)
    return types, spark.createDataFrame([("00501", "NY")], S.ZIP_STATES)


def stored(spark, wh):
    return Counter((r.date.day, r.price) for r in W.read_sales(spark, wh.sales_table).collect())


def brought(*names):
    return Counter((day, int(price.strip("$").replace(",", ""))) for f in names for day, price in FILES[f])


@pytest.mark.parametrize("files_per_load", [None, 1])
def test_withdrawn_files_leave_other_deliveries(spark, warehouse, files_per_load):
    every = dump(spark, *FILES)
    I.import_dump_files_once(spark, warehouse, every, *lookups(spark), files_per_load=files_per_load)
    I.recover_dropped_sales(spark, warehouse, every, *lookups(spark))
    assert stored(spark, warehouse) == brought("a.csv", "b.csv", "c.csv")
    report = WD.withdraw_dump_files(spark, warehouse, dump(spark, "b.csv")).collect()
    assert [tuple(r) for r in report] == [("2025-5", 8, 4)]
    for _ in range(2):
        assert stored(spark, warehouse) == brought("a.csv", "c.csv")
        WD.withdraw_dump_files(spark, warehouse, dump(spark, "b.csv"))
        I.import_dump_files_once(spark, warehouse, every, *lookups(spark))
        I.recover_dropped_sales(spark, warehouse, every, *lookups(spark))
    WD.withdraw_dump_files(spark, warehouse, dump(spark, "a.csv", "b.csv"))
    assert stored(spark, warehouse) == brought("c.csv")


@pytest.mark.parametrize("step", ["before writing", "after writing", "before dropping"])
def test_a_stopped_withdrawal_is_finished_once(spark, warehouse, monkeypatch, step):
    I.import_dump_files_once(spark, warehouse, dump(spark, "a.csv", "b.csv", "c.csv"), *lookups(spark))
    name = "write_load" if "writing" in step else "drop_loads"
    real = getattr(W, name)

    def stopped(*args):
        if step.startswith("after"):
            real(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(W, name, stopped)
        with pytest.raises(RuntimeError):
            WD.withdraw_dump_files(spark, warehouse, dump(spark, "a.csv"))
    WD.withdraw_dump_files(spark, warehouse, dump(spark, "a.csv"))
    assert stored(spark, warehouse) == brought("b.csv", "c.csv") - Counter({(4, 7000): 1})


def test_files_of_a_stopped_import_and_new_ones_are_kept_out(spark, warehouse, monkeypatch):
    real = W.write_load

    def stopped(*args):
        real(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(W, "write_load", stopped)
        with pytest.raises(RuntimeError):
            I.import_dump_files_once(spark, warehouse, dump(spark, "a.csv", "b.csv"), *lookups(spark))
    WD.withdraw_dump_files(spark, warehouse, dump(spark, "b.csv", "c.csv"))
    I.import_dump_files_once(spark, warehouse, dump(spark, *FILES), *lookups(spark))
    assert stored(spark, warehouse) == brought("a.csv")


def test_compacted_files_cannot_be_withdrawn(spark, warehouse):
    I.import_dump_files_once(spark, warehouse, dump(spark, "a.csv", "c.csv"), *lookups(spark))
    R.compact_sales(spark, warehouse.sales_table)
    before = stored(spark, warehouse)
    with pytest.raises(ValueError, match="merged"):
        WD.withdraw_dump_files(spark, warehouse, dump(spark, "a.csv"))
    assert stored(spark, warehouse) == before and I.withdrawn_files(spark, warehouse).isEmpty()


def summary(spark, name, means):
    schema = S.SUMMARIES[name][0]
    value = {"ymmt_id": "a", "state": "NY", "year_month": "2025-5", "month_window": 3}
    rows = [tuple({**value, "ymmt_id": t, "mean": mean, "total_records": int(mean)}.get(f.name) for f in schema.fields) for t, mean in means.items()]
    return spark.createDataFrame(rows, schema)


def served(spark, store):
    return {name: sorted((r.id, r.ymmt_id, r.total_records) for r in store.read(name).collect()) for name in SUMMARY_NAMES}


@pytest.mark.parametrize("kind", ["catalog", "folder"])
def test_a_rollback_serves_the_rows_from_before(spark, warehouse, monkeypatch, kind):
    root = new_scratch_dir(spark, "test-rollback")
    store = CatalogServing(spark, warehouse.database) if kind == "catalog" else FolderServing(spark, {n: f"{root}/{n}" for n in SUMMARY_NAMES}, f"{root}/staging")

    def publish(means):
        for name in SUMMARY_NAMES:
            P.publish_summary(spark, store, name, summary(spark, name, means))

    with pytest.raises(ValueError):
        RB.roll_back_publication(spark, warehouse, store)
    publish({"a": 1.0, "b": 2.0})
    RB.promote_publication(spark, warehouse, store)
    first = served(spark, store)
    publish({"b": 3.0, "c": 4.0})
    real = store.promote

    def stop_at(last):
        def promote(name):
            if name == last:
                raise RuntimeError("stopped")
            real(name)

        return promote

    for act in (RB.promote_publication, RB.roll_back_publication):
        with monkeypatch.context() as patched:
            patched.setattr(store, "promote", stop_at("summary_by_state"))
            with pytest.raises(RuntimeError, match="stopped"):
                act(spark, warehouse, store)
        if act is RB.roll_back_publication:
            with pytest.raises(RuntimeError, match="half-way"):
                RB.promote_publication(spark, warehouse, store)
        act(spark, warehouse, store)
        if act is RB.promote_publication:
            assert {t: n for _, t, n in served(spark, store)["summary_base"]} == {"a": 1, "b": 3, "c": 4}
    assert served(spark, store) == first
    RB.roll_back_publication(spark, warehouse, store)
    assert served(spark, store) == first


def test_withdrawn_prices_take_the_highest_id(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "ymmt_id string, month_window int, mean double, id long")
    found = RB.withdrawn_prices(rows(("a", 3, 0.0, 0), ("b", 3, 0.0, 0)), rows(("a", 3, 5.0, 1), ("b", 3, 6.0, 2), ("c", 3, 7.0, 3)), rows(("a", 3, 1.0, 9), ("a", 3, 2.0, 8)))
    assert {tuple(r) for r in found.collect()} == {("a", 3, 5.0, 1.0), ("b", 3, 6.0, None)}
