"""Publication merges: every column but the free row id equals a full outer
merge of the published and the new summary written in DuckDB SQL here."""

from __future__ import annotations

import pytest

from oracle import reference_sql
from vehiclemarket import schemas as S
from vehiclemarket.jobs import publish

CASES = {
    "summary_base": ("publish_summary_base", "summary_base_z_score", "served_summary_base"),
    "summary_by_state": ("publish_summary_by_state", "summary_by_state_z_score", "served_summary_by_state"),
    "summary_over_time": ("publish_summary_over_time", "summary_over_time_z_score", "served_summary_over_time"),
}


def merge_sql(summary: str) -> str:
    job, new_query, served = CASES[summary]
    schema, keys = S.SUMMARIES[summary]
    values = [f.name for f in schema.fields if f.name not in keys]
    head, final = reference_sql(new_query).split("\n", 1)[1].rsplit("\nSELECT ", 1)
    key_cols = ", ".join(f"coalesce(n.{k}, o.{k}) AS {k}" for k in keys)
    value_cols = ", ".join(f"coalesce(n.{c}, o.{c}) AS {c}" for c in values)
    on = " AND ".join(f"n.{k} = o.{k}" for k in keys)
    return f"""{head},
newsum AS (SELECT {final})
SELECT {key_cols}, {value_cols}
FROM (SELECT * EXCLUDE (id) FROM {served}) AS o FULL OUTER JOIN newsum AS n ON {on}"""


def test_rerunning_the_command_stages_the_same_rows(spark, sf0001):
    """The merge reads the serving tables, which a run leaves unchanged, so a
    rerun stages the same rows apart from their ids."""
    from pathlib import Path

    from vehiclemarket.plans import commands as CMD
    from vehiclemarket.sources import tables as T

    store = publish.serving_store(spark, Path(sf0001))
    sales = T.sale_history(spark, Path(sf0001))
    first = CMD.summarize_and_publish(spark, sales, store).orderBy("summary").collect()
    staged = {s: sorted(store.read_staging(s).drop("id").collect()) for s in S.SUMMARIES}
    second = CMD.summarize_and_publish(spark, sales, store).orderBy("summary").collect()
    assert first == second
    for s in S.SUMMARIES:
        assert sorted(store.read_staging(s).drop("id").collect()) == staged[s]
