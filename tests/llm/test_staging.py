"""Staged tables: what they hold, and what they leave on disk."""

from __future__ import annotations

import time
from pathlib import Path

from ringledger.llm.staging import FREE_SHUFFLES, rows_with_keys, staged


def _shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*")}


def test_staged_table_frees_its_shuffle_files(spark):
    setting, before = spark.conf.get(FREE_SHUFFLES, "false"), _shuffle_files(spark)
    table = staged(spark.range(10_000).selectExpr("id % 100 AS key").groupBy("key").count(), "counts")
    left, until = _shuffle_files(spark) - before, time.monotonic() + 10
    while left and time.monotonic() < until:  # files are removed in the background
        time.sleep(0.1)
        left = _shuffle_files(spark) - before
    assert not left
    assert spark.conf.get(FREE_SHUFFLES, "false") == setting
    assert {(row["key"], row["count"]) for row in table.collect()} == {(key, 100) for key in range(100)}


def test_rows_stored_by_key_are_found_without_a_shuffle_of_them(spark):
    names = {t.name for t in spark.catalog.listTables()}
    stored = staged(spark.range(1000).selectExpr("id % 500 AS key", "repeat('x', 9) AS text").repartition(3), "stored", key="key")
    found = rows_with_keys(stored, spark.range(0, 2000, 100).selectExpr("id AS key", "'y' AS more"), "key")
    assert sorted(tuple(r) for r in found.collect()) == [(key, "x" * 9) for key in range(0, 500, 100) for _ in range(2)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("ShuffledHashJoin") == 1
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
    assert {t.name for t in spark.catalog.listTables()} == names
