"""Round trips of the sources and sinks, merges against full recomputation,
and stream restarts."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from ringledger.operators.state_store import BucketedState
from ringledger.operators.versions import latest_versions
from ringledger.plans import incremental, jobs, publish
from ringledger.schemas import CONTACT_RECORDS
from ringledger.sources import archive
from ringledger.sources.tables import read_table
from ringledger.streaming import hourly
from tests.fixtures import A1, A2, record, records_df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archive_round_trip_and_partition_pruning(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "contact_records")
    out = str(tmp_path / "archive")
    archive.write_partitioned_archive(records, out)
    back = archive.read_partitioned_archive(spark, out)
    expected = records.withColumn("call_date", F.to_date("initiation_timestamp"))
    assert back.schema == archive.archive_schema()
    assert rows(back) == rows(expected)
    pruned = archive.partition_filter_date(back, "2024-03-01", "2024-03-02")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(call_date" in plan
    assert rows(pruned) == rows(expected.where(F.col("call_date").between("2024-03-01", "2024-03-02")))


def test_snapshot_refresh_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "snapshot")
    first = jobs.dashboard_dataset_refresh(spark, sf0001, out)
    n = first.count()
    second = jobs.dashboard_dataset_refresh(spark, sf0001, out)
    assert second.count() == n == read_table(spark, sf0001, "contact_records").count()
    plain = spark.read.parquet(out)  # as a reader that knows nothing of snapshots
    assert rows(plain.drop("snapshot")) == rows(second)
    archive.snapshot_dataset(second.limit(3), out)
    assert spark.read.parquet(out).count() == 3 == archive.read_snapshot(spark, out, second.schema).count()


def test_demo_load_appends_and_registers_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "demo")
    table = "demo_contacts_loaded_test"
    archive.drop_table(spark, table)
    once = rows(jobs.demo_load_and_publish(spark, sf0001, out, table=table))
    assert once == rows(jobs.demo_executive_summary(spark, sf0001))
    jobs.demo_load_and_publish(spark, sf0001, out, table=table)
    demo_rows = read_table(spark, sf0001, "demo_contacts").count()
    assert spark.table(table).count() == 2 * demo_rows
    from ringledger.sources.tables import read_catalog_table
    assert read_catalog_table(spark, table, "default").count() == 2 * demo_rows
    archive.drop_table(spark, table)
    publish.drop_views(spark, ["demo_cost_analysis", "demo_executive_summary"])
    assert not spark.catalog.tableExists("demo_executive_summary")


def test_publish_views_counts_match_reports(spark, sf0001):
    counts = {r["view_name"]: r["row_count"] for r in jobs.publish_views(spark, sf0001).collect()}
    assert len(counts) == 20
    for name in ("daily_cost_summary", "sentiment_analysis", "executive_summary_monthly", "multi_account_cost_rollup"):
        assert counts[name] == getattr(jobs, name)(spark, sf0001).count()


def test_daily_cost_merge_equals_recomputation(spark, sf001):
    records = read_table(spark, sf001, "contact_records")
    merged = jobs.daily_cost_merge(spark, sf001, batches=3)
    full = incremental.daily_cost_report(incremental.summary_from_current(latest_versions(records)))
    assert rows(merged) == rows(full)


def test_merges_go_on_from_stored_state(spark, sf0001, tmp_path):
    for job in (jobs.contact_current_state, jobs.daily_cost_merge):
        out = str(tmp_path / job.__name__)
        first = rows(job(spark, sf0001, out))
        for table in spark.catalog.listTables(pattern="state_*"):  # as a new session finds it
            spark.sql(f"DROP TABLE {table.name}")
        assert first and rows(job(spark, sf0001, out)) == first


def _files(root):
    return {str(p): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_daily_costs_write_only_what_a_batch_touches(spark, tmp_path):
    """Made-up contacts: one moves to another day, one to another account, one day empties."""
    day = lambda d: dt.datetime(2024, 3, d, 9)
    update = lambda h: dict(last_update_timestamp=dt.datetime(2024, 4, 1, h, tzinfo=dt.timezone.utc))
    first = [record(f"c{i}", A1, "cc", day(i), 60, "VOICE", **update(1)) for i in range(1, 9)]
    second = [record("c1", A1, "cc", day(2), 90, "VOICE", **update(2)), record("c3", None, "cc", day(3), None, "VOICE", **update(2)),
              record("c4", A1, "cc", day(4), 600, "VOICE", **update(0))]
    slim = lambda rows: records_df(spark, rows).select(*incremental.PRICING_COLUMNS)

    def opened(session=spark):
        store = BucketedState(session, str(tmp_path / "contacts"), slim([]).schema, buckets=4)
        return incremental.DailyCosts(session, store, str(tmp_path / "costs"))

    opened().merge(slim(first))
    before = _files(tmp_path / "costs")
    costs = opened(spark.newSession())
    costs.merge(slim(second))
    after = _files(tmp_path / "costs")
    assert before.items() <= after.items()
    written = spark.read.parquet(*(after.keys() - before.keys()))
    assert {(r.aws_account_id, r.call_date.day) for r in written.collect()} == {(A1, 1), (A1, 2), (A1, 3), (None, 3)}
    expected = rows(incremental.daily_cost_report(incremental.summary_from_current(latest_versions(slim(first + second)))))
    assert rows(incremental.daily_cost_report(opened().read())) == expected

    # A merge that stopped before its costs were written is made up for.
    BucketedState(spark, str(tmp_path / "contacts"), slim([]).schema).merge(slim([record("c8", A2, "cc", day(8), 5, **update(9))]))
    assert {(r.aws_account_id, r.call_date.day) for r in opened().read().collect()} == {(A1, d) for d in (2, 4, 5, 6, 7)} | {(None, 3), (A2, 8)}


def test_current_state_independent_of_batching(spark, sf0001):
    a = jobs.contact_current_state(spark, sf0001, batches=1)
    b = jobs.contact_current_state(spark, sf0001, batches=5)
    assert rows(a) == rows(b)
    assert a.count() == a.select("contact_id").distinct().count()


def _deliver(part, staging, source, tag):
    part.coalesce(1).write.parquet(staging)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staging, name), os.path.join(source, f"{tag}-{name}"))


def test_hourly_stream_survives_stop_and_restart(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "contact_records")
    source = tmp_path / "incoming"
    source.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    parts = records.randomSplit([0.5, 0.3, 0.2], seed=3)
    _deliver(parts[0], str(tmp_path / "s0"), str(source), "a")
    _deliver(parts[1], str(tmp_path / "s1"), str(source), "b")
    hourly.run_hourly_cost_stream(spark, str(source), sink, checkpoint, max_files_per_trigger=1)
    # Stopped; more records arrive; the job restarts twice from its checkpoint.
    _deliver(parts[2], str(tmp_path / "s2"), str(source), "c")
    hourly.run_hourly_cost_stream(spark, str(source), sink, checkpoint, max_files_per_trigger=1)
    table = hourly.run_hourly_cost_stream(spark, str(source), sink, checkpoint, max_files_per_trigger=1)
    want = {(r[0], r[1]): r for r in hourly.hourly_cost_aggregate(records).collect()}
    got = {(r[0], r[1]): r for r in table.read(spark).collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert got[k]["contacts"] == r["contacts"]
        assert got[k]["total_cost"] == r["total_cost"]
        assert got[k]["total_minutes"] == r["total_minutes"]


def test_stream_grid_excludes_late_rows(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 9, 30)
    utc = dt.timezone.utc
    recs = records_df(spark, [
        record("on-time", A1, "cc", start, 60, "VOICE", "Q", "a1",
               last_update_timestamp=dt.datetime(2024, 3, 2, 10, 0, tzinfo=utc)),
        record("late", A1, "cc", start, 60, "VOICE", "Q", "a1",
               last_update_timestamp=dt.datetime(2024, 3, 2, 10, 0, 1, tzinfo=utc)),
    ])
    src = str(tmp_path / "src")
    recs.write.parquet(src)
    grid = hourly.run_operational_grid_stream(spark, src, str(tmp_path / "grid"), str(tmp_path / "late"),
                                              str(tmp_path / "cp")).collect()
    assert len(grid) == 1 and grid[0]["contact_count"] == 1
    late = hourly.late_row_counts(spark, str(tmp_path / "late")).collect()
    assert [r["late_rows"] for r in late] == [1]


def test_stream_grid_keeps_on_time_rows_in_any_order(spark, tmp_path):
    # Made-up contacts of three days, delivered newest first, one file for each batch.
    source = tmp_path / "incoming"
    source.mkdir()
    for i, day in enumerate((20, 10, 1)):
        start = dt.datetime(2024, 3, day, 9, 30)
        part = records_df(spark, [record(f"c{day}", A1, "cc", start, 60, "VOICE", "Q", "a1"), record("again", A1, "cc", start, 120, "VOICE", "Q", "a1")])
        _deliver(part, str(tmp_path / f"s{i}"), str(source), f"f{i}")
        grid = hourly.run_operational_grid_stream(spark, str(source), str(tmp_path / "grid"), str(tmp_path / "late"), str(tmp_path / "cp"))
        windows = spark.read.parquet(*(str(p) for p in (tmp_path / "grid" / "grid").glob(f"batch={i}/*"))).select("window_start").distinct()
        assert [r[0].day for r in windows.collect()] == [day]  # a batch writes its own windows only
    assert sorted((r["window_start"].day, r["contact_count"], r["avg_duration"]) for r in grid.collect()) == [(1, 2, 1.5), (10, 2, 1.5), (20, 2, 1.5)]
    assert hourly.late_row_counts(spark, str(tmp_path / "late")).count() == 0


def test_bucketed_state_merge_is_idempotent_and_keeps_state_in_place(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "contact_records")
    store = BucketedState(spark, str(tmp_path / "state"), records.schema, buckets=8)
    first = store.merge(records)
    assert first.count() == records.select("contact_id").distinct().count()
    table = rows(store.read())
    again = store.merge(records)
    assert again.count() == 0
    assert rows(store.read()) == table == rows(latest_versions(records))
    # With broadcasting off, as for a large state, the stored side is read
    # bucket by bucket and only the deliveries are shuffled.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = store.merge(records)
        changes.collect()
        plan = changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan


def test_result_table_skips_a_replayed_batch(spark, tmp_path):
    from pyspark.sql import types as T

    from ringledger.streaming.sink import KeyedResultTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedResultTable(str(tmp_path / "sink"), ["k"], schema)
    table.merge_batch(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)
    table.merge_batch(spark.createDataFrame([("a", 5)], schema), 1)
    table.merge_batch(spark.createDataFrame([("a", 99)], schema), 1)  # replay of batch 1
    assert sorted(map(tuple, table.read(spark).collect()), key=repr) == sorted([("a", 5), (None, 2)], key=repr)
