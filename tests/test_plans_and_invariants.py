"""Physical plans and report invariants over the shared test tables."""

import csv as pycsv
import io

import pytest
from pyspark.sql import functions as F

from ringledger.plans import jobs, native, operational
from ringledger.schemas import CSV_HEADER, NATIVE_CONTACTS
from ringledger.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_look_back_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.multi_account_cost_analysis(spark, sf001))
    assert "PushedFilters: [IsNotNull(initiation_timestamp), GreaterThanOrEqual(initiation_timestamp" in plan


def test_narrow_report_reads_only_its_columns(spark, sf001):
    plan = plan_of(jobs.check_raw_account_counts(spark, sf001))
    assert "ReadSchema: struct<aws_account_id:string>" in plan


def _job_names():
    import inspect
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


@pytest.mark.parametrize("name", _job_names())
def test_no_python_in_plans(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_dataset_filter_reaches_the_scan(spark, sf001):
    df = jobs.filter_dataset(spark, sf001)
    pushed = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in pushed.split("\n") if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(aws_account_id), IsNotNull(initiation_timestamp), " \
           "EqualTo(aws_account_id,111111111111)" in scan


def test_rollups_agree_with_overall_totals(spark, sf001):
    assert jobs.cost_rollup_consistency(spark, sf001).where(~F.col("consistent")).count() == 0


def test_empty_input_still_gives_one_row(spark):
    empty_native = spark.createDataFrame([], NATIVE_CONTACTS)
    contacts = native.multi_account_contacts(empty_native)
    priced = native.cost_per_call_analysis(contacts)
    assert native.cross_account_comparison(priced).count() == 1
    assert native.check_date_range(contacts).collect()[0]["total_records"] == 0
    from ringledger.schemas import CONTACT_RECORDS
    empty_records = spark.createDataFrame([], CONTACT_RECORDS)
    assert operational.check_row_count(empty_records).collect()[0]["record_count"] == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    records = read_table(spark, sf001, "contact_records")
    ops_a = operational.contact_record_operational(records)
    ops_b = operational.contact_record_operational(records.repartition(37, "instance_id"))
    a = sorted(map(tuple, operational.executive_summary_daily(ops_a).collect()), key=repr)
    b = sorted(map(tuple, operational.executive_summary_daily(ops_b).collect()), key=repr)
    assert a == b


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    approx = {(r[0], r[1]): r for r in jobs.approx_active_agents_daily(spark, sf001).collect()}
    exact = {(r[0], r[1]): r for r in jobs.executive_summary_daily(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, r in approx.items():
        assert abs(r["approx_agents"] - exact[k]["active_agents"]) <= 0.05 * exact[k]["active_agents"]
        assert abs(r["approx_contacts"] - exact[k]["total_contacts"]) <= 0.05 * exact[k]["total_contacts"]


def test_approximate_quantiles_within_rank_error(spark, sf001):
    ops = jobs._ops(spark, sf001).where(F.col("queue_name").isNotNull() & F.col("total_duration_min").isNotNull())
    values = {}
    for r in ops.select("queue_name", "aws_account_id", "total_duration_min").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in jobs.approx_handle_time_quantiles(spark, sf001).collect():
        v = sorted(values[(r[0], r[1])])
        assert r["contacts"] == len(v)
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            def exact(p):
                import math
                return v[max(0, math.ceil(p * len(v)) - 1)]
            lo, hi = exact(max(q - 0.01, 0)), exact(min(q + 0.01, 1))
            assert lo <= got <= hi or abs(got - exact(q)) <= 0.05 * abs(exact(q))


def test_csv_ingest_matches_python_csv_on_the_exports(spark, sf001):
    lines = read_table(spark, sf001, "voice_csv_lines").collect()
    contacts = {(r["file_name"], r["line_number"]): r for r in jobs.csv_contacts_ingest(spark, sf001).collect()}
    expected = 0
    for row in lines:
        text = row["line"].removeprefix("﻿").removesuffix("\r")
        if text in ("", CSV_HEADER):
            continue
        fields = next(pycsv.reader(io.StringIO(text)))
        ok = (len(fields) == 9 and fields[2].lstrip("+-").isdigit()
              and (fields[3] == "" or fields[3].lstrip("+-").isdigit()))
        key = (row["file_name"], row["line_number"])
        assert (key in contacts) == ok, row["line"]
        if ok:
            expected += 1
            got = contacts[key]
            assert got["queue_name"] == (fields[6] or None)
            assert got["contact_id"] == (fields[1] or None)
    assert expected == len(contacts)


def test_every_job_runs_on_empty_tables(spark, sf0001, tmp_path):
    import inspect
    import os

    from ringledger.schemas import TABLE_SCHEMAS

    data = str(tmp_path / "empty")
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame([], schema)
        if name == "billing_accounts":
            df = read_table(spark, sf0001, name)
        df.write.parquet(os.path.join(data, f"{name}.parquet"))
    one_row = {"cross_account_comparison", "check_date_range", "check_row_count"}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        rows = fn(spark, data).collect()
        if name in one_row:
            assert len(rows) == 1, name
        elif name == "publish_views":
            counts = {r["view_name"]: r["row_count"] for r in rows}
            assert counts.pop("cross_account_comparison") == 1
            assert set(counts.values()) == {0}
        elif name == "validate_contact_records":
            assert len(rows) == 9 and all(r["failing_rows"] == 0 for r in rows)
        else:
            assert rows == [], name
