"""Every report that has reference SQL returns the same rows as DuckDB
running that SQL over the same tables."""

import pytest

from ringledger.plans import jobs
from ringledger.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows

ORDERED = {"daily_cost_summary", "executive_monthly_summary", "hourly_volume_analysis",
           "cross_account_comparison", "executive_summary_monthly", "demo_executive_summary",
           "top_agents_by_cost", "top_10_agents_by_cost", "top_queues_by_cost", "preview_costs"}


@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    df = job(spark, sf001)
    cols, expected = duckdb_rows(sf001, reference_sql(name))
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, rel=1e-12, ordered=name in ORDERED)
