"""The eight golden contacts priced by every family, and the reports over them."""

import pytest
from pyspark.sql import functions as F

from ringledger.operators.pricing import AccountRates
from ringledger.plans import configured, dashboard, native, operational
from ringledger.schemas import BILLING_ACCOUNTS
from tests.fixtures import (A1, AS_OF, golden_demo, golden_native, golden_records, golden_sentiment,
                            default_accounts)


def approx(x):
    return pytest.approx(x, rel=1e-12, abs=1e-15)


def test_native_family_drops_unfinished_and_uses_fixed_rates(spark):
    priced = native.cost_per_call_analysis(native.multi_account_contacts(golden_native(spark)))
    costs = sorted(r["cost_per_call"] for r in priced.collect())
    assert costs == [approx(x) for x in sorted([0.05, 0.1, 0.025, 0.2, 0.015, 0.025, -0.025])]
    labels = {r["account_id"]: r["account_name"] for r in priced.collect()}
    assert labels[A1] == "Production" and labels["444444444444"] == "Unknown"


def test_cross_account_comparison_has_two_unknown_rows(spark):
    priced = native.cost_per_call_analysis(native.multi_account_contacts(golden_native(spark)))
    rows = native.cross_account_comparison(priced).collect()
    assert len(rows) == 6
    assert [r["comparison_type"] for r in rows].count("Unknown") == 2
    total = rows[0]
    assert total["comparison_type"] == "All Accounts"
    assert (total["total_calls"], total["active_accounts"], total["total_agents"]) == (7, 5, 5)
    assert total["total_cost"] == approx(0.39)


def test_operational_rules_instance_before_account(spark):
    ops = operational.contact_record_operational(golden_records(spark))
    costs = sorted((r["cost_per_call"] is None, r["cost_per_call"] or 0) for r in ops.collect())
    expected = sorted((x is None, x or 0) for x in [0.044, 0.08, None, 0.022, 0.22, 0.015, 0.018, -0.018])
    assert [(a, approx(b)) for a, b in expected] == costs


def test_operational_dashboard_look_back(spark):
    ops = operational.contact_record_operational(golden_records(spark))
    grid = operational.operational_dashboard(ops, AS_OF, 7)
    # Rows 1-4, 7 and 8 each fall in their own hour group.
    assert grid.count() == 6
    assert grid.agg(F.sum("contact_count")).first()[0] == 6
    assert grid.where(F.col("call_date") < "2024-01-13").count() == 0


def test_sentiment_join_keeps_scored_pairs_only(spark):
    ops = operational.contact_record_operational(golden_records(spark))
    pairs = operational.sentiment_analysis(ops, golden_sentiment(spark)).collect()
    assert sorted(r["contact_id"] for r in pairs) == ["c1", "c1"]
    assert all(r["conversation_duration_min"] == 1.5 for r in pairs)


def test_instance_summary_and_unweighted_rollup(spark):
    ops = operational.contact_record_operational(golden_records(spark))
    inst = operational.instance_cost_summary(ops)
    row = inst.where((F.col("connect_instance") == "cc-prod-1") & (F.col("cost_date") == "2024-01-19")).first()
    assert row["total_calls"] == 2
    assert row["daily_instance_cost"] == approx(0.066)
    assert row["avg_cost_per_call"] == approx(0.033)
    assert row["voice_cost"] == approx(0.044) and row["chat_cost"] == 0
    assert row["total_minutes"] == approx(3.0)
    roll = operational.multi_account_cost_rollup(inst).where(
        (F.col("billing_account") == A1) & (F.col("cost_date") == "2024-01-19")).first()
    assert roll["active_instances"] == 2 and roll["account_total_calls"] == 3
    assert roll["account_daily_cost"] == approx(0.146)
    assert roll["account_avg_cost_per_call"] == approx(0.0565)


def test_configured_family_zero_cost_for_unfinished(spark):
    rates = AccountRates(default_accounts(spark))
    analysis = configured.multi_account_cost_analysis(golden_records(spark), rates, AS_OF, 30)
    costs = sorted(r["total_cost"] for r in analysis.collect())
    assert costs == [approx(x) for x in sorted([0.05, 0.1, 0.0, 0.025, 0.2, 0.02, -0.02])]
    summary = configured.executive_summary_monthly(analysis)
    prod = summary.where((F.col("account_name") == "production") & (F.col("month_year") == "2024-01-01")).first()
    assert prod["monthly_calls"] == 4
    assert prod["monthly_agent_minutes"] == approx(7.0)
    assert prod["monthly_cost"] == approx(0.175)
    assert prod["avg_cost_per_call"] == approx(0.04375)
    assert prod["customer_disconnect_rate"] == 25.0 and prod["agent_disconnect_rate"] == 25.0


def test_demo_family_null_cost_for_unfinished(spark):
    analysis = configured.demo_cost_analysis(golden_demo(spark), AS_OF, 30)
    costs = [r["total_cost"] for r in analysis.collect()]
    assert costs.count(None) == 1 and len(costs) == 7
    summary = configured.demo_executive_summary(analysis)
    prod = summary.where((F.col("account_name") == "production") & (F.col("month_year") == "2024-01-01")).first()
    assert prod["avg_cost_per_call"] == approx(0.175 / 3)
    labels = {r["aws_account_id"]: r["account_name"] for r in analysis.collect()}
    assert labels["444444444444"] == "unknown"


def test_dashboard_dataset_prices_every_row(spark):
    rates = AccountRates(default_accounts(spark))
    dataset = dashboard.cost_dataset(golden_records(spark), rates)
    costs = sorted((r["total_cost"] is None, r["total_cost"] or 0) for r in dataset.collect())
    expected = sorted((x is None, x or 0) for x in [0.05, 0.1, None, 0.025, 0.2, 0.015, 0.02, -0.02])
    assert [(a, approx(b)) for a, b in expected] == costs


@pytest.mark.parametrize("n_accounts", [3, 300, 100_001])
def test_account_rates_do_not_depend_on_the_size_of_their_table(spark, n_accounts):
    # Made-up accounts beside the one that a contact belongs to.
    accounts = (spark.range(n_accounts - 1)
                .select(F.concat(F.lit("key"), "id").alias("account_key"), F.format_string("9%011d", "id").alias("account_id"),
                        F.lit(0.01).alias("cost_per_minute"), F.lit("x").alias("environment"))
                .union(spark.createDataFrame([("fine", A1, 0.0123456, "x")], BILLING_ACCOUNTS)))
    priced = dashboard.cost_dataset(golden_records(spark), AccountRates(accounts)).where(F.col("account_name") == "fine")
    got = sorted((r["call_duration_minutes"] or 0, r["total_cost"] or 0, r["cost_per_minute"]) for r in priced.collect())
    assert got == [(0, 0, 0.0123456), (1, approx(0.0123456), 0.0123456), (2, approx(0.0246912), 0.0123456),
                   (4, approx(0.0493824), 0.0123456)]
    with pytest.raises(Exception, match="configured twice"):
        dashboard.cost_dataset(golden_records(spark), AccountRates(accounts.union(accounts))).collect()
