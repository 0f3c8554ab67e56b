"""Cost views that last in a catalog database."""

import datetime as dt

import pytest

from ringledger.plans import catalog_views, configured, jobs
from ringledger.sources.archive import create_database
from tests.fixtures import A1, AS_OF, default_accounts, golden_records, record, records_df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def databases(spark, tmp_path):
    names = ["cost_views_test_a", "cost_views_test_b"]
    for name in names:
        create_database(spark, name, str(tmp_path / name))
        golden_records(spark).write.saveAsTable(f"{name}.contact_records")
        default_accounts(spark).write.saveAsTable(f"{name}.billing_accounts")
    yield names
    for name in names:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_views_serve_other_sessions_and_new_rows(spark, databases):
    first, second = databases
    summary = jobs.catalog_executive_summary(spark, "", first, AS_OF)
    assert summary.sparkSession is not spark
    expected = configured.executive_summary_monthly(configured.multi_account_cost_analysis(
        golden_records(spark), jobs.AccountRates(default_accounts(spark)), AS_OF))
    assert summary.dtypes == expected.dtypes and rows(summary) == rows(expected) != []
    views = {t.name for t in spark.catalog.listTables(first) if t.tableType == "VIEW"}
    assert views == {"multi_account_cost_analysis", "executive_summary"}

    added = records_df(spark, [record("new", A1, "cc-prod-1", dt.datetime(2024, 1, 20), 60, "VOICE")])
    added.write.insertInto(f"{first}.contact_records")
    calls = lambda name: sum(r["monthly_calls"] for r in catalog_views.read_executive_summary(spark.newSession(), name).collect())
    before = sum(r["monthly_calls"] for r in expected.collect())
    assert calls(first) == before + 1
    catalog_views.deploy_cost_views(spark, first, AS_OF)  # again, and elsewhere with another period
    catalog_views.deploy_cost_views(spark, second, "2024-03-01", 1)
    assert calls(first) == before + 1 and calls(second) == 0


def test_cost_analysis_view_has_the_rows_of_the_report(spark, databases):
    catalog_views.deploy_cost_views(spark, databases[0], AS_OF)
    report = jobs.public(configured.multi_account_cost_analysis(golden_records(spark), jobs.AccountRates(default_accounts(spark)), AS_OF))
    view = spark.table(f"{databases[0]}.multi_account_cost_analysis")
    assert view.dtypes == report.dtypes and rows(view) == rows(report)


def test_what_is_missing_is_named(spark, databases):
    with pytest.raises(LookupError, match="no_such_database"):
        jobs.catalog_executive_summary(spark, "", "no_such_database")
    catalog_views.deploy_cost_views(spark, databases[0], AS_OF)
    spark.sql(f"DROP TABLE {databases[0]}.billing_accounts")
    with pytest.raises(Exception, match="billing_accounts"):
        catalog_views.read_executive_summary(spark, databases[0]).collect()
    with pytest.raises(LookupError, match="cost_views_test_a.billing_accounts"):
        catalog_views.deploy_cost_views(spark, databases[0], AS_OF)
    with pytest.raises(LookupError, match="cost_views_test_b.executive_summary"):
        catalog_views.read_executive_summary(spark, databases[1])


def test_account_with_two_rates_is_an_error(spark, databases):
    default_accounts(spark).limit(1).write.insertInto(f"{databases[0]}.billing_accounts")
    catalog_views.deploy_cost_views(spark, databases[0], AS_OF)
    with pytest.raises(Exception, match="configured twice: account 111111111111"):
        catalog_views.read_executive_summary(spark, databases[0]).collect()
