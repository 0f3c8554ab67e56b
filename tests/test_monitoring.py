"""Alerts, restated invoices, repeat callers, peaks and forecasts against plain loops over made-up contacts."""

import datetime as dt
import os
import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ringledger.operators.pricing import AccountRates
from ringledger.plans import callers, jobs, monitoring, restatement
from tests.compare import assert_same_rows, duckdb_rows
from tests.fixtures import A1, A2, A4, UTC, default_accounts, record, records_df

RATES = {A1: 25, A2: 20}  # thousandths of a dollar a minute; others 20
HOUR = dt.timedelta(hours=1)


def made_up_records(rng, contacts, span_days, numbers=("+1", "+2", None)):
    """Contacts with several versions, copies, equal starts, open ends, negative durations and NULLs."""
    rows = []
    for i in range(contacts):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * rng.randrange(4 * 24 * span_days))
        updated = start + rng.choice([1, 30, 900]) * HOUR
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(record(f"c{i:03}", rng.choice([A1, A1, A2, A4, None]), rng.choice(["cc-prod", "CC-dev", None]),
                               rng.choice([start, start, start, start + 1000 * HOUR, None]), rng.choice([None, -60, 0, 900, 901, 100_000]),
                               rng.choice(["VOICE", "voice", None]), rng.choice(["Sales", None]), initiation_method=rng.choice(["INBOUND", "INBOUND", "API"]),
                               customer_endpoint_address=rng.choice(numbers), last_update_timestamp=updated.replace(tzinfo=UTC)))
            updated += rng.choice([1, 24, 800]) * HOUR
    return rows + rng.sample(rows, len(rows) // 5)


def latest(rows):
    best = {}
    for r in rows:
        if r["contact_id"] not in best or r["last_update_timestamp"] > best[r["contact_id"]]["last_update_timestamp"]:
            best[r["contact_id"]] = r
    return list(best.values())


def seconds(r):
    start, end = r["initiation_timestamp"], r["disconnect_timestamp"]
    return None if start is None or end is None else int((end - start).total_seconds())


def collected(df):
    return [tuple(r) for r in df.collect()]


def test_daily_alerts(spark):
    rows = made_up_records(random.Random(1), 150, 60)
    contacts = [r for r in latest(rows) if r["initiation_timestamp"]]
    units, counts = defaultdict(int), defaultdict(int)
    for r in contacts:
        key = r["aws_account_id"], r["initiation_timestamp"].date()
        counts[key] += 1
        units[key] += (seconds(r) or 0) * RATES.get(r["aws_account_id"], 20)
    end, expected = max(day for _, day in counts), []
    for account in {a for a, _ in counts}:
        day = first = min(d for a, d in counts if a == account)
        while day <= end:
            before = [units[account, day - dt.timedelta(i)] / 6e4 for i in range(1, 29)] if (day - first).days >= 28 else None
            cost, mean, spread = units[account, day] / 6e4, before and statistics.fmean(before), before and statistics.pstdev(before)
            alert = "silent" if not counts[account, day] else None if not before else \
                "high" if cost > mean + 3 * spread else "low" if cost < mean - 3 * spread else None
            expected.append((account, day, counts[account, day], cost, mean, spread, alert))
            day += dt.timedelta(1)
    got = collected(monitoring.daily_cost_alerts(records_df(spark, rows), AccountRates(default_accounts(spark))))
    assert_same_rows(got, expected, rel=1e-9)
    assert {r[-1] for r in got} >= {"silent", "high", None}


def test_a_steady_cost_raises_no_alert(spark):
    rows = [record(f"c{i}", A1, "cc", dt.datetime(2024, 1, 1) + dt.timedelta(i), 60 if i == 40 else 61, "VOICE") for i in range(42)]
    got = collected(monitoring.daily_cost_alerts(records_df(spark, rows), AccountRates(default_accounts(spark))))
    assert [r[-1] for r in sorted(got, key=lambda r: r[1])] == [None] * 40 + ["low", None]


def test_restated_invoices(spark):
    rows = made_up_records(random.Random(2), 300, 80)
    deliveries = {(r["contact_id"], r["last_update_timestamp"]): r for r in rows}

    def replay(until):
        held = {}
        for (contact, updated), r in sorted(deliveries.items(), key=lambda d: d[0][1]):
            if until is None or updated <= until:
                held[contact] = r
        return held.values()

    totals = defaultdict(lambda: [0, 0, 0, 0])
    for year, month in [(2024, m) for m in range(1, 13)]:
        start = dt.datetime(year, month, 1, tzinfo=UTC)
        after = (start + dt.timedelta(32)).replace(day=1)
        for place, view in ((0, replay(after + 24 * HOUR)), (2, replay(None))):
            for r in view:
                if seconds(r) is not None and start <= r["initiation_timestamp"] < after:
                    total = totals[r["aws_account_id"], start.date()]
                    total[place] += 1
                    total[place + 1] += seconds(r) * RATES.get(r["aws_account_id"], 20)
    cents = lambda units: (Decimal(units) / 60_000).quantize(Decimal("0.01"), ROUND_HALF_UP)
    expected = [(*key, a, cents(b), c, cents(d), cents(d) - cents(b)) for key, (a, b, c, d) in totals.items()]
    got = collected(restatement.invoice_restatement(records_df(spark, rows), AccountRates(default_accounts(spark))))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert any(r[-1] for r in got) and any(not r[-1] for r in got)


def test_repeat_callers(spark):
    rows = made_up_records(random.Random(3), 400, 45)
    calls = [r for r in latest(rows) if r["initiation_method"] == "INBOUND" and r["customer_endpoint_address"] and r["initiation_timestamp"]]
    groups = defaultdict(lambda: [0, 0, None])
    for r in calls:
        later = [(o["initiation_timestamp"], o["contact_id"], o) for o in calls
                 if (o["aws_account_id"], o["customer_endpoint_address"]) == (r["aws_account_id"], r["customer_endpoint_address"])
                 and r["initiation_timestamp"] < o["initiation_timestamp"] <= r["initiation_timestamp"] + 168 * HOUR]
        group = groups[r["aws_account_id"], r["queue_name"], r["initiation_timestamp"].date().replace(day=1)]
        group[0] += 1
        if later:
            group[1] += 1
            again = min(later, key=lambda x: x[:2])[2]
            rate = 22 if "prod" in (again["instance_id"] or "") else 15 if "dev" in (again["instance_id"] or "") else {A1: 20}.get(again["aws_account_id"], 18)
            if seconds(again) is not None:
                group[2] = (group[2] or 0) + seconds(again) * rate
    expected = [(*key, n, m, 100 * m / n, None if cost is None else cost / 6e4) for key, (n, m, cost) in groups.items()]
    assert_same_rows(collected(callers.repeat_contact_report(records_df(spark, rows))), expected)


def test_peaks(spark):
    rows = made_up_records(random.Random(4), 300, 6)
    daily = defaultdict(list)
    for r in latest(rows):
        start, end = r["initiation_timestamp"], r["disconnect_timestamp"]
        while (seconds(r) or 0) > 0 and start < end:
            midnight = start.replace(hour=0, minute=0, second=0) + dt.timedelta(1)
            daily[r["instance_id"], r["channel"], start.date()].append((start, end))
            start = midnight
    expected = []
    for key, spans in daily.items():
        most, before = max((sum(s <= at < e for s, e in spans), -at.timestamp()) for at, _ in spans)
        expected.append((*key, len(spans), most, dt.datetime.fromtimestamp(-before, UTC)))
    assert_same_rows(collected(monitoring.peak_concurrent_contacts(records_df(spark, rows))), expected)


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_week_before(spark, data_root, table):
    forecast = jobs.contact_volume_forecast(spark, os.path.join(data_root, table)).collect()
    _, real = duckdb_rows(os.path.join(data_root, table), """
        SELECT latest.account, latest.day FROM (
          SELECT max_by(struct_pack(account := aws_account_id, day := CAST(timezone('UTC', initiation_timestamp) AS DATE)), last_update_timestamp) AS latest
          FROM contact_records GROUP BY contact_id)""")
    counts = defaultdict(int)
    for key in real:
        counts[key] += 1
    missed = sum(abs(r.forecast_contacts - counts[r.aws_account_id, r.call_date]) for r in forecast)
    assert missed <= sum(abs(r.baseline_contacts - counts[r.aws_account_id, r.call_date]) for r in forecast)
    assert all(r.forecast_contacts >= 0 for r in forecast)


def test_forecast_ignores_later_contacts(spark):
    rows = made_up_records(random.Random(5), 200, 40)
    short = [record("one", "new", "cc", dt.datetime(2024, 1, 24, 9), 60)]
    later = [record(f"x{i}", A1, "cc", dt.datetime(2024, 1, 26), 60) for i in range(50)] + [record("y", "later", "cc", dt.datetime(2024, 1, 26), 60)]
    expected = sorted(collected(monitoring.contact_volume_forecast(records_df(spark, rows + short), "2024-01-25")), key=repr)
    assert sorted(collected(monitoring.contact_volume_forecast(records_df(spark, rows + short + later), "2024-01-25")), key=repr) == expected
    counts = defaultdict(int)
    for r in latest(rows + short):
        if r["initiation_timestamp"] and r["initiation_timestamp"].date() <= dt.date(2024, 1, 25):
            counts[r["aws_account_id"], r["initiation_timestamp"].date()] += 1
    assert {r[:3] for r in expected} == {(a, dt.date(2024, 1, 25) + dt.timedelta(h), counts.get((a, dt.date(2024, 1, 18) + dt.timedelta(h)), 0))
                                         for a in {a for a, _ in counts} for h in range(1, 8)}


@pytest.mark.parametrize("report", [monitoring.peak_concurrent_contacts, callers.repeat_contact_report,
                                    lambda records: monitoring.contact_volume_forecast(records, "2024-01-01"),
                                    lambda records: monitoring.daily_cost_alerts(records, AccountRates(default_accounts(records.sparkSession))),
                                    lambda records: restatement.invoice_restatement(records, AccountRates(default_accounts(records.sparkSession)))])
def test_no_contacts(spark, report):
    assert report(records_df(spark, [])).count() == 0
