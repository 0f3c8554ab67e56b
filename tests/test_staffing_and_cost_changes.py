"""Peer comparison, staffing need and cost drivers against plain loops over made-up contacts."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from ringledger.operators.pricing import AccountRates
from ringledger.plans import cost_changes, staffing
from tests.compare import assert_same_rows
from tests.fixtures import A1, A2, default_accounts, record, records_df
from tests.test_monitoring import RATES, collected, latest, made_up_records, seconds


def with_handling(rng, rows):
    """Give made-up contacts agents and handling times, equal for copies of one delivery."""
    drawn = {}
    for r in rows:
        parts = drawn.setdefault((r["contact_id"], r["last_update_timestamp"]), (
            rng.choice(["ann", "bo", "cy", "shared", "shared", None]), rng.choice([None, 0, 60_000, 200_001, 900_000]),
            rng.choice([None, 0, 5_000]), rng.choice([None, 30_000])))
        r.update(zip(["agent_username", *staffing.HANDLING_PARTS], parts))
    return rows


def handling(r):
    talk, hold, after = (r[part] for part in staffing.HANDLING_PARTS)
    return None if talk is None else talk + (hold or 0) + (after or 0)


def test_agents_against_colleagues(spark):
    rng = random.Random(6)
    rows = with_handling(rng, made_up_records(rng, 60, 30))
    rows += [record("alone", A2, "cc", dt.datetime(2024, 1, 2), 60, "TASK", "Nobody else", "ann", agent_interaction_duration_ms=5)]
    rows += [record(f"idle{i}", "idle", "cc", dt.datetime(2024, 1, 2), 60, "VOICE", "Q", f"a{i}", agent_interaction_duration_ms=i) for i in range(2)]
    contacts = [r for r in latest(rows) if r["agent_username"] and handling(r) is not None]
    totals = defaultdict(lambda: [0, 0, Fraction(0)])
    for r in contacts:
        same = lambda o: all(o[k] == r[k] for k in ("aws_account_id", "queue_name", "channel"))
        others = [handling(o) for o in contacts if same(o) and o["agent_username"] != r["agent_username"]]
        if others:
            total = totals[r["aws_account_id"], r["agent_username"]]
            total[0] += 1
            total[1] += handling(r)
            total[2] += Fraction(sum(others), len(others))
    expected = [(*key, n, own / 6e4, float(other) / 6e4, float(100 * own / other) if other else None) for key, (n, own, other) in totals.items()]
    assert any(r[-1] is None for r in expected)
    assert_same_rows(collected(staffing.agent_peer_benchmark(records_df(spark, rows))), expected)


def erlang_c_agents(load, h):
    n = math.floor(load) + 1
    while True:
        all_busy = load ** n / math.factorial(n) * n / (n - load)
        waits = all_busy / (all_busy + sum(load ** k / math.factorial(k) for k in range(n)))
        if 1 - waits * math.exp(-20 * (n - load) / h) >= 0.8:
            return n
        n += 1


def test_staffing_need(spark):
    rng = random.Random(7)
    rows = with_handling(rng, made_up_records(rng, 300, 2))
    rows += [record(f"busy{i}", A1, "cc", dt.datetime(2024, 1, 9, 10, 29, 59, 999999), 60, "VOICE", "Busy", f"b{i % 40}", agent_interaction_duration_ms=700_000)
             for i in range(200)]
    slots = defaultdict(list)
    for r in latest(rows):
        if r["channel"] == "VOICE" and r["queue_name"] and r["initiation_timestamp"]:
            start = r["initiation_timestamp"]
            slots[r["aws_account_id"], r["queue_name"], start.replace(minute=start.minute // 30 * 30, second=0, microsecond=0)].append(r)
    expected = []
    for key, calls in slots.items():
        times = [handling(r) for r in calls if handling(r) is not None]
        h = sum(times) / len(times) / 1000 if times else None
        expected.append((*key, len(calls), len({r["agent_username"] for r in calls} - {None}), h, erlang_c_agents(len(calls) * h / 1800, h) if h else None))
    assert max(r[-1] or 0 for r in expected) > 78 and any(r[-1] is None for r in expected)
    assert_same_rows(collected(staffing.queue_staffing_need(records_df(spark, rows))), expected)


def test_cost_drivers(spark):
    rows = made_up_records(random.Random(8), 400, 100)
    segments = defaultdict(lambda: [0, Fraction(0)])
    for r in latest(rows):
        if seconds(r) is not None:
            segment = segments[r["aws_account_id"], r["initiation_timestamp"].date().replace(day=1), r["queue_name"], r["channel"]]
            segment[0] += 1
            segment[1] += Fraction(seconds(r) * RATES.get(r["aws_account_id"], 20), 60_000)
    expected = {}
    for account, month in {key[:2] for key in segments}:
        before = (month - dt.timedelta(1)).replace(day=1)
        new, old = ({key[2:]: s for key, s in segments.items() if key[:2] == (account, m)} for m in (month, before))
        if not old:
            continue
        (n0, cost0), (n1, cost1) = ([sum(s[i] for s in part.values()) for i in (0, 1)] for part in (old, new))
        mix = length = Fraction(0)
        for key in {*new, *old}:
            (a, b), (c, d) = old.get(key, (0, 0)), new.get(key, (0, 0))
            average0 = b / a if a else d / c
            mix += (c - Fraction(n1 * a, n0)) * average0
            length += d - c * average0
        expected[account, month] = cost0, cost1, (n1 - n0) * cost0 / n0, mix, length
    got = {tuple(r[:2]): r[2:] for r in collected(cost_changes.cost_change_drivers(records_df(spark, rows), AccountRates(default_accounts(spark))))}
    assert got.keys() == expected.keys() and len(got) > 6
    for key, values in got.items():
        assert values == pytest.approx([float(v) for v in expected[key]], rel=1e-9, abs=1e-9)
        assert sum(values[2:]) == pytest.approx(values[1] - values[0], abs=1e-9)


@pytest.mark.parametrize("report", [staffing.agent_peer_benchmark, staffing.queue_staffing_need,
                                    lambda records: cost_changes.cost_change_drivers(records, AccountRates(default_accounts(records.sparkSession)))])
def test_no_contacts(spark, report):
    assert report(records_df(spark, [])).count() == 0
