"""Operators checked against brute-force versions on small, odd inputs."""

import csv
import datetime as dt
import io
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.functions import money
from ringledger.operators.chains import resolve_roots
from ringledger.operators.validation import flag_rows, rule_counts
from ringledger.operators.versions import latest_versions, merge_batches, merge_latest
from ringledger.schemas import CSV_HEADER
from tests.fixtures import A1, A4, default_accounts, record, records_df


def brute_roots(parents: dict):
    """Follow parents one step at a time; cycles resolve to their smallest ID."""
    out = {}
    for start in parents:
        path, node = [start], start
        while True:
            p = parents.get(node)
            if p is None or p == node:
                break
            if p in path:  # cycle: root is the smallest ID on it
                cycle = path[path.index(p):]
                root = min(cycle)
                # depth = steps from start until root is first reached
                out[start] = (root, path.index(root) if root in path else len(path))
                break
            path.append(p)
            node = p
            if p not in parents:
                break
        if start not in out:
            out[start] = (path[-1], len(path) - 1)
    return out


def test_chain_roots_match_brute_force(spark):
    rng = random.Random(7)
    ids = [f"k{i:03d}" for i in range(200)]
    parents = {}
    for i, node in enumerate(ids):
        r = rng.random()
        if r < 0.3:
            parents[node] = None
        elif r < 0.35:
            parents[node] = node  # points at itself: no parent
        elif r < 0.4:
            parents[node] = f"missing{i % 7}"  # parent that is not a contact
        else:
            parents[node] = rng.choice(ids)  # may create cycles
    # a guaranteed three-cycle and a tail leading into it
    parents.update({"z1": "z2", "z2": "z3", "z3": "z1", "z0": "z3"})
    edges = spark.createDataFrame(list(parents.items()), "contact_id string, parent_id string")
    got = {r["id"]: (r["root"], r["depth"]) for r in resolve_roots(edges).where(~F.col("virtual")).collect()}
    assert got == brute_roots(parents)
    assert got["z0"] == ("z1", 2) and got["z2"] == ("z1", 2) and got["z1"] == ("z1", 0)


def test_latest_versions_and_merge_are_order_free(spark):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        record("a", A1, "cc-prod-1", dt.datetime(2024, 3, 1, 9), None, "VOICE", last_update_timestamp=t0),
        record("a", A1, "cc-prod-1", dt.datetime(2024, 3, 1, 9), 60, "VOICE",
               last_update_timestamp=t0 + dt.timedelta(hours=2)),
        record("a", A1, "cc-prod-1", dt.datetime(2024, 3, 1, 9), 60, "VOICE",
               last_update_timestamp=t0 + dt.timedelta(hours=2)),
        record("b", A4, None, dt.datetime(2024, 3, 2, 9), 30, "CHAT", last_update_timestamp=t0),
    ]
    df = records_df(spark, rows)
    latest = latest_versions(df)
    got = {r["contact_id"]: r for r in latest.collect()}
    assert got["a"]["disconnect_timestamp"] is not None and len(got) == 2
    # The open earlier version arriving after the complete one changes nothing.
    late_open = records_df(spark, [rows[0]])
    merged = merge_latest(latest, late_open)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, latest.collect()))
    # Any split, any order, merged twice: the same table.
    empty = spark.createDataFrame([], df.schema)
    batches = [records_df(spark, [rows[3], rows[1]]), records_df(spark, [rows[0]]),
               records_df(spark, [rows[2]]), df]
    folded = merge_batches(empty, batches)
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, latest.collect()))


def python_csv_parse(line):
    text = line[1:] if line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    if text == "" or text == CSV_HEADER:
        return "skip"
    fields = next(csv.reader(io.StringIO(text)))
    if len(fields) != 9:
        return "bad"

    def is_int(s):
        body = s[1:] if s[:1] in "+-" else s
        return body.isdigit() and body.isascii() and -2**63 <= int(s) < 2**63

    if not is_int(fields[2]) or not (fields[3] == "" or is_int(fields[3])):
        return "bad"
    return [f if f != "" else None for f in fields]


def test_round_half_away_matches_decimal(spark):
    cases = [(5, 1000), (-5, 1000), (15, 1000), (-15, 1000), (1, 3), (2, 3), (-2, 3), (0, 7),
             (10**30 + 5, 10), (-(10**30) - 5, 10), (123456789012345678901234567, 1000)]
    schema = T.StructType([T.StructField("n", T.DecimalType(38, 0)), T.StructField("d", T.LongType())])
    df = spark.createDataFrame([(Decimal(n), d) for n, d in cases], schema)
    got = [r[0] for r in df.select(money.round_half_away(F.col("n"), F.col("d"))).collect()]
    with localcontext() as ctx:
        ctx.prec = 80
        for (n, d), value in zip(cases, got):
            q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
            assert value == (q if n >= 0 else -q), (n, d)


def test_percent_2dp_rounds_half_up(spark):
    pairs = [(1, 3), (2, 3), (1, 8), (1, 200), (201, 20000), (0, 5), (5, 5), (3, 0)]
    df = spark.createDataFrame(pairs, "a bigint, n bigint")
    got = [r[0] for r in df.select(money.percent_2dp("a", "n")).collect()]
    for (a, n), value in zip(pairs, got):
        if n == 0:
            assert value is None
        else:
            exact = (Decimal(100 * a) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert value == float(exact)


def test_validation_flags_each_rule_and_counts_nine_rows(spark):
    rows = [
        record("ok", A1, "cc", dt.datetime(2024, 3, 1, 9), 60, "VOICE"),
        record("nostart", A1, "cc", None, None, "VOICE"),
        record("open", A1, "cc", dt.datetime(2024, 3, 1, 9), None, "CHAT"),
        record("neg", A1, "cc", dt.datetime(2024, 3, 1, 9), -5, "TASK"),
        record("chan", A1, "cc", dt.datetime(2024, 3, 1, 9), 5, "voice"),
        record("acct", A1 + " ", "cc", dt.datetime(2024, 3, 1, 9), 5, "VOICE"),
        record("future", A1, "cc", dt.datetime(2024, 3, 26, 0), 5, "VOICE"),
        record("dup", A1, "cc", dt.datetime(2024, 3, 1, 9), 5, "VOICE"),
        record("dup", A1, "cc", dt.datetime(2024, 3, 1, 9), 5, "VOICE"),
    ]
    flagged = flag_rows(records_df(spark, rows), default_accounts(spark), "2024-03-25")
    rules = {r["contact_id"]: r["failed_rules"] for r in flagged.where(F.col("contact_id") != "dup").collect()}
    assert rules["ok"] == []
    assert rules["nostart"] == ["null_start", "null_end"]
    assert rules["open"] == ["null_end"]
    assert rules["neg"] == ["negative_duration"]
    assert rules["chan"] == ["bad_channel"]
    assert rules["acct"] == ["unknown_account"]
    assert rules["future"] == ["future_start"]
    counts = {r["rule"]: r["failing_rows"] for r in rule_counts(flagged).collect()}
    assert len(counts) == 9
    assert counts["repeated_row"] == 1 and counts["all"] == 9 and counts["any"] == 7


def test_copies_of_one_row_are_expanded_by_many_tasks(spark):
    row = records_df(spark, [record("dup", A1, "cc", dt.datetime(2024, 3, 1, 9), 5, "VOICE")])
    rows = row.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(205_001)))).drop("n")
    rows = rows.union(records_df(spark, [record("once", A1, "cc", dt.datetime(2024, 3, 1, 9), 5, "VOICE")]))
    flagged = flag_rows(rows, default_accounts(spark), "2024-03-25")
    counts = {r["rule"]: r["failing_rows"] for r in rule_counts(flagged).collect()}
    assert counts["all"] == 205_002 and counts["repeated_row"] == counts["any"] == 205_000
    tasks = flagged.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 100_000


def test_chain_roots_for_a_long_chain_and_a_wide_star(spark):
    # A 300-step chain resolves in about log2(300) doubling rounds; a star of
    # 500 children puts one hot key on the join.
    parents = {f"L{i:04d}": (f"L{i - 1:04d}" if i else None) for i in range(300)}
    parents.update({f"S{i:04d}": "hub" for i in range(500)})
    parents["hub"] = None
    edges = spark.createDataFrame(list(parents.items()), "contact_id string, parent_id string")
    got = {r["id"]: (r["root"], r["depth"]) for r in resolve_roots(edges).collect()}
    assert got == brute_roots(parents)
    assert got["L0299"] == ("L0000", 299)


def test_normalize_contacts_reads_every_time_shape(spark):
    from ringledger.schemas import CANONICAL_COLUMNS
    from ringledger.sources.normalize import consolidate_accounts, normalize_contacts

    # Made-up rows in three shapes: epoch milliseconds, ISO text and "... UTC" text.
    native = spark.createDataFrame([("a", "111111111111", 1709280259398, None)],
                                   "contact_id string, account_id string, initiation_timestamp bigint, "
                                   "disconnect_timestamp bigint")
    text = spark.createDataFrame([("b", "2024-03-01T08:04:19.398Z", "2024-03-01 08:05:19.398 UTC")],
                                 "contact_id string, initiation_timestamp string, disconnect_timestamp string")
    a = normalize_contacts(native).first()
    b = normalize_contacts(text).first()
    assert normalize_contacts(native).columns == CANONICAL_COLUMNS
    assert a["aws_account_id"] == "111111111111" and a["disconnect_timestamp"] is None
    assert a["initiation_timestamp"] == b["initiation_timestamp"] == dt.datetime(2024, 3, 1, 8, 4, 19, 398000)
    assert b["disconnect_timestamp"] == dt.datetime(2024, 3, 1, 8, 5, 19, 398000)
    assert consolidate_accounts(native, text).count() == 2
