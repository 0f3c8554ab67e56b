"""Watching cost and load day by day, and forecasting the coming week.

All reports here start from the latest version of every contact, so repeated
and superseded deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.operators.pricing import AccountRates, apply_account_rates
from ringledger.operators.versions import latest_versions

DAY_MICROS = 86_400_000_000


def _with_missing_days(daily: DataFrame, key: str, measures: list[str], first: Column | None = None,
                       last: Column | None = None) -> DataFrame:
    """Sum ``measures`` per ``key`` and ``call_date`` over a calendar without gaps, by default from
    the key's first date to the last date of any key.  Dates without rows get 0."""
    spans = daily.groupBy(key).agg((F.min("call_date") if first is None else first).alias("first"), F.max("call_date").alias("last"))
    until = F.max("last").over(Window.partitionBy()) if last is None else last
    calendar = (spans.withColumn("until", until)
                .select(key, F.explode(F.sequence("first", "until")).alias("call_date"),
                        *(F.lit(0).cast(daily.schema[m].dataType).alias(m) for m in measures)))
    totals = {m: F.sum(m).cast(daily.schema[m].dataType).alias(m) for m in measures}
    return daily.select(calendar.columns).union(calendar).groupBy(key, "call_date").agg(*totals.values())


def daily_cost_alerts(records: DataFrame, rates: AccountRates, window: int = 28, threshold: int = 3) -> DataFrame:
    """Each account's contacts and cost per UTC start date, and an ``alert`` where a day stands out.

    A day is ``silent`` without contacts, ``high`` or ``low`` when its cost is more than ``threshold``
    standard deviations from the mean of the ``window`` dates before it.  The first ``window`` dates of
    an account have no baseline.  The deviation from the mean is worked out on exact sums, so a steady
    cost never raises an alert.
    """
    current = latest_versions(records.select("contact_id", "last_update_timestamp", "aws_account_id", "initiation_timestamp", "disconnect_timestamp"))
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    priced = apply_account_rates(current.where("initiation_timestamp IS NOT NULL").withColumn("_ms", ms), rates)
    daily = (priced.groupBy("aws_account_id", t.utc_date("initiation_timestamp").alias("call_date"))
             .agg(F.count("*").alias("contacts"), F.coalesce(money.sum_units("_ms", "_rate"), F.lit(0).cast("decimal(38,0)")).alias("_units")))
    days = _with_missing_days(daily, "aws_account_id", ["contacts", "_units"])
    account = Window.partitionBy("aws_account_id").orderBy("call_date")
    before = account.rowsBetween(-window, -1)
    known = F.row_number().over(account) > window
    days = days.withColumns({
        "_sum": F.when(known, F.sum("_units").over(before)),
        "_deviation": F.when(known, F.stddev_pop(F.col("_units").cast("double")).over(before))})
    above = (F.col("_units") * window - F.col("_sum")).cast("double")
    allowed = F.lit(threshold * window) * F.col("_deviation")
    return days.select(
        "aws_account_id", "call_date", "contacts", (F.col("_units").cast("double") / money.UNITS_PER_DOLLAR).alias("daily_cost"),
        (F.col("_sum").cast("double") / window / money.UNITS_PER_DOLLAR).alias("baseline_cost"),
        (F.col("_deviation") / money.UNITS_PER_DOLLAR).alias("baseline_stddev"),
        F.when(F.col("contacts") == 0, "silent").when(above > allowed, "high").when(above < -allowed, "low").alias("alert"))


def peak_concurrent_contacts(records: DataFrame) -> DataFrame:
    """Per instance, channel and UTC date: the contacts in progress at any time, the most at one
    instant (``peak_contacts``), and the first instant with that many.

    A contact is in progress from its start up to, but not at, its end.  Starts and ends are summed
    in order of time within each hour, and each hour then takes over what the hours before it left in
    progress, so a busy instance is spread over many tasks.
    """
    current = latest_versions(records.select("contact_id", "last_update_timestamp", "instance_id", "channel", "initiation_timestamp", "disconnect_timestamp"))
    start, end, day = t.epoch_micros("initiation_timestamp"), t.epoch_micros("disconnect_timestamp"), F.col("day")
    midnight = t.epoch_micros(day.cast("timestamp"))
    days = F.sequence(t.utc_date("initiation_timestamp"), t.utc_date(F.timestamp_micros(end - 1)))
    daily = (current.where("disconnect_timestamp > initiation_timestamp")
             .select("instance_id", "channel", start.alias("start"), end.alias("end"), F.explode(days).alias("day"))
             .select("instance_id", "channel", "day", F.greatest("start", midnight).alias("start"), "end", (midnight + DAY_MICROS).alias("next")))
    # What is still in progress at midnight needs no end: the next date counts anew.
    changes = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                      F.when(F.col("end") < F.col("next"), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    keys = ["instance_id", "channel", "day"]
    moments = (daily.select(*keys, F.inline(F.filter(changes, lambda c: c.isNotNull())))
               .groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"))
               .withColumn("hour", F.floor(F.col("at") / 3_600_000_000)))
    running = F.sum("change").over(Window.partitionBy(*keys, "hour").orderBy("at"))
    highest = F.max(F.struct("running", (-F.col("at")).alias("before")))
    hours = (moments.withColumn("running", running).groupBy(*keys, "hour")
             .agg(highest.alias("top"), F.sum("change").alias("change"), F.sum("started").alias("started")))
    earlier = F.coalesce(F.sum("change").over(Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peak = F.max(F.struct((F.col("top.running") + F.col("earlier")).alias("contacts"), F.col("top.before").alias("before")))
    return (hours.withColumn("earlier", earlier).groupBy(*keys).agg(F.sum("started").alias("contacts"), peak.alias("peak"))
            .select(*keys, "contacts", F.col("peak.contacts").alias("peak_contacts"), F.timestamp_micros(-F.col("peak.before")).alias("peak_start")))


def contact_volume_forecast(records: DataFrame, as_of: str, days: int = 7, rates: tuple[float, ...] = (0.1, 0.2, 0.35, 0.6, 1.0)) -> DataFrame:
    """Expected contacts per account on each of the ``days`` (7 at most) after ``as_of``.

    Each weekday of an account has a level that every week moves towards the contacts of that day
    by a smoothing rate.  Of ``rates``, an account gets the one that would have foretold its own history
    best.  Contacts that start after ``as_of`` are not looked at.  ``baseline_contacts`` are those of the
    same weekday a week earlier.
    """
    if not 1 <= days <= 7:
        raise ValueError("a forecast reaches from 1 to 7 days ahead")
    today = F.lit(as_of).cast("date")
    current = latest_versions(records.select("contact_id", "last_update_timestamp", "aws_account_id", "initiation_timestamp"))
    daily = (current.groupBy("aws_account_id", t.utc_date("initiation_timestamp").alias("call_date"))
             .agg(F.count("*").alias("contacts")).where(F.col("call_date") <= today))
    history = _with_missing_days(daily, "aws_account_id", ["contacts"], F.least(F.min("call_date"), F.date_sub(today, 6)), today)
    ahead = 7 - F.pmod(F.date_diff(today, "call_date"), F.lit(7))
    weekdays = (history.groupBy("aws_account_id", ahead.alias("ahead"))
                .agg(F.array_sort(F.collect_list(F.struct("call_date", "contacts"))).alias("weeks"))
                .withColumn("weeks", F.transform("weeks", lambda w: w["contacts"].cast("double"))))

    def smoothed(rate: float) -> Column:
        start = F.struct(F.get("weeks", F.lit(0)).alias("level"), F.lit(0.0).alias("missed"))
        return F.reduce("weeks", start, lambda state, n: F.struct(
            (state["level"] + rate * (n - state["level"])).alias("level"), (state["missed"] + F.abs(n - state["level"])).alias("missed")))

    account = Window.partitionBy("aws_account_id")
    tried = weekdays.withColumns({f"try{i}": smoothed(rate) for i, rate in enumerate(rates)})
    best = F.array_min(F.array(*(F.struct(F.sum(f"try{i}.missed").over(account).alias("missed"), F.lit(i).alias("i")) for i in range(len(rates)))))
    levels = F.array(*(F.col(f"try{i}.level") for i in range(len(rates))))
    return tried.withColumn("best", best).where(F.col("ahead") <= days).select(
        "aws_account_id", F.date_add(today, F.col("ahead")).alias("call_date"),
        F.element_at("weeks", -1).cast("long").alias("baseline_contacts"), F.get(levels, F.col("best.i")).alias("forecast_contacts"))
