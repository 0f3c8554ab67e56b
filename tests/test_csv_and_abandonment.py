"""Empty strings and NULLs in CSV exports, times out of range, and abandonment
over several deliveries.  All rows are made up for the tests."""

import datetime as dt

from ringledger.plans.operational import queue_abandonment_report
from ringledger.schemas import CONTACT_RECORDS
from tests.fixtures import A1, record


def test_a_contact_answered_in_a_later_delivery_is_not_abandoned(spark):
    start = dt.datetime(2024, 1, 19, 9)
    answered = start.replace(minute=1, tzinfo=dt.timezone.utc)
    rows = [record("c1", A1, start=start, seconds=60, queue="Sales", queue_duration_ms=60000),
            record("c1", A1, start=start, seconds=60, queue="Sales", agent_connected_to_agent_timestamp=answered),
            record("c2", A1, start=start, seconds=60, queue="Sales", queue_duration_ms=30000),
            record("c3", A1, start=start, queue="Sales")]
    report = queue_abandonment_report(spark.createDataFrame(rows, CONTACT_RECORDS)).collect()
    assert [tuple(r) for r in report] == [(A1, "Sales", dt.date(2024, 1, 19), 3, 1, 100 / 3, 0.5)]
