"""Declared schemas of every input table and of the canonical contact shape.

Inputs are always read with these schemas, never inferred, so that account
IDs stay text (leading zeros and trailing blanks survive) and timestamps stay
UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 24 operational columns in their canonical order.
OPERATIONAL_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("instance_id", S), ("aws_account_id", S), ("contact_id", S), ("initial_contact_id", S),
    ("channel", S), ("initiation_method", S),
    ("initiation_timestamp", TS), ("disconnect_timestamp", TS), ("disconnect_reason", S),
    ("queue_duration_ms", L), ("queue_name", S), ("queue_id", S),
    ("agent_connection_attempts", L), ("agent_connected_to_agent_timestamp", TS),
    ("agent_interaction_duration_ms", L), ("agent_customer_hold_duration_ms", L),
    ("agent_number_of_holds", L), ("agent_after_contact_work_duration_ms", L),
    ("agent_username", S), ("agent_id", S), ("agent_routing_profile_name", S),
    ("customer_endpoint_address", S), ("system_endpoint_address", S), ("recording_status", S),
)
OPERATIONAL_COLUMNS = [n for n, _ in OPERATIONAL_FIELDS]

# Canonical contact table: the operational columns plus instance_arn.
CANONICAL = _schema(*OPERATIONAL_FIELDS, ("instance_arn", S))
CANONICAL_COLUMNS = CANONICAL.fieldNames()

# The operational feed as delivered, with its delivery time.
CONTACT_RECORDS = _schema(
    ("contact_id", S), ("instance_id", S), ("aws_account_id", S), ("initial_contact_id", S),
    ("channel", S), ("initiation_method", S),
    ("initiation_timestamp", TS), ("disconnect_timestamp", TS), ("disconnect_reason", S),
    ("queue_duration_ms", L), ("queue_name", S), ("queue_id", S),
    ("agent_connection_attempts", L), ("agent_connected_to_agent_timestamp", TS),
    ("agent_interaction_duration_ms", L), ("agent_customer_hold_duration_ms", L),
    ("agent_number_of_holds", L), ("agent_after_contact_work_duration_ms", L),
    ("agent_username", S), ("agent_id", S), ("agent_routing_profile_name", S),
    ("customer_endpoint_address", S), ("system_endpoint_address", S), ("recording_status", S),
    ("instance_arn", S), ("last_update_timestamp", TS),
)
CONTACT_RECORDS_COLUMNS = CONTACT_RECORDS.fieldNames()

CONTACT_SENTIMENT = _schema(
    ("contact_id", S), ("sentiment_overall_score_customer", D),
    ("sentiment_overall_score_agent", D), ("total_conversation_duration_ms", L),
)

# Contacts exported with epoch-millisecond times.
NATIVE_CONTACTS = _schema(
    ("contact_id", S), ("account_id", S), ("instance_arn", S),
    ("initiation_timestamp", L), ("disconnect_timestamp", L),
    ("initiation_method", S), ("channel", S), ("queue_name", S), ("agent_username", S),
)

# Demo contacts: the ten declared columns.
DEMO_CONTACTS = _schema(
    ("contact_id", S), ("aws_account_id", S),
    ("initiation_timestamp", TS), ("disconnect_timestamp", TS),
    ("channel", S), ("queue_name", S), ("agent_username", S), ("disconnect_reason", S),
    ("initiation_method", S), ("instance_arn", S),
)

# Headed CSV exports, one physical line per row.
VOICE_CSV_LINES = _schema(("file_name", S), ("line_number", L), ("line", S))

# The nine columns of a headed CSV contact export, in file order.
CSV_HEADER = ("account_id,contact_id,initiation_timestamp,disconnect_timestamp,"
              "initiation_method,channel,queue_name,agent_username,customer_endpoint_type")
CSV_CONTACTS = _schema(
    ("account_id", S), ("contact_id", S), ("initiation_timestamp", L), ("disconnect_timestamp", L),
    ("initiation_method", S), ("channel", S), ("queue_name", S), ("agent_username", S),
    ("customer_endpoint_type", S),
)

BILLING_ACCOUNTS = _schema(
    ("account_key", S), ("account_id", S), ("cost_per_minute", D), ("environment", S),
)

# The eight columns the dashboard dataset declares.
DATASET_COLUMNS = [
    "contact_id", "aws_account_id", "initiation_timestamp", "disconnect_timestamp",
    "channel", "queue_name", "agent_username", "disconnect_reason",
]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "contact_records": CONTACT_RECORDS,
    "contact_sentiment": CONTACT_SENTIMENT,
    "native_contacts": NATIVE_CONTACTS,
    "demo_contacts": DEMO_CONTACTS,
    "voice_csv_lines": VOICE_CSV_LINES,
    "billing_accounts": BILLING_ACCOUNTS,
}
