"""Cost of transfer and callback chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.config import OPERATIONAL_RATES, RateCard
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import rate_nanos
from ringledger.operators.chains import resolve_roots
from ringledger.session import checkpoint_root

# The columns a contact version needs for chain costs.
CHAIN_COLUMNS = ["contact_id", "initial_contact_id", "instance_id", "aws_account_id",
                 "initiation_timestamp", "disconnect_timestamp", "last_update_timestamp"]


def transfer_chain_cost(current: DataFrame, card: RateCard = OPERATIONAL_RATES) -> DataFrame:
    """Per chain root: member contacts, deepest member, minutes, cost and
    first start.

    ``current`` holds one version per contact.  A contact's parent is its
    ``initial_contact_id`` when that differs from the contact itself.
    """
    checkpoint_root(current.sparkSession)
    # Materialised once: both the chain resolution and the pricing read it.
    current = current.checkpoint(eager=True)
    roots = resolve_roots(current.select("contact_id", F.col("initial_contact_id").alias("parent_id")))
    priced = current.select(
        "contact_id", "initiation_timestamp",
        t.elapsed_millis("initiation_timestamp", "disconnect_timestamp").alias("_ms"),
        rate_nanos(card, "aws_account_id", "instance_id").alias("_rate"))
    members = priced.join(roots.where(~F.col("virtual")), priced.contact_id == roots.id)
    return (members.groupBy(F.col("root").alias("chain_root_id"))
            .agg(F.count(F.lit(1)).alias("contact_count"),
                 F.max("depth").alias("chain_depth"),
                 money.sum_minutes("_ms").alias("total_minutes"),
                 money.sum_cost("_ms", "_rate").alias("total_cost"),
                 F.min("initiation_timestamp").alias("first_start")))
