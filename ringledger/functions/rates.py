"""Rate-card and label lookups compiled to native conditional expressions.

Configuration is small and known on the driver, so each lookup becomes an
ordered ``CASE WHEN`` chain of literals that stays inside whole-stage code
generation; no join and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.config import AccountLabels, RateCard, RateRule
from ringledger.functions.time import col


def _matches(rule: RateRule, instance: Column | None, account: Column) -> Column:
    if rule.instance_contains is not None:
        if instance is None:
            return F.lit(False)
        return instance.contains(rule.instance_contains)
    return account == F.lit(rule.account_equals)


def _first_match(card: RateCard, instance: Column | None, account: Column, value) -> Column:
    expr = None
    for rule in card.rules:
        cond = _matches(rule, instance, account)
        expr = F.when(cond, value(rule)) if expr is None else expr.when(cond, value(rule))
    return expr


def rate_nanos(card: RateCard, account: str | Column, instance: str | Column | None = None) -> Column:
    """Per-minute rate in nano-dollars: the first matching rule, else the fallback.

    NULL inputs match nothing, so they get the fallback rate.
    """
    inst = None if instance is None else col(instance)
    expr = _first_match(card, inst, col(account), lambda r: F.lit(r.rate_nanos))
    fallback = F.lit(card.fallback_nanos)
    return fallback if expr is None else expr.otherwise(fallback)


def rate_per_minute(card: RateCard, account: str | Column, instance: str | Column | None = None) -> Column:
    """Per-minute rate in dollars, as a double."""
    inst = None if instance is None else col(instance)
    expr = _first_match(card, inst, col(account), lambda r: F.lit(float(r.rate_per_minute)))
    fallback = F.lit(float(card.fallback_rate))
    return fallback if expr is None else expr.otherwise(fallback)


def matched_rule(card: RateCard, account: str | Column, instance: str | Column | None = None) -> Column:
    """Name of the first matching rule, else the card's fallback rule name."""
    inst = None if instance is None else col(instance)
    expr = _first_match(card, inst, col(account), lambda r: F.lit(r.name))
    fallback = F.lit(card.fallback_rule_name)
    return fallback if expr is None else expr.otherwise(fallback)


def account_label(labels: AccountLabels, account: str | Column) -> Column:
    """Display name of an account ID (exact match), else the fallback name."""
    acct = col(account)
    expr = None
    for account_id, name in labels.names:
        cond = acct == F.lit(account_id)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    fallback = F.lit(labels.fallback)
    return fallback if expr is None else expr.otherwise(fallback)
