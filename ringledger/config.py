"""Account configuration and rate cards.

A rate card is an ordered list of rules, a fallback rate and a policy for
contacts without an end time.  Rates are held as integer nano-dollars per
minute so that every cost sum can be carried exactly as an integer and
divided once at the end (see :mod:`ringledger.functions.money`).
"""

from __future__ import annotations

from dataclasses import dataclass

NANOS_PER_DOLLAR = 1_000_000_000


def to_nanos(rate_per_minute: float) -> int:
    """Convert a per-minute dollar rate to integer nano-dollars.

    Raises when the rate has more than nine decimal places, because the
    exact-sum arithmetic could not represent it.
    """
    nanos = round(rate_per_minute * NANOS_PER_DOLLAR)
    if abs(nanos - rate_per_minute * NANOS_PER_DOLLAR) > 1e-4:
        raise ValueError(f"rate {rate_per_minute!r} has more than 9 decimal places")
    return int(nanos)


@dataclass(frozen=True)
class RateRule:
    """One pricing rule; the first rule that matches a contact sets its rate.

    A rule matches when ``instance_id`` contains ``instance_contains`` or when
    ``aws_account_id`` equals ``account_equals`` (case-sensitive, no
    trimming; NULL matches nothing).
    """

    name: str
    rate_per_minute: float
    instance_contains: str | None = None
    account_equals: str | None = None

    def __post_init__(self):
        if (self.instance_contains is None) == (self.account_equals is None):
            raise ValueError("a rule tests exactly one of instance_contains / account_equals")

    @property
    def rate_nanos(self) -> int:
        return to_nanos(self.rate_per_minute)


@dataclass(frozen=True)
class RateCard:
    """Ordered rules, the fallback rate and the missing-end-time policy.

    ``on_missing_end`` is ``"null"`` (unfinished contacts have no duration and
    no cost) or ``"zero"`` (they count as zero minutes and zero cost).
    """

    rules: tuple[RateRule, ...]
    fallback_rate: float
    on_missing_end: str = "null"
    fallback_rule_name: str = "default"

    def __post_init__(self):
        if self.on_missing_end not in ("null", "zero"):
            raise ValueError("on_missing_end must be 'null' or 'zero'")

    @property
    def fallback_nanos(self) -> int:
        return to_nanos(self.fallback_rate)


@dataclass(frozen=True)
class AccountLabels:
    """Account ID to display name, with the name used for every other ID."""

    names: tuple[tuple[str, str], ...]
    fallback: str = "Unknown"


# Native export family: display labels and fixed per-minute rates by account,
# 0.025 for any other account.
NATIVE_LABELS = AccountLabels(
    (("111111111111", "Production"), ("222222222222", "Development"), ("333333333333", "Test")),
    "Unknown",
)
NATIVE_RATES = RateCard(
    rules=(
        RateRule("account_111111111111", 0.025, account_equals="111111111111"),
        RateRule("account_222222222222", 0.020, account_equals="222222222222"),
        RateRule("account_333333333333", 0.015, account_equals="333333333333"),
    ),
    fallback_rate=0.025,
    on_missing_end="null",
)

# Operational family: instance-name rules come before account rules;
# 0.018 for anything unmatched.
OPERATIONAL_RATES = RateCard(
    rules=(
        RateRule("instance_prod", 0.022, instance_contains="prod"),
        RateRule("instance_dev", 0.015, instance_contains="dev"),
        RateRule("account_111111111111", 0.020, account_equals="111111111111"),
        RateRule("account_222222222222", 0.018, account_equals="222222222222"),
    ),
    fallback_rate=0.018,
    on_missing_end="null",
)

# Demo loader family: lower-case labels, fixed rates, 0.02 otherwise.
DEMO_LABELS = AccountLabels(
    (("111111111111", "production"), ("222222222222", "development"), ("333333333333", "test")),
    "unknown",
)
DEMO_RATES = RateCard(
    rules=(
        RateRule("account_111111111111", 0.025, account_equals="111111111111"),
        RateRule("account_222222222222", 0.020, account_equals="222222222222"),
        RateRule("account_333333333333", 0.015, account_equals="333333333333"),
    ),
    fallback_rate=0.02,
    on_missing_end="null",
)

# Configured family: rate and label come from the account table; these are
# what an unconfigured account gets.
CONFIGURED_FALLBACK_RATE = 0.02
CONFIGURED_FALLBACK_LABEL = "Unknown"
