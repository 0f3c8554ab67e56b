"""Configuration checks: rates, rules and policies."""

import pytest

from ringledger.config import OPERATIONAL_RATES, RateCard, RateRule, to_nanos


def test_rates_become_exact_nano_dollars():
    assert [to_nanos(r) for r in (0.025, 0.02, 0.015, 0.022, 0.018)] == [25_000_000, 20_000_000, 15_000_000, 22_000_000, 18_000_000]
    with pytest.raises(ValueError):
        to_nanos(0.0000000001)


def test_rule_tests_exactly_one_thing():
    with pytest.raises(ValueError):
        RateRule("both", 0.01, instance_contains="prod", account_equals="1")
    with pytest.raises(ValueError):
        RateRule("neither", 0.01)


def test_missing_end_policy_is_checked():
    with pytest.raises(ValueError):
        RateCard(OPERATIONAL_RATES.rules, 0.018, on_missing_end="drop")
