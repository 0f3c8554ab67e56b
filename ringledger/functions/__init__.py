"""Column expressions: time buckets, exact money arithmetic, rate lookups."""

from ringledger.functions import money, rates, time

__all__ = ["money", "rates", "time"]
