"""Driving rules as named boolean columns.

Every rule uses SQL three-valued logic: a comparison with null is unknown,
so a filter on ``any_rule`` keeps a row only when some rule is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default limits: strictly above 120 km/h is speeding, strictly above
# 6000 rpm is high engine speed.
SPEED_LIMIT = 120
RPM_LIMIT = 6000

# Names of the rules, as reported per rule.
RULE_NAMES = ("speeding", "wrong_gear", "high_rpm")


def expected_gear(speed: Column) -> Column:
    """The gear a speed calls for: speed / 30 rounded half up, not clamped.

    Computed as floor((speed + 15) / 30) with the sum in 64 bits, so it
    cannot overflow for any 32-bit speed. A quotient of whole numbers below
    2^53 is either exact or at least 1/30 away from the next integer, so the
    floating-point floor is exact.
    """
    return F.floor((speed.cast("long") + F.lit(15)) / F.lit(30)).cast("int")


def is_speeding(limit: int = SPEED_LIMIT) -> Column:
    return F.col("speed") > F.lit(limit)


def is_wrong_gear() -> Column:
    return F.col("expected_gear") != F.col("gear")


def is_high_rpm(limit: int = RPM_LIMIT) -> Column:
    return F.col("rpm") > F.lit(limit)


def any_rule(speed_limit: int = SPEED_LIMIT, rpm_limit: int = RPM_LIMIT) -> Column:
    """True when some rule is true; null when none is true and one is unknown."""
    return is_speeding(speed_limit) | is_wrong_gear() | is_high_rpm(rpm_limit)


def without_gear_rule(speed_limit: int = SPEED_LIMIT, rpm_limit: int = RPM_LIMIT) -> Column:
    """The rules that survive when expected_gear cannot be read."""
    return is_speeding(speed_limit) | is_high_rpm(rpm_limit)


def rule_columns(speed_limit: int = SPEED_LIMIT, rpm_limit: int = RPM_LIMIT) -> dict[str, Column]:
    """Rule name to its predicate, in reporting order."""
    return {
        "speeding": is_speeding(speed_limit),
        "wrong_gear": is_wrong_gear(),
        "high_rpm": is_high_rpm(rpm_limit),
    }


def broken_rules(speed_limit: int = SPEED_LIMIT, rpm_limit: int = RPM_LIMIT) -> Column:
    """The names of the rules that are true, in reporting order."""
    named = [F.when(rule, F.lit(name)) for name, rule in rule_columns(speed_limit, rpm_limit).items()]
    return F.array_compact(F.array(*named))
