"""Alert detection: enriched readings that break a driving rule."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetscope.functions import rules

FLAG_COLUMNS = ("is_speeding", "is_wrong_gear", "is_high_rpm", "is_alert")


def alerts(enriched: DataFrame, speed_limit: int = rules.SPEED_LIMIT, rpm_limit: int = rules.RPM_LIMIT) -> DataFrame:
    """Readings where some rule is true; each appears once however many hold."""
    return enriched.where(rules.any_rule(speed_limit, rpm_limit))


def speeding(enriched: DataFrame, limit: int = rules.SPEED_LIMIT) -> DataFrame:
    return enriched.where(rules.is_speeding(limit))


def wrong_gear(enriched: DataFrame) -> DataFrame:
    return enriched.where(rules.is_wrong_gear())


def high_rpm(enriched: DataFrame, limit: int = rules.RPM_LIMIT) -> DataFrame:
    return enriched.where(rules.is_high_rpm(limit))


def with_rule_flags(
    enriched: DataFrame, speed_limit: int = rules.SPEED_LIMIT, rpm_limit: int = rules.RPM_LIMIT
) -> DataFrame:
    """Add is_speeding, is_wrong_gear, is_high_rpm and is_alert (null when unknown)."""
    return enriched.select(
        "*",
        rules.is_speeding(speed_limit).alias("is_speeding"),
        rules.is_wrong_gear().alias("is_wrong_gear"),
        rules.is_high_rpm(rpm_limit).alias("is_high_rpm"),
        rules.any_rule(speed_limit, rpm_limit).alias("is_alert"),
    )


def rule_flags(enriched: DataFrame, speed_limit: int = rules.SPEED_LIMIT, rpm_limit: int = rules.RPM_LIMIT) -> DataFrame:
    """One row per enriched reading with the rules it breaks."""
    return with_rule_flags(enriched, speed_limit, rpm_limit).select(
        "event_id", "event_time", "car_id", "speed", "rpm", "gear", "expected_gear", *FLAG_COLUMNS
    )
