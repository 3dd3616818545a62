"""MQTT topic helpers for matching subscriptions and building command topics."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline import defaults


def matches_subscription(
    topic: Column, subscription: str = defaults.SUBSCRIPTION
) -> Column:
    """Check whether ``topic`` matches an MQTT topic filter; null for a null topic.

    ``+`` matches one level. A trailing ``#`` matches zero or more levels, so ``a/#`` matches ``a``.
    Filters without ``+`` become predicates that can be pushed down to the file scan.
    """
    levels = subscription.split("/")
    is_multilevel = levels[-1] == "#"
    prefix_levels = levels[:-1] if is_multilevel else levels
    if not subscription or any(
        "#" in level or ("+" in level and level != "+") for level in prefix_levels
    ):
        raise ValueError(f"not a valid topic filter: {subscription!r}")

    if prefix_levels and "+" not in prefix_levels:
        prefix = "/".join(prefix_levels)
        return (
            (topic == prefix) | topic.startswith(prefix + "/")
            if is_multilevel
            else topic == prefix
        )

    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level) for level in prefix_levels
    )
    if is_multilevel:
        pattern += "(/.*)?" if prefix_levels else ".*"
    # A leading wildcard must not match broker system topics, which start with '$'.
    lookahead = r"(?!\$)" if levels[0] in ("+", "#") else ""
    return topic.rlike(rf"(?s)\A{lookahead}{pattern}\z")


def command_topic(
    sensor_id: Column, prefix: str = defaults.COMMAND_TOPIC_PREFIX
) -> Column:
    """Return the command topic for a sensor's sprinkler."""
    return F.concat(F.lit(prefix), sensor_id)
