"""Threshold-based watering rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline import defaults

ON = "ON"
OFF = "OFF"


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` if the threshold is not a valid percentage."""
    if not defaults.MIN_THRESHOLD <= threshold <= defaults.MAX_THRESHOLD:
        raise ValueError(
            f"the threshold must be from {defaults.MIN_THRESHOLD} to {defaults.MAX_THRESHOLD}, "
            f"not {threshold}"
        )


def watering_command(humidity: Column, threshold: float = defaults.THRESHOLD) -> Column:
    """Return ``ON`` strictly below the threshold, otherwise ``OFF``; null if humidity is null."""
    validate_threshold(threshold)
    return F.when(humidity < threshold, ON).when(humidity.isNotNull(), OFF)


def is_valid_command(command: Column) -> Column:
    """Check that ``command`` is exactly ``ON`` or ``OFF``; case and whitespace matter."""
    return command.isin(ON, OFF)
