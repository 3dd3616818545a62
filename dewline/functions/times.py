"""Arithmetic on timezone-naive timestamps.

Timestamps are ``timestamp_ntz`` values in UTC. Spark's ``date_trunc`` and ``unix_micros`` convert
through the session time zone, which shifts some values around daylight-saving transitions. These
helpers use offsets from the epoch instead, so they are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# A date, 'T' or a space, a time of day and optional fractional seconds of up to six digits.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since the epoch."""
    return F.call_function("div", ts - timestamp_literal(EPOCH), F.lit(MICROSECOND))


def period_number(ts: Column, period: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``ts``."""
    return floor_div(epoch_micros(ts), period // MICROSECOND)


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start of the time bucket with the given index."""
    return timestamp_literal(EPOCH) + F.lit(period) * index


def floor_time(ts: Column, period: timedelta) -> Column:
    """Round ``ts`` down to the start of its time bucket."""
    return period_start(period_number(ts, period), period)


def time_of_day_radians(ts: Column) -> Column:
    """Return the time of day in radians: 0 at midnight, pi at noon."""
    micros_per_day = DAY // MICROSECOND
    return F.pmod(epoch_micros(ts), F.lit(micros_per_day)) / micros_per_day * 2 * F.pi()


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return period_number(end, SECOND) - period_number(start, SECOND)


def is_stale(
    last_seen: Column, as_of: Column, period: timedelta = defaults.INACTIVITY_TIMEOUT
) -> Column:
    """Check whether the time since ``last_seen``, in whole seconds, strictly exceeds ``period``."""
    return seconds_between(last_seen, as_of) > period // SECOND


def stamp_arrival(ts: Column, received_at: datetime | None = None) -> Column:
    """Fill null arrival times with ``received_at``, which defaults to the query start time."""
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return F.coalesce(
        ts, now if received_at is None else timestamp_literal(received_at)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ISO 8601 timestamp without a time zone; return null for anything else."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_timestamp(ts: Column) -> Column:
    """Format ``ts`` as ISO 8601, with six fractional digits unless the fraction is zero."""
    datetime_text = F.translate(F.substring_index(ts.cast("string"), ".", 1), " ", "T")
    micros = F.pmod(epoch_micros(ts), F.lit(SECOND // MICROSECOND))
    return F.concat_ws(
        ".", datetime_text, F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    )
