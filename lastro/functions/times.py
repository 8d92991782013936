"""Column expressions for timestamps and dates, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.columns import ColumnLike, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Document window bounds below this threshold are epoch seconds; all others are epoch milliseconds.
EPOCH_MILLIS_THRESHOLD = 100_000_000_000
_MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = rf"\A{_DATE_PATTERN}[Tt]{_HOUR_MINUTE_PATTERN}:(?:[0-5]\d|60)(?:\.\d+)?(?:[Zz]|[+-]{_HOUR_MINUTE_PATTERN})\z"


def parse_rfc3339(text: ColumnLike) -> Column:
    """Parse an RFC 3339 date-time as a timestamp; return null if invalid.

    A leap second, 23:59:60 in UTC, is parsed as the first second of the next day, as in Unix time.
    """
    text = as_column(text)

    def to_epoch_micros(upper_text: Column) -> Column:
        # Apply the offset manually: Spark's cast supports at most 18 hours, but RFC 3339 allows more.
        local_time = F.concat(
            F.left(upper_text, F.length(text) - 6), F.lit("Z")
        ).try_cast("timestamp")
        offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
        utc_micros = F.unix_micros(local_time) - offset.cast("long") * (
            60 * MICROS_PER_SECOND
        )
        return F.when(
            upper_text.endswith("Z"), F.unix_micros(upper_text.try_cast("timestamp"))
        ).otherwise(utc_micros)

    leap_micros = (
        to_epoch_micros(F.overlay(F.upper(text), F.lit("59"), 18)) + MICROS_PER_SECOND
    )
    micros = F.when(
        F.substring(text, 18, 2) != "60", to_epoch_micros(F.upper(text))
    ).when(
        F.pmod(leap_micros, F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
        < MICROS_PER_SECOND,
        leap_micros,
    )
    return F.when(text.rlike(_RFC_3339_PATTERN), F.timestamp_micros(micros))


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a date in strict yyyy-MM-dd format; return null for invalid dates or extra characters."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_utc_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ssZ, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))


def parse_utc_timestamp(text: ColumnLike) -> Column:
    """Parse the output of ``format_utc_timestamp``; return null for any other format."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\dZ\z"),
        text.try_cast("timestamp"),
    )


def epoch_day(timestamp: ColumnLike) -> Column:
    """Return a timestamp's UTC date as the number of days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: ColumnLike) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def window_start_seconds(timestamp: ColumnLike, window_seconds: int) -> Column:
    """Return the start, in epoch seconds, of the epoch-aligned tumbling window containing a timestamp."""
    epoch_seconds = F.unix_seconds(timestamp)
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def window_bound_to_timestamp(bound: ColumnLike) -> Column:
    """Convert a window bound in epoch seconds or milliseconds to a timestamp; return null if unset or out of range."""
    bound = as_column(bound)
    return F.when(
        bound.between(1, EPOCH_MILLIS_THRESHOLD - 1), F.timestamp_seconds(bound)
    ).when(
        bound.between(EPOCH_MILLIS_THRESHOLD, _MAX_TIMESTAMP_MILLIS),
        F.timestamp_millis(bound),
    )
