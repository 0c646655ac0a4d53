"""Calendar expressions on ``timestamp_ntz`` block times holding UTC.

Block times carry no zone, so these expressions give the same UTC buckets
whatever ``spark.sql.session.timeZone`` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """Calendar date of a block time."""
    return F.to_date(_col(ts))


def day_start(ts) -> Column:
    """Midnight of a block time's day, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """A block time truncated to the hour, as ``timestamp_ntz``."""
    c = _col(ts)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.date_part(F.lit("SECOND"), c))


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970 to a block time."""
    c = _col(ts)
    return F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def week_start(day) -> Column:
    """Monday of the week containing a date (weeks start on Monday)."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_weekday(ts) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return (F.dayofweek(_col(ts)) + 5) % 7 + 1
