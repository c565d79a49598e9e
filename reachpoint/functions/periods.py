"""Truncate `timestamp_ntz` values to calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, timestamp_add, trunc

from reachpoint.functions.vectors import ColumnOrName, as_column


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, period: str) -> Column:
    """Return the first day of the `week` (Monday), `month`, `quarter` or `year`."""
    return trunc(day_of(timestamp), period)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour. `date_trunc` would shift times in the session time zone's DST gaps."""
    return timestamp_add(
        "HOUR", hour(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )
