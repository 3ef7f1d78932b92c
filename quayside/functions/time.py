"""Reading-time parsing and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading-time formats sent by devices: ISO-8601 with a zone, and a
# slash-separated local form taken as UTC.
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$"
SLASH_TIME_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
SLASH_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"


def parse_reading_time(text: Column | str) -> Column:
    """UTC timestamp from ISO-8601 text or ``yyyy/MM/dd HH:mm:ss``; else null.

    The slash form carries no zone and is read as UTC whatever the session
    time zone is.
    """
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text.rlike(ISO_TIME_TEXT), F.try_to_timestamp(text))
        .when(text.rlike(SLASH_TIME_TEXT),
              F.try_to_timestamp(F.concat(text, F.lit(" +00:00")),
                                 F.lit(SLASH_TIME_FORMAT + " XXX")))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day of a timestamp in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")
