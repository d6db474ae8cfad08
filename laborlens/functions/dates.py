"""Date expressions: release date text to timestamps, and month keys.

Text dates are validated by pattern and then cast to ``timestamp_ntz`` so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from laborlens.functions.text import col, ustrip

US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?= |$)"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_date_text(c: Column | str) -> Column:
    """Date text -> timestamp_ntz.

    Accepts ``yyyy-M-d`` or ``M/d/yyyy``, optionally followed by a space and
    ``HH:mm:ss``, after stripping.  Impossible calendar dates, day serial
    numbers and any other text give NULL.
    """
    s = F.regexp_replace(ustrip(c), US_DATE, "$3-$1-$2")
    ok = s.rlike(ISO_DATE_TIME) & ~s.startswith("0000")
    return F.when(ok, s.try_cast("timestamp_ntz"))


def as_timestamp(c: Column | str, data_type) -> Column:
    """Bring a date field of either storage type to timestamp_ntz."""
    if isinstance(data_type, TimestampNTZType):
        return col(c)
    if isinstance(data_type, StringType):
        return parse_date_text(c)
    if isinstance(data_type, TimestampType):
        return F.to_timestamp_ntz(F.date_format(col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return col(c).try_cast("timestamp_ntz")


def month_key(c: Column | str) -> Column:
    """Timestamp -> 'yyyy-MM'."""
    return F.date_format(col(c), "yyyy-MM")
