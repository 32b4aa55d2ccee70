"""Times without a zone, as the tables store them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, independent of the session time zone.

    Casting a Python ``datetime`` literal goes through the session zone; text
    cast to ``timestamp_ntz`` does not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
