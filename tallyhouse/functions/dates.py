"""Date literal helpers."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def date_literal(value: datetime.date | None) -> Column:
    """Build a date literal for any year. `F.lit` can't handle dates before year 1000 and shifts some dates in 1582."""
    return lit(value and value.isoformat()).cast("date")
