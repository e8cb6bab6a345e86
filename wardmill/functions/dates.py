"""Date and time expressions. Invalid input yields null, and results are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column

_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def parse_date(text: ColumnOrName, date_format: str) -> Column:
    """Strictly parse a format of ``dd``, ``MM`` and ``yyyy``: exact field widths and no surrounding whitespace."""
    pattern = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match[0]],
        re.escape(date_format),
    )
    return F.when(
        as_column(text).rlike(rf"\A{pattern}\z"), F.try_to_date(text, date_format)
    )


def packed_date(number: ColumnOrName) -> Column:
    """Decode a date encoded as ``day * 1000000 + month * 10000 + year``, returning null if it is invalid."""
    number = as_column(number)
    packed = F.when(number.between(1_01_0001, 31_12_9999), number.cast("int"))
    day = (packed / 1_000_000).cast("int")
    month = (packed / 10_000).cast("int") % 100
    year = packed % 10_000
    # Date arithmetic never raises; an invalid month or day is detected when it rolls over into another month.
    date = F.date_add(
        F.add_months(F.lit("0001-01-01").cast("date"), (year - 1) * 12 + month - 1),
        day - 1,
    )
    return F.when((year >= 1) & (F.month(date) == month), date)


def floor_time(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the second, minute, hour or day.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a DST transition.
    """
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    seconds = (as_column(timestamp) - origin).cast("bigint")
    return origin + F.expr("INTERVAL 1 SECOND") * (
        seconds - seconds % _UNIT_SECONDS[unit]
    )
