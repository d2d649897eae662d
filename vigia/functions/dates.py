"""Reading user-given date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.codes import strip_ws

# Accepted layouts in the order they are tried: day-first, ISO, then other
# year-first forms; each guarded by a pattern so parsing is never lenient.
DATE_LAYOUTS = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$", "yyyy.M.d"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$", None),
)


def parse_user_date(text: Column) -> Column:
    """Date read day-first, then ISO, then other year-first layouts; null
    when no layout reads it as a real calendar day."""
    t = strip_ws(text)
    tries = []
    for pattern, layout in DATE_LAYOUTS:
        if layout is None:
            value = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
        else:
            value = F.try_to_date(t, layout)
        tries.append(F.when(t.rlike(pattern), value))
    return F.coalesce(*tries)


def format_ddmmyyyy(date: Column) -> Column:
    return F.date_format(date, "dd/MM/yyyy")
