"""Date expressions.

Stored messages carry the sender's wall clock as ``YYYY-MM-DDTHH:MM:SSZ`` text
(the offset was dropped when the archive was built). Raw ``Date:`` headers are
RFC 2822 text with an optional offset or zone name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"


def iso_wall_clock(col: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` into ``timestamp_ntz``; null if it does not parse.

    The fields are checked by pattern and assembled with
    ``try_make_timestamp_ntz``, so the result does not depend on the session
    time zone and impossible values (month 13) give null instead of an error.
    """
    parts = [F.regexp_extract(col, _ISO, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp_ntz(*parts)
    return F.when(col.rlike(_ISO), made)


def month_key(ts: Column) -> Column:
    """``YYYY_MM`` of a timestamp (null stays null)."""
    return F.date_format(ts, "yyyy_MM")


# RFC 2822 month abbreviations, in calendar order.
MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Named zones of RFC 2822 with their offsets in hours.
ZONE_HOURS = {"ut": 0, "gmt": 0, "z": 0, "est": -5, "edt": -4, "cst": -6, "cdt": -5,
              "mst": -7, "mdt": -6, "pst": -8, "pdt": -7}

_RFC = (
    r"(?i)^\s*(?:[a-z]+\s*,\s*)?"          # optional weekday
    r"(\d{1,2})\s+([a-z]{3})[a-z]*\.?\s+(\d{2,4})\s+"  # day, month name, year
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?"      # hh:mm[:ss]
    r"(?:\s*([+-]\d{4}|[a-z]{1,5}))?"      # offset or zone name
)


def rfc_date_parts(col: Column) -> dict[str, Column]:
    """Parse an RFC 2822 date header into wall clock, UTC instant and month.

    Weekday and trailing comments are ignored; two-digit years 00-49 are 20xx,
    50-99 are 19xx. Returns ``date`` (timestamp_ntz, as written), ``date_utc``
    (timestamp, the wall clock minus the offset) and ``month`` (``YYYY_MM`` of
    the wall clock). Unreadable values give nulls.
    """
    text = F.coalesce(col, F.lit(""))
    matched = text.rlike(_RFC)

    def grp(i: int) -> Column:
        return F.regexp_extract(text, _RFC, i)

    day = grp(1).cast("int")
    mon_name = F.lower(grp(2))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), mon_name).cast("int")
    year_txt = grp(3)
    year_raw = year_txt.cast("int")
    year = (
        F.when(F.length(year_txt) == 2, F.when(year_raw < 50, year_raw + 2000).otherwise(year_raw + 1900))
        .when(F.length(year_txt) == 3, year_raw + 1900)
        .otherwise(year_raw)
    )
    hour = grp(4).cast("int")
    minute = grp(5).cast("int")
    second = F.when(grp(6) == "", F.lit(0)).otherwise(grp(6).cast("int"))
    zone = F.lower(grp(7))
    zone_map = F.create_map(*[x for k, v in ZONE_HOURS.items() for x in (F.lit(k), F.lit(v * 60))])
    numeric = zone.rlike(r"^[+-]\d{4}$")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = (
        F.when(zone == "", F.lit(0))
        .when(numeric, sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")))
        .otherwise(F.coalesce(F.try_element_at(zone_map, zone), F.lit(0)))
    )
    ok = matched & (month > 0)
    wall = F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
    utc = F.try_make_timestamp_ltz(year, month, day, hour, minute, second, F.lit("UTC")) - F.make_dt_interval(mins=offset_min)
    return {"date": wall, "date_utc": F.when(wall.isNotNull(), utc), "month": month_key(wall)}


def iso_utc_instant(col: Column) -> Column:
    """The stored ``YYYY-MM-DDTHH:MM:SSZ`` text read as a UTC instant (``timestamp``)."""
    parts = [F.regexp_extract(col, _ISO, i).cast("int") for i in range(1, 7)]
    return F.when(col.rlike(_ISO), F.try_make_timestamp_ltz(*parts, F.lit("UTC")))
