"""Column functions shared by the racing jobs; all stay JVM-side built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Parts joined by one space, a NULL part skipped, ``''`` when both are NULL; no trimming."""
    return F.concat_ws(" ", forename, surname)


def parse_timestamp(date: Column | str, time: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Date text, a space and time text read as a timestamp in the session time zone.

    NULL when either part is NULL or the text does not parse (``\\N``, ``14.00``, impossible
    values); a bad value never fails the job, whatever the ANSI setting.
    """
    return F.try_to_timestamp(F.concat(F.col(date) if isinstance(date, str) else date,
                                       F.lit(" "),
                                       F.col(time) if isinstance(time, str) else time),
                              F.lit(fmt))


def parse_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in one format; NULL for NULL or any other text."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, fmt)


def clock_to_ms(text: Column | str, minutes_required: bool = False) -> Column:
    """Lap-clock text, ``m:ss.sss`` or (unless ``minutes_required``) ``s.sss``, as milliseconds.

    Exactly three decimals and, after minutes, two second digits. Any other text, an empty
    string or NULL gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    minutes = r"(\d+):" if minutes_required else r"(?:(\d+):)?"
    seconds = r"(\d{2})" if minutes_required else r"(\d+)"
    pattern = rf"^{minutes}{seconds}\.(\d{{3}})\z"
    m = F.regexp_extract(c, pattern, 1)
    total = (
        F.when(m == "", F.lit(0)).otherwise(m.try_cast("bigint")) * 60_000
        + F.regexp_extract(c, pattern, 2).try_cast("bigint") * 1000
        + F.regexp_extract(c, pattern, 3).try_cast("bigint")
    )
    # A seconds-only form may not carry minutes' two-digit rule; with minutes it must.
    shape = c.rlike(pattern) & (
        (m == "") | F.regexp_extract(c, pattern, 2).rlike(r"^\d{2}$")
    )
    return F.when(shape & (total <= 2_147_483_647), total.cast("int"))


def position_score(position: Column | str, cutoff: int = 10) -> Column:
    """One scoring scale for every season: ``cutoff + 1 - position``."""
    p = F.col(position) if isinstance(position, str) else position
    return F.lit(cutoff + 1) - p


def truncate_to_int(value: Column | str) -> Column:
    """Toward zero, as a float enters an int column: 12.5 gives 12."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("int")
