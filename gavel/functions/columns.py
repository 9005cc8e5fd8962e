"""Column builders used across the jobs.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"
_ISO_MILLIS = r"^(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d\.\d{3})$"
_ODOMETER = r"^(\d+|\d{1,3}(,\d{3})+)$"


def _from_parts(text: Column, pattern: str) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    return F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("decimal(16,6)"),
    )


def parse_text_timestamp(text: Column) -> Column:
    """Text time to TIMESTAMP_NTZ.

    Accepts exactly ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss.SSS`` naming
    a real calendar instant; anything else (empty, ``n/a``, 30 February,
    day-first dates) becomes null.  Parsing is independent of the session
    time zone.
    """
    return (
        F.when(text.rlike(_SPACE_TIME), _from_parts(text, _SPACE_TIME))
        .when(text.rlike(_ISO_MILLIS), _from_parts(text, _ISO_MILLIS))
    )


def parse_odometer(text: Column) -> Column:
    """Digits with optional comma thousands separators to BIGINT, else null."""
    return F.when(
        text.rlike(_ODOMETER), F.regexp_replace(text, ",", "").try_cast("bigint")
    )


def clean_double(c: Column) -> Column:
    """NaN to null, so comparisons and aggregates treat it as missing."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, is_double: bool) -> Column:
    """True when the value is null, or NaN for a DOUBLE column."""
    return c.isNull() | F.isnan(c) if is_double else c.isNull()


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as DOUBLE (sign kept)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def floor_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """floor((end - start) / unit) as INT, exact for negative spans too."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(unit_seconds * 1_000_000)).cast("int")


def week_num(end_time: Column) -> Column:
    """ISO week, plus 53 when the calendar year is 2022.

    This is the project's week index: weeks of 2021 are 1..53, weeks of 2022
    follow on (2022-01-01, still ISO week 52, gives 105), and 2023 falls back
    to 1..52.
    """
    week = F.weekofyear(end_time)
    return (week + F.when(F.year(end_time) == 2022, 53).otherwise(0)).cast("int")


# US federal holidays on a fixed date, as (month, day); Juneteenth counts from 2021.
FIXED_DATE_HOLIDAYS = [(1, 1), (6, 19), (7, 4), (11, 11), (12, 25)]
JUNETEENTH_FIRST_YEAR = 2021

# US federal holidays on the n-th weekday of a month, as
# (month, weekday with Monday = 0, first possible day, last possible day):
# Martin Luther King Jr. Day, Washington's Birthday, Memorial Day (last Monday),
# Labor Day, Columbus Day, Thanksgiving.
WEEKDAY_HOLIDAYS = [
    (1, 0, 15, 21),
    (2, 0, 15, 21),
    (5, 0, 25, 31),
    (9, 0, 1, 7),
    (10, 0, 8, 14),
    (11, 3, 22, 28),
]


def _is_fixed_holiday(d: Column) -> Column:
    cond = F.lit(False)
    for month, day in FIXED_DATE_HOLIDAYS:
        hit = (F.month(d) == month) & (F.dayofmonth(d) == day)
        if (month, day) == (6, 19):
            hit = hit & (F.year(d) >= JUNETEENTH_FIRST_YEAR)
        cond = cond | hit
    return cond


def is_us_holiday(ts: Column) -> Column:
    """1 if the calendar date of ``ts`` is a US federal holiday or its observed day.

    Fixed-date holidays on a Saturday are also observed the Friday before
    (so 1 January can be observed on 31 December), on a Sunday the Monday
    after.  Both the day itself and the observed day count.  Null in, null out.
    The rule is a pure column expression: no lookup table, join or UDF.
    """
    d = F.to_date(ts)
    dow = F.weekday(d)
    nth_weekday = F.lit(False)
    for month, weekday, first, last in WEEKDAY_HOLIDAYS:
        nth_weekday = nth_weekday | (
            (F.month(d) == month)
            & (dow == weekday)
            & F.dayofmonth(d).between(first, last)
        )
    tomorrow, yesterday = F.date_add(d, 1), F.date_sub(d, 1)
    observed = (
        (dow == 4) & _is_fixed_holiday(tomorrow)  # Friday before a Saturday holiday
    ) | ((dow == 0) & _is_fixed_holiday(yesterday))  # Monday after a Sunday holiday
    flag = _is_fixed_holiday(d) | nth_weekday | observed
    return F.when(d.isNotNull(), flag.cast("int"))
