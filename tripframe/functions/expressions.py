"""Column expressions that type, validate and label ride-booking values.

Every function takes and returns a ``Column`` built from Spark's own SQL
functions, so they run inside whole-stage code generation and never depend
on the session's ANSI mode: a value that breaks a rule becomes NULL, and the
matching ``*_fails`` predicate tells a caller (strict loads, quarantine
listings) which non-NULL inputs were rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripframe import schema as S

# Patterns end in \z, since $ would also allow a trailing line break.

# A number written as text: optional sign, digits with an optional decimal
# point (or a leading point), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number written as text, optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A time of day from 0:00 to 23:59:59 written H:mm or H:mm:ss (one or two hour digits).
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
# A request moment written yyyy-MM-dd HH:mm:ss, with a space or T between.
MOMENT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def is_number_text(c: Column | str) -> Column:
    """True when the text, trimmed of spaces, is a signed decimal number."""
    return _trim_spaces(_col(c)).rlike(NUMBER_PATTERN)


def coerce_numeric(c: Column | str) -> Column:
    """Text to double; anything that is not a number (``nan``, ``''``,
    ``NULL``, ``4,5``) is missing. Non-text columns are cast directly."""
    c = _col(c)
    return F.when(is_number_text(c), _trim_spaces(c).try_cast("double"))


def as_double(c: Column | str) -> Column:
    """A typed numeric column as double; NULL stays missing."""
    return _col(c).cast("double")


def parse_date(c: Column | str) -> Column:
    """First ten characters as a valid ``yyyy-MM-dd`` calendar date."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def parse_time(c: Column | str) -> Column:
    """``H:mm`` or ``H:mm:ss`` with hour 0-23, written back as ``HH:mm:ss``."""
    c = _col(c)
    two_digit_hour = F.when(F.substring(c, 2, 1) == ":", F.concat(F.lit("0"), c)).otherwise(c)
    return F.when(c.rlike(TIME_PATTERN), F.rpad(two_digit_hour, 8, ":00"))


def whole_number(c: Column | str) -> Column:
    """Trimmed whole-number text that fits a 32-bit integer."""
    t = _trim_spaces(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("int"))


def decimal_number(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed decimal text (exponent allowed) rounded half up to ``scale``
    places; NULL when it does not fit ``decimal(precision, scale)``."""
    t = _trim_spaces(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def null_sentinel(c: Column | str, token: str = S.NULL_SENTINEL) -> Column:
    """The export's literal ``NULL`` text becomes a real NULL."""
    return F.nullif(_col(c), F.lit(token))


def yes_no_boolean(c: Column | str) -> Column:
    """Exactly ``Yes`` is true, exactly ``No`` is false, anything else NULL."""
    c = _col(c)
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))


def fails(source: Column | str, parsed: Column) -> Column:
    """A non-NULL source value that its rule turned into NULL."""
    return _col(source).isNotNull() & parsed.isNull()


def request_moment(c: Column | str) -> Column:
    """Raw request text ``yyyy-MM-dd HH:mm:ss`` (space or ``T``) as a
    wall-clock timestamp; NULL when it is not a valid calendar moment."""
    c = _col(c)
    day = F.regexp_extract(c, MOMENT_PATTERN, 1)
    clock = F.regexp_extract(c, MOMENT_PATTERN, 2)
    return F.when(
        c.rlike(MOMENT_PATTERN),
        F.concat_ws(" ", day, clock).try_cast("timestamp_ntz"),
    )


def trip_moment(date: Column | str, time: Column | str) -> Column:
    """Typed request date plus ``HH:mm:ss`` time as a wall-clock timestamp."""
    return F.concat_ws(" ", _col(date).cast("string"), _col(time)).try_cast(
        "timestamp_ntz"
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp; does not
    depend on the session time zone."""
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts)
    )


def wall_clock(seconds: Column | str) -> Column:
    """Wall-clock timestamp ``seconds`` after 1970-01-01 00:00:00."""
    return F.timestamp_add(
        "SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)


def hour_of_time(c: Column | str) -> Column:
    """Hour of day: the integer of the first two characters of ``HH:mm:ss``."""
    return F.substring(_col(c), 1, 2).try_cast("int")


def weekday_index(c: Column | str) -> Column:
    """Weekday of a date, Monday 0 to Sunday 6."""
    return F.weekday(_col(c))


def weekday_label(c: Column | str, labels: list[str] = S.WEEKDAY_LABELS) -> Column:
    """Short label of a weekday index 0 to 6."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), _col(c) + 1)


def date_parts(moment: Column | str) -> Column:
    """Month (1-12), weekday (Monday 0 to Sunday 6) and hour of a date or
    timestamp, as one struct."""
    m = _col(moment)
    return F.struct(
        F.month(m).alias("month"),
        F.weekday(m).alias("weekday"),
        F.hour(m.cast("timestamp_ntz")).alias("hour"),
    )


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def route_label(
    pickup: Column | str,
    drop: Column | str,
    width: int = S.ROUTE_LABEL_WIDTH,
    arrow: str = S.ROUTE_ARROW,
) -> Column:
    """First ``width`` characters of each place joined by an arrow; NULL if
    either place is NULL."""
    return F.concat(
        F.substring(_col(pickup), 1, width),
        F.lit(arrow),
        F.substring(_col(drop), 1, width),
    )


def percent_of(part: Column | str, whole: Column | str, scale: int | None = None) -> Column:
    """``part / whole * 100``; NULL when ``whole`` is 0, optionally rounded."""
    pct = F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
    return pct if scale is None else F.round(pct, scale)
