"""Value-level expressions: missing cells, number parsing, unit conversion, hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpisentry.config import HOUR_KEY_PATTERN, NA_TOKENS, NUMBER_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the raw cell is null or exactly one of the missing-value tokens.

    Decided on the raw text: padded tokens such as ' N/A ' and junk such as
    'ERR' are not missing.
    """
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def parse_number(c: Column | str) -> Column:
    """Parse a raw KPI cell into a double, or null.

    The text must match ``NUMBER_PATTERN`` (thousands commas, optional exponent,
    inf/infinity, white space at both ends), after which commas are removed and
    the rest is cast, which ignores the white space. Anything else, including NA
    tokens, gives null. The result is never NaN.
    """
    c = _col(c)
    return F.when(
        c.rlike(NUMBER_PATTERN),
        F.replace(c, F.lit(","), F.lit("")).try_cast("double"),
    )


def dead(raw: Column | str, num: Column | str) -> Column:
    """A KPI is dead when it is missing or its number is at most zero.

    A comparison with a null number is false, so junk text is never dead.
    """
    return is_missing(raw) | F.coalesce(_col(num) <= 0, F.lit(False))


def present(c: Column | str) -> Column:
    """A register date counts as present unless it is missing."""
    return ~is_missing(c)


def kbps_to_mbytes(kbps: Column | str) -> Column:
    """kbit/s to megabytes, rounded half to even to two places.

    40.96 kbit/s gives 0.00 and 40.97 gives 0.01, so ``mb > 0`` holds exactly
    when the throughput is above 40.96 kbit/s.
    """
    return F.rint(_col(kbps) / 8 / 1024 * 100) / 100


def hour_label_to_key(label: Column | str) -> Column:
    """Turn an hourly column label, 'hYYYYMMDDHH' or 'YYYYMMDDHH', into 'YYYY-MM-DD HH:00:00'.

    The label is sliced, never validated as a date.
    """
    s = F.concat(F.when(_col(label).startswith("h"), "").otherwise("h"), _col(label))
    return F.concat(
        F.substring(s, 2, 4),
        F.lit("-"),
        F.substring(s, 6, 2),
        F.lit("-"),
        F.substring(s, 8, 2),
        F.lit(" "),
        F.substring(s, 10, 2),
        F.lit(":00:00"),
    )


def hour_key_is_valid(c: Column | str) -> Column:
    """True when the hour key has the form YYYY-MM-DD HH:00:00 (false for null)."""
    return F.coalesce(_col(c).rlike(HOUR_KEY_PATTERN), F.lit(False))


def hour_start(c: Column | str) -> Column:
    """The UTC instant an hour key names, or null when it is not well formed or
    names no real hour (such as hour 24)."""
    c = _col(c)
    return F.when(
        hour_key_is_valid(c),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
