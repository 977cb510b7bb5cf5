"""Parsers for the registry's text encodings of dates, money and codes.

Every parser is total: malformed input gives NULL instead of raising, so the
jobs run unchanged under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eight ASCII digits, year not 0000 (yyyyMMdd).
_COMPACT_DATE = r"^(?!0000)[0-9]{8}$"
# A plain decimal number once commas are read as points.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Lenient form accepted by the legacy parser: 4-digit year, 2-digit month,
# a day of any width, anything after it ignored.
_LENIENT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]+)"

# Accented letters and their plain forms (Latin-1 range), for normalising
# free text before comparing it.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def read_int(col: Column | str) -> Column:
    """The text as an int when it reads as one (leading zeros, surrounding
    spaces and a sign allowed), else NULL."""
    return _c(col).cast("string").try_cast("int")


def valid_compact_date(col: Column | str) -> Column:
    """True when the text is exactly eight digits forming a real date."""
    return parse_compact_date(col).isNotNull()


def parse_compact_date(col: Column | str) -> Column:
    """``yyyyMMdd`` text -> date. Only eight ASCII digits forming a real date
    with a year other than 0000 parse; ``0``, ``00000000``, spaces, impossible
    dates and extra characters give NULL."""
    s = _c(col).cast("string")
    return F.when(s.rlike(_COMPACT_DATE), F.try_to_date(s, "yyyyMMdd"))


def parse_compact_date_lenient(col: Column | str) -> Column:
    """The legacy parser's reading of ``yyyyMMdd``: the day may have any width
    and trailing text is ignored (``2023011`` and ``20230101x`` give
    2023-01-01). Year 0 and impossible dates still give NULL."""
    s = _c(col).cast("string")
    year = F.regexp_extract(s, _LENIENT_DATE, 1)
    month = F.regexp_extract(s, _LENIENT_DATE, 2)
    day = F.regexp_extract(s, _LENIENT_DATE, 3).try_cast("int")
    text = F.concat_ws("-", year, month, F.lpad(day.cast("string"), 2, "0"))
    return F.when(
        s.rlike(_LENIENT_DATE) & (year != "0000") & (day <= 99),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def parse_decimal_comma(col: Column | str, data_type: str = "decimal(18,2)") -> Column:
    """Decimal-comma money text -> number. Every comma becomes a point; text
    that is then not a plain decimal number (``1.500,25``, ``abc``) gives
    NULL. Casting to a decimal rounds half up (``1,005`` -> 1.01)."""
    s = F.translate(_c(col).cast("string"), ",", ".")
    if data_type == "double":
        # the legacy reading: a plain cast to double
        return s.try_cast("double")
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast(data_type))


def parse_utc_minutes(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` text (surrounding white space removed) read as a
    UTC time, whatever the session time zone; unreadable text -> NULL."""
    s = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm XXX")),
    )


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(col)) / F.lit(micros_per_day)).cast("int")
    )


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL, empty or all-blank text; the text unchanged otherwise."""
    c = _c(col)
    return F.when(F.trim(c) != "", c)


def digits_only(col: Column | str) -> Column:
    """The ASCII digits of the text, in order."""
    return F.regexp_replace(_c(col), r"[^0-9]", "")


def strip_accents(col: Column | str) -> Column:
    """Replace accented Latin-1 letters by their plain forms."""
    return F.translate(_c(col), _ACCENTED, _PLAIN)


def normalise_text(col: Column | str, remove_accents: bool = True) -> Column:
    """Accents removed (optionally), upper case, trimmed, inner runs of white
    space collapsed to one space."""
    c = _c(col)
    if remove_accents:
        c = strip_accents(c)
    c = F.upper(c)
    c = F.regexp_replace(c, r"\s+", " ")
    return F.regexp_replace(c, r"^ | $", "")
