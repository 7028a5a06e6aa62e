"""Strict, zone-independent typing of raw text columns.

Every parser is a Column expression built from Spark built-ins, so it runs
inside whole-stage code generation and behaves the same with ANSI mode on or
off and under any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal: optional sign, digits, optional point and digits,
# optionally surrounded by spaces.  Patterns end with \z, as $ would also match
# before a final line break.  Anything else (thousands separators,
# currency signs, exponents, "N/A", blanks) is not a plain number.
PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

# Statement timestamps: dd-mm-yyyy HH:MM:SS with a 1 to 9 digit fraction.
STATEMENT_DATETIME_PATTERN = (
    r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{1,9})\z"
)

# Worksheet dates read day-first: d/M/yyyy, optionally followed by H:mm or H:mm:ss.
DAY_FIRST_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?\z"
)

# Spark datetime pattern for statement timestamps; nine S letters accept 1 to 9
# fraction digits and keep microseconds.
STATEMENT_DATETIME_FORMAT = "dd-MM-yyyy HH:mm:ss.SSSSSSSSS"

# Unicode white space (the White_Space property): tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters removed from worksheet money before it is read as a number.
POUND_AMOUNT_STRIP = "[£,]"

MONEY_TYPE = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(message: Column, data_type: str, after_selection: bool = False) -> Column:
    """Raise ``message`` when evaluated.

    With ``after_selection`` the branch is guarded by the always-true
    ``spark_partition_id() >= 0``.  That makes it nondeterministic, which stops
    Catalyst from pushing filters that mention the parsed column below earlier
    row selections (a newest-landing join, a platform filter), so only rows
    that reach the parse can fail the job.  It also stops other filters from
    passing the projection, so parsers that run on every raw row leave it off.
    """
    if after_selection:
        return F.when(F.spark_partition_id() >= 0, F.raise_error(message)).cast(data_type)
    return F.raise_error(message).cast(data_type)


def is_blank(c: Column | str) -> Column:
    """True for null text or text made only of white space."""
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(UNICODE_WHITE_SPACE)) == F.lit(""))


def plain_decimal(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Read text as a plain signed decimal, null when it is anything else."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), F.trim(c).try_cast(data_type))


def pound_amount(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Delete every pound sign and comma, then read a plain signed decimal."""
    return plain_decimal(F.regexp_replace(_col(c), POUND_AMOUNT_STRIP, ""), data_type)


def _seconds_with_fraction(whole: Column, fraction: Column) -> Column:
    # make_timestamp_ntz takes seconds as decimal(8,6); the fraction is cut,
    # not rounded, to the microsecond.
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0")
    return F.concat(whole, F.lit("."), micros).cast("decimal(8,6)")


def try_statement_datetime(c: Column | str) -> Column:
    """Parse dd-mm-yyyy HH:MM:SS.f (1 to 9 fraction digits); null when unreadable."""
    c = _col(c)
    p = STATEMENT_DATETIME_PATTERN

    def part(i: int) -> Column:
        return F.regexp_extract(c, p, i)

    seconds = _seconds_with_fraction(part(6), part(7))
    built = F.try_make_timestamp_ntz(
        part(3).cast("int"), part(2).cast("int"), part(1).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds,
    )
    valid_clock = (part(6).cast("int") < 60)
    return F.when(c.rlike(p) & valid_clock, built)


def statement_datetime(c: Column | str, what: str = "transaction_datetime") -> Column:
    """Parse a statement timestamp; blank gives null, malformed text fails the job.

    Spark's strict datetime parser does the work in generated code.  Under ANSI
    mode it raises on malformed text itself; otherwise it returns null and the
    explicit error below fires, so the job fails either way.
    """
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(STATEMENT_DATETIME_FORMAT))
    return F.when(is_blank(c), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, _fail(F.concat(F.lit(f"malformed {what}: "), c), "timestamp_ntz"))
    )


def try_day_first(c: Column | str) -> Column:
    """Read d/M/yyyy[ H:mm[:ss]] day-first; null unless it names a real date and time."""
    c = _col(c)
    p = DAY_FIRST_PATTERN

    def part(i: int) -> Column:
        return F.regexp_extract(c, p, i)

    hour = F.when(part(4) == "", F.lit(0)).otherwise(part(4).cast("int"))
    minute = F.when(part(5) == "", F.lit(0)).otherwise(part(5).cast("int"))
    second = F.when(part(6) == "", F.lit(0)).otherwise(part(6).cast("int"))
    built = F.try_make_timestamp_ntz(
        part(3).cast("int"), part(2).cast("int"), part(1).cast("int"),
        hour, minute, second.cast("decimal(8,6)"),
    )
    return F.when(c.rlike(p) & (second < 60) & (minute < 60), built)


def day_first_timestamp(c: Column | str, what: str = "entry_time") -> Column:
    """Read a day-first worksheet date; blank gives null, unreadable text fails the job."""
    c = _col(c)
    parsed = try_day_first(c)
    return (
        F.when(is_blank(c), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNull(), _fail(F.concat(F.lit(f"unreadable {what}: "), c), "timestamp_ntz", after_selection=True))
        .otherwise(parsed)
    )


def strip_white_space(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))
